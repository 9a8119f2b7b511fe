"""Noisy-channel deobfuscation of words such as `1d10t`, `i d i o t` or `idiooot`.

Each character of a candidate word can be kept, dropped, or replaced by a letter it resembles, each
at a cost. Viterbi decoding finds the path through this lattice with the lowest combined channel
and character 5-gram model cost. All other words have a single path and are left unchanged.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    to_binary_array,
)
from tickerloom.llm.words import LETTERS_AND_DIGITS, Words

# The letters that a digit or symbol may stand for.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
# Channel costs, as negative natural log probabilities.
LETTER_SUBSTITUTION_COST = 1.5
EXCLAMATION_SUBSTITUTION_COST = 5.0
KEEP_LEET_INSIDE_WORD_COST = 12.0
KEEP_LEET_AFTER_WORD_COST = 1.5
DROP_DOUBLED_CHAR_COST = 5.0
DROP_REPEATED_CHAR_COST = 0.5
DROP_SEPARATOR_COST = 4.0
KEEP_LETTER_SEPARATOR_COST = 6.0

ORDER = 5
# Longer words are decoded in segments of this length to bound the lattice size.
SEGMENT_LENGTH = 64

# An n-gram key bit-packs its symbols. No symbol is 0, so keys of different lengths never collide.
_SYMBOL_BITS = 12
_EDGE, _ANY_DIGIT, _FIRST_LETTER = 1, 2, 3
_DROPPED = -1
_LETTER, _DIGIT, _SYMBOL, _IMITATION = 1, 2, 4, 8


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of class flags and up to two leetspeak substitutions for codes 0-255."""
    flags = np.zeros(256, np.uint8)
    substitutions = np.zeros((256, 2), np.int32)
    flags[list(string.ascii_letters.encode())] = flags[128:] = _LETTER
    flags[list(string.digits.encode())] = _DIGIT
    flags[list(string.punctuation.encode())] = _SYMBOL
    for character, letters in LEETSPEAK.items():
        flags[ord(character)] |= _IMITATION
        substitutions[ord(character), : len(letters)] = list(letters.encode())
    return flags, substitutions


_KINDS, _IMITATED = _build_character_tables()


@dataclass(frozen=True)
class CharacterModel:
    """Within-word character n-gram model, smoothed by Witten-Bell interpolation.

    `kept` holds the discounted probability of each n-gram, and `backoff` the weight that each
    context gives to the next lower order.
    """

    kept: pd.Series
    backoff: pd.Series

    @classmethod
    def from_counts(cls, keys: np.ndarray, frequencies: np.ndarray) -> CharacterModel:
        """Estimate the model from counts of `ngram_keys`. Empty input gives a uniform model."""
        counts_by_order = []
        for length in range(1, ORDER + 1):
            has_length = _ngram_suffix(keys, length) != _ngram_suffix(keys, length - 1)
            counts_by_order.append(
                pd.Series(
                    frequencies[has_length], _ngram_suffix(keys[has_length], length)
                )
            )
        counts = pd.concat(counts_by_order).groupby(level=0).sum()
        contexts = counts.index.to_numpy() >> _SYMBOL_BITS
        context_stats = counts.groupby(contexts).agg(["sum", "size"])
        totals = context_stats["sum"] + context_stats["size"]
        return cls(
            counts / totals.reindex(contexts).to_numpy(), context_stats["size"] / totals
        )

    def costs(self, histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return -log P(symbol | history) for each symbol, or 0 for a repeated word boundary."""
        codes, keys = pd.factorize(histories << _SYMBOL_BITS | symbols)
        probabilities = np.full(len(keys), 2.0**-_SYMBOL_BITS)
        for length in range(1, ORDER + 1):
            ngrams = _ngram_suffix(keys, length)
            discounted = self.kept.reindex(ngrams, fill_value=0).to_numpy()
            backoff = self.backoff.reindex(
                ngrams >> _SYMBOL_BITS, fill_value=1
            ).to_numpy()
            has_length = ngrams != _ngram_suffix(keys, length - 1)
            probabilities = np.where(
                has_length, discounted + backoff * probabilities, probabilities
            )
        return -np.log(probabilities)[codes] * (
            (histories != _EDGE) | (symbols != _EDGE)
        )

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Return the negative log probability of each word, including its end boundary."""
        symbols = _to_symbols(_to_code_points("".join(f"{word} " for word in words)))
        costs = self.costs(_longest_ngram_keys(symbols) >> _SYMBOL_BITS, symbols)
        return np.bincount(
            offsets_to_segment_ids(
                lengths_to_offsets([len(word) + 1 for word in words])
            ),
            costs,
        )

    def restore(self, texts: pa.Array) -> pa.StringArray:
        """Lowercase the texts and replace each candidate word with its most likely decoding."""
        texts = pc.utf8_lower(texts)
        data, text_offsets = from_binary_array(texts)
        starts, ends = _find_candidate_spans(texts)
        splits = pd.unique(np.sort(np.concatenate([text_offsets, starts, ends])))
        spans = to_binary_array(data, splits).view(pa.string())
        candidate_indices = np.searchsorted(splits, starts)
        candidates = spans.take(candidate_indices).dictionary_encode()
        decoded = pa.array(self.decode(candidates.dictionary.to_pylist()), pa.string())
        source_indices = np.arange(len(spans))
        source_indices[candidate_indices] = len(spans) + candidates.indices.to_numpy()
        data, offsets = from_binary_array(
            pa.concat_arrays([spans, decoded]).take(source_indices)
        )
        return to_binary_array(
            data, offsets[np.searchsorted(splits, text_offsets)]
        ).view(pa.string())

    def decode(self, words: list[str]) -> list[str]:
        """Return each word's lowest-cost decoding, advancing all lattices one character a step."""
        codes = _to_code_points("".join(f"{word}\n" for word in words))
        offsets = lengths_to_offsets(
            np.array([len(word) + 1 for word in words], np.int64)
        )
        candidates, channel_costs = build_lattice(codes, offsets)
        symbols = _to_symbols(candidates)
        n_segments = -(-np.diff(offsets) // SEGMENT_LENGTH)
        positions = np.repeat(
            offsets[:-1], n_segments
        ) + SEGMENT_LENGTH * concat_ranges(0, n_segments)
        is_last = np.zeros(len(codes), bool)
        is_last[positions - 1] = True

        states = np.full_like(positions, _EDGE)
        path_costs = np.zeros(len(positions))
        backpointers = []
        while len(positions):
            parents, choices = np.nonzero(np.isfinite(channel_costs[positions]))
            positions = positions[parents]
            states = states[parents]
            symbol = symbols[positions, choices]
            is_emitted = candidates[positions, choices] != _DROPPED
            path_costs = path_costs[parents] + channel_costs[positions, choices]
            path_costs[is_emitted] += self.costs(states[is_emitted], symbol[is_emitted])
            next_states = _ngram_suffix(states << _SYMBOL_BITS | symbol, ORDER - 1)
            states = np.where(
                is_emitted, np.where(symbol == _EDGE, _EDGE, next_states), states
            )
            # Keep only the best path per (position, state), and a single path at a segment's end.
            nodes = (
                positions * len(positions)
                + pd.factorize(states * ~is_last[positions])[0]
            )
            order = np.lexsort((path_costs, nodes))
            best = order[find_run_offsets(nodes[order])[:-1]]
            active = np.flatnonzero(~is_last[positions[best]])
            backpointers.append((positions[best], choices[best], parents[best], active))
            best = best[active]
            positions = positions[best] + 1
            states = states[best]
            path_costs = path_costs[best]

        decoded = np.empty_like(codes)
        predecessors = np.empty(0, np.intp)
        for positions, choices, parents, active in reversed(backpointers):
            on_path = np.concatenate(
                [active[predecessors], np.flatnonzero(is_last[positions])]
            )
            decoded[positions[on_path]] = candidates[
                positions[on_path], choices[on_path]
            ]
            predecessors = parents[on_path]
        return (
            decoded[decoded != _DROPPED].tobytes().decode("utf-32-le").split("\n")[:-1]
        )


def ngram_keys(texts: pa.Array) -> np.ndarray:
    """Return the key of the longest n-gram ending at each letter and word end.

    Words are deduplicated within each text, and words containing digits are skipped.
    """
    words = Words.split(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    is_duplicate = pd.Index(
        words.hashes() + offsets_to_segment_ids(words.offsets)
    ).duplicated()
    distinct = words.take(np.flatnonzero(~is_duplicate)).strings()
    alphabetic = distinct.filter(pc.invert(pc.match_substring_regex(distinct, "[0-9]")))
    word_bytes, _ = from_binary_array(pc.binary_join_element_wise(alphabetic, "", " "))
    return _longest_ngram_keys(
        _to_symbols(_to_code_points(word_bytes.tobytes().decode()))
    )


def _longest_ngram_keys(symbols: np.ndarray) -> np.ndarray:
    """Return the longest n-gram key ending at each symbol. Every word must end with `_EDGE`."""
    keys = symbols
    for _ in range(1, ORDER):
        keys = (
            np.roll(np.where(symbols == _EDGE, _EDGE, keys), 1) << _SYMBOL_BITS
            | symbols
        )
    return keys


def build_lattice(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character (keep, drop and two substitutions) and their costs.

    `offsets` splits the code points into newline-terminated words. Unavailable candidates have
    infinite cost. A word with no letters, such as a number, has a single path.
    """
    clipped_codes = np.minimum(codes, 255)
    flags = _KINDS[clipped_codes]
    word_ids = offsets_to_segment_ids(offsets)
    in_word = (segment_sums(flags & _LETTER, offsets) > 0)[word_ids]
    alnum_cumsum = lengths_to_offsets(flags & (_LETTER | _DIGIT) > 0)
    has_alnum_after = alnum_cumsum[offsets[1:]][word_ids] > alnum_cumsum[1:]
    has_alnum_before = alnum_cumsum[offsets[:-1]][word_ids] < alnum_cumsum[:-1]
    is_letter_like = flags & (_LETTER | _IMITATION) > 0
    is_leet = in_word & (flags & _IMITATION > 0)
    is_inner_leet = is_leet & (has_alnum_after | (flags & _DIGIT > 0))
    is_exclamation = ~is_inner_leet & (codes == ord("!"))
    is_separator = (
        in_word
        & ~is_letter_like
        & has_alnum_after
        & (has_alnum_before | np.roll(is_letter_like, 1))
    )
    is_single = (
        is_letter_like & ~np.roll(is_letter_like, 1) & ~np.roll(is_letter_like, -1)
    )
    is_letter_separator = is_separator & (
        (codes == ord(" ")) | np.roll(is_single, 1) & np.roll(is_single, -1)
    )
    run_offsets = find_run_offsets(codes)
    run_lengths = np.diff(run_offsets)[offsets_to_segment_ids(run_offsets)]
    is_repeat = in_word & is_letter_like & (codes == np.roll(codes, 1))

    costs = np.full((len(codes), 4), np.inf, np.float32)
    costs[:, 0] = np.select(
        [is_inner_leet, is_leet & ~is_exclamation, is_letter_separator],
        [
            KEEP_LEET_INSIDE_WORD_COST,
            KEEP_LEET_AFTER_WORD_COST,
            KEEP_LETTER_SEPARATOR_COST,
        ],
    )
    costs[is_separator, 1] = np.where(
        is_letter_separator[is_separator], 0, DROP_SEPARATOR_COST
    )
    is_doubled = run_lengths[is_repeat] == 2
    costs[is_repeat, 1] = np.where(
        is_doubled, DROP_DOUBLED_CHAR_COST, DROP_REPEATED_CHAR_COST
    )
    substitution_costs = np.where(
        is_exclamation, EXCLAMATION_SUBSTITUTION_COST, LETTER_SUBSTITUTION_COST
    )
    letters = _IMITATED[clipped_codes]
    costs[:, 2:] = np.where(
        is_leet[:, None] & (letters > 0), substitution_costs[:, None], np.inf
    )
    return np.column_stack([codes, np.full_like(codes, _DROPPED), letters]), costs


def _find_candidate_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return byte ranges of possibly obfuscated words and runs of three or more single letters."""
    words = Words.split(texts)
    data = words.data
    starts = words.starts
    ends = words.starts + words.lengths
    flags = np.frombuffer(data.tobytes().translate(_KINDS.tobytes()), np.uint8)
    is_suspicious = flags >= _IMITATION
    is_suspicious[:-1] |= (flags[:-1] == _SYMBOL) & (flags[1:] == _LETTER)
    is_suspicious[:-1] |= (flags[:-1] == _LETTER) & (data[:-1] == data[1:])
    is_suspicious[:-3] |= (
        (data[:-3] >= 0xC0) & (data[:-3] == data[2:-1]) & (data[1:-2] == data[3:])
    )
    is_candidate = np.zeros(len(starts), bool)
    is_candidate[
        np.searchsorted(starts, np.flatnonzero(is_suspicious), "right") - 1
    ] = True

    def is_single_letter(position: np.ndarray, direction: int) -> np.ndarray:
        adjacent = position + direction * (1 + (data[position] >= 0x80))
        is_letter_like = flags[position] & (_LETTER | _IMITATION) > 0
        return is_letter_like & (flags[adjacent] & (_LETTER | _DIGIT) == 0)

    # Whether each word shares a span with the previous one; the extra last entry is False.
    joins_prev = np.zeros(len(starts) + 1, bool)
    is_adjacent = (starts[1:] == ends[:-1] + 1) & (data[ends[:-1]] == ord(" "))
    joins_prev[1:-1] = (
        is_single_letter(ends[:-1] - 1, -1)
        & is_single_letter(starts[1:], 1)
        & is_adjacent
    )
    joins_prev &= np.roll(joins_prev, 1) | np.roll(joins_prev, -1)
    is_candidate |= joins_prev[:-1] | joins_prev[1:]
    first = np.flatnonzero(is_candidate & ~joins_prev[:-1])
    last = np.flatnonzero(is_candidate & ~joins_prev[1:])
    positions = words.positions(first)
    return positions, positions + ends[last] - starts[first]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _to_symbols(codes: np.ndarray) -> np.ndarray:
    """Map code points to model symbols. Letters beyond the first few thousand share symbols."""
    flags = _KINDS[np.clip(codes, 0, 255)]
    letters = _FIRST_LETTER + codes.astype(np.int64) % (2**_SYMBOL_BITS - _FIRST_LETTER)
    return np.where(
        flags & _LETTER, letters, np.where(flags & _DIGIT, _ANY_DIGIT, _EDGE)
    )


def _ngram_suffix(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & 2 ** (_SYMBOL_BITS * length) - 1
