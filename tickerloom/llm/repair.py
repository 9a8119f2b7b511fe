"""Re-Pair grammar compression of id sequences, with random-access decoding.

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols until no pair saves more
space than its rule costs. See Larsson and Moffat, "Off-line dictionary-based compression" (2000).
This implementation replaces a whole frequency band of pairs per pass so that it can be vectorized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tickerloom.functions.hashing import GOLDEN_GAMMA
from tickerloom.llm.arrays import lengths_to_offsets, find_run_offsets

# A rule takes as much space as four symbols, so less frequent pairs are not worth replacing.
MIN_PAIR_COUNT = 5
# Each pass divides the previous pass's frequency threshold by this factor.
BAND = 16
# Stop when a pass at MIN_PAIR_COUNT shortens the sequence by less than this fraction.
MIN_SAVING = 0.01

_SLOT_BITS = 18


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbol `i` maps to id `terminals[i]`; later symbols to `rules`, in order.

    `rule_lengths` holds the number of ids that each rule expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Compress a possibly empty sequence of vocabulary ids into a grammar."""
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used)
        dtype = get_symbol_dtype(len(terminals))
        sequence = (np.cumsum(is_used) - 1).astype(dtype)[ids]
        rules = [np.empty((0, 2), dtype)]
        lengths = np.ones(len(terminals), np.int64)
        min_count = len(sequence)
        while len(sequence) > MIN_PAIR_COUNT:
            pairs = _pack_pairs(sequence)
            frequent, min_count = _find_frequent_pairs(
                pairs, min_count, np.iinfo(dtype).max + 1 - len(lengths)
            )
            if not len(frequent):
                break
            sequence, replaced = _replace_pairs(sequence, pairs, frequent, len(lengths))
            rules.append(replaced.view(dtype).reshape(-1, 2))
            lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])
            if min_count == MIN_PAIR_COUNT and len(sequence) > (1 - MIN_SAVING) * len(
                pairs
            ):
                break
        return cls(
            terminals, np.concatenate(rules), lengths[len(terminals) :], sequence
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in `[start, stop)`, expanding only the rules that overlap that range."""
        n_terminals = len(self.terminals)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.rule_lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        start = max(start, 0)
        stop = min(stop, offsets[-1])
        ids = np.empty(max(stop - start, 0), np.uint32)
        if not len(ids):
            return ids
        first, end = np.searchsorted(offsets, [start + 1, stop])
        symbols = self.sequence[first - 1 : end]
        positions = offsets[first - 1 : end] - start
        lefts, rights = self.rules.T.astype(np.intp, order="C")
        while len(symbols):
            is_rule = symbols >= n_terminals
            terminal_indices = np.flatnonzero(~is_rule)
            rule_indices = np.flatnonzero(is_rule)
            ids[positions[terminal_indices]] = self.terminals[symbols[terminal_indices]]
            rules = symbols[rule_indices] - n_terminals
            positions = positions[rule_indices]
            left = lefts[rules]
            right_starts = positions + lengths[left]
            has_left = right_starts > 0
            has_right = right_starts < len(ids)
            symbols = np.concatenate([left[has_left], rights[rules][has_right]])
            positions = np.concatenate([positions[has_left], right_starts[has_right]])
        return ids

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize fields as little-endian uints: `get_symbol_dtype` for symbols, else 32-bit."""
        return {
            "terminals": self.terminals.astype("<u4").tobytes(),
            "rules": self.rules.tobytes(),
            "rule_lengths": self.rule_lengths.astype("<u4").tobytes(),
            "sequence": self.sequence.tobytes(),
        }

    @classmethod
    def from_bytes(cls, fields: dict[str, bytes]) -> Grammar:
        """Deserialize a grammar from the output of `to_bytes`."""
        terminals = np.frombuffer(fields["terminals"], "<u4")
        dtype = get_symbol_dtype(len(terminals))
        return cls(
            terminals,
            np.frombuffer(fields["rules"], dtype).reshape(-1, 2),
            np.frombuffer(fields["rule_lengths"], "<u4"),
            np.frombuffer(fields["sequence"], dtype),
        )


def get_symbol_dtype(n_terminals: int) -> np.dtype:
    """Return uint16 if the terminals leave at least half of its range for rules, else uint32."""
    return np.dtype("<u2" if n_terminals <= 2**15 else "<u4")


def _pack_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer of twice the width."""
    width = sequence.itemsize
    return np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=(width,)
    ).copy()


def _find_frequent_pairs(
    pairs: np.ndarray, prev_min_count: int, max_pairs: int
) -> tuple[np.ndarray, int]:
    """Return pairs meeting the next band's minimum count, most frequent first, and that minimum."""
    sorted_pairs = np.sort(pairs)
    offsets = find_run_offsets(sorted_pairs)
    counts = np.diff(offsets)
    min_count = max(min(counts.max(), prev_min_count) // BAND, MIN_PAIR_COUNT)
    selected = np.flatnonzero(counts >= min_count)
    selected = selected[np.argsort(-counts[selected], kind="stable")][:max_pairs]
    return sorted_pairs[offsets[selected]], min_count


def _lookup_pair_ranks(pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Return each pair's index in `frequent`, or -1. A hash prefilter avoids most lookups."""
    width = 8 * pairs.itemsize
    multiplier = (GOLDEN_GAMMA >> 64 - width).astype(pairs.dtype)
    is_occupied = np.zeros(2**_SLOT_BITS, bool)
    is_occupied[frequent * multiplier >> width - _SLOT_BITS] = True
    candidates = np.flatnonzero(is_occupied[pairs * multiplier >> width - _SLOT_BITS])
    ranks = np.full(len(pairs), -1, np.int32)
    ranks[candidates] = pd.Index(frequent).get_indexer(pairs[candidates])
    return ranks


def _replace_pairs(
    sequence: np.ndarray, pairs: np.ndarray, frequent: np.ndarray, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace non-overlapping frequent pairs; return the new sequence and the replaced pairs."""
    ranks = _lookup_pair_ranks(pairs, frequent)
    # Resolve overlaps by selecting the more frequent pair, or every other pair in a run of one
    # symbol. A rank of -1 wraps around as unsigned, so it has the lowest precedence.
    priority = ranks.astype(np.uint32) << 1
    priority[1::2] |= 1
    is_selected = ranks >= 0
    is_selected[1:] &= priority[1:] < priority[:-1]
    is_selected[:-1] &= priority[:-1] < priority[1:]
    positions = np.flatnonzero(is_selected)
    ranks = ranks[positions]
    is_used = np.bincount(ranks, minlength=len(frequent)) > 0
    sequence = sequence.copy()
    sequence[positions] = (first_symbol - 1 + np.cumsum(is_used))[ranks]
    return (
        np.compress(np.concatenate([[True], ~is_selected]), sequence),
        frequent[is_used],
    )
