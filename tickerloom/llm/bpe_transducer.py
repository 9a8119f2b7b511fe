"""Byte-level BPE encoding and decoding as streaming transducers with bounded lookahead.

Further input can change only the last few tokens of the text read so far. The merge list bounds how
far back a change can propagate, so earlier tokens are emitted and dropped from the buffer. See
Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

import codecs
import json
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import pyarrow as pa
from tokenizers import Regex, normalizers

from tickerloom.llm.arrays import from_binary_array

# The byte-level pre-tokenization pattern and its character classes (letters, numbers and
# whitespace). It splits text into pieces; merges never cross a piece boundary.
_PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
# Characters of lookahead needed to determine whether a piece ends at a given position.
_PRETOKENIZE_LOOKAHEAD = 3
_NO_MERGE = 2**30 - 1


@dataclass(frozen=True)
class MergeList:
    """A byte-level vocabulary: ranked merges, the bytes of each id and the special tokens."""

    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    byte_ids: list[int]
    spellings: list[bytes]
    special_ids: dict[str, int]
    lookahead: int
    piece_pattern: str

    @classmethod
    def from_json(cls, tokenizer_json: str) -> MergeList:
        """Parse `tokenizers` JSON. Raises `ValueError` unless it is plain byte-level BPE."""
        tokenizer = json.loads(tokenizer_json)
        require_byte_level(tokenizer)
        vocab = tokenizer["model"]["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        vocab_bytes = get_token_bytes(tokenizer)
        return cls(
            ranks={(left, right): rank for rank, (left, right, _) in enumerate(merges)},
            merged_ids=[merged for _, _, merged in merges],
            byte_ids=[vocab[char] for char in _byte_alphabet()],
            spellings=vocab_bytes,
            special_ids={
                token["content"]: token["id"] for token in tokenizer["added_tokens"]
            },
            lookahead=compute_lookahead(
                merges, [len(token_bytes) for token_bytes in vocab_bytes]
            ),
            piece_pattern=piece_pattern(),
        )

    def merge(self, data: bytes) -> list[int]:
        """Tokenize a short byte string, merging the lowest-ranked pair first (leftmost on ties)."""
        get_rank = self.ranks.get
        byte_ids = self.byte_ids
        merged_ids = self.merged_ids
        ids = [byte_ids[byte] for byte in data]
        ranks = list(map(get_rank, zip(ids, ids[1:]), repeat(_NO_MERGE)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            merged = ids[i] = merged_ids[min_rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((ids[i - 1], merged), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((merged, ids[i + 1]), _NO_MERGE)
        return ids


def piece_pattern() -> str:
    """Build the pre-tokenization regex, with character classes expanded to match `tokenizers`.

    Regex engines support different Unicode versions, so they disagree on recently added characters.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )

    def expand_class(char_class: str) -> str:
        delimited = normalizers.Replace(Regex(f"[^{char_class}]++"), ",").normalize_str(
            all_chars
        )
        runs = filter(None, delimited.split(","))
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)

    return _PRETOKENIZE_PATTERN.format(
        **{name: expand_class(pattern) for name, pattern in _CHARACTER_CLASSES.items()}
    )


def compute_lookahead(
    merges: Sequence[tuple[int, int, int]], token_lengths: Sequence[int]
) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    Instability propagates left only when a merge might consume the preceding token, and each step
    requires a later merge than the previous one. `max_distance[t]` is the furthest from the end of
    the input that an unstable token `t` can start, given the (left, right, result) merges so far.
    """
    rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    max_distance = [0] * len(token_lengths)
    for rank, (left, right, merged) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
            raise ValueError(
                f"merge {rank} uses a token made later, so no lookahead suffices"
            )
        max_distance[left] = max(
            max_distance[left], token_lengths[left] + max_distance[right]
        )
        max_distance[merged] = max(max_distance[merged], max_distance[left])
    return max(max_distance)


class Encoder:
    """Streaming encoder for text chunks of any size. Its state does not grow with the input."""

    def __init__(self, merges: MergeList) -> None:
        self.merges = merges
        self.window = 2 * merges.lookahead + max(map(len, merges.spellings))
        special_tokens = sorted(merges.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._piece = re.compile(merges.piece_pattern)
        self._hold = max(map(len, special_tokens), default=0) + _PRETOKENIZE_LOOKAHEAD
        self.unsplit = ""
        self.unstable = b""

    def feed(self, text: str, final: bool = False) -> list[int]:
        """Return the newly stable token ids. If `final`, flush the rest and reset the state."""
        text, ids, consumed = self.unsplit + text, [], 0
        stable_end = len(text) if final else len(text) - self._hold
        for piece, special_id in self._pieces(text):
            if consumed + len(piece) > stable_end:
                # Buffer enough of the partial piece for the regex to resume in the same class.
                prefix = piece[: max(stable_end - _PRETOKENIZE_LOOKAHEAD - consumed, 0)]
                if special_id is None and prefix:
                    ids += self._advance(prefix.encode(), ends_piece=False)
                    consumed += len(prefix)
                break
            ids += (
                self._advance(piece.encode(), True)
                if special_id is None
                else [special_id]
            )
            consumed += len(piece)
        self.unsplit = text[consumed:]
        return ids

    def _pieces(self, text: str) -> Iterator[tuple[str, int | None]]:
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                yield part, self.merges.special_ids[part]
            else:
                yield from zip(self._piece.findall(part), repeat(None))

    def _advance(self, data: bytes, ends_piece: bool) -> list[int]:
        """Slide the window over a piece, emitting tokens that end before the lookahead region."""
        merges = self.merges
        data = self.unstable + data
        ids = []
        start = 0
        while len(data) - start > self.window:
            stable_end = start + self.window - merges.lookahead
            for token in merges.merge(data[start : start + self.window]):
                if start + len(merges.spellings[token]) > stable_end:
                    break
                ids.append(token)
                start += len(merges.spellings[token])
        self.unstable = b"" if ends_piece else data[start:]
        return ids + merges.merge(data[start:]) if ends_piece else ids


class Decoder:
    """Streaming decoder for token id chunks of any size.

    Buffers up to three bytes of an incomplete UTF-8 character between calls.
    Invalid byte sequences are replaced with U+FFFD.
    """

    def __init__(self, spellings: pa.BinaryArray) -> None:
        self.spellings = spellings
        self.unfinished = b""

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Return the fully decoded characters. If `final`, flush the rest and reset the state."""
        token_bytes, _ = from_binary_array(
            self.spellings.take(pa.array(ids, pa.int32()))
        )
        data = self.unfinished + token_bytes.tobytes()
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self.unfinished = data[consumed:]
        return text


def require_byte_level(tokenizer: dict) -> None:
    """Raise `ValueError` if the tokenizer has options that alter pre-tokenization or merging."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = "single_word", "lstrip", "rstrip"
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in tokenizer["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalization or affixes is supported"
        )


def get_token_bytes(tokenizer: dict) -> list[bytes]:
    """Return the bytes of each token in a byte-level tokenizer, indexed by token id."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(_byte_alphabet())}
    bytes_by_id = {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    for token, token_id in tokenizer["model"]["vocab"].items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = token.translate(char_to_byte).encode("latin-1")
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
