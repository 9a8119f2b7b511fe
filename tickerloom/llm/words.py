"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.functions.hashing import GOLDEN_GAMMA, mix64
from tickerloom.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)

# Lookup tables of word bytes: all but ASCII whitespace, or alphanumeric and non-ASCII bytes.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(
    byte >= 128 or bytes([byte]).isalnum() for byte in range(256)
)

# Space padding separates the texts and makes an 8-byte read safe from any position in a word.
_BLANKS_BEFORE, _BLANKS_AFTER = 1, 8
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of `data`. Text `i` has words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
        """Tokenize `texts` into maximal runs of `word_bytes`. The texts must not be NULL."""
        left_pad, right_pad, separator = (
            pa.scalar(" " * count, texts.type)
            for count in (_BLANKS_BEFORE, _BLANKS_AFTER, 0)
        )
        data, text_offsets = from_binary_array(
            pc.binary_join_element_wise(left_pad, texts, right_pad, separator)
        )
        in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        return cls(
            data,
            starts,
            edges[1::2] - edges[::2],
            np.searchsorted(starts, text_offsets),
        )

    def take(self, indices: np.ndarray) -> Words:
        """Return the words at `indices`, treated as a single text."""
        starts = self.starts[indices]
        return Words(
            self.data, starts, self.lengths[indices], np.array([0, len(starts)])
        )

    def beginnings(self, size: int) -> Words:
        """Return each word's prefix of up to `size` bytes."""
        return replace(self, lengths=np.minimum(self.lengths, size))

    def endings(self, size: int) -> Words:
        """Return each word's suffix of up to `size` bytes."""
        lengths = np.minimum(self.lengths, size)
        return replace(
            self, starts=self.starts + self.lengths - lengths, lengths=lengths
        )

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the words at `indices` in the unpadded text buffer."""
        text_ids = np.searchsorted(self.offsets, indices, "right") - 1
        padding = _BLANKS_BEFORE + text_ids * (_BLANKS_BEFORE + _BLANKS_AFTER)
        return self.starts[indices] - padding

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        buffer = self.data[concat_ranges(self.starts, self.lengths)]
        return to_binary_array(buffer, lengths_to_offsets(self.lengths)).view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each word, computed over all its bytes."""
        sizes = self.lengths.view(np.uint64)
        hashes = mix64(
            self._eight_bytes(self.starts, self.lengths) + sizes * GOLDEN_GAMMA
        )
        long_ids = np.flatnonzero(self.lengths > 8)
        if len(long_ids):
            n_chunks = (self.lengths[long_ids] - 1) // 8
            word_ids = np.repeat(long_ids, n_chunks)
            byte_offsets = 8 * concat_ranges(1, n_chunks)
            chunks = self._eight_bytes(
                self.starts[word_ids] + byte_offsets,
                self.lengths[word_ids] - byte_offsets,
            )
            chunks = mix64(mix64(chunks) + byte_offsets.view(np.uint64) * GOLDEN_GAMMA)
            hashes[long_ids] = mix64(
                hashes[long_ids]
                + np.add.reduceat(chunks, lengths_to_offsets(n_chunks)[:-1])
            )
        return hashes.view(np.int64)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]


def hash_windows(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """For each position, hash the sequence of words at the given relative `offsets`."""
    padded = np.pad(hashes.view(np.uint64), (0, max(offsets)))
    combined = np.full(len(hashes), sum(1 << offset for offset in offsets), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined).view(np.int64)
