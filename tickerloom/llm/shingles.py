"""Word shingling and prefix filtering for set similarity joins.

Under a global shingle ordering, two sets with enough overlap must share a shingle in their prefixes
(Bayardo, Ma and Srikant, 2007). Any ordering gives exact results; sorting frequent shingles last
reduces the number of candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickerloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from tickerloom.llm.words import Words, hash_windows

# Extend the minimal prefix by one shingle per this many in the set. Similar sets then share several
# prefix shingles, which distinguishes near-duplicates from texts that only quote a line.
PREFIX_EXTENSION = 25


@dataclass(frozen=True)
class ShingleSet:
    """The sorted 64-bit hashes of a text's distinct shingles."""

    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    @property
    def digest(self) -> bytes:
        """A 128-bit hash that is identical for equal sets."""
        return xxhash.xxh3_128_digest(self.hashes)

    def least_overlap(self, threshold_pct: int) -> int:
        """Return the minimum overlap with a similar set, which is also that set's minimum size."""
        return -(-threshold_pct * len(self) // 100)


def shingle_sets(texts: pa.Array, size: int) -> list[ShingleSet]:
    """Return each text's `size`-word shingles. Shorter texts yield one, or none without words."""
    words = Words.split(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    padding = size - 1
    padded = np.zeros(len(words.starts) + padding * len(texts), np.int64)
    padded[
        np.arange(len(words.starts)) + padding * offsets_to_segment_ids(words.offsets)
    ] = words.hashes()
    window_hashes = hash_windows(padded, list(range(size)))
    sets = []
    for start, count in zip(
        lengths_to_offsets(n_words + padding),
        np.maximum(n_words - padding, n_words > 0),
    ):
        sorted_hashes = np.sort(window_hashes[start : start + count])
        sets.append(ShingleSet(sorted_hashes[find_run_offsets(sorted_hashes)[:-1]]))
    return sets


@dataclass(frozen=True)
class PrefixOrder:
    """A shingle ordering by level, then hash. `frequent` shingles use `levels`; others use 0."""

    frequent: pd.Index
    levels: np.ndarray

    def prefixes(self, sets: list[ShingleSet], threshold_pct: int) -> list[np.ndarray]:
        """Return the extended prefix of each set under this ordering."""
        indices = self.frequent.get_indexer(np.concatenate([s.hashes for s in sets]))
        levels = np.append(self.levels, np.uint8(0))[indices]
        prefixes = []
        for shingles, set_levels in zip(
            sets, np.split(levels, np.cumsum([len(s) for s in sets]))
        ):
            length = (
                len(shingles)
                - shingles.least_overlap(threshold_pct)
                + min_prefix_overlap(len(shingles))
            )
            prefixes.append(
                shingles.hashes[np.argsort(set_levels, kind="stable")[:length]]
            )
        return prefixes


def min_prefix_overlap(size: int) -> int:
    """Return the minimum prefix overlap of similar sets that share at least `size` shingles."""
    return -(-size // PREFIX_EXTENSION)
