"""A size-bounded Bloom filter for pruning non-matching keys before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.hashing import mix64
from tickerloom.llm.batches import map_batches

# Capped at 8 MiB. Exceeding capacity adds false positives, but never false negatives.
MIN_CELLS, MAX_CELLS = 2**16, 2**20


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each key sets three bits of one 64-bit cell."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of longs. `df` is scanned twice, so materialize it first."""
        n_cells = min(max(1 << df.count().bit_length(), MIN_CELLS), MAX_CELLS)

        def compute_masks(batches):
            for batch in batches:
                hashes = mix64(batch[column].to_numpy())
                yield {
                    "cell": _block_index(hashes, n_cells),
                    "bits": _bit_mask(hashes).view(np.int64),
                }

        key_masks = map_batches(df.select(column), compute_masks, "cell int, bits long")
        cell_masks = (
            key_masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        hashes = mix64(keys)
        masks = _bit_mask(hashes)
        return self.cells[_block_index(hashes, len(self.cells))] & masks == masks


def _block_index(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    return (hashes >> 18).view(np.int64) & (n_cells - 1)


def _bit_mask(hashes: np.ndarray) -> np.ndarray:
    one = np.uint64(1)
    return one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
