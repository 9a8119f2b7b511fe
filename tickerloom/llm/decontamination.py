"""Benchmark contamination detection using spaced seeds, which tolerate word substitutions.

A mask selects a subset of the positions in a short word window. The selected words are hashed at
every position of both the corpus and the benchmark, the two sides are joined on the hash, and each
candidate match is verified against its context. See Ma, Tromp and Li, "PatternHunter" (2002). No
text is shuffled and the benchmark is not broadcast: a size-bounded Bloom filter of its hashes
prunes nearly all of the corpus before the join.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import offsets_to_segment_ids, to_list_array
from tickerloom.llm.batches import map_blocks
from tickerloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELD,
    join_results,
    select_keyed_texts,
    bind_once,
)
from tickerloom.llm.key_filter import BloomFilter
from tickerloom.llm.words import LETTERS_AND_DIGITS, Words, hash_windows
from tickerloom.sources.workspace import materialize_to_parquet

_SEED_FIELDS = (
    f"{DOC_KEY_FIELD}, seed long, position int, n_words int, around array<int>"
)
# Keep blocks small: a fully contaminated text produces one wide row per word and mask.
_BLOCK_BYTES = 2**18


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for finding `window` aligned words with at most `substitutions` mismatches.

    In a mask, 1 marks a hashed position and 0 an ignored one. Mask sets that could miss an overlap
    are rejected: for every combination of mismatches, some mask placement must avoid all of them.
    """

    masks: tuple[str, ...] = ("1111101", "1110111", "101000001111")
    window: int = 15
    substitutions: int = 3

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window holds up to 32 words, and more than it has substitutions"
            )
        placements = [
            {shift + position for position in mask_positions}
            for mask_positions in self.places
            for shift in range(self.window - mask_positions[-1])
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap whose words {mismatches} differ"
                )

    @property
    def places(self) -> list[list[int]]:
        """The hashed positions of each mask."""
        return [
            [position for position, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add `contaminated` and `overlaps`, the passages shared with `benchmark` (`item_id`, `text`).

    Each overlap holds the `item_id` and the zero-based `first_word` and `last_word` in the
    document. Words are lowercased runs of letters and digits. An item with fewer words than a
    window's required matches must match exactly and in full. Items shorter than every mask,
    including empty and NULL ones, never match. Benchmark items are deduplicated.
    """
    items = select_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    item_seeds = materialize_to_parquet(
        _build_seed_rows(items, seeds, None), "benchmark-seeds"
    )
    doc_seeds = _build_seed_rows(
        select_keyed_texts(docs), seeds, BloomFilter.of(item_seeds, "seed")
    )
    candidates = doc_seeds.alias("doc").join(item_seeds.alias("item"), "seed")
    min_matches = F.least("item.n_words", F.lit(seeds.window - seeds.substitutions))
    match_bits = _match_bitmask(
        F.col("doc.around"), F.col("item.around"), seeds.window, min_matches
    )
    verified = candidates.select(
        F.col(f"doc.{DOC_KEY}"),
        F.col(f"item.{DOC_KEY}.doc_id").alias("item_id"),
        (F.col("doc.position") - F.col("item.position")).alias("alignment"),
        (F.col("doc.position") - seeds.window + 1).alias("origin"),
        match_bits.alias("matched"),
    ).filter(F.col("matched") > 0)
    match_bits = F.col("matched")
    passages = verified.groupBy(DOC_KEY, "item_id", "alignment").agg(
        F.min(
            F.col("origin") + _highest_set_bit(match_bits.bitwiseAND(-match_bits))
        ).alias("first_word"),
        F.max(F.col("origin") + _highest_set_bit(match_bits)).alias("last_word"),
    )
    overlaps = F.sort_array(
        F.collect_set(F.struct("item_id", "first_word", "last_word"))
    )
    return join_results(
        docs, passages.groupBy(DOC_KEY).agg(overlaps.alias("overlaps"))
    ).withColumns(
        {
            "contaminated": F.col("overlaps").isNotNull(),
            "overlaps": F.coalesce("overlaps", F.array()),
        }
    )


def _build_seed_rows(
    texts: DataFrame, seeds: SpacedSeeds, bloom_filter: BloomFilter | None
) -> DataFrame:
    """Return one row per mask and position, with context word hashes (NULL outside the text)."""
    context_offsets = np.arange(1 - seeds.window, seeds.window, dtype=np.int32)

    def extract_seeds(block: pa.RecordBatch) -> dict:
        words = Words.split(pc.utf8_lower(block["text"]), LETTERS_AND_DIGITS)
        hashes = words.hashes()
        word_rows = offsets_to_segment_ids(words.offsets)
        remaining = words.offsets[1:][word_rows] - np.arange(len(hashes))
        seeds_by_mask = []
        for mask_positions in seeds.places:
            seed_hashes = hash_windows(hashes, mask_positions)
            fits = remaining > mask_positions[-1]
            selected = np.flatnonzero(
                fits
                if bloom_filter is None
                else fits & bloom_filter.may_hold(seed_hashes)
            )
            seeds_by_mask.append((selected, seed_hashes[selected]))
        positions, seed_hashes = map(np.concatenate, zip(*seeds_by_mask))
        seed_rows = word_rows[positions]
        doc_starts = words.offsets[seed_rows]
        doc_ends = words.offsets[seed_rows + 1]
        context_positions = positions.astype(np.int32)[:, None] + context_offsets
        out_of_bounds = (context_positions < doc_starts[:, None]) | (
            context_positions >= doc_ends[:, None]
        )
        context = hashes.astype(np.int32).take(context_positions.ravel(), mode="clip")
        list_offsets = np.arange(len(positions) + 1) * len(context_offsets)
        return {
            DOC_KEY: block[DOC_KEY].take(seed_rows),
            "seed": seed_hashes,
            "position": positions - doc_starts,
            "n_words": doc_ends - doc_starts,
            "around": to_list_array(
                pa.array(context, mask=out_of_bounds.ravel()), list_offsets
            ),
        }

    return map_blocks(texts, extract_seeds, _SEED_FIELDS, _BLOCK_BYTES)


def _match_bitmask(
    left: Column, right: Column, window: int, min_matches: Column
) -> Column:
    """Return a bitmask with bit `i` set if word `i` matches in a window reaching `min_matches`."""

    def keep_passing_windows(match_bits: Column) -> Column:
        windows = [
            match_bits.bitwiseAND((2**window - 1) << shift) for shift in range(window)
        ]
        passing = [
            F.when(F.bit_count(bits) >= min_matches, bits).otherwise(0)
            for bits in windows
        ]
        return reduce(lambda acc, bits: acc.bitwiseOR(bits), passing)

    match_flags = F.zip_with(left, right, lambda x, y: F.when(x == y, 1).otherwise(0))
    zero = F.lit(0).cast("long")
    match_bits = F.aggregate(
        F.reverse(match_flags), zero, lambda acc, bit: 2 * acc + bit
    )
    return bind_once(match_bits, keep_passing_windows)


def _highest_set_bit(bits: Column) -> Column:
    return F.length(F.bin(bits)) - 1
