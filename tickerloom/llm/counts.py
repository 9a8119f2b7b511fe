"""Count 64-bit keys across a corpus, and join the corpus to a lookup table of those keys.

A naive implementation of either would shuffle one row per word. Counting pre-aggregates within each
task. The join resolves the most frequent keys map-side from a size-bounded table, so hot keys cause
no skew. It drops absent keys with a Bloom filter and shuffles the rest to their shards in arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.hashing import mix64
from tickerloom.llm.arrays import (
    from_list_array,
    find_run_offsets,
    segment_sums,
    to_list_array,
)
from tickerloom.llm.batches import map_batches, split_text_blocks
from tickerloom.llm.documents import DOC_KEY, DOC_KEY_FIELD
from tickerloom.llm.key_filter import BloomFilter

# Weights are fixed-point integers in this unit, so sums do not depend on the order of addition.
WEIGHT_UNIT = 2.0**-32
# Number of hot keys copied to every task, and the approximate maximum number of keys per shard.
HEAD_KEYS = 2**18
SHARD_KEYS = 2**21
# Target number of documents per join task. Shards are replicated if there are too few to meet it.
TASK_DOCUMENTS = 50_000

# Maps a block of texts to a flat array of keys and the offsets delimiting each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_MERGED_KEYS = 2**22
_MESSAGE_FIELDS = f"task int, {DOC_KEY_FIELD}, keys array<long>, weights array<long>"


def to_fixed_point(value: Column) -> Column:
    """Convert a real number to a fixed-point long in units of `WEIGHT_UNIT`."""
    return F.rint(value / WEIGHT_UNIT).cast("long")


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the `frequency` of each `key` that `extract_keys` finds in blocks of `text`."""

    def flush_counts(pending: list[np.ndarray]) -> dict:
        keys = np.concatenate(pending)
        pending.clear()
        keys.sort()
        offsets = find_run_offsets(keys)
        return {"key": keys[offsets[:-1]], "frequency": np.diff(offsets)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pending = []
        for block in split_text_blocks(batches):
            pending.append(extract_keys(block["text"]))
            if sum(map(len, pending)) >= _MERGED_KEYS:
                yield flush_counts(pending)
        if pending:
            yield flush_counts(pending)

    partial_counts = map_batches(
        docs.select("text"), count_partition, "key long, frequency long"
    )
    return partial_counts.groupBy("key").agg(F.sum("frequency").alias("frequency"))


def collect_top_keys(df: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` rows of a materialized table by descending `frequency`, then `key`.

    A histogram determines the frequency cutoff, which avoids sorting the long tail.
    """
    histogram = df.groupBy(F.floor(F.log2("frequency")).alias("band")).count().collect()
    min_frequency, n_selected = 1, 0
    for bucket, count in sorted(histogram, reverse=True):
        if n_selected < limit:
            min_frequency = 2**bucket
            n_selected = n_selected + count
    frequent_df = df.where(F.col("frequency") >= min_frequency)
    sort_keys = [("frequency", "descending"), ("key", "ascending")]
    return (
        frequent_df.orderBy(F.desc("frequency"), "key")
        .limit(limit)
        .toArrow()
        .sort_by(sort_keys)
    )


def sum_weights(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    weights_df: DataFrame,
    names: Sequence[str],
    head: int = HEAD_KEYS,
) -> DataFrame:
    """Return `n_keys` and the summed key weights per `DOC_KEY`. Unmatched keys have weight 0.

    `weights_df` must be materialized and have one row per `key`, with a `frequency` column and
    the long columns listed in `names`.
    """
    n_shards = math.ceil(weights_df.count() / SHARD_KEYS) or 1
    join = _ShardedJoin(
        names,
        extract_keys,
        _WeightTable.of(
            collect_top_keys(weights_df.select("key", "frequency", *names), head), names
        ),
        BloomFilter.of(weights_df, "key"),
        n_shards,
        n_replicas=math.ceil(docs.count() / TASK_DOCUMENTS / n_shards) or 1,
    )
    messages = map_batches(
        weights_df.select("key", *names), join.deal, _MESSAGE_FIELDS
    ).unionByName(map_batches(docs, join.ask, _MESSAGE_FIELDS))
    partitioned_df = messages.repartitionById(join.n_replicas * n_shards, "task")
    schema = ", ".join([DOC_KEY_FIELD, *[f"{name} long" for name in join.totals]])
    partial_sums = map_batches(
        partitioned_df.sortWithinPartitions(F.isnotnull(DOC_KEY)), join.answer, schema
    )

    def sum_per_copy(name: str) -> Column:
        """Sum a column and divide by the copy count, since each duplicate row adds to the sum."""
        return F.expr(f"sum(cast({name} AS decimal(20))) DIV sum(copies)").alias(name)

    return partial_sums.groupBy(DOC_KEY).agg(*map(sum_per_copy, ["n_keys", *names]))


@dataclass(frozen=True)
class _ShardedJoin:
    """The map and reduce stages of `sum_weights`.

    A message's target partition depends only on its content, so routing is deterministic when a
    lost partition is recomputed.
    """

    names: Sequence[str]
    keys_of: KeyExtractor
    frequent: _WeightTable
    members: BloomFilter
    n_shards: int
    n_replicas: int

    @property
    def totals(self) -> list[str]:
        return ["copies", "n_keys", *self.names]

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Route weight rows to every replica of their shard, as messages with a NULL `DOC_KEY`."""
        for batch in batches:
            weight_table = _WeightTable.of(batch, self.names)
            keys = weight_table.keys.to_numpy()
            order, shards = _sort_by_shard(keys, self.n_shards)
            offsets = find_run_offsets(shards)
            payload = {
                DOC_KEY: [None] * (len(offsets) - 1),
                "keys": to_list_array(keys[order], offsets),
                "weights": to_list_array(
                    weight_table.weights[order].ravel(), offsets * len(self.names)
                ),
            }
            for replica in range(self.n_replicas):
                yield {
                    "task": replica * self.n_shards + shards[offsets[:-1]],
                    **payload,
                }

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Emit each document's hot-key totals, and per-shard lookup requests for its other keys."""
        for block in split_text_blocks(batches):
            keys, offsets = self.keys_of(block["text"])
            sums, unmatched_indices = self.frequent.sums(keys, offsets)
            local_totals = np.column_stack(
                [np.ones(len(block), np.int64), np.diff(offsets), sums]
            )
            doc_ids, text_hashes = (
                field.fill_null(0).to_numpy() for field in block[DOC_KEY].flatten()
            )
            partition_ids = mix64(doc_ids ^ text_hashes).view(np.int64) % (
                self.n_replicas * self.n_shards
            )
            yield {
                "task": partition_ids,
                DOC_KEY: block[DOC_KEY],
                "keys": [None] * len(block),
                "weights": to_list_array(
                    local_totals.ravel(),
                    np.arange(len(block) + 1) * local_totals.shape[1],
                ),
            }
            lookup_indices = unmatched_indices[
                self.members.may_hold(keys[unmatched_indices])
            ]
            order, shards = _sort_by_shard(keys[lookup_indices], self.n_shards)
            doc_indices = (np.searchsorted(offsets, lookup_indices, "right") - 1)[order]
            run_offsets = find_run_offsets(shards * len(block) + doc_indices)
            yield {
                "task": (partition_ids - partition_ids % self.n_shards)[
                    doc_indices[run_offsets[:-1]]
                ]
                + shards[run_offsets[:-1]],
                DOC_KEY: block[DOC_KEY].take(doc_indices[run_offsets[:-1]]),
                "keys": to_list_array(keys[lookup_indices[order]], run_offsets),
                "weights": [None] * (len(run_offsets) - 1),
            }

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Build the shard from the leading weight messages, then total each document message."""
        keys, weights, shard = [], [], None
        for batch in batches:
            build_rows = batch[: batch[DOC_KEY].null_count]
            probe_rows = batch[batch[DOC_KEY].null_count :]
            if shard is None:
                keys.append(from_list_array(build_rows["keys"])[0])
                weights.append(
                    from_list_array(build_rows["weights"])[0].reshape(
                        -1, len(self.names)
                    )
                )
                if not len(probe_rows):
                    continue
                shard = _WeightTable(
                    pd.Index(np.concatenate(keys)), np.concatenate(weights)
                )
                keys = weights = None
            sums = np.pad(
                shard.sums(*from_list_array(probe_rows["keys"]))[0], [(0, 0), (2, 0)]
            )
            has_local_totals = (
                probe_rows["weights"].is_valid().to_numpy(zero_copy_only=False)
            )
            sums[has_local_totals] += from_list_array(probe_rows["weights"])[0].reshape(
                -1, sums.shape[1]
            )
            yield {DOC_KEY: probe_rows[DOC_KEY], **dict(zip(self.totals, sums.T))}


@dataclass(frozen=True)
class _WeightTable:
    """An in-memory lookup table with one row of weights per distinct key."""

    keys: pd.Index
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, names: Sequence[str]) -> _WeightTable:
        weights = np.column_stack([table[name].to_numpy() for name in names])
        return cls(pd.Index(table["key"].to_numpy()), weights)

    def sums(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight sums for each segment of `keys`, and the indices of unmatched keys."""
        row_indices = self.keys.get_indexer(keys)
        matched = np.flatnonzero(row_indices >= 0)
        matched_offsets = np.searchsorted(matched, offsets)
        weights = self.weights.take(row_indices[matched], axis=0)
        sums = np.column_stack(
            [segment_sums(column, matched_offsets) for column in weights.T]
        )
        return sums, np.flatnonzero(row_indices < 0)


def _sort_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort `keys` by shard, and the shard ids in that order."""
    shards = (mix64(keys) % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    return order, shards[order].astype(np.int64)
