"""Distributed noisy-OR model fitting with expectation maximization (EM).

Each iteration splits responsibility for a toxic text among its cues in proportion to their rates,
so the rate of a cue that only co-occurs with toxic cues decays. Non-toxic texts contribute only
counts, and toxic texts with identical cues are aggregated into one weighted row. These rows are
partitioned into shards of bounded size, and each iteration sums the per-shard statistics.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickerloom.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from tickerloom.sources.workspace import materialize_to_parquet

# Approximate maximum number of cue occurrences per task.
SHARD_SIGHTINGS = 2**21
ITERATIONS = 200


class _Shard(NamedTuple):
    """Sparse cue matrix: row `owners[i]` has cue `found[i]`; `weights` counts toxic texts per row."""

    owners: np.ndarray
    found: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[Row]) -> _Shard:
        lengths, cue_ids, weights = [], [], []
        for cues, weight in rows:
            lengths.append(len(cues))
            cue_ids.extend(cues)
            weights.append(weight)
        row_ids = offsets_to_segment_ids(lengths_to_offsets(np.array(lengths, int)))
        return cls(row_ids, np.array(cue_ids, np.int32), np.array(weights, float))

    def blame(self, rates: np.ndarray, base_rate: float) -> np.ndarray:
        """Return the E-step statistic for each cue, followed by the one for the base rate."""
        rate_sums = np.bincount(self.owners, rates[self.found], len(self.weights))
        row_stats = self.weights / -np.expm1(-base_rate - rate_sums)
        return np.append(
            np.bincount(self.found, row_stats[self.owners], len(rates)), row_stats.sum()
        )


def fit_noisy_or(
    examples: DataFrame, n_cues: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the cue rates and base rate from one row per text, with columns `toxic` and `cues`."""
    grouped = materialize_to_parquet(
        examples.groupBy("toxic", "cues").count(), "sightings"
    )
    exposure = np.full(n_cues, float(penalty))
    cue_counts = (
        grouped.select(F.explode("cues").alias("cue"), "count")
        .groupBy("cue")
        .sum("count")
    )
    for cue, count in cue_counts.collect():
        exposure[cue] += count
    toxic_size = F.sum(F.when(F.col("toxic"), F.size("cues") + 1))
    n_texts, n_occurrences = (
        total or 0 for total in grouped.agg(F.sum("count"), toxic_size).first()
    )

    toxic = grouped.filter("toxic").select("cues", "count")
    run_em = partial(_run_em, exposure, n_texts, ITERATIONS)
    if not n_occurrences:
        return run_em(_Shard.of([]).blame)
    if n_occurrences <= SHARD_SIGHTINGS:
        # A single shard needs no reduce step, so one task runs all iterations in a single job.
        result_rdd = toxic.coalesce(1).rdd.mapPartitions(
            lambda rows: [run_em(_Shard.of(rows).blame)]
        )
        return result_rdd.collect()[0]
    partitioned = toxic.repartition(math.ceil(n_occurrences / SHARD_SIGHTINGS), "cues")
    shards = partitioned.rdd.mapPartitions(lambda rows: [_Shard.of(rows)])
    shards.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return run_em(
            lambda *rates: shards.map(lambda shard: shard.blame(*rates)).reduce(np.add)
        )
    finally:
        shards.unpersist()


def _run_em(
    exposure: np.ndarray, n_texts: int, steps: int, blame_at: Callable[..., np.ndarray]
) -> tuple[np.ndarray, float]:
    rates = np.full(len(exposure), 0.1)
    base_rate = 0.1
    for _ in range(steps):
        stats = blame_at(rates, base_rate)
        rates = rates * (stats[:-1] / exposure)
        base_rate = (base_rate * stats[-1] + 0.1) / (n_texts + 1)
    return rates, float(base_rate)
