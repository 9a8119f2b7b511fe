"""Column quantiles and distribution drift."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.calendar import month_start
from tickerloom.operators.blocks import with_running_totals

# Number of rows a task sorts and downsamples at a time, and the minimum worth downsampling.
THINNED_ROWS, MIN_THINNED_ROWS = 2**17, 2**15
# Log-scale bins have a relative width of about 1/BANDS, so the double range bounds the bin count.
BANDS = 16


def exact_quantile(df: DataFrame, column: str, quantile: float) -> float | None:
    """Return the smallest value whose empirical CDF is at least `quantile`.

    NULLs are ignored, and the result is None if no values remain. A histogram locates the bin
    containing the quantile, and only that bin's values are ranked, across many tasks. Spark's exact
    percentile would collect all values in a single task.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("a quantile lies between 0 and 1")
    value = F.col(column)
    bin_keys = F.signum(value), F.floor(BANDS * F.log(F.abs(value.cast("double"))))
    bin_stats = (
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        F.count("*").alias("n"),
    )
    bins = (
        df.filter(value.isNotNull())
        .groupBy(*bin_keys)
        .agg(*bin_stats)
        .orderBy("least")
        .collect()
    )
    rank = quantile * sum(bin_row.n for bin_row in bins)
    n_below = 0
    for bin_row in bins:
        if n_below + bin_row.n >= rank:
            counts = (
                df.filter(value.between(bin_row.least, bin_row.greatest))
                .groupBy(column)
                .count()
            )
            ranked = with_running_totals(counts, [], [column], {"at_or_below": "count"})
            return (
                ranked.filter(n_below + F.col("at_or_below") >= rank)
                .agg(F.min(value))
                .first()[0]
            )
        n_below += bin_row.n
    return None


def monthly_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    tolerance: float = 0.004,
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov `distance` from `baseline` per feature and month of `current`.

    Neither input may have missing feature values. Each distribution is summarized in one pass by a
    mergeable sketch and approximated by evenly spaced quantiles, so the distance is accurate to
    within `tolerance`. It is NULL if the baseline is empty.
    """
    # For each distribution, quantile spacing and sketch error each use a quarter of the tolerance.
    # Downsampling, where applied, uses half of the sketch's error budget.
    n_quantiles = math.ceil(2 / tolerance)
    probabilities = F.expr(
        "array("
        + ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
        + ")"
    )
    combined = baseline.select(
        F.lit(None).cast("date").alias("month_start"), *features
    ).unionByName(current.select(month_start().alias("month_start"), *features))
    strided = combined.select("month_start", F.lit(1).alias("_stride"), *features)
    downsampled = strided.mapInArrow(
        lambda batches: _downsample_batches(batches, 2 * n_quantiles), strided.schema
    )
    values = downsampled.select(
        "month_start", "_stride", F.posexplode(F.array(*features))
    )
    quantiles = F.coalesce(
        F.percentile_approx(
            F.when(F.col("_stride") == 1, F.col("col")), probabilities, 2 * n_quantiles
        ),
        F.percentile_approx(
            F.when(F.col("_stride") > 1, F.col("col")), probabilities, 4 * n_quantiles
        ),
    )
    sketches = values.groupBy("pos", "month_start", "_stride").agg(
        F.sum("_stride").alias("weight"), quantiles.alias("points")
    )

    # From here on, the row count per feature is bounded by the tolerance and the number of months.
    points = (
        sketches.repartition("pos")
        .withColumn("point", F.explode("points"))
        .drop("points")
    )
    feature_window = Window.partitionBy("pos")
    month_window = Window.partitionBy("pos", "month_start")
    is_baseline = F.col("month_start").isNull()
    baseline_weight = F.when(is_baseline, F.col("weight")).otherwise(0)

    def cdf_diff(order_by: Column) -> Column:
        expected = F.sum(baseline_weight).over(
            feature_window.orderBy(order_by)
        ) / F.col("train_rows")
        observed = F.sum("weight").over(month_window.orderBy(order_by)) / F.col(
            "n_rows"
        )
        return F.abs(expected - observed) / n_quantiles

    # Descending order compares the left limits of the CDFs at each point.
    max_diff = F.when(
        F.col("train_rows") > 0,
        F.greatest(cdf_diff(F.asc("point")), cdf_diff(F.desc("point"))),
    )
    totals = {
        "train_rows": F.sum(baseline_weight).over(feature_window),
        "n_rows": F.sum("weight").over(month_window),
    }
    with_counts = points.withColumns(
        {name: (total / n_quantiles).cast("long") for name, total in totals.items()}
    )
    diffs = with_counts.withColumn("gap", max_diff)
    name = F.lit(list(features))[F.col("pos")].alias("feature")
    return (
        diffs.filter(~is_baseline)
        .groupBy(name, "month_start", "train_rows", "n_rows")
        .agg(F.max("gap").alias("distance"))
    )


def _downsample_batches(
    batches: Iterable[pa.RecordBatch], min_points: int
) -> Iterator[pa.RecordBatch]:
    """Sort each feature within a month and keep the middle value of every `_stride` values.

    The CDF error is at most `0.5 / min_points`, and the strides sum to the input row count.
    """
    for block in coalesce_batches(batches, THINNED_ROWS):
        if len(block) < MIN_THINNED_ROWS:
            yield from block.to_batches()
            continue
        months = pc.dictionary_encode(block["month_start"].combine_chunks(), "encode")
        for code in range(len(months.dictionary)):
            rows = block.filter(pc.equal(months.indices, code))
            stride = 2 ** max((len(rows) // min_points).bit_length() - 1, 0)
            n_points, remainder = divmod(len(rows), stride)
            yield from rows[:remainder].to_batches()
            samples = [
                np.sort(column[remainder:])[stride // 2 :: stride]
                for column in rows.columns[2:]
            ]
            columns = [
                rows["month_start"][:n_points],
                np.full(n_points, stride),
                *samples,
            ]
            yield from pa.table(columns, schema=rows.schema).to_batches()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least `n_rows`; the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
