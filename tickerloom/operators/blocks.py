"""Range-partitioned window operations for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.sources.workspace import checkpoint

BLOCK_COLUMN = "_block"


def assign_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition on `order_by` and add the partition id as `BLOCK_COLUMN`.

    Blocks are roughly equal in size regardless of skew. Their boundaries are sampled and may differ
    between executions, so checkpoint the result, or a DataFrame derived from it, before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running totals within each `by` group; `totals` maps output names to source columns.

    Each block sums its own rows and adds the totals of the preceding blocks, so no task processes
    more than one block of a group. `by` must not be NULL, and `order_by` must be unique per group.
    """
    block_keys = [*by, BLOCK_COLUMN]
    blocks = checkpoint(assign_range_blocks(df, [*by, *order_by]))
    block_sums = blocks.groupBy(*block_keys).agg(
        *[F.sum(source).alias(name) for name, source in totals.items()]
    )
    group_window = _so_far(by, [BLOCK_COLUMN])
    offsets = block_sums.select(
        *block_keys,
        *[
            (F.sum(name).over(group_window) - F.col(name)).alias(name)
            for name in totals
        ],
    )
    block_window = _so_far(block_keys, order_by)
    return blocks.join(offsets, block_keys).withColumns(
        {
            name: F.col(name) + F.sum(source).over(block_window)
            for name, source in totals.items()
        }
    )


def _so_far(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
