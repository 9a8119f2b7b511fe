"""Resample daily bars or individual trades into OHLCV bars at a given interval."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickerloom.functions.calendar import floor_to_minutes
from tickerloom.functions.numbers import coalesce_zero

CALENDAR_UNITS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}
INTERVAL_MINUTES = {f"{n}m": n for n in (1, 2, 5, 15, 30, 60, 90)} | {
    "1h": 60,
    "1d": 1440,
}


def resample_daily(
    bars_df: DataFrame, intervals: Sequence[str] = ("1wk", "1mo")
) -> DataFrame:
    """Resample deduplicated daily bars by week, month or quarter, ignoring NULLs per column."""
    _validate_intervals(intervals, CALENDAR_UNITS)
    period_starts = {
        name: F.trunc("bar_date", CALENDAR_UNITS[name]) for name in intervals
    }
    close_cols = [
        name for name in ("close_raw", "adj_close") if name in bars_df.columns
    ]

    def date_if_not_null(col_name: str) -> Column:
        return F.when(F.col(col_name).isNotNull(), F.col("bar_date"))

    return _group_by_period(bars_df, period_starts, "period_start").agg(
        F.min_by("open_raw", date_if_not_null("open_raw")).alias("open_raw"),
        F.max("high_raw").alias("high_raw"),
        F.min("low_raw").alias("low_raw"),
        *[F.max_by(name, date_if_not_null(name)).alias(name) for name in close_cols],
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_bars"),
    )


def filter_valid_trades(ticks_df: DataFrame) -> DataFrame:
    """Keep trades with a finite, positive price and default missing quantities to 0."""
    valid_df = ticks_df.filter((F.col("price") > 0) & (F.col("price") < float("inf")))
    return valid_df.select(
        "trade_id",
        "ticker",
        "traded_at",
        "price",
        coalesce_zero("quantity").alias("quantity"),
    )


def clean_trades(ticks_df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return deduplicated valid trades. Records with the same `trade_id` are assumed identical.

    Set `num_partitions` to override the partition count that Spark would choose.
    """
    valid_df = filter_valid_trades(ticks_df)
    return (
        valid_df.repartition(num_partitions, "trade_id") if num_partitions else valid_df
    ).distinct()


def trade_bars(trades_df: DataFrame, interval: str) -> DataFrame:
    """Aggregate cleaned trades into `interval` bars, ordering trades by time, then `trade_id`.

    All aggregates support partial aggregation, so a high-volume ticker or minute does not cause
    skew. Periods without trades produce no bar.
    """
    _validate_intervals([interval], INTERVAL_MINUTES)
    sort_key = F.struct("traded_at", "trade_id")
    bar_start = floor_to_minutes("traded_at", INTERVAL_MINUTES[interval])
    return trades_df.groupBy("ticker", bar_start.alias("bar_start")).agg(
        F.min_by("price", sort_key).alias("open_raw"),
        F.max("price").alias("high_raw"),
        F.min("price").alias("low_raw"),
        F.max_by("price", sort_key).alias("close_raw"),
        F.sum("quantity").alias("volume"),
        F.count("*").alias("n_trades"),
    )


def resample_trades(
    trades_df: DataFrame, intervals: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Build minute bars from trades and roll them up to each interval, labeled in `bar_interval`.

    Spark sizes partitions by shuffle bytes, but the rollup uses many times that much memory, so
    set `num_partitions` for large inputs.
    """
    _validate_intervals(intervals, INTERVAL_MINUTES)
    minute_bars_df = trade_bars(trades_df, "1m").withColumnRenamed(
        "bar_start", "minute"
    )
    period_starts = {
        name: floor_to_minutes("minute", INTERVAL_MINUTES[name]) for name in intervals
    }
    return _group_by_period(
        minute_bars_df, period_starts, "bar_start", num_partitions
    ).agg(
        F.min_by("open_raw", "minute").alias("open_raw"),
        F.max("high_raw").alias("high_raw"),
        F.min("low_raw").alias("low_raw"),
        F.max_by("close_raw", "minute").alias("close_raw"),
        F.sum("volume").alias("volume"),
        F.sum("n_trades").alias("n_trades"),
    )


def _group_by_period(
    bars_df: DataFrame,
    period_starts: Mapping[str, Column],
    start_col: str,
    num_partitions: int | None = None,
) -> GroupedData:
    """Group bars by interval, ticker and period, using a single shuffle for all intervals."""
    df = (
        bars_df.repartition(num_partitions, "ticker")
        if num_partitions
        else bars_df.repartition("ticker")
    )
    periods = []
    for name, start in period_starts.items():
        df = df.withColumn(f"_start_{name}", start)
        periods.append(F.struct(F.lit(name), F.col(f"_start_{name}").alias(start_col)))
    exploded_df = df.select(
        "*", F.inline(F.array(*periods)).alias("bar_interval", start_col)
    )
    return exploded_df.groupBy("bar_interval", "ticker", start_col)


def _validate_intervals(
    intervals: Sequence[str], supported: Mapping[str, object]
) -> None:
    unsupported = [name for name in intervals if name not in supported]
    if unsupported:
        raise ValueError(
            f"unsupported interval(s) {unsupported}; choose from {list(supported)}"
        )
