"""Performance metrics for daily returns: growth, volatility, Sharpe ratio and drawdown."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import (
    TRADING_DAYS_PER_YEAR,
    annualize_growth,
    nullify_non_finite,
    relative_change,
)
from tickerloom.functions.series import SeriesSpec

METRICS = ("n_days", "total_return", "cagr", "ann_vol", "sharpe", "max_dd")

# Added to the volatility so that a flat series has a Sharpe ratio of 0.
VOLATILITY_FLOOR = 1e-9


def compute_performance_metrics(
    returns_df: DataFrame,
    group_cols: Sequence[str] = (),
    return_col: str = "daily_return",
    **extra_aggs: Column,
) -> DataFrame:
    """Compute `extra_aggs` and `METRICS` for each group with at least one non-null return.

    `returns_df` must have one row per group and date. Annualization uses the row count, and the
    risk-free rate is zero. The running peak starts after the first return, so a loss on the first
    date does not count as a drawdown.
    """
    series = SeriesSpec(group_cols)
    daily_return = F.col(return_col)
    growth_df = (
        returns_df.filter(daily_return.isNotNull())
        .withColumn("_growth", F.product(1 + daily_return).over(series.so_far))
        .withColumn("_peak", F.max("_growth").over(series.so_far))
    )
    n_days = F.count("*")
    growth = F.max_by("_growth", "bar_date")
    volatility = F.stddev_samp(daily_return) * math.sqrt(TRADING_DAYS_PER_YEAR)
    metrics_df = growth_df.groupBy(*group_cols).agg(
        *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
        n_days.alias("n_days"),
        (growth - 1).alias("total_return"),
        annualize_growth(growth, n_days).alias("cagr"),
        volatility.alias("ann_vol"),
        (
            F.avg(daily_return)
            * TRADING_DAYS_PER_YEAR
            / (volatility + VOLATILITY_FLOOR)
        ).alias("sharpe"),
        F.min(relative_change("_growth", "_peak")).alias("max_dd"),
    )
    return nullify_non_finite(metrics_df.filter(F.col("n_days") > 0))


def drawdown_periods(curve_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per period in which the equity curve is below its running peak.

    Portfolio values must be finite. `recovery_date` is the first date the peak is regained, or
    NULL if the drawdown is ongoing.
    """
    series = SeriesSpec(group_cols)
    value = F.col("portfolio")
    with_peak_df = curve_df.withColumns(
        {
            "_peak": F.max(value).over(series.so_far),
            "_next_date": series.lead("bar_date"),
        }
    )
    peak_date = series.filled(F.when(value == F.col("_peak"), F.col("bar_date")))
    drawdown_df = with_peak_df.withColumn("peak_date", peak_date).filter(
        value < F.col("_peak")
    )
    return drawdown_df.groupBy(*group_cols, "peak_date").agg(
        F.min_by("bar_date", F.struct(value, "bar_date")).alias("trough_date"),
        F.max_by("_next_date", "bar_date").alias("recovery_date"),
        F.count("*").alias("n_days"),
        relative_change(F.min(value), F.max("_peak")).alias("depth"),
    )
