"""Predefined indicator sets for the daily and intraday feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.errors import require_columns
from tickerloom.functions.calendar import month_start
from tickerloom.functions.series import INTRADAY
from tickerloom.operators import indicators
from tickerloom.operators.indicators import FORWARD_RETURN, LABEL
from tickerloom.operators.kernels import ROW_NUMBER
from tickerloom.operators.prices import with_close
from tickerloom.operators.windowing import Indicator, lead, with_indicators
from tickerloom.sources.schemas import BAR_KEY


def feature_table(bars: DataFrame, *extra_indicators: Indicator) -> DataFrame:
    """Append all technical, statistical and calendar features and the label to cleaned bars.

    No rows are dropped. Only the forward return and the label use future data.
    """
    required_columns = [*BAR_KEY, "high_raw", "low_raw", "volume", "close"]
    require_columns(bars.columns, required_columns, "the price table")
    return with_indicators(
        bars,
        indicators.returns(),
        indicators.moving_averages(),
        indicators.ema(),
        indicators.volatility(),
        indicators.rsi(),
        indicators.macd(),
        indicators.bollinger(),
        indicators.stochastic(),
        indicators.atr(),
        indicators.obv(),
        indicators.extremes(),
        indicators.moments(),
        indicators.zscore(),
        indicators.calendar_fields(),
        indicators.forward_label(),
        indicators.month_dummies(),
        *extra_indicators,
    )


def recompute_changed_features(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Recompute the feature rows that `updates` may affect, given the cleaned, merged `bars`.

    Only tickers in `updates` are recomputed. Rows whose label was finalized before the ticker's
    earliest updated date are unchanged and are excluded.
    """
    earliest_updates = updates.groupBy("ticker").agg(
        F.min("bar_date").alias("changed_since")
    )
    recomputed = feature_table(
        bars.join(earliest_updates, "ticker"), indicators.label_date()
    )
    is_unchanged = F.coalesce(
        F.col("label_date") < F.col("changed_since"), F.lit(False)
    )
    return recomputed.filter(~is_unchanged).drop("label_date", "changed_since")


def latest_indicators(bars: DataFrame) -> DataFrame:
    """Return one row per ticker with its cleaned bar count and latest main indicator values."""
    row_position = Indicator(
        [{"next_date": lead("bar_date")}], derived={"n_bars": f"bigint({ROW_NUMBER})"}
    )
    features = with_indicators(
        bars.select(*BAR_KEY, "high_raw", "low_raw", "volume", "close"),
        row_position,
        indicators.returns([1]),
        indicators.moving_averages([20]),
        indicators.ema(),
        indicators.volatility([20]),
        indicators.rsi(),
        indicators.macd(),
        indicators.atr(),
        indicators.obv(),
        indicators.extremes(),
    )
    trend_columns = [
        "ret_1d",
        "ma_20",
        "ema_20",
        "rolling_std_20",
        "rsi_14",
        "macd",
        "macd_signal",
    ]
    return features.filter(F.col("next_date").isNull()).select(
        *BAR_KEY,
        "n_bars",
        "close",
        *trend_columns,
        "atr_14",
        "obv",
        "high_52w",
        "low_52w",
    )


def intraday_features(bars: DataFrame) -> DataFrame:
    """Compute the main indicators on trade bars. Windows span idle periods and overnight gaps."""
    features = with_indicators(
        with_close(bars).select(
            "ticker", "bar_start", "close", "volume", "high_raw", "low_raw"
        ),
        indicators.returns([1]),
        indicators.moving_averages([20]),
        indicators.ema(),
        indicators.volatility([20]),
        indicators.rsi(),
        indicators.macd(),
        indicators.atr(),
        indicators.obv(),
        series=INTRADAY,
    )
    return features.withColumnRenamed("ret_1d", "ret_1").drop(
        "high_raw", "low_raw", "macd_hist", "macd_signal"
    )


def with_label(bars: DataFrame) -> DataFrame:
    """Append the five-bar forward return and the label to cleaned bars."""
    return with_indicators(bars, indicators.forward_label())


def monthly_return_quantiles(
    labelled: DataFrame,
    percentiles: tuple[int, ...] = (5, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute monthly counts and quantiles (`p<percentile>`) of the forward return.

    The quantiles come from mergeable sketches with a relative rank error of at most 1/`accuracy`.
    """
    valid_returns = labelled.filter(F.col(FORWARD_RETURN).isNotNull())
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_stats = valid_returns.groupBy(month_start().alias("month_start")).agg(
        F.count("*").alias("n_returns"),
        F.sum(LABEL).alias("n_positive"),
        F.percentile_approx(FORWARD_RETURN, probabilities, accuracy).alias(
            "_quantiles"
        ),
    )
    quantile_columns = {
        f"p{percentile:02d}": F.col("_quantiles")[i]
        for i, percentile in enumerate(percentiles)
    }
    return monthly_stats.withColumns(quantile_columns).drop("_quantiles")
