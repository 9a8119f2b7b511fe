"""Queries for individual indicators and full feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import refresh
from tickerloom.jobs.features import build_features
from tickerloom.operators import features, indicators, prices, trade_series
from tickerloom.operators.resample import trade_bars
from tickerloom.operators.windowing import Indicator, with_indicators
from tickerloom.plans import inputs
from tickerloom.sources.catalog import BAR_UPDATES, DAILY_BARS
from tickerloom.sources.schemas import BAR_KEY
from tickerloom.sources.workspace import new_run_dir


def build_feature_table(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Write technical, statistical and calendar features and the label to Parquet and return them."""
    return build_features(
        spark, DAILY_BARS.path(data_dir), new_run_dir(spark, "features"), columns
    )


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised bars, then return the refreshed feature table."""
    run_dir = new_run_dir(spark, "feature-store")
    price_store = refresh.open_price_store(
        DAILY_BARS.read(spark, data_dir), f"{run_dir}/prices"
    )
    feature_store = refresh.open_feature_store(price_store, f"{run_dir}/features")
    refresh.refresh_features(
        price_store, feature_store, BAR_UPDATES.read(spark, data_dir)
    )
    return feature_store.read()


def intraday_features(
    spark: SparkSession, data_dir: str, interval: str = "5m"
) -> DataFrame:
    """Resample trades into `interval` bars and compute the main indicators."""
    return features.intraday_features(
        trade_bars(inputs.trades(spark, data_dir), interval)
    )


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, moving averages and on-balance volume for each trade."""
    return trade_series.trade_indicators(inputs.trades(spark, data_dir))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns over 1, 5 and 10 bars."""
    return with_indicators(inputs.closes(spark, data_dir), indicators.returns())


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close over 5, 10 and 20 bars."""
    return with_indicators(inputs.closes(spark, data_dir), indicators.moving_averages())


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of the close with span 20."""
    return with_indicators(inputs.closes(spark, data_dir), indicators.ema())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-bar return and its rolling volatility over 10 and 20 bars."""
    return _compute_close_indicators(
        spark, data_dir, indicators.returns([1]), indicators.volatility()
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index."""
    return with_indicators(inputs.closes(spark, data_dir), indicators.rsi())


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average convergence divergence (MACD) line, signal line and histogram."""
    macd_df = _compute_close_indicators(spark, data_dir, indicators.macd())
    return macd_df.select(*BAR_KEY, "macd", "macd_signal", "macd_hist")


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands at two standard deviations, with band width and %B."""
    return with_indicators(inputs.closes(spark, data_dir), indicators.bollinger())


def stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar stochastic oscillator with 3-bar smoothing for both %K and %D."""
    return _compute_range_indicators(spark, data_dir, indicators.stochastic())


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and the 14-bar average true range."""
    return _compute_range_indicators(
        spark, data_dir, indicators.true_range(), indicators.atr()
    )


def prices_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the close's adjustment factor to open, high and low, then compute range indicators."""
    column_renames = {
        "open_raw": "adj_open",
        "high_raw": "adj_high",
        "low_raw": "adj_low",
    }
    adjusted = prices.adjust_prices(inputs.bars(spark, data_dir))
    range_indicators = with_indicators(
        adjusted.select(*BAR_KEY, "factor", *column_renames, "close", "volume"),
        indicators.true_range(),
        indicators.atr(),
        indicators.stochastic(),
    )
    return range_indicators.withColumnsRenamed({**column_renames, "close": "adj_close"})


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume."""
    bars = inputs.closes(spark, data_dir, "volume")
    return with_indicators(bars, indicators.obv()).drop("volume")


def rolling_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high and low of the close, and its distance from each."""
    return with_indicators(inputs.closes(spark, data_dir), indicators.extremes())


def rolling_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling skewness and excess kurtosis of returns over 20 bars."""
    return _compute_close_indicators(spark, data_dir, indicators.moments())


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-bar return and its rolling z-score over 20 bars."""
    return _compute_close_indicators(
        spark, data_dir, indicators.returns([1]), indicators.zscore()
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekday, weekend flag, month and month dummies for each bar."""
    return _compute_close_indicators(
        spark, data_dir, indicators.calendar_fields(), indicators.month_dummies()
    )


def forward_return_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar forward return and the classification label (a return above 2%)."""
    return _compute_close_indicators(spark, data_dir, indicators.forward_label())


def forward_return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the forward return, to help assess the label threshold."""
    return features.monthly_return_quantiles(forward_return_label(spark, data_dir))


def _compute_close_indicators(
    spark: SparkSession, data_dir: str, *indicator_specs: Indicator
) -> DataFrame:
    return with_indicators(inputs.closes(spark, data_dir), *indicator_specs).drop(
        "close"
    )


def _compute_range_indicators(
    spark: SparkSession, data_dir: str, *indicator_specs: Indicator
) -> DataFrame:
    bars = inputs.closes(spark, data_dir, "high_raw", "low_raw")
    return with_indicators(bars, *indicator_specs).drop("close", "high_raw", "low_raw")
