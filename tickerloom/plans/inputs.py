"""Loaders for the cleaned inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.prices import clean_bars, with_close
from tickerloom.operators.resample import clean_trades
from tickerloom.operators.signals import select_model_signals, with_signals
from tickerloom.sources.catalog import DAILY_BARS, MODEL_SIGNALS, TRADE_TICKS
from tickerloom.sources.schemas import BAR_KEY


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned daily bars with all columns."""
    return clean_bars(DAILY_BARS.read(spark, data_dir))


def closes(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the cleaned daily bars, selecting the key columns, `close` and `extra_cols`."""
    return bars(spark, data_dir).select(*BAR_KEY, "close", *extra_cols)


def closes_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load close prices joined with the probabilities from all supplied models."""
    return _join_signals_to_closes(MODEL_SIGNALS.read(spark, data_dir), data_dir)


def scored_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load close prices joined with the boosted model's probability as `prob`."""
    return _join_signals_to_closes(
        select_model_signals(MODEL_SIGNALS.read(spark, data_dir)), data_dir
    )


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated trades that have a valid price."""
    return clean_trades(TRADE_TICKS.read(spark, data_dir))


def _join_signals_to_closes(signals: DataFrame, data_dir: str) -> DataFrame:
    daily_bars = with_close(DAILY_BARS.read(signals.sparkSession, data_dir))
    return with_signals(daily_bars.select(*BAR_KEY, "close"), signals)
