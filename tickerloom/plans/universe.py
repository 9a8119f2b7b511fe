"""Queries for index constituents and user watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import universe
from tickerloom.plans import inputs
from tickerloom.sources.catalog import CONSTITUENTS, WATCHLISTS


def universe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the index universe: one row per ticker, with its list position and sector."""
    return universe.index_universe(CONSTITUENTS.read(spark, data_dir))


def universe_limit(
    spark: SparkSession, data_dir: str, max_tickers: int = universe.DEFAULT_MAX_TICKERS
) -> DataFrame:
    """Return the first `max_tickers` constituents with their stored bar counts."""
    constituents_df = universe.limit_constituents(
        CONSTITUENTS.read(spark, data_dir), max_tickers
    )
    coverage_df = universe.with_history_coverage(
        constituents_df, inputs.closes(spark, data_dir)
    )
    return coverage_df.select("place", "list_position", "ticker", "n_bars")


def sector_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close with its ticker's index membership flag and sector."""
    return universe.with_sector(
        inputs.closes(spark, data_dir), universe_load(spark, data_dir)
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price history coverage per watchlist ticker, including those a run would skip."""
    members_df = universe.watchlist_members(WATCHLISTS.read(spark, data_dir))
    coverage_df = universe.with_history_coverage(
        members_df, inputs.closes(spark, data_dir)
    )
    return coverage_df.select(
        *members_df.columns, "n_bars", "n_closes", "first_date", "last_date"
    )
