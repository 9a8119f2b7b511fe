"""Ticker universes: index constituents and user-defined watchlists.

Universes grow with the market, so these joins do not force a broadcast. Spark broadcasts a side
automatically when its measured size is small enough, and uses a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.errors import require_columns
from tickerloom.operators.joins import join_aggregate

DEFAULT_MAX_TICKERS = 200
MAX_IN_FILTER_TICKERS = 256


def symbol_to_ticker(symbol: Column | str) -> Column:
    """Convert a listed symbol to the vendor's ticker format by replacing dots with hyphens."""
    return F.replace(symbol, F.lit("."), F.lit("-"))


def index_universe(constituents: DataFrame) -> DataFrame:
    """Deduplicate constituents by ticker, keeping the first position and last-listed sector."""
    require_columns(
        constituents.columns, ["list_position", "symbol", "sector"], "the member list"
    )
    return (
        _normalize_constituents(constituents)
        .groupBy("ticker")
        .agg(
            F.min("list_position").alias("list_position"),
            F.max_by("sector", "list_position").alias("sector"),
            F.count("*").alias("n_listings"),
        )
    )


def limit_constituents(
    constituents: DataFrame, count: int = DEFAULT_MAX_TICKERS
) -> DataFrame:
    """Return the first `count` constituents. Duplicate symbols count toward the limit."""
    limited = (
        _normalize_constituents(constituents).orderBy("list_position").limit(count)
    )
    row_number = F.row_number().over(Window.orderBy("list_position"))
    return limited.select(row_number.alias("place"), "list_position", "ticker")


def filter_to_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the bars whose ticker is in `universe`. Members without bars are ignored."""
    return bars.join(universe.select("ticker").distinct(), "ticker", "left_semi")


def filter_to_small_universe(
    bars: DataFrame,
    universe: DataFrame,
    max_filter_tickers: int = MAX_IN_FILTER_TICKERS,
) -> DataFrame:
    """Filter bars to a universe that is usually small, such as the tickers in one update batch.

    Up to `max_filter_tickers` tickers are applied as an IN filter, so Parquet predicate pushdown
    can skip most of a table sorted by ticker. Larger universes fall back to the semi join in
    `filter_to_universe`.
    """
    tickers = [
        row.ticker
        for row in universe.select("ticker").distinct().take(max_filter_tickers + 1)
    ]
    if len(tickers) > max_filter_tickers:
        return filter_to_universe(bars, universe)
    return bars.filter(F.col("ticker").isin(tickers))


def with_sector(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Add `is_listed` and `sector` by left-joining the output of `index_universe`."""
    sectors = universe.select("ticker", F.lit(True).alias("is_listed"), "sector")
    return bars.join(sectors, "ticker", "left").fillna({"is_listed": False})


def watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Count the entries for each non-empty ticker per watchlist, without normalizing tickers."""
    non_empty_entries = watchlists.filter(F.col("ticker") != "")
    return non_empty_entries.groupBy("list_id", "ticker").agg(
        F.count("*").alias("n_lines")
    )


def with_history_coverage(members: DataFrame, bars: DataFrame) -> DataFrame:
    """Add each member's cleaned bar count, and the count and date range of its non-NULL closes."""
    close_date = F.when(F.col("close").isNotNull(), F.col("bar_date"))
    coverage = (
        filter_to_universe(bars, members)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_bars"),
            F.count("close").alias("n_closes"),
            F.min(close_date).alias("first_date"),
            F.max(close_date).alias("last_date"),
        )
    )
    return join_aggregate(members, coverage, "ticker", "left").fillna(
        0, ["n_bars", "n_closes"]
    )


def members_with_bars(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each watchlist's distinct tickers that have at least one bar."""
    matched = join_aggregate(
        watchlists, bars.select("ticker").distinct(), "ticker", "left_semi"
    )
    return matched.select("list_id", "ticker").distinct()


def _normalize_constituents(constituents: DataFrame) -> DataFrame:
    valid_constituents = constituents.filter(F.col("symbol").isNotNull())
    return valid_constituents.withColumn("ticker", symbol_to_ticker("symbol"))
