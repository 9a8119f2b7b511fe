"""Queries that ingest, validate, merge and resample prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import ingest, refresh
from tickerloom.operators import downloads, prices, resample
from tickerloom.operators.prices import DEFAULT_START, DateLike
from tickerloom.operators.revisions import with_change_kind
from tickerloom.operators.universe import index_universe, filter_to_universe
from tickerloom.plans import inputs
from tickerloom.sources import price_files
from tickerloom.sources.catalog import (
    BAR_UPDATES,
    CONSTITUENTS,
    DAILY_BARS,
    DOWNLOAD_BATCHES,
    INDEX_BARS,
    PRICE_FILES,
    TRADE_TICKS,
    WATCHLISTS,
)
from tickerloom.sources.tables import write_csv, write_parquet
from tickerloom.sources.workspace import new_run_dir


def ingest_index_universe(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Ingest index constituents' downloaded bars into the ticker store and combined price table."""
    constituents = CONSTITUENTS.read(spark, data_dir)
    batches = DOWNLOAD_BATCHES.read(spark, data_dir)
    return ingest.ingest_index(
        constituents, batches, new_run_dir(spark, "ingest"), start, end
    )


def ingest_custom_universes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user watchlists to CSV, then use that CSV to ingest each list's downloaded bars."""
    run_dir = new_run_dir(spark, "ingest-lists")
    watchlists_path = write_csv(WATCHLISTS.read(spark, data_dir), f"{run_dir}/lists")
    return ingest.ingest_lists(
        watchlists_path, DOWNLOAD_BATCHES.read(spark, data_dir), run_dir
    )


def prices_scan(
    spark: SparkSession,
    data_dir: str,
    start: DateLike | None = DEFAULT_START,
    end: DateLike | None = "2012-01-01",
) -> DataFrame:
    """Return deduplicated bars for index constituents in [`start`, `end`); None means unbounded."""
    bars = prices.deduplicate_bars(
        prices.filter_date_range(DAILY_BARS.read(spark, data_dir), start, end)
    )
    return filter_to_universe(bars, index_universe(CONSTITUENTS.read(spark, data_dir)))


def prices_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide-format vendor responses to one row per request, date and entry."""
    return downloads.unpivot_batches(DOWNLOAD_BATCHES.read(spark, data_dir))


def prices_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and number the daily bars, write the base panel to Parquet and return it."""
    panel = prices.normalize_bars(DAILY_BARS.read(spark, data_dir))
    return write_parquet(panel, new_run_dir(spark, "panel"))


def price_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV exports into typed bars. Reject and report files with no date or close column."""
    return ingest.load_exports(
        PRICE_FILES.read(spark, data_dir), new_run_dir(spark, "refusals")
    )


def price_files_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and malformed line count of each CSV export."""
    return price_files.validate_files(PRICE_FILES.read(spark, data_dir))


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-ticker duplicates, missing values and invalid bars that would distort features."""
    return prices.quality_report(DAILY_BARS.read(spark, data_dir))


def ticker_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each downloaded ticker's history and return the refreshed ticker store."""
    history = DAILY_BARS.read(spark, data_dir)
    store = refresh.open_ticker_store(history, new_run_dir(spark, "ticker-store"))
    refresh.replace_fetched_tickers(store, DOWNLOAD_BATCHES.read(spark, data_dir))
    return store.read()


def prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bar updates into the price store and return every bar with its change type."""
    store = refresh.open_price_store(
        DAILY_BARS.read(spark, data_dir), new_run_dir(spark, "prices")
    )
    previous_snapshot = store.read()
    refresh.merge_updates(store, BAR_UPDATES.read(spark, data_dir))
    return with_change_kind(store.read(), previous_snapshot).drop("fetched_at")


def panel_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union daily bars, bar updates and index bars by column name, keeping duplicates."""
    panels = {
        table.name: table.read(spark, data_dir).withColumnRenamed("symbol", "ticker")
        for table in (DAILY_BARS, BAR_UPDATES, INDEX_BARS)
    }
    return prices.union_panels(panels)


def bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return resample.resample_daily(inputs.bars(spark, data_dir), ["1wk", "1mo"])


def ticks_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade ticks into one-minute, five-minute, hourly and daily bars."""
    num_partitions = TRADE_TICKS.n_tasks(spark, data_dir)
    trades = resample.clean_trades(TRADE_TICKS.read(spark, data_dir), num_partitions)
    return resample.resample_trades(trades, ["1m", "5m", "1h", "1d"], num_partitions)
