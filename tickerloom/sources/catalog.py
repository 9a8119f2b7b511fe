"""Catalog of input tables in a market data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.sources import files, schemas
from tickerloom.sources.tables import (
    read_parquet,
    read_parquet_stream,
    repartition_if_small,
)

# Rows expand to tens of times their on-disk size in an aggregation's hash table.
BYTES_PER_TASK = 4 * 2**20


@dataclass(frozen=True)
class InputTable:
    """An input table's name, declared schema and optional columns.

    `is_packed` marks tables that store multiple bars per row.
    """

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()
    is_packed: bool = False

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, raising `MissingColumnError` if a required column is missing."""
        df = read_parquet(spark, self.path(data_dir), self.schema, self.optional)
        return repartition_if_small(df, self.path(data_dir)) if self.is_packed else df

    def n_tasks(self, spark: SparkSession, data_dir: str) -> int:
        """Return a task count high enough to fit each partition in memory and use all cores."""
        min_tasks = math.ceil(
            files.size_in_bytes(spark, self.path(data_dir)) / BYTES_PER_TASK
        )
        return max(min_tasks, spark.sparkContext.defaultParallelism)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        return read_parquet_stream(spark, self.path(data_dir), self.schema)


CONSTITUENTS = InputTable("constituents", schemas.CONSTITUENTS)
WATCHLISTS = InputTable("watchlists", schemas.WATCHLISTS)
DAILY_BARS = InputTable("daily_bars", schemas.DAILY_BARS, optional=("adj_close",))
DOWNLOAD_BATCHES = InputTable(
    "download_batches", schemas.DOWNLOAD_BATCHES, is_packed=True
)
BAR_UPDATES = InputTable("bar_updates", schemas.BAR_UPDATES, optional=("adj_close",))
PRICE_FILES = InputTable("price_files", schemas.PRICE_FILES, is_packed=True)
MODEL_SIGNALS = InputTable("model_signals", schemas.MODEL_SIGNALS)
PORTFOLIO_VALUES = InputTable("portfolio_values", schemas.PORTFOLIO_VALUES)
TRADE_TICKS = InputTable("trade_ticks", schemas.TRADE_TICKS, optional=("received_at",))
INDEX_BARS = InputTable(
    "index_bars",
    schemas.INDEX_BARS,
    optional=("open_raw", "high_raw", "low_raw", "adj_close", "volume"),
)
STRATEGY_SETTINGS = InputTable("strategy_settings", schemas.STRATEGY_SETTINGS)
