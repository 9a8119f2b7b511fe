"""Aggregate a trade stream into minute bars, handling late and duplicate trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.calendar import floor_to_minutes
from tickerloom.operators.resample import filter_valid_trades, trade_bars
from tickerloom.sources import schemas
from tickerloom.sources.keyed_table import KeyedTable
from tickerloom.sources.tables import empty_table
from tickerloom.streaming.deliveries import DeliveryLog, Slots, for_each_delivery

_BAR_KEY_COLUMNS = ["ticker", "bar_start"]


class LiveMinuteBars:
    """Maintains minute bars in `output_dir` for all trades received so far.

    Trades are logged by minute, and each micro-batch rebuilds only the affected bars from the log.
    A duplicate maps to the same bar as its original, so it is deduplicated however late it arrives.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = output_dir
        hour = F.unix_date(F.col("traded_at").cast("date")) * 24 + F.hour("traded_at")
        self.trades = DeliveryLog(
            f"{output_dir}/trades", hour, hour * 60 + F.minute("traded_at")
        )
        self.bars = KeyedTable(spark, f"{output_dir}/minute_bars", _BAR_KEY_COLUMNS)
        if not self.bars.exists():
            self.bars.replace_all(
                trade_bars(empty_table(spark, schemas.TRADE_TICKS), "1m")
            )

    def start(
        self, ticks: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on `ticks`, resuming from any existing checkpoint."""
        return for_each_delivery(ticks, self.apply, self.folder, trigger_interval)

    def apply(self, ticks: DataFrame) -> None:
        """Log the valid trades in one micro-batch and upsert the affected bars."""
        batch_df = filter_valid_trades(ticks)
        if minutes := self.trades.append(batch_df):
            self.bars.upsert(
                trade_bars(self.affected(batch_df, minutes).distinct(), "1m")
            )

    def affected(self, batch_df: DataFrame, minutes: Slots) -> DataFrame:
        """Return all logged trades for the bars affected by `batch_df`."""
        bar_start = floor_to_minutes("traded_at", 1).alias("bar_start")
        affected_keys = batch_df.select("ticker", bar_start).distinct()
        logged_df = self.trades.read(batch_df, minutes).select("*", bar_start)
        return logged_df.join(affected_keys, _BAR_KEY_COLUMNS, "left_semi").select(
            batch_df.columns
        )
