"""Update the threshold strategy's portfolio from a stream of predicted probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.jobs.backtest import Trading
from tickerloom.operators.portfolio import with_portfolio_value, daily_returns
from tickerloom.operators.positions import position, with_next_return
from tickerloom.operators.prices import clean_bars
from tickerloom.operators.signals import (
    DEFAULT_MODEL,
    select_model_signals,
    with_signals,
)
from tickerloom.sources.keyed_table import KeyedTable
from tickerloom.sources.schemas import BAR_KEY
from tickerloom.streaming.deliveries import DeliveryLog, for_each_delivery, is_among


class LivePortfolio:
    """Maintains the equity curve in `output_dir` from the signals received so far.

    `curve` has one row per date in `bars`. Next-bar returns are stored once, by date, alongside
    a signal log. Each micro-batch recomputes the affected dates and recompounds the daily returns,
    so a late signal corrects its own date and every later portfolio value.
    """

    def __init__(
        self,
        bars: DataFrame,
        output_dir: str,
        trading: Trading = Trading(),
        model: str = DEFAULT_MODEL,
    ):
        self.folder = output_dir
        self.trading = trading
        self.model = model
        month = F.year("bar_date") * 100 + F.month("bar_date")
        day = F.unix_date("bar_date")
        self.signals = DeliveryLog(f"{output_dir}/signals", month, day)
        self.outcomes = DeliveryLog(f"{output_dir}/next_returns", month, day)
        self.curve = KeyedTable(bars.sparkSession, f"{output_dir}/curve", ["bar_date"])
        self._outcomes = with_next_return(clean_bars(bars)).select(
            *BAR_KEY, "next_return"
        )
        if not self.curve.exists():
            self.outcomes.append(self._outcomes)
            null_double = F.lit(None).cast("double")
            unscored_df = bars.withColumns(
                {"prob": null_double, "next_return": null_double}
            )
            self._publish(self._daily(unscored_df))

    def start(
        self, signals: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on `signals`, resuming from any existing checkpoint."""
        return for_each_delivery(signals, self.apply, self.folder, trigger_interval)

    def apply(self, signals: DataFrame) -> None:
        """Log one micro-batch of signals and update the equity curve."""
        batch_df = select_model_signals(signals, self.model)
        dates = self.signals.append(batch_df)
        returns_df = self.outcomes.read(self._outcomes, dates)
        recomputed_df = self._daily(
            with_signals(returns_df, self.signals.read(batch_df, dates))
        )
        unchanged_df = (
            self.curve.read()
            .filter(~is_among(self.signals.slot, dates))
            .drop("portfolio")
        )
        self._publish(unchanged_df.unionByName(recomputed_df))

    def _daily(self, scored_df: DataFrame) -> DataFrame:
        position_col = position(self.trading.strategy, self.trading.threshold)
        pnl_df = scored_df.withColumn("pnl", position_col * F.col("next_return"))
        return daily_returns(
            pnl_df, n_signals=F.count("prob"), n_held=F.count_if(position_col > 0)
        )

    def _publish(self, daily_df: DataFrame) -> None:
        self.curve.replace_all(
            with_portfolio_value(daily_df, capital=self.trading.capital)
        )
