"""Trade ledger that breaks an equity curve down into individual trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import nullify_non_finite, coalesce_zero
from tickerloom.functions.series import DAILY, SeriesSpec
from tickerloom.operators.portfolio import (
    DEFAULT_CAPITAL,
    with_portfolio_value,
    daily_returns,
)


def trades(pnl_df: DataFrame, capital: float = DEFAULT_CAPITAL) -> DataFrame:
    """Return one row per trade, defined as a ticker's consecutive bars with an open position.

    `exit_date` is the date of the following bar, or NULL while the trade is open. Each bar's `pnl`
    applies to an equal allocation of the previous date's portfolio value, so `profit` sums to the
    portfolio's total gain. `pnl_df` is read twice.
    """
    curve_df = with_portfolio_value(
        daily_returns(pnl_df, n_shares=F.count("pnl")), capital=capital
    )
    previous_value = F.lag("portfolio", 1, capital).over(SeriesSpec().in_order)
    allocations_df = curve_df.select(
        "bar_date", F.try_divide(previous_value, "n_shares").alias("stake")
    )

    has_position = F.col("position") > 0
    flagged_df = pnl_df.withColumns(
        {
            "enters": has_position & (coalesce_zero(DAILY.lag("position")) <= 0),
            "next_date": DAILY.lead("bar_date"),
        }
    )
    with_entry_df = flagged_df.withColumn(
        "entry_date", DAILY.filled(F.when(F.col("enters"), F.col("bar_date")))
    )
    holdings_df = with_entry_df.filter(has_position).join(
        F.broadcast(allocations_df), "bar_date"
    )
    return nullify_non_finite(
        holdings_df.groupBy("ticker", "entry_date").agg(
            F.max_by("next_date", "bar_date").alias("exit_date"),
            F.count("*").alias("n_bars"),
            coalesce_zero(F.product(1 + F.col("next_return")) - 1).alias(
                "trade_return"
            ),
            coalesce_zero(F.sum(F.col("pnl") * F.col("stake"))).alias("profit"),
        )
    )
