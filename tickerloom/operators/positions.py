"""Convert probabilities to long-only positions and compute per-bar PnL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import (
    nullify_non_finite,
    coalesce_zero,
    relative_change,
)
from tickerloom.functions.series import DAILY
from tickerloom.operators.kernels import next_closes

THRESHOLD = "threshold"
PROB_WEIGHTED = "prob_weighted"
STRATEGIES = (THRESHOLD, PROB_WEIGHTED)
DEFAULT_THRESHOLD = 0.7


def validate_strategy(strategy: str) -> None:
    """Raise `ValueError` unless `strategy` is one of `STRATEGIES`."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unsupported strategy {strategy!r}; choose from {STRATEGIES}")


def position(strategy: str, threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Return the position size for `prob` under the given strategy.

    The `threshold` strategy holds one unit at or above the threshold and is otherwise flat, even
    for a NULL `prob`. `prob_weighted` uses `prob` as the size, so a NULL excludes the row from
    portfolio returns.
    """
    validate_strategy(strategy)
    if strategy == PROB_WEIGHTED:
        return F.col("prob")
    return F.when(F.col("prob") >= threshold, 1.0).otherwise(0.0)


def with_next_return(bars_df: DataFrame, presorted: bool = False) -> DataFrame:
    """Add `next_return`, the return from this close to the next. Missing closes are not filled.

    Set `presorted` to avoid a shuffle if each ticker is already in one partition, sorted by date.
    """
    next_close = DAILY.lead("close")
    if presorted:
        # Each result depends on the next row, so Spark must not push filters below the UDF.
        next_close_udf = F.arrow_udf(next_closes, "double").asNondeterministic()
        next_close = next_close_udf(
            F.struct("ticker", "bar_date", F.col("close").cast("double"))
        )
    returns_df = bars_df.withColumn("next_return", relative_change(next_close, "close"))
    return nullify_non_finite(returns_df, ["next_return"])


def with_pnl(
    scored_df: DataFrame,
    strategy: str = THRESHOLD,
    threshold: float = DEFAULT_THRESHOLD,
    presorted: bool = False,
) -> DataFrame:
    """Add `position`, `next_return` and their product `pnl` to cleaned bars that have `prob`."""
    positions_df = with_next_return(
        scored_df.withColumn("position", position(strategy, threshold)), presorted
    )
    return positions_df.withColumn("pnl", F.col("position") * F.col("next_return"))


def with_trades(positions_df: DataFrame) -> DataFrame:
    """Add `trade`, the absolute change from the ticker's previous position (initially 0)."""
    position_change = coalesce_zero("position") - coalesce_zero(DAILY.lag("position"))
    return positions_df.withColumn("trade", F.abs(position_change))


def rank_top_n(scored_df: DataFrame, count: int) -> DataFrame:
    """Return the top `count` rows per date by `prob`, with their rank in `place`.

    Ties are broken by ticker. NULL probabilities rank last, so every date keeps at least one row.
    Spark applies the limit within each partition before the shuffle, for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank_window = Window.partitionBy("bar_date").orderBy(
        F.desc_nulls_last("prob"), "ticker"
    )
    return scored_df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= count
    )


def select_top_n(scored_df: DataFrame, count: int = 10) -> DataFrame:
    """Select up to `count` tickers per date with the highest non-null `prob`."""
    return rank_top_n(scored_df.filter(F.col("prob").isNotNull()), count)
