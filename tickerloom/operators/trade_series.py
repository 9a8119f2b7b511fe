"""Tick-level indicators for trade data that may be heavily skewed by ticker.

Unlike daily bars, trades per ticker are unbounded, so they are range-partitioned into evenly sized
blocks. Indicators are first computed within each block. One summary row per block is then used to
derive the next block's initial state, which is applied to its rows as an arithmetic correction.
The result is equivalent to processing each ticker as a single series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import (
    nullify_non_finite,
    coalesce_zero,
    relative_change,
)
from tickerloom.functions.series import SeriesSpec
from tickerloom.operators.blocks import BLOCK_COLUMN, assign_range_blocks
from tickerloom.operators.kernels import (
    ROW_NUMBER,
    Kernel,
    compute_block_initial_states,
    exponential,
)
from tickerloom.operators.windowing import (
    Indicator,
    lag,
    lead,
    over_trailing_window,
    so_far,
    with_indicators,
)
from tickerloom.sources.workspace import checkpoint

TRADE_ORDER = ("traded_at", "trade_id")
_BLOCK_SERIES = SeriesSpec(by=("ticker", BLOCK_COLUMN), order=TRADE_ORDER)
_STATE_SCHEMA = "ticker string, block int, earlier_prices array<double>, ema_error double, obv_offset bigint"


def trade_indicators(trades: DataFrame, length: int = 20, span: int = 20) -> DataFrame:
    """Compute `ret_1`, `ma_<length>`, `ema_<span>` and `obv` for each cleaned trade."""
    blocks = assign_range_blocks(trades, ["ticker", *TRADE_ORDER])
    block_indicators = checkpoint(
        with_indicators(
            blocks, _block_local_indicator(length, span), series=_BLOCK_SERIES
        )
    )
    # Safe to broadcast: each block boundary splits at most one ticker, so there are at most two
    # states per shuffle partition.
    states = F.broadcast(_block_initial_states(block_indicators, length, span))

    row_number = F.col("place")
    earlier_prices = F.col("earlier_prices")
    previous_price = F.coalesce(
        "previous_price", F.try_element_at(earlier_prices, F.lit(-1))
    )
    n_missing = length - row_number
    carryover_sum = F.aggregate(
        F.slice(earlier_prices, -n_missing, n_missing),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    sum_correction = F.when(n_missing <= 0, 0.0).when(
        F.array_size(earlier_prices) >= n_missing, carryover_sum
    )
    ema_correction = F.col("ema_error") * F.pow(1 - 2 / (span + 1), row_number)
    corrected_columns = {
        "ret_1": relative_change("price", previous_price),
        f"ma_{length}": (F.col("recent_sum") + sum_correction) / length,
        f"ema_{span}": F.col("local_ema") + coalesce_zero(ema_correction),
        "obv": F.col("local_obv") + coalesce_zero("obv_offset"),
    }
    result = block_indicators.join(
        states, ["ticker", BLOCK_COLUMN], "left"
    ).withColumns(corrected_columns)
    return nullify_non_finite(
        result.select("trade_id", "ticker", "traded_at", "price", *corrected_columns)
    )


def _block_local_indicator(length: int, span: int) -> Indicator:
    window_exprs = {
        "previous_price": lag("price"),
        "recent_sum": over_trailing_window("sum(price)", length),
        "near_end": f"{lead('price', length)} IS NULL",
    }
    obv_expr = so_far(
        "sum(coalesce(int(signum(price - previous_price)), 1) * quantity)"
    )
    return Indicator(
        [window_exprs, {"local_obv": obv_expr}],
        kernels={"local_ema": Kernel(exponential, "price", span)},
        derived={"place": ROW_NUMBER},
    )


def _block_initial_states(
    block_indicators: DataFrame, length: int, span: int
) -> DataFrame:
    """Compute each block's initial state for tickers that span multiple blocks."""
    boundary_rows = block_indicators.filter((F.col("place") == 1) | F.col("near_end"))
    last_trades = F.collect_list(F.when(F.col("near_end"), F.struct("place", "price")))
    summaries = boundary_rows.groupBy("ticker", F.col(BLOCK_COLUMN).alias("block")).agg(
        F.max("place").alias("n_trades"),
        F.min_by("price", "place").alias("first_price"),
        F.min_by("quantity", "place").alias("first_quantity"),
        F.sort_array(last_trades)["price"].alias("last_prices"),
        F.max_by("local_ema", "place").alias("last_ema"),
        F.max_by("local_obv", "place").alias("last_obv"),
    )
    n_blocks = F.count("*").over(Window.partitionBy("ticker"))
    multi_block_summaries = summaries.withColumn("n_blocks", n_blocks).filter(
        F.col("n_blocks") > 1
    )
    states = multi_block_summaries.groupBy("ticker").applyInArrow(
        lambda blocks: compute_block_initial_states(blocks, length, span), _STATE_SCHEMA
    )
    return states.withColumnRenamed("block", BLOCK_COLUMN)
