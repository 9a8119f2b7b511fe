"""Transaction costs: turnover, net returns and break-even cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import finite_or_null, coalesce_zero
from tickerloom.operators.portfolio import daily_returns

BASIS_POINTS = 10_000.0
# Enough iterations to narrow the interval [0, `BASIS_POINTS`] to under 1e-7 basis points.
BISECTION_STEPS = 37


def daily_turnover(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily `gross_return` and `turnover`, the mean `trade` of bars with non-null `pnl`."""
    turnover = coalesce_zero(F.avg(F.when(F.col("pnl").isNotNull(), F.col("trade"))))
    daily = daily_returns(trades, by, turnover=turnover)
    return daily.select(
        *by, "bar_date", F.col("daily_return").alias("gross_return"), "turnover"
    )


def apply_costs(daily: DataFrame, cost_bps: float = 10.0) -> DataFrame:
    """Add `daily_return`: the gross return minus `cost_bps` per unit of turnover."""
    cost = cost_bps / BASIS_POINTS * F.col("turnover")
    return daily.withColumn("daily_return", F.col("gross_return") - cost)


def break_even_cost(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each portfolio's `gross_growth` and break-even cost in basis points.

    The cost is 0 if there is no gross profit, and NULL if the portfolio is still profitable at
    10,000 basis points. Growth is non-increasing in the cost, so bisection finds the lowest cost
    that eliminates the profit. The search runs on one row per portfolio, holding at most one entry
    per date, so it needs no additional table scan.
    """
    factor = 1 + F.col("gross_return")
    has_trades = F.col("turnover") > 0
    clipped_factor = F.greatest(factor, F.lit(0.0))
    trading_day = F.struct("bar_date", factor.alias("factor"), "turnover")
    portfolios = daily.groupBy(*by).agg(
        F.product(clipped_factor).alias("gross_growth"),
        F.product(F.when(has_trades, 1.0).otherwise(clipped_factor)).alias(
            "_growth_without_trades"
        ),
        F.sort_array(F.collect_list(F.when(has_trades, trading_day))).alias(
            "_trading_days"
        ),
    )

    def is_profitable(cost_bps: Column) -> Column:
        def compound(growth: Column, day: Column) -> Column:
            net_factor = day["factor"] - day["turnover"] * cost_bps / BASIS_POINTS
            return growth * F.greatest(net_factor, F.lit(0.0))

        return F.aggregate("_trading_days", "_growth_without_trades", compound) > 1

    def tighten_upper_bound(cost_bps: Column, step: Column) -> Column:
        return F.when(is_profitable(cost_bps - step), cost_bps).otherwise(
            cost_bps - step
        )

    steps = F.lit([BASIS_POINTS / 2**i for i in range(1, BISECTION_STEPS + 1)])
    max_cost = F.lit(BASIS_POINTS)
    cost = F.when(F.col("gross_growth") <= 1, 0.0).when(
        ~is_profitable(max_cost), F.aggregate(steps, max_cost, tighten_upper_bound)
    )
    return portfolios.select(
        *by,
        finite_or_null("gross_growth").alias("gross_growth"),
        cost.alias("break_even_bps"),
    )
