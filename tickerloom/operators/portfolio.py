"""Daily portfolio returns and compounded equity curves.

`group_cols` identifies a portfolio, so one job can evaluate any number of them. Bars are always
aggregated to one row per portfolio and date first, so only the aggregated rows are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import (
    annualize_growth,
    finite_or_null,
    nullify_non_finite,
    coalesce_zero,
    relative_change,
)
from tickerloom.functions.series import SeriesSpec
from tickerloom.operators import positions

DEFAULT_CAPITAL = 100_000.0


def daily_returns(
    pnl_df: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute `extra_aggs` and `daily_return` (mean non-null `pnl`, defaulting to 0) per date.

    Tickers with a flat position are included in the mean, so their allocation is held as cash.
    """
    return pnl_df.groupBy(*group_cols, "bar_date").agg(
        *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
        coalesce_zero(F.avg("pnl")).alias("daily_return"),
    )


def invested_capital_returns(
    scored_df: DataFrame, threshold: float = positions.DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the returns on total capital and on invested capital per strategy and date."""
    strategy_structs = [
        F.struct(F.lit(name), positions.position(name, threshold).alias("position"))
        for name in positions.STRATEGIES
    ]
    strategy_cols = F.inline(F.array(*strategy_structs)).alias("strategy", "position")
    positions_df = positions.with_next_return(scored_df).select("*", strategy_cols)
    pnl_df = positions_df.withColumn("pnl", F.col("position") * F.col("next_return"))
    total_position = F.sum(F.when(F.col("pnl").isNotNull(), F.col("position")))
    returns_df = daily_returns(
        pnl_df,
        ["strategy"],
        n_bars=F.count("pnl"),
        total_position=coalesce_zero(total_position),
        invested_return=coalesce_zero(F.try_divide(F.sum("pnl"), total_position)),
    )
    return returns_df.select(
        "strategy",
        "bar_date",
        "n_bars",
        "total_position",
        "daily_return",
        "invested_return",
    )


def top_n_returns(scored_df: DataFrame, count: int = 10) -> DataFrame:
    """Compute `n_held` and the equal-weighted daily return of the top `count` tickers by `prob`."""
    top_n_df = positions.rank_top_n(positions.with_next_return(scored_df), count)
    pnl_df = top_n_df.withColumn(
        "pnl", F.when(F.col("prob").isNotNull(), F.col("next_return"))
    )
    return daily_returns(pnl_df, n_held=F.count("prob"))


def with_portfolio_value(
    returns_df: DataFrame,
    group_cols: Sequence[str] = (),
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Add `portfolio`, the value of `capital` compounded through each date's return."""
    growth = F.product(1 + F.col("daily_return")).over(SeriesSpec(group_cols).so_far)
    return nullify_non_finite(
        returns_df.withColumn("portfolio", capital * growth), ["portfolio"]
    )


def with_curve_statistics(
    curve_df: DataFrame,
    group_cols: Sequence[str] = (),
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Add `strategy_cumulative`, `drawdown` and `cagr_to_date` to an equity curve.

    The first two start from the first portfolio value, so initial capital does not count as a peak.
    """
    series = SeriesSpec(group_cols)
    growth = F.try_divide("portfolio", F.lit(capital))
    statistics = {
        "strategy_cumulative": rebase_curve("portfolio", group_cols),
        "drawdown": relative_change(
            "portfolio", F.max("portfolio").over(series.so_far)
        ),
        "cagr_to_date": annualize_growth(growth, series.row_number()),
    }
    return nullify_non_finite(curve_df.withColumns(statistics), statistics)


def equity_curve(
    returns_df: DataFrame,
    group_cols: Sequence[str] = (),
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Add the portfolio value and its statistics to daily returns."""
    return with_curve_statistics(
        with_portfolio_value(returns_df, group_cols, capital), group_cols, capital
    )


def rebase_curve(value_col: str, group_cols: Sequence[str] = ()) -> Column:
    """Divide a curve by its first value, returning NULL if that value is 0."""
    return F.try_divide(value_col, SeriesSpec(group_cols).first(value_col))


def filter_finite_values(curve_df: DataFrame) -> DataFrame:
    """Filter a stored equity curve to rows with a finite portfolio value."""
    return curve_df.filter(finite_or_null("portfolio").isNotNull())


def with_returns_from_values(
    curve_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Derive `daily_return` from portfolio values, using 0 on the first date and after a zero."""
    daily_return = relative_change("portfolio", SeriesSpec(group_cols).lag("portfolio"))
    return nullify_non_finite(
        filter_finite_values(curve_df).withColumn(
            "daily_return", coalesce_zero(daily_return)
        ),
        ["daily_return"],
    )


def with_returns_on_capital(
    curve_df: DataFrame,
    group_cols: Sequence[str] = (),
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Derive `daily_return` with `capital` as the opening value; NULL if the prior value is 0."""
    previous_value = F.coalesce(SeriesSpec(group_cols).lag("portfolio"), F.lit(capital))
    return filter_finite_values(curve_df).withColumn(
        "daily_return", relative_change("portfolio", previous_value)
    )
