"""Backtests on precomputed probabilities. Defaults to the boosted model and a 0.7 threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs import reports
from tickerloom.jobs.backtest import Trading
from tickerloom.operators import (
    costs,
    indicators,
    ledger,
    portfolio,
    positions,
    universe,
)
from tickerloom.operators.joins import join_list_members
from tickerloom.operators.performance import METRICS, compute_performance_metrics
from tickerloom.operators.portfolio import DEFAULT_CAPITAL, daily_returns, equity_curve
from tickerloom.operators.positions import (
    DEFAULT_THRESHOLD,
    PROB_WEIGHTED,
    THRESHOLD,
    with_pnl,
)
from tickerloom.operators.sweep import sweep_settings
from tickerloom.operators.windowing import with_indicators
from tickerloom.plans import inputs
from tickerloom.sources.catalog import (
    CONSTITUENTS,
    DAILY_BARS,
    STRATEGY_SETTINGS,
    WATCHLISTS,
)
from tickerloom.sources.schemas import BAR_KEY
from tickerloom.sources.workspace import checkpoint, new_run_dir


def positions_and_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's position and next-bar PnL under both strategies."""
    strategy_columns = {}
    for strategy, suffix in ((THRESHOLD, "threshold"), (PROB_WEIGHTED, "weighted")):
        position = positions.position(strategy)
        strategy_columns |= {
            f"position_{suffix}": position,
            f"pnl_{suffix}": position * F.col("next_return"),
        }
    signal_returns = positions.with_next_return(inputs.scored_closes(spark, data_dir))
    return signal_returns.withColumns(strategy_columns).drop("close")


def backtest_threshold(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Write the equity curve for going long when `prob >= threshold` to CSV and read it back."""
    trading = Trading(THRESHOLD, threshold, capital)
    output_dir = new_run_dir(spark, "backtest")
    reports.CURVE.write(
        trading.curve(trading.book(inputs.scored_closes(spark, data_dir))), output_dir
    )
    return reports.CURVE.read(spark, output_dir)


def trade_ledger(
    spark: SparkSession, data_dir: str, trading: Trading = Trading()
) -> DataFrame:
    """List the threshold strategy's trades with their entry, exit, return and profit."""
    bar_pnl = trading.book(inputs.scored_closes(spark, data_dir)).drop("close", "prob")
    return ledger.trades(checkpoint(bar_pnl), trading.capital)


def backtest_prob_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equity curve with each position sized in proportion to its probability."""
    bar_pnl = with_pnl(inputs.scored_closes(spark, data_dir), PROB_WEIGHTED)
    return equity_curve(daily_returns(bar_pnl))


def position_top_n(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` tickers by probability for each date."""
    top_tickers = positions.select_top_n(inputs.scored_closes(spark, data_dir), count)
    return top_tickers.select("bar_date", "place", "ticker", "prob")


def backtest_top_n(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Compute the equal-weighted equity curve of each date's top `count` tickers by probability."""
    return equity_curve(
        portfolio.top_n_returns(inputs.scored_closes(spark, data_dir), count)
    )


def backtest_transaction_costs(
    spark: SparkSession, data_dir: str, cost_bps: float = 10.0
) -> DataFrame:
    """Compute threshold strategy returns and portfolio value, charging `cost_bps` on turnover."""
    turnover = costs.daily_turnover(
        _compute_pnl_and_trades(inputs.scored_closes(spark, data_dir))
    )
    return portfolio.with_portfolio_value(costs.apply_costs(turnover, cost_bps))


def portfolio_return_invested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both strategies' daily returns on total capital and on invested capital."""
    return portfolio.invested_capital_returns(inputs.scored_closes(spark, data_dir))


def backtest_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each requested combination of model, strategy, threshold and capital."""
    settings = STRATEGY_SETTINGS.read(spark, data_dir)
    return sweep_settings(inputs.closes_with_signals(spark, data_dir), settings)


def backtest_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold strategy's equity curve with one portfolio per sector."""
    members = universe.index_universe(CONSTITUENTS.read(spark, data_dir))
    scored_bars = universe.with_sector(inputs.scored_closes(spark, data_dir), members)
    bar_pnl = with_pnl(scored_bars.filter(F.col("sector").isNotNull()))
    return equity_curve(
        daily_returns(bar_pnl, ["sector"], n_tickers=F.count("*")), ["sector"]
    )


def backtest_by_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold strategy's performance metrics with one portfolio per watchlist."""
    members = _load_members_with_bars(spark, data_dir)
    member_bars = universe.filter_to_universe(
        inputs.scored_closes(spark, data_dir), members
    )
    bar_pnl = with_pnl(member_bars).select(*BAR_KEY, "pnl")
    returns = daily_returns(join_list_members(bar_pnl, members), ["list_id"])
    sizes = members.groupBy("list_id").agg(F.count("*").alias("n_tickers"))
    return (
        compute_performance_metrics(returns, ["list_id"])
        .join(sizes, "list_id")
        .select(*sizes.columns, *METRICS)
    )


def break_even_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold strategy's break-even transaction cost for each watchlist."""
    members = _load_members_with_bars(spark, data_dir)
    member_bars = universe.filter_to_universe(
        inputs.scored_closes(spark, data_dir), members
    )
    watchlist_pnl = join_list_members(_compute_pnl_and_trades(member_bars), members)
    return costs.break_even_cost(
        costs.daily_turnover(watchlist_pnl, ["list_id"]), ["list_id"]
    )


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for a momentum baseline that holds tickers with a positive 5-bar return."""
    momentum = with_indicators(inputs.closes(spark, data_dir), indicators.returns([5]))
    scored_bars = momentum.withColumn("prob", (F.col("ret_5d") > 0).cast("double"))
    return compute_performance_metrics(
        daily_returns(with_pnl(scored_bars, threshold=1.0))
    )


def _load_members_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    watchlists = WATCHLISTS.read(spark, data_dir)
    bars = DAILY_BARS.read(spark, data_dir)
    return checkpoint(universe.members_with_bars(watchlists, bars))


def _compute_pnl_and_trades(scored_bars: DataFrame) -> DataFrame:
    return positions.with_trades(with_pnl(scored_bars)).select(*BAR_KEY, "pnl", "trade")
