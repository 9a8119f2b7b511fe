"""Tests for trading and reporting operators against hand-calculated results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.helpers import bars_from_closes, collect_column, day
from tickerloom.operators import costs, ledger, portfolio
from tickerloom.operators.distributions import monthly_drift
from tickerloom.operators.performance import drawdown_periods
from tickerloom.operators.positions import with_pnl, with_trades
from tickerloom.operators.prices import adjust_prices
from tickerloom.operators.sweep import sweep_settings
from tickerloom.sources import schemas


def curve(spark, *values):
    rows = [(day(n), float(value)) for n, value in enumerate(values)]
    return spark.createDataFrame(rows, ["bar_date", "portfolio"])


def index(spark, *closes):
    return bars_from_closes(spark, IXBROAD=closes).withColumnRenamed("ticker", "symbol")


@pytest.fixture
def scored(spark):
    """Scored bars: A gains 10% twice and then halves; B stays flat, gains 20% and then 50%."""
    closes = {"A": (100.0, 110.0, 121.0, 60.5), "B": (10.0, 10.0, 12.0, 18.0)}
    probs = {"A": (0.9, 0.8, 0.1, 0.7), "B": (0.2, 0.8, 0.75, None)}
    rows = [
        (ticker, day(n), closes[ticker][n], probs[ticker][n])
        for ticker in "AB"
        for n in range(4)
    ]
    return spark.createDataFrame(rows, ["ticker", "bar_date", "close", "prob"])


def test_transaction_costs_apply_to_every_position_change(scored):
    daily_df = costs.apply_costs(
        costs.daily_turnover(with_trades(with_pnl(scored))), cost_bps=100
    )
    assert collect_column(daily_df, "turnover") == [0.5, 0.5, 0.5, 0]
    assert collect_column(daily_df, "daily_return") == approx([0.045, 0.145, 0.245, 0])


def test_top_n_breaks_ties_by_ascending_ticker(scored):
    daily_df = portfolio.top_n_returns(scored, count=1)
    assert collect_column(daily_df, "daily_return") == approx([0.1, 0.1, 0.5, 0])


def test_parameter_sweep_applies_each_threshold_and_capital(spark, scored):
    setting_rows = [
        (1, "tree", "threshold", 0.7, 100.0),
        (2, "boost", "threshold", 0.85, 200.0),
    ]
    prob_columns = {f"prob_{name}": scored.prob for name in ("tree", "forest", "boost")}
    settings = spark.createDataFrame(setting_rows, schemas.STRATEGY_SETTINGS)
    sweep_df = sweep_settings(scored.withColumns(prob_columns).drop("prob"), settings)
    assert collect_column(sweep_df, "final_portfolio", "setting_id") == approx(
        [105 * 1.15 * 1.25, 210]
    )


def test_trade_profits_sum_to_portfolio_pnl(scored):
    trades = sorted(ledger.trades(with_pnl(scored), capital=1000.0).collect())
    assert [tuple(trade) for trade in trades] == [
        ("A", day(0), day(2), 2, approx(0.21), approx(50 + 52.5)),
        ("A", day(3), None, 1, 0, 0),
        ("B", day(1), day(3), 2, approx(0.8), approx(105 + 301.875)),
    ]
    assert sum(trade.profit for trade in trades) == approx(
        1000 * (1.05 * 1.15 * 1.25 - 1)
    )


def test_drawdown_periods_span_peak_to_recovery(spark):
    periods = sorted(
        drawdown_periods(curve(spark, 100, 90, 80, 100, 200, 150)).collect()
    )
    assert [tuple(period) for period in periods] == [
        (day(0), day(2), day(3), 2, approx(-0.2)),
        (day(4), day(5), None, 1, -0.25),
    ]


def test_prices_are_adjusted_only_where_both_closes_are_positive(spark):
    adjusted = adjust_prices(
        bars_from_closes(spark, A=(10, 0)).withColumn("adj_close", F.lit(5.0))
    )
    assert collect_column(adjusted, "factor") == [0.5, None] and collect_column(
        adjusted, "high_raw"
    ) == [5, None]


def test_drift_handles_ties_and_is_null_for_empty_baseline(spark):
    baseline_df = curve(spark, 0, 0, 1, 2)
    current_df = curve(spark, -0.0, 2, 2, 2)
    assert monthly_drift(baseline_df, current_df, ["portfolio"]).first() == (
        "portfolio",
        day(0),
        4,
        4,
        0.5,
    )
    assert monthly_drift(baseline_df.limit(0), current_df, ["portfolio"]).first()[
        2:
    ] == (0, 4, None)
