"""Tests that approximate aggregates and numerical solutions stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from tests.helpers import assert_same_rows, run_sql
from tickerloom.operators.costs import break_even_cost
from tickerloom.plans import (
    backtests,
    backtests_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_monthly_ranking_metrics(spark, data_dir):
    exact = run_sql(evaluation_sql.MONTHLY_RANKING_METRICS, data_dir)
    assert_same_rows(
        evaluation.ranking_metrics_approx(spark, data_dir), exact, tolerance=0.005
    )


def test_monthly_ticker_counts(spark, data_dir):
    key_columns = ["model_name", "month_start"]
    exact = (
        run_sql(evaluation_sql.MONTHLY_TICKER_COUNTS, data_dir)
        .to_pandas()
        .set_index(key_columns)
    )
    estimated = (
        evaluation.held_tickers_approx(spark, data_dir)
        .toPandas()
        .set_index(key_columns)
    )
    exact = exact.sort_index()
    estimated = estimated.sort_index()
    assert ((estimated - exact).abs() <= np.maximum(2, 0.05 * exact)).all(axis=None)
    assert (estimated == 0).equals(exact == 0)


def test_monthly_return_quantiles(spark, data_dir):
    labels = run_sql(features_sql.FORWARD_RETURN_LABEL, data_dir).to_pandas().dropna()
    labels_by_month = dict(
        list(labels.groupby([date.replace(day=1) for date in labels.bar_date]))
    )
    estimates = features.forward_return_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(labels_by_month)
    for row in estimates:
        values = np.sort(labels_by_month[row.month_start].future_5d_ret)
        assert (row.n_returns, row.n_positive) == (len(values), (values > 0.02).sum())
        for percentile in (5, 25, 50, 75, 95):
            ranks = np.flatnonzero(values == row[f"p{percentile:02d}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_growth_factor_is_one_at_break_even_cost(spark, data_dir):
    watchlists = (
        run_sql(backtests_sql.WATCHLIST_DAILY_TURNOVER, data_dir)
        .to_pandas()
        .groupby("list_id")
    )
    results = backtests.break_even_cost(spark, data_dir).collect()
    assert len(results) == len(watchlists) and any(
        row.break_even_bps for row in results
    )

    def compute_growth(list_id: int, cost_bps: float) -> float:
        daily = watchlists.get_group(list_id)
        return (
            (1 + daily.gross_return - daily.turnover * cost_bps / 10_000)
            .clip(lower=0)
            .prod()
        )

    for list_id, gross_growth, cost_bps in results:
        assert gross_growth == approx(compute_growth(list_id, 0))
        if gross_growth <= 1:
            assert cost_bps == 0
        else:
            assert (
                compute_growth(list_id, cost_bps - 1e-6)
                > 1
                >= compute_growth(list_id, cost_bps + 1e-6)
            )


def test_break_even_cost_is_null_when_no_cost_offsets_gain(spark):
    daily = spark.sql(
        "SELECT DATE '2020-01-01' AS bar_date, 2e0 AS gross_return, 1e0 AS turnover"
    )
    assert break_even_cost(daily).collect() == [(3.0, None)]
