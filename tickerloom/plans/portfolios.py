"""Queries on stored equity curves: performance metrics, benchmarks and dashboard exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs import reports
from tickerloom.operators import benchmark, indicators, portfolio
from tickerloom.operators.benchmark import DEFAULT_BENCHMARK
from tickerloom.operators.performance import (
    drawdown_periods,
    compute_performance_metrics,
)
from tickerloom.operators.prices import DEFAULT_START, DateLike, filter_date_range
from tickerloom.operators.windowing import with_indicators
from tickerloom.plans import inputs
from tickerloom.sources.catalog import INDEX_BARS, PORTFOLIO_VALUES
from tickerloom.sources.tables import empty_table
from tickerloom.sources.workspace import new_run_dir

_PORTFOLIO_KEY = [reports.PORTFOLIO_ID]


def performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total return, CAGR, volatility, Sharpe ratio and max drawdown per portfolio."""
    return compute_performance_metrics(
        _load_returns_on_capital(spark, data_dir), _PORTFOLIO_KEY
    )


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per portfolio and calendar year, resetting cumulative growth each year."""
    returns = _load_returns_on_capital(spark, data_dir).withColumn(
        "calendar_year", F.year("bar_date")
    )
    return compute_performance_metrics(returns, [*_PORTFOLIO_KEY, "calendar_year"])


def ticker_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy-and-hold metrics per ticker as a passive baseline for strategies."""
    returns = with_indicators(inputs.closes(spark, data_dir), indicators.returns([1]))
    return compute_performance_metrics(returns, ["ticker"], "ret_1d")


def curve_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return, rebased growth, drawdown and CAGR to date from portfolio values."""
    returns = portfolio.with_returns_from_values(
        PORTFOLIO_VALUES.read(spark, data_dir), _PORTFOLIO_KEY
    )
    return portfolio.with_curve_statistics(returns, _PORTFOLIO_KEY)


def portfolio_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's drawdown periods with peak, trough, recovery, duration and depth."""
    return drawdown_periods(
        portfolio.filter_finite_values(PORTFOLIO_VALUES.read(spark, data_dir)),
        _PORTFOLIO_KEY,
    )


def benchmark_curve(
    spark: SparkSession, data_dir: str, start: DateLike = DEFAULT_START
) -> DataFrame:
    """Compute the daily return and cumulative growth of each index from `start` onward."""
    return benchmark.index_curves(
        filter_date_range(INDEX_BARS.read(spark, data_dir), start, None)
    )


def curves_align(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Align portfolio and benchmark growth over the same period, keeping only common dates."""
    curves = PORTFOLIO_VALUES.read(spark, data_dir)
    index_bars = INDEX_BARS.read(spark, data_dir)
    return benchmark.align_with_benchmark(curves, index_bars, symbol, _PORTFOLIO_KEY)


def benchmark_all_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio with every index on CAGR, Sharpe ratio and max drawdown."""
    curves = PORTFOLIO_VALUES.read(spark, data_dir)
    index_bars = INDEX_BARS.read(spark, data_dir)
    return benchmark.compare_with_indexes(curves, index_bars, _PORTFOLIO_KEY)


def benchmark_report(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Write a CSV comparing each portfolio with the benchmark on four metrics and read it back."""
    report_dir = _write_curves(spark, data_dir)
    reports.write_benchmark_reports(
        INDEX_BARS.read(spark, data_dir), report_dir, symbol
    )
    return reports.COMPARISON.read(spark, report_dir).drop("symbol")


def benchmark_relative_risk(
    spark: SparkSession,
    data_dir: str,
    symbol: str = DEFAULT_BENCHMARK,
    booked_early: bool = False,
) -> DataFrame:
    """Write each portfolio's beta, excess return and tracking error to CSV and read them back."""
    curves = PORTFOLIO_VALUES.read(spark, data_dir)
    index_bars = INDEX_BARS.read(spark, data_dir)
    risk_metrics = benchmark.relative_risk(
        curves, index_bars, symbol, _PORTFOLIO_KEY, booked_early
    )
    report_dir = new_run_dir(spark, "reports")
    reports.RELATIVE_RISK.write(risk_metrics, report_dir)
    return reports.RELATIVE_RISK.read(spark, report_dir)


def dashboard_curves(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Export portfolio and benchmark growth curves for the dashboard and read them back."""
    report_dir = _write_curves(spark, data_dir)
    reports.BENCHMARK_CURVE.write(curves_align(spark, data_dir, symbol), report_dir)
    reports.write_dashboard_data(spark, report_dir)
    return reports.DASHBOARD_DATA.read(spark, report_dir)


def dashboard_metrics(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Export portfolio metrics and benchmark CAGR for the dashboard and read them back."""
    report_dir = new_run_dir(spark, "reports")
    reports.METRICS.write(performance_metrics(spark, data_dir), report_dir)
    reports.BENCHMARK_CURVE.write(curves_align(spark, data_dir, symbol), report_dir)
    if not reports.write_dashboard_metrics(spark, report_dir):
        return empty_table(spark, reports.DASHBOARD_METRICS.schema)
    return reports.DASHBOARD_METRICS.read(spark, report_dir)


def _load_returns_on_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.with_returns_on_capital(
        PORTFOLIO_VALUES.read(spark, data_dir), _PORTFOLIO_KEY
    )


def _write_curves(spark: SparkSession, data_dir: str) -> str:
    report_dir = new_run_dir(spark, "reports")
    reports.CURVE.write(PORTFOLIO_VALUES.read(spark, data_dir), report_dir)
    return report_dir
