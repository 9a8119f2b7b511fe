"""CSV reports: portfolio curves, benchmark comparisons and dashboard tables.

Every job supports a single portfolio, or multiple portfolios if the curves have a `portfolio_id`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.operators.benchmark import (
    DEFAULT_BENCHMARK,
    align_with_benchmark,
    compare_with_benchmark,
)
from tickerloom.operators.dashboard import dashboard_curves, dashboard_metrics
from tickerloom.sources import schemas
from tickerloom.sources.tables import cluster_for_write, read_csv, write_csv
from tickerloom.sources.versions import get_current_version_path
from tickerloom.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

PORTFOLIO_ID = "portfolio_id"


def get_portfolio_key(df: DataFrame) -> list[str]:
    """Return the portfolio key columns, or an empty list if `df` has no `portfolio_id`."""
    return [PORTFOLIO_ID] if PORTFOLIO_ID in df.columns else []


@dataclass(frozen=True)
class Report:
    """A directory of CSV files with a declared schema, sorted by `order` within each portfolio."""

    name: str
    schema: StructType
    order: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def path(self, output_dir: str) -> str:
        """Return the report's path under `output_dir`."""
        return f"{output_dir}/{self.name}"

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Overwrite the report with the columns of `df` that are in the report schema."""
        df = df.select(*[name for name in self.schema.names if name in df.columns])
        output_df = (
            cluster_for_write(df, get_portfolio_key(df), self.order)
            if self.order
            else df
        )
        write_csv(output_df, self.path(output_dir))

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the report, raising `FileNotFoundError` if it is missing or incomplete."""
        version_path = get_current_version_path(spark, self.path(output_dir))
        return read_csv(
            spark, version_path, self.schema, (PORTFOLIO_ID, *self.optional)
        )

    def read_if_there(self, spark: SparkSession, output_dir: str) -> DataFrame | None:
        """Read the report, or log a warning and return None if it is missing or incomplete."""
        try:
            return self.read(spark, output_dir)
        except FileNotFoundError as error:
            logger.warning("%s; going on without it", error)
            return None


_DERIVED_COLUMNS = ("daily_return", "strategy_cumulative", "drawdown", "cagr_to_date")

CURVE = Report(
    "portfolio_curve", schemas.CURVE_REPORT, ("bar_date",), optional=_DERIVED_COLUMNS
)
METRICS = Report("portfolio_metrics", schemas.METRICS_REPORT)
BENCHMARK_CURVE = Report(
    "benchmark_curve",
    schemas.BENCHMARK_CURVE_REPORT,
    ("bar_date",),
    optional=("symbol",),
)
COMPARISON = Report("benchmark_comparison", schemas.COMPARISON_REPORT)
RELATIVE_RISK = Report("benchmark_relative_risk", schemas.RELATIVE_RISK_REPORT)
DASHBOARD_DATA = Report(
    "dashboard_data", schemas.DASHBOARD_DATA, ("bar_date",), optional=_DERIVED_COLUMNS
)
DASHBOARD_METRICS = Report("dashboard_metrics", schemas.DASHBOARD_METRICS)


def write_benchmark_reports(
    index_bars: DataFrame, output_dir: str, symbol: str = DEFAULT_BENCHMARK
) -> None:
    """Compare the stored curves with an index and write its aligned curves and the comparison."""
    curves = CURVE.read(index_bars.sparkSession, output_dir)
    key_columns = get_portfolio_key(curves)
    aligned = checkpoint(align_with_benchmark(curves, index_bars, symbol, key_columns))
    if aligned.isEmpty():
        logger.warning("The benchmark %s has no bars on the portfolios' dates", symbol)
    comparison = compare_with_benchmark(curves, aligned, key_columns)
    for report, df in ((BENCHMARK_CURVE, aligned), (COMPARISON, comparison)):
        report.write(df.withColumn("symbol", F.lit(symbol)), output_dir)


def write_dashboard_data(spark: SparkSession, output_dir: str) -> None:
    """Write the stored portfolio curves (required) joined with the benchmark curve (optional)."""
    curves = CURVE.read(spark, output_dir)
    benchmark = BENCHMARK_CURVE.read_if_there(spark, output_dir)
    DASHBOARD_DATA.write(
        dashboard_curves(curves, benchmark, get_portfolio_key(curves)), output_dir
    )


def write_dashboard_metrics(spark: SparkSession, output_dir: str) -> bool:
    """Write the stored metrics with the benchmark's growth, returning True on success.

    Skip the write and return False if either input is missing or empty.
    """
    metrics = METRICS.read_if_there(spark, output_dir)
    benchmark = BENCHMARK_CURVE.read_if_there(spark, output_dir)
    if metrics is None or benchmark is None or metrics.isEmpty() or benchmark.isEmpty():
        return False
    combined = dashboard_metrics(metrics, benchmark, get_portfolio_key(metrics))
    DASHBOARD_METRICS.write(combined, output_dir)
    return True
