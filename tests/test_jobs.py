"""Tests for reports and end-to-end runs: outputs, input validation and failure recovery."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pytest import approx

from tests.helpers import collect_column, day
from tickerloom.__main__ import main
from tickerloom.jobs import reports
from tickerloom.jobs.training import TrainingConfig
from tickerloom.operators.performance import compute_performance_metrics
from tickerloom.operators.portfolio import equity_curve
from tickerloom.sources.tables import read_output


@pytest.fixture
def curve(spark):
    daily_returns = spark.createDataFrame(
        [(day(1), 0.1), (day(0), -0.5)], ["bar_date", "daily_return"]
    )
    return equity_curve(daily_returns)


def read_files(directory: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_first_day_loss_does_not_count_as_drawdown(curve):
    assert collect_column(curve, "portfolio") == approx([50_000, 55_000])
    assert collect_column(curve, "drawdown") == [0, 0]
    assert compute_performance_metrics(curve).first().max_dd == 0


def test_curve_csv_has_header_and_is_sorted_by_date(spark, curve, tmp_path):
    reports.CURVE.write(curve, str(tmp_path))
    (part_file,) = Path(reports.CURVE.path(str(tmp_path))).glob("*/*.csv")
    dates = [line.split(",")[0] for line in part_file.read_text().splitlines()]
    assert dates == ["bar_date", "2020-01-01", "2020-01-02"]
    assert reports.CURVE.read(spark, str(tmp_path)).collect() == curve.collect()


def test_dashboard_requires_committed_curve_but_not_benchmark(spark, curve, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        reports.write_dashboard_data(spark, output_dir)
    reports.CURVE.write(
        curve.withColumn("strategy_cumulative", curve.daily_return), output_dir
    )
    reports.write_dashboard_data(spark, output_dir)
    dashboard_df = reports.DASHBOARD_DATA.read(spark, output_dir)
    assert collect_column(dashboard_df, "strategy_cumulative") == approx([1, -0.2])
    assert collect_column(dashboard_df, "benchmark_cumulative") == [None, None]
    Path(reports.CURVE.path(output_dir), "v00000001", "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        reports.write_dashboard_data(spark, output_dir)


def test_dashboard_metrics_are_not_written_without_both_inputs(spark, curve, tmp_path):
    output_dir = str(tmp_path)
    reports.METRICS.write(compute_performance_metrics(curve), output_dir)
    assert not reports.write_dashboard_metrics(spark, output_dir)
    empty_df = curve.withColumnRenamed("portfolio", "benchmark_cumulative").limit(0)
    reports.BENCHMARK_CURVE.write(empty_df, output_dir)
    assert not reports.write_dashboard_metrics(spark, output_dir)
    assert not Path(reports.DASHBOARD_METRICS.path(output_dir)).exists()


def test_cli_runs_with_custom_universe(spark, awkward_dir, tmp_path):
    (tmp_path / "mine.csv").write_text("ticker\nAA\nUNKNOWN\n")
    main(
        [
            *(
                "--data-dir",
                awkward_dir,
                "--output-dir",
                str(tmp_path),
                "--signals",
                "forest",
            ),
            *(
                "--universe-source",
                "custom",
                "--custom-file",
                str(tmp_path / "mine.csv"),
            ),
            *(
                "--end",
                "2010-03-01",
                "--evaluate-on",
                "test",
                "--benchmark-symbol",
                "ixbroad",
            ),
        ]
    )
    predictions = read_output(spark, str(tmp_path / "predictions"))
    assert set(collect_column(predictions, "ticker")) == {"AA"}
    dates = collect_column(predictions, "bar_date")
    dashboard_df = reports.DASHBOARD_DATA.read(spark, str(tmp_path))
    assert collect_column(dashboard_df, "bar_date") == dates[int(len(dates) * 0.85) :]
