"""Tests that shuffle size, disk usage and data sent to one process stay small as tables grow."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests.helpers import assert_same_rows, day
from tickerloom.jobs import training
from tickerloom.models.classifiers import Tree
from tickerloom.operators import distributions
from tickerloom.operators.distributions import monthly_drift
from tickerloom.operators.indicators import LABEL
from tickerloom.operators.positions import with_next_return
from tickerloom.operators.training_data import design_matrix
from tickerloom.plans import all_queries, inputs
from tickerloom.sources import tables

INPUT_COLUMNS = [f"x{n}" for n in range(9)]
N_ROWS = 3000


@pytest.fixture(scope="module")
def noisy(spark):
    """Return 600 days of five tickers, labelled by a noisy function of three features."""
    return spark.range(N_ROWS, numPartitions=2).selectExpr(
        "string(id % 5) AS ticker",
        f"date_add(DATE '{day(0)}', int(id / 5)) AS bar_date",
        *[f"hash(id, '{name}') / 1e9D AS {name}" for name in INPUT_COLUMNS],
        f"int(x0 + x1 * x2 + hash(id) / 1e9D > 1) AS {LABEL}",
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def spy_on(monkeypatch, target, name: str) -> list[tuple]:
    """Wrap a function in a pass-through spy and return a live list of each call's positional args."""
    calls, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def test_fit_materializes_only_binned_rows(noisy, monkeypatch):
    checkpoint_calls = spy_on(monkeypatch, type(noisy), "checkpoint")
    unpersist_calls = spy_on(monkeypatch, type(noisy), "unpersist")
    repartition_calls = spy_on(monkeypatch, type(noisy), "repartition")
    training.fit_model(noisy, Tree(2), training.TrainingConfig(INPUT_COLUMNS))
    assert len(unpersist_calls) == 1 and not any(
        "x0" in df.columns for df, *_ in checkpoint_calls
    )
    assert [dict(df.dtypes)["bins"] for df, *_ in repartition_calls] == ["binary"]


def test_shuffle_free_imputation_rejects_unsorted_rows(noisy):
    with pytest.raises(Exception, match="in order"):
        design_matrix(noisy, INPUT_COLUMNS, in_order=True).collect()


def test_drift_downsamples_large_months_within_tolerance(spark):
    def make_squared_values(n_rows: int, shift: float):
        value_expr = f"pow(id * 7919 % {n_rows} / {n_rows} + {shift}, 2) AS x"
        return spark.range(n_rows, numPartitions=1).selectExpr(
            f"DATE '{day(0)}' bar_date", value_expr
        )

    drift = monthly_drift(
        make_squared_values(150_001, 0), make_squared_values(40_001, 0.25), ["x"]
    )
    assert "MapInArrow" in get_executed_plan(drift)
    assert drift.collect() == [
        ("x", day(0), 150_001, 40_001, pytest.approx(0.25, abs=0.004))
    ]


def test_tables_are_written_with_zstd_compression(noisy, tmp_path):
    assert_same_rows(tables.write_parquet(noisy, str(tmp_path)), noisy)
    assert {path.suffixes[-2] for path in tmp_path.rglob("*.parquet")} == {".zstd"}


def test_write_cleans_up_shuffle_files(spark, noisy, tmp_path):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    tables.write_parquet(noisy.repartition("ticker"), str(tmp_path)).collect()
    assert list_shuffle_files() <= files_before


def detect_imputation_shuffles(
    spark, monkeypatch, query_name: str, data_dir: str
) -> list[bool]:
    """Return whether each design matrix the query persists uses a window to impute missing values."""
    persist_calls = spy_on(monkeypatch, type(spark.range(0)), "persist")
    all_queries()[query_name](spark, data_dir)
    return [
        "windowspecdefinition(ticker" in get_executed_plan(df)
        for df, _ in persist_calls
    ]


@pytest.mark.parametrize(
    "share, expected", [(0, -999), (0.5, 0), (0.75, 500), (1, 1000)]
)
def test_exact_quantile_ranks_only_nearby_values(spark, monkeypatch, share, expected):
    values = spark.range(-1000, 1001).selectExpr("double(nullif(id, -1000)) AS x")
    running_totals_calls = spy_on(monkeypatch, distributions, "with_running_totals")
    assert distributions.exact_quantile(values, "x", share) == expected
    assert running_totals_calls[0][0].count() < 100
