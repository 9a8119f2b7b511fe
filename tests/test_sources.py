"""Tests for files and stores: round trips, schema validation and failure recovery."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_column
from tickerloom.errors import MissingColumnError
from tickerloom.operators.prices import normalize_bars
from tickerloom.sources import catalog
from tickerloom.sources.tables import read_output, write_csv, write_parquet
from tickerloom.sources.versions import list_superseded_versions


def make_key_value_df(spark, **values):
    return spark.createDataFrame(
        list(values.items()), "key string, value int"
    ).coalesce(1)


@pytest.mark.parametrize(
    ("table", "absent"),
    [
        (catalog.CONSTITUENTS, "symbol"),
        (catalog.CONSTITUENTS, "sector"),
        (catalog.DAILY_BARS, "bar_date"),
        (catalog.INDEX_BARS, "close_raw"),
    ],
)
def test_read_error_names_missing_column(spark, tiny_dir, tmp_path, table, absent):
    table.read(spark, tiny_dir).drop(absent).write.parquet(table.path(str(tmp_path)))
    with pytest.raises(MissingColumnError, match=absent):
        table.read(spark, str(tmp_path))


def test_output_is_replaced_only_after_successful_write(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours to remove")
    write_parquet(make_key_value_df(spark, a=1), str(tmp_path))
    write_parquet(make_key_value_df(spark, b=2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_parquet(
            make_key_value_df(spark, c=3).filter(F.raise_error("stopped").isNull()),
            str(tmp_path),
        )
    assert read_output(spark, str(tmp_path)).collect() == [("b", 2)]
    assert list_superseded_versions(spark, str(tmp_path)) == [
        str(tmp_path / "v00000001")
    ]
    assert (tmp_path / "notes.txt").exists()


def test_normalize_accepts_vendor_headers_and_is_idempotent(spark):
    vendor_df = spark.createDataFrame(
        [("A", "2020-01-02 00:00:00", 2.0, None), ("A", "2020-01-01", 1.0, 0.5)],
        "Ticker string, Date string, Close double, `Adj Close` double",
    )
    normalized_df = normalize_bars(vendor_df)
    assert collect_column(normalized_df, "close") == [0.5, None]
    assert_same_rows(normalize_bars(normalized_df), normalized_df)
    with pytest.raises(MissingColumnError, match="close_raw"):
        normalize_bars(vendor_df.select("Ticker", "Date"))
