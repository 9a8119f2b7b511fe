"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import datetime
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.sources import schemas

FIRST_DAY = datetime.date(2020, 1, 1)


def day(offset: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(days=offset)


def bars_from_closes(spark, **closes) -> DataFrame:
    """Build daily bars on consecutive days, with all five price columns set to the given close."""
    rows = [
        (ticker, day(offset), *[None if close is None else float(close)] * 5, 100)
        for ticker, series in closes.items()
        for offset, close in enumerate(series)
    ]
    return spark.createDataFrame(rows, schemas.DAILY_BARS)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in df.orderBy(*(order_by or ["bar_date"])).collect()]


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that column names, types and rows match, ignoring row order. NULL differs from NaN."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if not pa.types.is_floating(left.type):
            assert left.equals(right), f"{name} differs"
            continue
        assert left.is_null().equals(right.is_null()), f"{name} is NULL on other rows"
        np.testing.assert_allclose(
            left.drop_null().to_numpy(),
            right.drop_null().to_numpy(),
            rtol=1e-9,
            atol=tolerance,
            equal_nan=False,
            err_msg=name,
        )


def _sort_table(data) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
