"""Parquet and CSV I/O with explicit schemas and required-column validation."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tickerloom.errors import require_columns
from tickerloom.sources import files
from tickerloom.sources.versions import get_current_version_path, get_next_version_path

# Use RFC 4180 quoting and preserve whitespace so that strings round-trip unchanged.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty string as NULL unless `nullValue` is a sentinel absent from the data.
UNUSED_NULL_TOKEN = "\x00null\x00"

MIN_TASK_BYTES = 2**20
ROW_GROUP_BYTES = 128 * 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _required_columns(schema: StructType, optional: Collection[str]) -> list[str]:
    return [name for name in schema.names if name not in optional]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets Spark prune it without starting Python workers."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read the columns of `schema`, omitting any `optional` columns missing from the files.

    An explicit schema alone would fill missing columns with NULL, so a footer is checked first.
    """
    file_columns = spark.read.parquet(path).columns
    require_columns(file_columns, _required_columns(schema, optional), path)
    read_schema = StructType([field for field in schema if field.name in file_columns])
    return spark.read.schema(read_schema).parquet(path)


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if its source files at `path` are too small to use all cores.

    Each row group is read by one task, which is a bottleneck when each row explodes into hundreds.
    Large tables already have enough row groups and are returned unchanged.
    """
    size_bytes = files.size_in_bytes(df.sparkSession, path)
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and size_bytes < cores * ROW_GROUP_BYTES
        else df
    )


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version written to `path` by `write_parquet`."""
    return spark.read.parquet(get_current_version_path(spark, path))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in this context.

    The files otherwise remain until driver GC. An explicit session setting takes precedence.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def write_folder(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Write zstd-compressed Parquet to a new directory and clean up the shuffle files."""
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(
            output_dir, partitionBy=list(partition_by) or None, compression="zstd"
        )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a new version of the table at `path` and read that version back."""
    version_path = get_next_version_path(df.sparkSession, path)
    write_folder(df, version_path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        parent_dir, _, file_name = path.rpartition("/")
        escaped_name = re.sub(r"([\\{}\[\]*?,])", r"\\\1", file_name)
        path = f"{parent_dir or '.'}/{{{escaped_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read the columns of `schema` by header name, regardless of their order in the file.

    Inconsistent headers across files and malformed values raise an error.
    """
    header = spark.read.options(**CSV_DIALECT).csv(path).columns
    require_columns(header, _required_columns(schema, optional), path)
    dtypes = {field.name: field.dataType for field in schema}
    read_schema = StructType(
        [StructField(name, dtypes.get(name, StringType())) for name in header]
    )
    has_string_columns = any(field.dataType == StringType() for field in read_schema)
    reader = spark.read.schema(read_schema).options(
        **CSV_DIALECT,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=UNUSED_NULL_TOKEN,
        multiLine=has_string_columns and _needs_multiline(spark, path),
    )
    return reader.csv(path).select(*[name for name in schema.names if name in header])


def _needs_multiline(spark: SparkSession, path: str) -> bool:
    """Return whether values may contain newlines and so require `multiLine` mode.

    That mode makes files unsplittable, which costs nothing for small inputs. Large inputs are
    scanned for a line with unbalanced quotes.
    """
    if files.size_in_bytes(spark, path) <= ROW_GROUP_BYTES:
        return True
    return (
        not spark.read.text(path).filter("regexp_count(value, '\"') % 2 = 1").isEmpty()
    )


def write_csv(df: DataFrame, path: str) -> str:
    """Write a new version of the CSV table at `path`, with headers, and return the version path."""
    version_path = get_next_version_path(df.sparkSession, path)
    df.write.options(**CSV_DIALECT).csv(version_path)
    return version_path


def cluster_for_write(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Repartition `df` so that each `by` group is written to one file, sorted by `order`.

    Intended for groups whose size is bounded by the number of dates. Sorts globally without `by`.
    """
    if not by:
        return df.orderBy(*order)
    return df.repartition(*by).sortWithinPartitions(*by, *order)
