"""Shared storage that lets intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.tables import write_folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    If the setting is missing, local mode falls back to a temporary directory. On a cluster this
    raises an error instead, because executors cannot access each other's local files.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's files."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, preserving partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk in columnar format, and unpersist on exit."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    output_dir = new_run_dir(rows.sparkSession, prefix)
    rows.write.parquet(output_dir, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as compressed Parquet in a new directory that is deleted on exit.

    This uses less disk than `cached` and releases upstream shuffle files immediately. Results
    needed afterwards must be written or checkpointed before the context exits.
    """
    spark = rows.sparkSession
    scratch_dir = new_run_dir(spark, "scratch")
    try:
        write_folder(rows, scratch_dir)
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
