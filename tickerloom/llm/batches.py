"""Helpers for processing corpus text with NumPy in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.arrays import from_binary_array, iter_segment_slices
from tickerloom.llm.documents import text_or_empty

# Bytes of text per NumPy block. Intermediate arrays use tens of times as much memory.
BLOCK_BYTES = 2**19
# Spark's batch buffers grow by doubling, so keep the batch size just below a power of two.
BATCH_BYTES = 7 * 2**19
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Executors hold several copies of each in-flight batch off-heap, where they cannot spill.
    Block-wise processing gains nothing from Spark's much larger default.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_CONF)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of name to NumPy or Arrow column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def split_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with at most `max_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        for row_slice in iter_segment_slices(
            from_binary_array(batch["text"])[1], max_bytes
        ):
            yield batch[row_slice]


def coalesce_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches like `split_text_blocks`, then coalesce small blocks, preserving row order."""

    def concat_blocks(blocks: list[pa.RecordBatch]) -> pa.RecordBatch:
        [batch] = pa.Table.from_batches(blocks).combine_chunks().to_batches()
        return batch

    pending, n_bytes = [], 0
    for block in split_text_blocks(batches, max_bytes):
        if pending and n_bytes + block.nbytes > max_bytes:
            full_block = concat_blocks(pending)
            pending = []
            n_bytes = 0
            yield full_block
        pending.append(block)
        n_bytes += block.nbytes
    if pending:
        yield concat_blocks(pending)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each size-bounded block of `df` to any number of rows. `text` must not be NULL."""
    return map_batches(
        df, lambda batches: map(func, split_text_blocks(batches, max_bytes)), schema
    )


def map_text_column(
    func: Callable[[pa.Array], Iterable[pa.Array]],
    result_type: str,
    max_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute a column by applying `func` to size-bounded blocks of `text`.

    `func` must yield arrays that together contain one value per input row.
    """

    @F.arrow_udf(result_type)
    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_segment_slices(
                from_binary_array(texts)[1], max_bytes
            ):
                yield from func(texts[row_slice])

    return apply_to_blocks(text_or_empty())
