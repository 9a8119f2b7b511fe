"""The corpus contract shared by all operators, and helpers for joining results back to a corpus.

A corpus is a DataFrame with an integer `doc_id` and a `text`. Unless an operator says otherwise:

- NULL text is treated as empty. Texts are never truncated.
- A document is identified by its `doc_id` and text. NULL is a valid id and sorts last, and rows
  with the same id but different text are different documents.
- Every input row produces one output row, so duplicate rows get identical results.
- Other columns pass through, except that a result overwrites a column of the same name.
- An empty corpus produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = "document"
DOC_KEY_FIELD = f"{DOC_KEY} struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    """Return the `text` column with NULL replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return the document join key. It is never NULL, so joins on it do not drop rows."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `DOC_KEY` and `text` to avoid name collisions with an operator's columns."""
    return docs.select(document_key().alias(DOC_KEY), text_or_empty().alias("text"))


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not exist in `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` onto `docs`. `results` must have at most one row per `DOC_KEY`."""
    join_key = unique_column_name(docs, DOC_KEY)
    result_columns = [name for name in results.columns if name != DOC_KEY]
    keyed_docs = docs.withColumn(join_key, document_key()).drop(*result_columns)
    return keyed_docs.join(
        results.withColumnRenamed(DOC_KEY, join_key), join_key, "left"
    ).drop(join_key)


def with_struct_fields(
    docs: DataFrame, result: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the named fields of the struct `result` as columns."""
    temp_column = unique_column_name(docs, "result")
    fields = {name: F.col(temp_column)[name] for name in field_names}
    return docs.withColumn(temp_column, result).withColumns(fields).drop(temp_column)


def is_held_out(folds: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string is divisible by `folds`. NULL is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def join_labels(docs: DataFrame, labels: DataFrame, max_docs: int | None) -> DataFrame:
    """Inner join `doc_id` and `text` with `labels`, which must have one row per `doc_id`.

    If `max_docs` is set, broadcast a deterministic sample of that many labels to avoid shuffling
    the text.
    """
    if max_docs is not None:
        labels = F.broadcast(
            labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
        )
    return docs.select("doc_id", text_or_empty().alias("text")).join(labels, "doc_id")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return F.transform(F.array(value), func)[0]
