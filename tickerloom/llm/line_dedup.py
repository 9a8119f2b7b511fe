"""Corpus-wide deduplication of line sequences, using only built-in DataFrame functions.

Each text is scanned with a sliding window, three lines by default. The first occurrence of a window
in the corpus is kept, and lines covered by any later occurrence are removed. Only hashes are
grouped, with a map-side partial minimum, so a passage that appears in every document shuffles just
one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.documents import (
    DOC_KEY,
    join_results,
    select_keyed_texts,
    bind_once,
)
from tickerloom.operators.joins import join_aggregate
from tickerloom.sources.workspace import materialize_to_parquet

_WHITESPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate line windows from `text` and add the zero-based `removed_lines`.

    Lines are split on line feeds and trimmed before comparison. Blank lines do not count towards a
    window and are removed only if they fall inside a removed window. Occurrences are ordered by
    `doc_id`, then line number, so duplicates within a document are also removed. NULL texts and
    texts with fewer than `window_size` lines are unchanged. Duplicate rows are treated as one
    document and are not deduplicated against each other.
    """
    if window_size < 1:
        raise ValueError("a window holds at least one line")
    windows = materialize_to_parquet(
        _hash_line_windows(select_keyed_texts(docs), window_size), "line-windows"
    )
    position = F.struct(
        F.col(f"{DOC_KEY}.doc_id").isNull().alias("no_id"), DOC_KEY, "first_line"
    )
    duplicates = (
        windows.groupBy("fingerprint")
        .agg(F.min(position).alias("original"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    covered_lines = F.flatten(F.collect_set(F.sequence("first_line", "last_line")))
    removals = (
        join_aggregate(windows, duplicates, "fingerprint")
        .filter(position != F.col("original"))
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.array_distinct(covered_lines)).alias("removed_lines"))
    )
    text = F.col("text")
    removed_lines = F.col("removed_lines")
    return join_results(docs, removals).withColumns(
        {
            "text": F.when(removed_lines.isNull(), text).otherwise(
                _remove_lines(text, removed_lines)
            ),
            "removed_lines": F.coalesce(removed_lines, F.array()),
        }
    )


def _hash_line_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window with its document key, line range and 128-bit fingerprint."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_WHITESPACE))
        hashed_line = F.struct(
            line_number.alias("number"), F.xxhash64(trimmed).alias("hash")
        )
        return F.when(trimmed != "", hashed_line)

    def build_windows(lines: Column) -> Column:
        def build_window(line: Column, start: Column) -> Column:
            hashes = [lines[start + offset]["hash"] for offset in range(window_size)]
            halves = [
                F.xxhash64(F.lit(half), *hashes).alias(half) for half in ("high", "low")
            ]
            return F.struct(
                F.struct(*halves).alias("fingerprint"),
                line["number"].alias("first_line"),
                lines[start + window_size - 1]["number"].alias("last_line"),
            )

        n_windows = F.greatest(F.size(lines) - window_size + 1, F.lit(0))
        return F.transform(F.slice(lines, 1, n_windows), build_window)

    lines = F.array_compact(F.transform(F.split("text", "\n"), hash_line))
    return texts.select(DOC_KEY, F.inline(bind_once(lines, build_windows)))


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return bind_once(F.split(text, "\n"), join_remaining_lines)
