"""Tests for sliding-window line deduplication."""

from __future__ import annotations

import random

from tests.llm.corpora import (
    assert_adds_columns,
    collect_by_id,
    make_corpus,
    make_edge_case_rows,
)
from tickerloom.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(rows) -> dict[int, str]:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(non_blank, non_blank[1:], non_blank[2:]):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        cleaned[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return cleaned


def test_matches_sequential_reference(spark, many_partitions):
    rng = random.Random(2)
    lines = ["a", "b", " b\r", "c", "d", "e", "f", "", " "]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(150)]
    assert collect_by_id(
        remove_repeated_lines(make_corpus(spark, rows)), "text"
    ) == reference_line_dedup(rows)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (2, "x\na\nb\n\nc\nd\ny"),
        (None, "a\nb\nc"),
        (3, "a\nb"),
        *[(1, "a\nb\nc\nd")] * 2,
    ]
    cleaned = remove_repeated_lines(make_corpus(spark, rows))
    assert cleaned.count() == 5
    assert collect_by_id(cleaned, "text", "removed_lines") == {
        1: ("a\nb\nc\nd", []),
        2: ("x\ny", [1, 2, 3, 4, 5]),
        3: ("a\nb", []),
        None: ("", [0, 1, 2]),
    }


def test_preserves_edge_case_rows_and_deduplicates_within_long_document(spark):
    docs = make_corpus(
        spark, [*make_edge_case_rows(), (1, "\n".join(["a", "b", "c"] * 30_000))]
    )
    cleaned = remove_repeated_lines(docs)
    assert_adds_columns(cleaned, docs, "removed_lines")
    expected = [*make_edge_case_rows(), (1, "a\nb\nc")]
    actual = [(row.doc_id, row.text) for row in cleaned.collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_corpus(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).collect() == []
