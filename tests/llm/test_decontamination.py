"""Tests for detecting benchmark contamination with spaced seeds."""

from __future__ import annotations

import itertools
import random

import pytest

from tests.llm.corpora import (
    assert_adds_columns,
    collect_by_id,
    replace_words,
    make_corpus,
    make_edge_case_rows,
)
from tickerloom.llm.decontamination import SpacedSeeds, find_benchmark_overlaps

BENCHMARK_ITEM = " ".join(f"w{n}" for n in range(15))


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def has_overlap(words: list[str], item: list[str]) -> bool:
    for shift in range(-len(item), len(words)):
        matches = [
            0 <= shift + n < len(words) and words[shift + n] == word
            for n, word in enumerate(item)
        ]
        if any(sum(matches[start : start + 15]) >= 12 for start in range(len(item))):
            return True
    return False


def test_tolerates_three_substitutions_but_not_four(spark):
    cases = [
        positions
        for count in (3, 4)
        for positions in itertools.combinations(range(15), count)
    ]
    docs = make_corpus(
        spark,
        [
            (n, f"so {replace_words(BENCHMARK_ITEM, positions)} on")
            for n, positions in enumerate(cases)
        ],
    )
    actual = collect_by_id(
        find_benchmark_overlaps(docs, benchmark(spark, [(1, BENCHMARK_ITEM)])),
        "contaminated",
    )
    assert actual == {n: len(positions) == 3 for n, positions in enumerate(cases)}


def test_matches_brute_force_alignment(spark, many_partitions):
    rng = random.Random(3)
    texts = [rng.choices("abc", k=30) for _ in range(123)]
    items = list(enumerate(texts[:3]))
    rows = list(enumerate(texts[3:]))
    flagged = find_benchmark_overlaps(
        make_corpus(spark, [(n, " ".join(words)) for n, words in rows]),
        benchmark(spark, [(n, " ".join(words)) for n, words in items]),
    )
    actual = {
        n: {overlap.item_id for overlap in overlaps}
        for n, overlaps in collect_by_id(flagged, "overlaps").items()
    }
    assert actual == {
        n: {item_id for item_id, item in items if has_overlap(words, item)}
        for n, words in rows
    }
    assert 10 < sum(map(bool, actual.values())) < 110


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    short_item = "one two three four five six seven eight"
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, short_item),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    rows = [
        (1, f"Quote: «x» {BENCHMARK_ITEM.upper().replace(' ', ', ')}!"),
        (2, f"{short_item} nine"),
    ]
    rows += [
        (3, replace_words(short_item, [7])),
        (4, "two words"),
        *make_edge_case_rows(),
    ]
    docs = make_corpus(spark, rows)
    flagged = find_benchmark_overlaps(docs, benchmark(spark, items))
    assert_adds_columns(flagged, docs, "contaminated", "overlaps")
    results = flagged.collect()
    assert len(results) == len(rows)
    assert {
        row.doc_id: row.overlaps for row in results if row.contaminated or row.overlaps
    } == {
        1: [(1, 2, 16)],
        2: [(None, 0, 7)],
    }


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_empty_tables(spark, rows, items):
    flagged = find_benchmark_overlaps(make_corpus(spark, rows), benchmark(spark, items))
    assert collect_by_id(flagged, "contaminated") == {
        doc_id: False for doc_id, _ in rows
    }


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))
