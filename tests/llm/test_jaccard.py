"""Tests for the exact Jaccard similarity join, the count tree index and connected components."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_adds_columns,
    replace_words,
    make_corpus,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)
from tickerloom.llm.components import connected_components
from tickerloom.llm.count_tree import CountTree, build_count_vectors
from tickerloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def brute_force_jaccard(rows, similarity: SimilarityConfig) -> dict:
    """Map each distinct row to its shingle count, component id and number of near duplicates."""
    shingle_sets = {}
    shingle_size = similarity.shingle_words
    for row in rows:
        words = split_lowercase_words(row[1])
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[row] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    neighbours = {
        row: [
            other
            for other, other_shingles in shingle_sets.items()
            if shingles and other != row
            for n_common in [len(shingles & other_shingles)]
            if 100 * n_common
            >= similarity.percent * (len(shingles) + len(other_shingles) - n_common)
        ]
        for row, shingles in shingle_sets.items()
    }

    def find_component_id(row) -> int | None:
        visited, stack = {row}, [row]
        while stack:
            stack += (unvisited := set(neighbours[stack.pop()]) - visited)
            visited |= unvisited
        return min(
            (doc_id for doc_id, _ in visited if doc_id is not None), default=None
        )

    return {
        row: (len(shingles), find_component_id(row), len(neighbours[row]))
        for row, shingles in shingle_sets.items()
    }


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Generate borderline near duplicates, a transitive chain, shared passages and short texts."""
    rng = random.Random(13)
    texts = [
        replace_words(
            generate_text(seed, length),
            rng.sample(range(length), rng.randrange(1 + length // 25)),
        )
        for seed, (length, n_variants) in enumerate(
            [(100, 90), (30, 20), (400, 25), (1500, 10)]
        )
        for _ in range(n_variants)
    ]
    texts += [
        " ".join(generate_text(50, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [f"{generate_text(60, 50)} {generate_text(100 + n, n)}" for n in range(30)]
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(9))) for _ in range(80)]
    return list(zip(rng.sample(range(5000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(tile_sets=20), SimilarityConfig(2, 50)]
)
def test_matches_brute_force_jaccard(spark, similarity):
    boundary_rows = [
        (6001, "a b c d e f g"),
        (6002, "a b c d e f g h"),
        (None, generate_text(9007)),
    ]
    rows = make_near_duplicate_rows() + boundary_rows + make_edge_case_rows()
    docs = make_corpus(spark, rows)
    clustered = find_near_duplicates(docs, similarity)
    assert_adds_columns(
        clustered, docs, "n_shingles", "component_id", "n_links", "is_first"
    )
    results = clustered.collect()
    assert len(results) == len(rows)
    actual = {
        (row.doc_id, row.text): (row.n_shingles, row.component_id, row.n_links)
        for row in results
    }
    assert actual == brute_force_jaccard(rows, similarity)


def test_keeps_one_row_per_duplicate_cluster(spark):
    rows = [
        (3, generate_text(1)),
        (2, generate_text(1).upper().replace("É", "é")),
        (2, generate_text(2)),
        (2, generate_text(2)),
    ]
    docs = make_corpus(
        spark, [*rows, (4, ""), (5, ""), (None, replace_words(generate_text(2), [0]))]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [2, 2, 4, 5]


def test_empty_corpus(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []


def test_count_tree_search_matches_linear_scan():
    rng = np.random.default_rng(14)
    sets = [rng.choice(100, rng.integers(5, 95), replace=False) for _ in range(700)]
    points = build_count_vectors(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    tree = CountTree(points)
    assert len(tree.levels) == 3
    for point in points[:50]:
        is_candidate = 100 * np.minimum(points, point).sum(1) >= 75 * np.maximum(
            points, point
        ).sum(1)
        assert sorted(tree.search(point, 75)) == np.flatnonzero(is_candidate).tolist()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(15).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *[(999, n) for n in range(200, 300)], (500, 500)]
    roots = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    nodes = [*range(100), *range(200, 300), 999]
    assert sorted(roots) == [(node, 0 if node < 100 else 200) for node in nodes]
