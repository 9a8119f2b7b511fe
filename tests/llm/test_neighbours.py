"""Tests for nearest-neighbour search with vantage-point trees."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pytest import approx

from tickerloom.llm.neighbours import DEFAULT_RELAXATION, VantageIndex
from tickerloom.llm.vp_tree import VantagePointTree


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def brute_force_knn(
    vectors: np.ndarray, query_id: int, k: int = 5
) -> list[tuple[int, float]]:
    norms = np.sqrt((vectors**2).sum(axis=1))
    cosines = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
    ranking = [n for n in np.argsort(-cosines, kind="stable").tolist() if n != query_id]
    return [(n, cosines[n]) for n in ranking[:k]]


@pytest.mark.parametrize("dimension", [4, 16, 64])
def test_relaxation_trades_recall_for_fewer_comparisons(dimension):
    vectors = np.random.default_rng(11).normal(size=(4000, dimension))
    query_ids = np.arange(0, 4000, 40)
    tree = VantagePointTree.build(np.arange(4000), vectors, leaf_size=32)
    ground_truth = [
        [n for n, _ in brute_force_knn(vectors, query_id)] for query_id in query_ids
    ]
    factors = 1.0, DEFAULT_RELAXATION, 20.0
    exact, default, aggressive = (
        tree.search(query_ids, vectors[query_ids], 5, factor) for factor in factors
    )
    assert exact[0].tolist() == ground_truth
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, default[0])
            ]
        )
        >= 0.95
    )
    assert (
        aggressive[2]
        < default[2]
        <= exact[2]
        <= 4000 * len(query_ids) / (10 if dimension == 4 else 1)
    )


def test_unrelaxed_search_is_exact_across_shards_blocks_and_ties(spark):
    vectors = np.random.default_rng(12).normal(size=(600, 7))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist()))).selectExpr(
        "*", "1 shard", "2 score"
    )
    index = VantageIndex.build(vectors_df, shard_values=1000, leaf_size=8)
    queries = vectors_df.filter("vec_id % 20 = 0")
    assert index.rows.count() == 600 and index.n_shards == 5
    assert (
        max(row["count"] for row in index.rows.groupBy("shard").count().collect()) < 160
    )
    neighbours = sorted(index.search(queries, relaxation=1, block_values=80).collect())
    assert [tuple(row) for row in neighbours] == [
        (query_id, rank, n, approx(cosine, abs=1e-14))
        for query_id in range(0, 600, 20)
        for rank, (n, cosine) in enumerate(brute_force_knn(vectors, query_id), start=1)
    ]
    assert index.recall(queries) >= 0.9


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [(1, [1.0, 0.0]), (2, [-3.0, 0.0]), (2, [-3.0, 0.0]), (None, [1.0, 1.0])]
    vectors_df = make_vectors_df(
        spark, rows + list(enumerate(invalid_vectors, start=3))
    )
    neighbours = VantageIndex.build(vectors_df).search(vectors_df)
    assert sorted(map(tuple, neighbours.collect())) == [
        (1, 1, 2, -1.0),
        (2, 1, 1, -1.0),
    ]


def test_empty_index(spark):
    assert (
        VantageIndex.build(make_vectors_df(spark, []))
        .search(make_vectors_df(spark, [(1, [1.0])]))
        .collect()
        == []
    )
