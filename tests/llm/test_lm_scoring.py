"""Tests for the GRU language model and document scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm.corpora import (
    assert_adds_columns,
    collect_by_id,
    make_corpus,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)
from tickerloom.llm.gru import GruNetwork, NetworkShape
from tickerloom.llm.lm_scoring import LMTrainingConfig, score_documents

TINY_SHAPE = NetworkShape(classes=3, members=4, hidden=5)


@pytest.fixture
def network():
    initial_network = GruNetwork.initial(TINY_SHAPE, 0, np.ones(TINY_SHAPE.units))
    return GruNetwork(
        TINY_SHAPE,
        0,
        np.random.default_rng(7).normal(0, 0.5, len(initial_network.flat)),
    )


def reference_log_prob(network: GruNetwork, tokens) -> float:
    """Compute the log probability of one token sequence using the standard GRU equations."""
    weights = {name: values.astype(float) for name, values in network.weights.items()}
    state = np.zeros(network.shape.hidden)
    prev_token = network.end
    log_prob = 0.0
    for token in tokens:
        input_proj = (
            weights["input"] @ np.append(weights["embedding"][:, prev_token], 1)
        ).reshape(3, -1)
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(token, network.shape.members)
        for layer, target in (
            (weights["class"], class_id),
            (weights["member"][class_id], member_id),
        ):
            logits = layer @ np.append(state, 1)
            log_prob += logits[target] - np.log(np.exp(logits).sum())
        prev_token = token
    return log_prob


def test_hidden_state_carries_across_windows(network):
    offsets = np.cumsum([0, 3, 1, 10_000, 40, 700])
    tokens = np.random.default_rng(8).integers(
        1, TINY_SHAPE.units, offsets[-1], np.uint16
    )
    expected = [
        reference_log_prob(network, seq) for seq in np.split(tokens, offsets[1:-1])
    ]
    assert network.log_likelihoods(tokens, offsets) == approx(expected, rel=1e-5)


def test_factored_softmax_sums_to_one(network):
    tokens = np.arange(TINY_SHAPE.units, dtype=np.uint16)
    assert np.exp(
        network.log_likelihoods(tokens, np.arange(TINY_SHAPE.units + 1))
    ).sum() == approx(1)


def test_gradient_matches_finite_differences(network):
    sequences = [[3, 7, 0], [5, 11, 0], [2, 2, 9, 4, 1, 0]]
    targets = np.array([sequences[0] + sequences[1], sequences[2]], np.uint16).T.copy()
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, network.empty_state(2)
    )

    def loss(params: np.ndarray) -> float:
        return (
            -sum(
                reference_log_prob(GruNetwork(TINY_SHAPE, 0, params), seq)
                for seq in sequences
            )
            / targets.size
        )

    perturbations = np.eye(len(gradient)) / 256
    numerical_gradient = [
        128 * (loss(network.flat + delta) - loss(network.flat - delta))
        for delta in perturbations
    ]
    assert gradient == approx(numerical_gradient, abs=1e-4)


def test_token_counts_are_exact_and_model_learns_word_order(spark):
    shuffled = generate_text(1000, 200).split()
    random.Random(9).shuffle(shuffled)
    rows = [
        (n, f"{generate_text(n, 200)} RARE{n % 150}") for n in range(300)
    ] + make_edge_case_rows()
    rows += [
        (1000, generate_text(1000, 200)),
        (1010, " ".join(shuffled)),
        (1020, "never seen"),
    ]
    docs = make_corpus(spark, rows)
    config = LMTrainingConfig(
        NetworkShape(16, 16), shard_tokens=20_000, growth=2, first_steps=200, steps=100
    )
    scored = score_documents(docs, F.col("doc_id") % 10 != 0, config)
    assert_adds_columns(
        scored, docs, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

    counts = Counter(
        token
        for n, text in rows
        if n and n % 10
        for token in [*split_lowercase_words(text), ""]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    results = scored.collect()
    assert len(results) == len(rows)
    for row in results:
        train_counts = [
            counts[token] for token in [*split_lowercase_words(row.text), ""]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(train_counts),
            sum(map(bool, train_counts)),
        )
        assert row.train_tokens == counts.total() and -math.inf < row.score < 0
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in train_counts
        )
        assert row.base_score == approx(base_score, rel=1e-9)
    gains = {row.doc_id: (row.score - row.base_score) / row.n_tokens for row in results}
    assert gains[1000] > 0.3 and gains[1010] < 0


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    scored = score_documents(
        make_corpus(spark, rows), F.lit(False), LMTrainingConfig(TINY_SHAPE)
    )
    assert collect_by_id(scored, "n_known", "train_tokens", "base_score", "score") == {
        n: approx((0, 0, 0, -3 * math.log10(TINY_SHAPE.units))) for n, _ in rows
    }
