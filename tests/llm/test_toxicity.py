"""Tests for text deobfuscation and toxicity scoring. The insults are synthetic test data."""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.helpers import session_settings
from tests.llm.corpora import (
    SYLLABLES,
    assert_adds_columns,
    collect_by_id,
    make_corpus,
    make_edge_case_rows,
    generate_text,
)
from tickerloom.llm import deobfuscation, noisy_or, toxicity
from tickerloom.llm.toxicity import ToxicityModel
from tickerloom.sources.tables import SHUFFLE_CLEANUP_SETTING

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATION_CASES = {
    "you 1D10T!!": "you idiot!!",
    '"i d i o t", so': '"idiot", so',
    "s.t.u.p.i.d": "stupid",
    "stuuuupiiid": "stupid",
    "1 0 $ 3 r": "loser",
    "w0rth1e$$": "worthless",
    "wor-thless": "worthless",
}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    def make_insult(index: int) -> str:
        return INSULTS[index // 2 % 4] if index % 2 else f"gronk{SYLLABLES[index % 9]}"

    rows = [
        (n, f"{generate_text(n)} {make_insult(n // 4) if n % 4 == 0 else 'good'}")
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
    ]
    return ToxicityModel.fit(
        make_corpus(spark, rows + make_edge_case_rows()), labels(spark, label_rows)
    )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    plain_texts = [
        "",
        "good baba, deki.",
        "in 2024: 3.50 | 1 2 3",
        "é 中文 😀\n\t",
        generate_text(5),
    ]
    restored = model.characters.restore(pa.array([*OBFUSCATION_CASES, *plain_texts]))
    assert restored.to_pylist() == [*OBFUSCATION_CASES.values(), *plain_texts]


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(10)
    words = ["".join(rng.choices("dioot10$!.", k=6)) for _ in range(25)]
    for word, decoded in zip(words, model.characters.decode(words)):
        codes = np.array([*map(ord, word), ord("\n")], np.int32)
        lattice = [
            [
                (chr(code) if code > 0 else "", cost)
                for code, cost in zip(*position)
                if cost < np.inf
            ]
            for position in zip(
                *deobfuscation.build_lattice(codes, np.array([0, len(codes)]))
            )
        ]
        paths = [tuple(zip(*path)) for path in itertools.product(*lattice)]
        candidates = ["".join(chars)[:-1] for chars, _ in paths]
        total_costs = model.characters.word_costs(candidates) + [
            sum(costs) for _, costs in paths
        ]
        assert total_costs[np.array(candidates) == decoded].min() == approx(
            total_costs.min()
        )


def test_unseen_documents_are_scored_on_deobfuscated_text(spark, model):
    toxic_texts = [
        *INSULTS,
        *OBFUSCATION_CASES,
        "gronkvé",
        f"{generate_text(1, 20_000)} idiot",
    ]
    rows = [
        (n, f"{generate_text(500 + n)} {text} {generate_text(n)}")
        for n, text in enumerate(toxic_texts)
    ]
    rows += [(n, generate_text(n)) for n in range(600, 650)] + make_edge_case_rows()
    docs = make_corpus(spark, rows)
    scored_df = model.score(docs)
    assert_adds_columns(scored_df, docs, "toxicity")
    results = scored_df.collect()
    assert len(results) == len(rows) and all(0 <= row.toxicity <= 1 for row in results)
    assert {row.doc_id for row in results if row.toxicity >= 0.5} == set(
        range(len(toxic_texts))
    )
    assert model.score(make_corpus(spark, [])).collect() == []


def test_scores_are_constant_without_labels(spark):
    model = ToxicityModel.fit(make_corpus(spark, []), labels(spark, []))
    scored_df = model.score(make_corpus(spark, [(1, "1d10t"), (2, None)]))
    assert collect_by_id(scored_df, "toxicity") == approx({1: 0.1, 2: 0.1}, abs=0.01)


def test_fit_uses_all_labelled_documents(spark):
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat('note ', id) AS text")
    model = ToxicityModel.fit(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    assert model.base_rate == approx(0.1 / 25_001)


def test_noisy_or_rates_are_independent_of_shard_size(spark, monkeypatch):
    rng = random.Random(3)
    feature_lists = [
        sorted(rng.choices(range(6), k=rng.randrange(4))) for _ in range(300)
    ]
    rows = [
        (0 in feature_ids or rng.random() < 0.1, feature_ids)
        for feature_ids in feature_lists
    ]
    train_df = spark.createDataFrame(rows, "toxic boolean, cues array<int>")
    monkeypatch.setattr(noisy_or, "ITERATIONS", 8)
    rates, base_rate = noisy_or.fit_noisy_or(train_df, 6, 0.1)
    assert rates[0] > 5 * rates[1:].max()
    monkeypatch.setattr(noisy_or, "SHARD_SIGHTINGS", 40)
    assert np.append(*noisy_or.fit_noisy_or(train_df, 6, 0.1)) == approx(
        [*rates, base_rate]
    )


def test_deduplicated_text_is_toxic_if_any_duplicate_is_toxic(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, None),
        (4, ""),
        (5, "c"),
        (None, "d"),
    ]
    labels_df = labels(
        spark, [(1, 0), (2, 1), (3, 0), (4, 0), (5, None), (None, 1), (6, 1)]
    )
    texts = toxicity._deduplicate_labelled_texts(
        make_corpus(spark, rows), labels_df, None
    )
    assert sorted(texts.collect()) == [("", False), ("a", True), ("b", False)]


def test_unlabelled_texts_are_not_shuffled(spark):
    random_text_expr = (
        "array_join(transform(sequence(1, 64), n -> sha2(concat(id, ' ', n), 256)), '')"
    )
    docs = spark.range(2000).selectExpr("id AS doc_id", f"{random_text_expr} AS text")
    labels_df = labels(spark, [(doc_id, 0) for doc_id in range(100)])
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        SHUFFLE_CLEANUP_SETTING: "false",
    }
    with session_settings(spark, settings):
        texts = toxicity._deduplicate_labelled_texts(docs, labels_df, None)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < 2 * 100 * 4096
    )
    assert texts.count() == 100
