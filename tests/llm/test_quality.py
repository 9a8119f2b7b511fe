"""Tests for the Kneser-Ney model and the perplexity-based quality filter."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm.corpora import (
    assert_adds_columns,
    collect_by_id,
    make_corpus,
    make_edge_case_rows,
    generate_text,
)
from tickerloom.llm import counts
from tickerloom.llm.documents import DOC_KEY, select_keyed_texts
from tickerloom.llm.kneser_ney import (
    END,
    FALLBACK_DISCOUNTS,
    START,
    KneserNeyModel,
    discounts,
)
from tickerloom.llm.quality import classify_quality


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, sentences: list[list[int]], order: int, size: int):
        self.order, self.size = order, size
        ngram_counts = Counter(
            ngram for sentence in sentences for ngram in self.ngrams(sentence)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            self.discounts[length] = (0, *discounts(Counter(ngram_counts.values())))
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def ngrams(self, sentence: list[int]):
        padded = [*[START] * (self.order - 1), *sentence, END]
        return zip(*[padded[shift:] for shift in range(self.order)])

    def probability(self, ngram: tuple[int, ...]) -> float:
        if not ngram:
            return 1 / self.size
        token_counts = self.followers[ngram[:-1]]
        order_discounts = self.discounts[len(ngram)]
        if not token_counts:
            return self.probability(ngram[1:])
        count = token_counts.get(ngram[-1], 0)
        backoff_mass = sum(order_discounts[min(n, 3)] for n in token_counts.values())
        discounted_count = count - order_discounts[min(count, 3)]
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / sum(
            token_counts.values()
        )


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == approx((0.5, 1.4, 2.0))
    assert (
        discounts({1: 100, 2: 50})
        == discounts({1: 9, 2: 1, 3: 9, 4: 1})
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 3])
def test_sharded_join_matches_reference_probabilities(spark, monkeypatch, order):
    monkeypatch.setattr(counts, "SHARD_KEYS", 500)
    monkeypatch.setattr(counts, "TASK_DOCUMENTS", 1)
    trusted_texts = [generate_text(n) + f" Rare{n} so so" for n in range(40)]
    model = KneserNeyModel.fit(
        make_corpus(spark, list(enumerate(trusted_texts))), order
    )

    def tokenize(text: str, mark_repeats: bool) -> list[int]:
        return model.vocabulary.tokens(pa.array([text]), mark_repeats)[0].tolist()

    reference = ReferenceKneserNey(
        [tokenize(text, False) for text in trusted_texts], order, model.vocabulary.size
    )
    context = tuple(tokenize(trusted_texts[0], False)[: order - 1])
    all_tokens = range(END, END + model.vocabulary.size)
    assert sum(
        reference.probability((*context, token)) for token in all_tokens
    ) == approx(1)

    rows = (
        list(
            enumerate(
                [trusted_texts[0], generate_text(99, 500), "", "NEW!! so so so 12"]
            )
        )
        * 2
    )
    scored_df = model.log_likelihoods(
        select_keyed_texts(make_corpus(spark, rows)), head=20
    )
    assert collect_by_id(
        scored_df.select(f"{DOC_KEY}.doc_id", "*"), "log10_probability"
    ) == {
        n: approx(sum(math.log10(reference.probability(ngram)) for ngram in ngrams))
        for n, text in rows
        for ngrams in [reference.ngrams(tokenize(text, True))]
    }


def test_keeps_prose_and_rejects_corrupted_text(spark):
    # Synthetic, deliberately corrupted texts.
    words = generate_text(7).split()
    repetitive_text = " ".join(f"{word} {word} {word}" for word in words)
    corrupted_texts = [" | ".join(words), "!! ".join(words).upper(), repetitive_text]
    rows = (
        [(n, generate_text(n)) for n in range(600)]
        + list(enumerate(corrupted_texts, start=701))
        + make_edge_case_rows()
    )
    language = F.expr(
        "CASE doc_id WHEN 5 THEN 'rare' WHEN 6 THEN 'scarce' ELSE lang END"
    )
    docs = make_corpus(spark, rows).withColumn("lang", language)
    trusted_df = spark.createDataFrame(
        [(n,) for n in [*range(400), 3, None, 9001, -1]], "doc_id long"
    )
    classified_df = classify_quality(docs, trusted_df)
    assert_adds_columns(
        classified_df, docs, "n_tokens", "perplexity", "perplexity_limit", "keep"
    )
    results = classified_df.collect()
    assert len(results) == len(rows)
    rejected_ids = {
        row.doc_id for row in results if not row.keep and row.text is not None
    }
    assert rejected_ids - {9004, 9006} == {701, 702, 703, 9002, 9003}
    assert all(
        row.perplexity is None and not row.keep for row in results if row.text is None
    )
    limits = {row.lang: row.perplexity_limit for row in results}
    assert limits["rare"] == limits["scarce"] and len(set(limits.values())) == 3


@pytest.mark.parametrize("rows", [[], [(1, "any words"), (2, None)]])
def test_empty_trusted_set_keeps_all_texts_with_words(spark, rows):
    classified_df = classify_quality(make_corpus(spark, rows), make_corpus(spark, []))
    assert collect_by_id(classified_df, "keep", "perplexity_limit") == {
        n: (bool(text), None) for n, text in rows
    }
