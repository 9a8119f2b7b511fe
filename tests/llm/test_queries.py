"""Tests for the corpus queries on sample tables and the pipeline on synthetic cases."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import (
    collect_by_id,
    replace_words,
    make_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_neighbours import brute_force_knn
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_base_spans
from tickerloom.llm import queries, queries_sql
from tickerloom.llm.bpe import read_tokenizer
from tickerloom.sources.workspace import materialize_to_parquet


@pytest.fixture(scope="module")
def texts(tiny_dir):
    return pd.read_parquet(f"{tiny_dir}/documents.parquet").set_index("doc_id").text


@pytest.fixture(scope="module")
def labels(sample_dir):
    return pd.read_parquet(f"{sample_dir}/labels.parquet")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.near_duplicates])
def test_exact_queries_match_reference_sql(spark, sample_dir, query):
    reference_sql = getattr(queries_sql, query.__name__.upper())
    assert_same_rows(query(spark, sample_dir), run_sql(reference_sql, sample_dir))


def test_pii_spans_are_ordered_by_kind_then_start(spark, tiny_dir, texts):
    results = queries.personal_data(spark, tiny_dir).collect()
    assert len(results) == len(texts) and any(row.spans for row in results)
    for row in results:
        spans = reference_base_spans(texts[row.doc_id])
        expected = [
            f"{kind}:{start}:{end}"
            for kind in REFERENCE_PATTERNS
            for start, end, span_kind in spans
            if span_kind == kind
        ]
        assert row.base_sha256 == sha256(",".join(expected).encode())
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert set(expected) <= set(row.spans.split(","))


def test_token_digests_match_reference_tokenizer(spark, tiny_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected_round_trip = {}
    expected_stream = {}
    start = 0
    for doc_id, text in texts.sort_index().items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected_round_trip[doc_id] = (
            len(ids) - 1,
            sha256(ids[:-1].tobytes()),
            sha256(text.encode()),
        )
        expected_stream[doc_id], start = (
            start,
            len(ids),
            zlib.crc32(ids),
        ), start + len(ids)
    round_trip = queries.bpe_round_trip(spark, tiny_dir)
    assert (
        collect_by_id(round_trip, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected_round_trip
    )
    stream = queries.compressed_token_stream(spark, tiny_dir)
    assert collect_by_id(stream, "start", "n_tokens", "ids_crc32") == expected_stream


def test_perplexity_filter_matches_quality_labels(spark, sample_dir, labels):
    results = queries.perplexity_filter(spark, sample_dir).toPandas().merge(labels)
    keep_rates = results.groupby("quality").keep.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_toxicity_predictions_match_held_out_labels(spark, sample_dir, labels):
    scores = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.toxic).mean() > 0.95


def test_language_model_outperforms_count_baseline_on_held_out_documents(
    spark, sample_dir
):
    scores = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert (scores.score > scores.base_score).mean() > 0.9


def test_neighbours_have_high_recall(spark, sample_dir):
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.array(embeddings.embedding.tolist(), float)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(embeddings), 50)
        for vec_id, _ in brute_force_knn(vectors, query_id)
    }
    neighbours = queries.nearest_neighbours(spark, sample_dir).collect()
    actual = {(row.query_id, row.vec_id) for row in neighbours}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def write_tables(spark, data_dir: str, rows) -> None:
    docs = make_corpus(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    trusted_df = docs.where("doc_id < 200").selectExpr("doc_id", "1 AS quality")
    trusted_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(777, 30))], "item_id long, text string"
    )
    benchmark_df.limit(len(rows)).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    passage = "\n".join(generate_text(n, 20) for n in (801, 802, 803))
    # Synthetic low-quality text, a duplicate passage, a near-duplicate and benchmark contamination.
    injected_texts = {
        301: "$$$ ".join(generate_text(301).split()),
        302: f"{generate_text(302)}\n{passage}",
        303: f"{passage}\n{generate_text(303)}",
        304: passage,
        305: replace_words(generate_text(5), [0]),
        306: f"{generate_text(306)} {replace_words(generate_text(777, 30), [9, 20])}",
    }
    data_dir = str(tmp_path)
    clean_rows = [(n, generate_text(n)) for n in range(300)]
    write_tables(
        spark, data_dir, [*clean_rows, *injected_texts.items(), *make_edge_case_rows()]
    )
    docs = source_df = queries.read_table(spark, data_dir, "documents")
    remaining_ids = {*range(300), *injected_texts}
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, data_dir), name)
        assert docs.dtypes == source_df.dtypes
        retained_by_id = collect_by_id(
            docs, "text", "n_chars", "keep", "overlaps", "row"
        )
        dropped_by_stage.append(remaining_ids - retained_by_id.keys())
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{301}, {304}, {305}, {306}]
    assert retained_by_id[303] == (
        generate_text(303),
        len(generate_text(303)),
        "mine",
        "mine",
        "mine",
    )
    assert retained_by_id[302][0] == injected_texts[302]
    encoded_df = corpus_pipeline.tokenize(spark, docs, data_dir)
    assert collect_by_id(encoded_df, "is_lossless") == dict.fromkeys(
        retained_by_id, True
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [])
    encoded_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert encoded_df.columns == ["doc_id", "n_tokens", "token_bytes", "is_lossless"]
    assert encoded_df.isEmpty()
