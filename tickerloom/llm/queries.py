"""Queries that run each corpus operator on a directory of tables, called as `(spark, data_dir)`.

The directory holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding), each as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm import (
    bpe,
    decontamination,
    jaccard,
    line_dedup,
    lm_scoring,
    pii,
    quality,
    token_store,
)
from tickerloom.llm.bpe_transducer import MergeList
from tickerloom.llm.documents import is_held_out
from tickerloom.llm.neighbours import VantageIndex
from tickerloom.llm.toxicity import ToxicityModel
from tickerloom.sources.workspace import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` of each document labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated PII counts by kind, a digest of those spans, and all spans per document.

    Spans are formatted as `kind:start:end` and ordered by kind, then start. `n_discovered` counts
    the spans added by learned patterns.
    """

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        ordered = F.concat(*[filter_by_kind(spans, kind) for kind in pii.BASE_PATTERNS])
        parts = F.transform(
            ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    base_spans = F.filter("pii", lambda span: span["is_base"])
    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_PATTERNS
        ],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        (F.size("pii") - F.size(base_spans)).cast("long").alias("n_discovered"),
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and its `keep` flag."""
    classified = quality.classify_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )
    return classified.select(
        "doc_id", "keep", "lang", "n_tokens", "perplexity", "perplexity_limit"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, with overlapping benchmark items and positions."""
    flagged = decontamination.find_benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_overlaps = F.size("overlaps").cast("long").alias("n_overlaps")
    return flagged.select("doc_id", "contaminated", n_overlaps, "overlaps")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(5)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    held_out = is_held_out(10)
    scored = lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), ~held_out
    )
    metric_cols = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scored.select("doc_id", held_out.alias("held_out"), *metric_cols)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VantageIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and link count."""
    clustered = jaccard.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with three-line windows seen earlier in the corpus removed."""
    deduplicated = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents")
    )
    n_removed = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return deduplicated.select("doc_id", "text", n_removed)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    merges = MergeList.from_json(bpe.read_tokenizer(tokenizer_path))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), merges).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compressed_token_stream(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, size and checksum."""
    path = new_run_dir(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_token_store(docs, path, bpe.read_tokenizer(tokenizer_path))
    return token_store.read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )
