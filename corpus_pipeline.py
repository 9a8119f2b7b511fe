"""Preprocess raw documents into token ids: filter, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.numbers import quoted
from tickerloom.llm import bpe, decontamination, jaccard, line_dedup, quality
from tickerloom.llm.bpe_transducer import MergeList
from tickerloom.llm.documents import text_or_empty
from tickerloom.llm.queries import read_table, read_trusted_ids
from tickerloom.sources.workspace import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or exceed the perplexity threshold for their language."""
    classified = quality.classify_quality(
        _pack_columns(docs, "lang"), read_trusted_ids(spark, sf_dir)
    )
    return _unpack_columns(classified.filter("keep"), docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and drop documents left blank as a result.

    `n_chars` is recomputed when the text changes. Empty and NULL texts pass through.
    """
    cleaned = line_dedup.remove_repeated_lines(_pack_columns(docs))
    is_changed = F.size("removed_lines") > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
        cleaned = cleaned.withColumn("row", F.col("row").withField("n_chars", n_chars))
    return _unpack_columns(
        cleaned.filter(~is_changed | F.col("text").rlike(r"\S")), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Texts without words are always kept."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Empty and NULL texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = decontamination.find_benchmark_overlaps(_pack_columns(docs), benchmark)
    return _unpack_columns(flagged.filter("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return `doc_id`, `n_tokens`, `token_bytes` and `is_lossless`.

    `token_bytes` holds the ids as little-endian unsigned 32-bit integers and is empty for NULL text.
    `is_lossless` is true if the ids decode back to the original text.
    """
    merges = MergeList.from_json(bpe.read_tokenizer())
    is_lossless = (F.col("decoded") == text_or_empty()).alias("is_lossless")
    encoded = bpe.round_trip(docs.select("doc_id", "text"), merges)
    return encoded.select("doc_id", "n_tokens", "token_bytes", is_lossless)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding_and_decoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _pack_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs and nest non-text columns in `row` so it cannot overwrite them."""
    passthrough = F.struct(*[quoted(name) for name in docs.columns if name != "text"])
    return docs.select("doc_id", "text", *required_cols, passthrough.alias("row"))


def _unpack_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select("text", "row.*").select(*map(quoted, docs.columns))
