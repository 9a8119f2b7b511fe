"""Document quality filtering by perplexity under a Kneser-Ney model trained on trusted text."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.documents import (
    join_results,
    select_keyed_texts,
    join_labels,
    unique_column_name,
)
from tickerloom.llm.kneser_ney import KneserNeyModel
from tickerloom.sources.workspace import materialize_to_parquet

# One fold of the trusted documents is held out from training to calibrate the perplexity limits.
CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the language model and its perplexity limits.

    The model is trained on a sample of at most `max_training_docs` trusted documents (all if None).
    Each language's limit is `slack` times the `quantile` of its calibration perplexities. Languages
    with fewer than `min_calibration_docs` fall back to the limit pooled over all languages. Short
    texts provide little evidence, so a text is rejected only if it is over `odds` times less likely
    than a text of the same length at the limit.
    """

    order: int = 3
    max_training_docs: int | None = 5_000
    quantile: float = 0.9
    slack: float = 3.0
    min_calibration_docs: int = 10
    odds: float = 1e5


def classify_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Add `n_tokens`, `perplexity`, the `perplexity_limit` for the row's `lang`, and `keep`.

    `trusted` lists high-quality documents by `doc_id`. A NULL `lang` is treated as its own
    language. Texts without words have NULL perplexity and are rejected. If there are no calibration
    documents, no limit applies and every text with words is kept.
    """
    trusted = trusted.select("doc_id").dropna().distinct()
    is_calibration = F.pmod(F.hash("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0
    sample = join_labels(
        docs, trusted.filter(~is_calibration), settings.max_training_docs
    )
    model = KneserNeyModel.fit(
        materialize_to_parquet(sample.select("text").distinct(), "trusted"),
        settings.order,
    )

    cross_entropy = -F.col("log10_probability") / F.col("n_tokens")
    likelihoods = model.log_likelihoods(select_keyed_texts(docs))
    scores = likelihoods.withColumn(
        "perplexity", F.when(F.col("n_tokens") > 1, 10**cross_entropy)
    )
    scored = join_results(
        docs, materialize_to_parquet(scores.drop("log10_probability"), "perplexities")
    )

    calibration = scored.select("doc_id", "lang", "perplexity").join(
        trusted.filter(is_calibration), "doc_id"
    )
    limits, pooled_limit = _compute_perplexity_limits(calibration, settings)
    join_key = unique_column_name(scored, "language")
    limit = F.coalesce("perplexity_limit", F.lit(pooled_limit))
    excess_log_loss = F.col("n_tokens") * F.log10(F.col("perplexity") / limit)
    keep = F.coalesce(
        excess_log_loss <= math.log10(settings.odds), F.col("perplexity").isNotNull()
    )
    return (
        scored.drop("perplexity_limit")
        .withColumn(join_key, _language_key())
        .join(limits.withColumnRenamed("language", join_key), join_key, "left")
        .drop(join_key)
        .withColumns({"perplexity_limit": limit, "keep": keep})
    )


def _language_key() -> Column:
    """Wrap `lang` in a struct to make a null-safe join key."""
    return F.struct(F.col("lang").alias("lang"))


def _compute_perplexity_limits(
    calibration: DataFrame, settings: QualitySettings
) -> tuple[DataFrame, float | None]:
    """Return the limit for each `language` with enough documents, and the pooled limit.

    Quantiles are estimated from a bounded-size histogram with log-scale bins about 0.25% wide.
    """
    bins = F.round(F.log10("perplexity"), 3).alias("bin")
    scored = calibration.filter(F.col("perplexity").isNotNull())
    histogram = materialize_to_parquet(
        scored.groupBy(_language_key().alias("language"), bins).count(), "histogram"
    )
    limit = settings.slack * 10 ** F.percentile(
        "bin", settings.quantile, F.col("count")
    )
    by_language = histogram.groupBy("language").agg(
        limit.alias("perplexity_limit"), F.sum("count").alias("n_docs")
    )
    limits = by_language.filter(F.col("n_docs") >= settings.min_calibration_docs).drop(
        "n_docs"
    )
    return materialize_to_parquet(limits, "limits"), histogram.agg(limit).first()[0]
