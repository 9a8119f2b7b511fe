"""Toxicity scoring on deobfuscated text.

A few words can make a long text toxic, so the classifier is a noisy-OR model: each cue (a word,
prefix or suffix) independently has some probability of doing so, and non-toxic words cannot dilute
the score. The cues and the character model are learned from labelled documents; there is no
built-in word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import counts
from tickerloom.llm.arrays import offsets_to_segment_ids, to_list_array
from tickerloom.llm.batches import map_text_column
from tickerloom.llm.deobfuscation import CharacterModel, ngram_keys
from tickerloom.llm.documents import join_labels, text_or_empty
from tickerloom.llm.key_filter import BloomFilter
from tickerloom.llm.noisy_or import fit_noisy_or
from tickerloom.llm.words import LETTERS_AND_DIGITS, Words
from tickerloom.sources.tables import releasing_shuffles
from tickerloom.sources.workspace import materialize_to_parquet

# Byte lengths of the prefixes and suffixes used as cues in addition to the whole word.
BEGINNINGS, ENDINGS = (4, 5, 6, 7), (5,)
# The character model is estimated from at most this many of the most frequent n-grams.
MAX_NGRAMS = 2**18

_BLOCK_BYTES = 2**20
# Join texts to labels in this many slices, so only one slice's shuffle files are on disk at a time.
_SLICES = 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Training uses all labelled documents unless `max_training_docs` is set. It keeps the top
    `max_cues` cues associated with the toxic class whose log-likelihood ratio is at least
    `min_evidence`. `penalty` is a pseudocount of non-toxic occurrences added to every cue.
    """

    max_training_docs: int | None = None
    max_cues: int = 2_000
    min_evidence: float = 6.0
    penalty: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: `P(non-toxic) = exp(-base_rate - sum of cue rates over distinct words)`."""

    characters: CharacterModel
    cues: pd.Index
    rates: np.ndarray
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Fit the model to `labels` (`doc_id`, `toxic` 0 or 1). NULL labels and ids are ignored.

        Texts are deduplicated and count as toxic if any of their labels is toxic. Unless both
        classes are present, no cues are selected and every text scores the smoothed fraction of
        toxic texts, or 0.1 if there is no training data.
        """
        labelled = _deduplicate_labelled_texts(docs, labels, settings.max_training_docs)
        ngrams = materialize_to_parquet(
            counts.count_keys(labelled, ngram_keys), "character-ngrams"
        )
        ngrams = counts.collect_top_keys(ngrams, MAX_NGRAMS)
        char_model = CharacterModel.from_counts(
            *[column.to_numpy() for column in ngrams.columns]
        )

        deobfuscated = materialize_to_parquet(
            labelled.withColumn("text", deobfuscate_text(char_model)), "restored"
        )
        cues = _select_cues(deobfuscated, settings)

        def encode_cues(texts: pa.Array) -> Iterator[pa.Array]:
            text_ids, cue_ids = _find_cues(texts, cues)
            offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
            yield to_list_array(cue_ids.astype(np.int32), offsets)

        train_df = deobfuscated.select(
            "toxic", map_text_column(encode_cues, "array<int>").alias("cues")
        )
        params = fit_noisy_or(train_df, len(cues), settings.penalty)
        return cls(char_model, cues, *params)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `toxicity` score from 0 to 1 based only on `text`. Empty text scores lowest."""

        def score_batch(texts: pa.Array) -> Iterator[pa.Array]:
            text_ids, cue_ids = _find_cues(self.characters.restore(texts), self.cues)
            rates = np.bincount(text_ids, self.rates[cue_ids], len(texts))
            yield pa.array(-np.expm1(-self.base_rate - rates))

        return docs.withColumn(
            "toxicity", map_text_column(score_batch, "double", _BLOCK_BYTES)
        )


def deobfuscate_text(char_model: CharacterModel) -> Column:
    """Return `text` in lowercase with obfuscated words restored."""
    return map_text_column(
        lambda texts: [char_model.restore(texts)], "string", _BLOCK_BYTES
    )


def _deduplicate_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int | None
) -> DataFrame:
    """Materialize one row per distinct labelled `text`, marked `toxic` if any of its labels is.

    Labels are joined to text digests, and one document is selected per digest. Only the selected
    texts, plus a few false positives from a Bloom filter on their ids, are shuffled, and only once.
    """
    doc_labels = labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")).dropna()
    is_toxic = F.max("toxic").alias("toxic")
    doc_labels = doc_labels.groupBy("doc_id").agg(is_toxic)
    digest = F.sha2(text_or_empty(), 256)
    id_hash = F.xxhash64("doc_id")
    labelled_digests = join_labels(
        docs.select("doc_id", digest.alias("text")), doc_labels, max_docs
    )
    by_digest = labelled_digests.groupBy(F.col("text").alias("digest"))
    with releasing_shuffles(docs.sparkSession):
        selected = materialize_to_parquet(
            by_digest.agg(F.min("doc_id").alias("doc_id"), is_toxic), "chosen"
        )
    id_filter = BloomFilter.of(selected.select(id_hash.alias("key")), "key")

    @F.arrow_udf("boolean")
    def might_be_selected(id_hashes: pa.Array) -> pa.Array:
        return pa.array(id_filter.may_hold(id_hashes.to_numpy()))

    def materialize_slice(slice_id: int) -> DataFrame:
        in_slice = F.pmod(id_hash, F.lit(_SLICES)) == slice_id
        join_keys = ["doc_id", "digest"]
        candidates = docs.where(in_slice & might_be_selected(id_hash))
        texts = candidates.select(
            "doc_id", digest.alias("digest"), text_or_empty().alias("text")
        )
        deduplicated = texts.join(selected.where(in_slice), join_keys).dropDuplicates(
            join_keys
        )
        return materialize_to_parquet(deduplicated.select("text", "toxic"), "labelled")

    with releasing_shuffles(docs.sparkSession):
        return reduce(DataFrame.unionByName, map(materialize_slice, range(_SLICES)))


def _select_cues(deobfuscated: DataFrame, settings: ToxicitySettings) -> pd.Index:
    """Select the cues overrepresented in toxic texts, by descending log-likelihood ratio."""

    def extract_cue_keys(texts: pa.Array) -> np.ndarray:
        text_ids, word_ids, cues = _extract_cues(texts)
        return cues[pd.unique(text_ids << 32 | word_ids) & 2**32 - 1].ravel()

    def count_cues(df: DataFrame, count_col: str) -> tuple[DataFrame, int | None]:
        cue_counts = materialize_to_parquet(
            counts.count_keys(df, extract_cue_keys).toDF("key", count_col), "cues"
        )
        return cue_counts, cue_counts.agg(F.sum(count_col)).first()[0]

    def llr_term(observed: Column, prior: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (prior * (toxic + non_toxic)))
        ).otherwise(0)

    toxic_counts, n_toxic = count_cues(deobfuscated.where("toxic"), "toxic")
    non_toxic_counts, n_non_toxic = count_cues(
        deobfuscated.where("NOT toxic"), "harmless"
    )
    if not (n_toxic and n_non_toxic):
        return pd.Index([], dtype=np.int64)
    joined = toxic_counts.join(non_toxic_counts, "key", "left")
    prior = n_toxic / (n_toxic + n_non_toxic)
    toxic = F.col("toxic")
    non_toxic = F.coalesce("harmless", F.lit(0))
    llr = llr_term(toxic, prior) + llr_term(non_toxic, 1 - prior)
    candidates = joined.where(
        (toxic > prior * (toxic + non_toxic)) & (llr >= settings.min_evidence)
    )
    top_cues = (
        candidates.orderBy(llr.desc(), "key").limit(settings.max_cues).select("key")
    )
    return pd.Index(top_cues.toArrow()["key"].to_numpy())


def _extract_cues(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index and vocabulary index, and the cue keys per vocabulary entry."""
    words = Words.split(texts, LETTERS_AND_DIGITS)
    word_ids, hashes = pd.factorize(words.hashes())
    unique_indices = np.empty(len(hashes), np.intp)
    unique_indices[word_ids] = np.arange(len(word_ids))
    vocabulary = words.take(unique_indices)
    affixes = [
        *map(vocabulary.beginnings, BEGINNINGS),
        *map(vocabulary.endings, ENDINGS),
    ]
    cues = [
        hashes,
        *(affix.hashes() + salt for salt, affix in enumerate(affixes, start=1)),
    ]
    return offsets_to_segment_ids(words.offsets), word_ids, np.column_stack(cues)


def _find_cues(texts: pa.Array, cue_index: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Match each text's distinct words to `cue_index`; return text and cue indices in text order."""
    text_ids, word_ids, cues = _extract_cues(texts)
    cue_ids = cue_index.get_indexer(cues.ravel()).reshape(cues.shape)
    match_indices = np.flatnonzero((cue_ids >= 0).any(axis=1)[word_ids])
    pairs = np.unique(text_ids[match_indices] << 32 | word_ids[match_indices])
    matches = cue_ids[pairs & 2**32 - 1]
    return pairs[np.nonzero(matches >= 0)[0]] >> 32, matches[matches >= 0]
