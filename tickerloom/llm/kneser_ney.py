"""An n-gram language model with interpolated modified Kneser-Ney smoothing, stored as a table.

Estimation follows Chen and Goodman (1998): three discounts per order from the counts of counts,
continuation counts below the highest order, and a uniform base distribution. A token's log
probability decomposes into one term for each observed n-gram ending in the token and one for each
observed context preceding it. The table stores these terms keyed by n-gram, so computing a text's
likelihood takes a join and a sum.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm import counts
from tickerloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from tickerloom.llm.documents import DOC_KEY
from tickerloom.llm.words import Words
from tickerloom.sources.workspace import materialize_to_parquet

# An n-gram's key is its bit-packed token ids. No id is 0, so keys never collide across orders.
TOKEN_BITS = 15
MAX_ORDER = 4
START, END, STUTTER, FIRST_SHAPE = 1, 2, 3, 4
FIRST_WORD_ID = FIRST_SHAPE + 256
MAX_WORDS = 2**TOKEN_BITS - FIRST_WORD_ID
# Used when the counts are too sparse or too uniform to estimate discounts from.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_LONG_WORD_BYTES = 30


def _build_shape_flags() -> bytes:
    """Build a lookup table from each byte to its character-class bit, or 0 for whitespace."""
    flags = np.full(256, 1, np.uint8)
    char_classes = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        ".,;:'\"()-",
        "!?",
    )
    for bit, characters in enumerate(char_classes, start=1):
        flags[list(characters.encode())] = 1 << bit
    flags[128:], flags[list(string.whitespace.encode())] = 64, 0
    return flags.tobytes()


_SHAPE_FLAGS = _build_shape_flags()


@dataclass(frozen=True)
class Vocabulary:
    """Maps whitespace-separated words to token ids.

    An out-of-vocabulary word is encoded by its shape: the character classes it contains and whether
    it is very long. A word that repeats the previous word is encoded as `STUTTER`, which is
    excluded from training. Otherwise `the the the` would be the most likely text.
    """

    words: pd.Index

    @property
    def size(self) -> int:
        """The number of tokens that can be predicted."""
        return FIRST_WORD_ID - END + len(self.words)

    def tokens(
        self, texts: pa.Array, stutters: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize `texts`, returning the token ids and per-text offsets."""
        words = Words.split(texts)
        hashes = words.hashes()
        flags = np.frombuffer(words.data.tobytes().translate(_SHAPE_FLAGS), np.uint8)
        is_long = words.lengths > _LONG_WORD_BYTES
        shapes = np.bitwise_or.reduceat(flags, words.starts) + 128 * is_long
        vocab_indices = self.words.get_indexer(hashes)
        tokens = np.where(
            vocab_indices >= 0, FIRST_WORD_ID + vocab_indices, FIRST_SHAPE + shapes
        )
        is_repeat = np.zeros(len(tokens) + 1, bool)
        is_repeat[1:-1] = hashes[1:] == hashes[:-1]
        is_repeat[words.offsets] = False
        is_repeat = is_repeat[:-1]
        if not stutters:
            return tokens[~is_repeat], lengths_to_offsets(
                segment_sums(~is_repeat, words.offsets)
            )
        tokens[is_repeat] = STUTTER
        return tokens, words.offsets

    def ngrams(
        self, texts: pa.Array, order: int, stutters: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of n-gram keys and per-text row offsets.

        The matrix has one column per order and one row per token, including `START` and `END`.
        """
        tokens, offsets = self.tokens(texts, stutters)
        padded_offsets = offsets + 2 * np.arange(len(offsets))
        padded_tokens = np.full(padded_offsets[-1], END)
        padded_tokens[
            np.arange(len(tokens)) + 2 * offsets_to_segment_ids(offsets) + 1
        ] = tokens
        padded_tokens[padded_offsets[:-1]] = START
        keys, start_key = [padded_tokens], START
        for _ in range(1, order):
            keys.append(np.roll(keys[-1], 1) << TOKEN_BITS | padded_tokens)
            keys[-1][padded_offsets[:-1]] = start_key = start_key << TOKEN_BITS | START
        return np.column_stack(keys), padded_offsets


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. A token's log10 probability is `floor` plus its terms in `weights`."""

    vocabulary: Vocabulary
    order: int
    floor: float
    weights: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame, order: int = 3) -> KneserNeyModel:
        """Fit on the whole `text` column, scanning it twice. Empty input gives a uniform model.

        The vocabulary is the `MAX_WORDS` most frequent words that occur at least twice. Its size
        bounds every group size and join fan-out below, however often a word or phrase occurs.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order lies between 1 and {MAX_ORDER}")
        word_counts = counts.count_keys(
            texts, lambda block: Words.split(block).hashes()
        )
        top_words = counts.collect_top_keys(
            materialize_to_parquet(word_counts.where("frequency > 1"), "words"),
            MAX_WORDS,
        )
        vocabulary = Vocabulary(pd.Index(top_words["key"].to_numpy()))

        def extract_highest_order_ngrams(block: pa.Array) -> np.ndarray:
            keys, _ = vocabulary.ngrams(block, order, stutters=False)
            return keys[keys[:, 0] != START, -1]

        ngram_counts = materialize_to_parquet(
            counts.count_keys(texts, extract_highest_order_ngrams), "ngrams"
        )
        levels = [ngram_counts.withColumn("count", F.col("frequency"))]
        for length in range(order - 1, 0, -1):
            continuations = levels[0].groupBy(_ngram_suffix(length).alias("key"))
            agg_exprs = F.sum("frequency").alias("frequency"), F.count("*").alias(
                "count"
            )
            levels.insert(
                0, materialize_to_parquet(continuations.agg(*agg_exprs), "ngrams")
            )

        discounted, contexts = zip(*map(_apply_discounts, levels))
        uniform_prob = (
            contexts[0].agg(F.max("backoff")).first()[0] or 1.0
        ) / vocabulary.size
        estimates = [discounted[0].withColumn("inherited", F.lit(uniform_prob))]
        for length, level in enumerate(discounted[1:], start=1):
            probability = (F.col("kept") + F.col("inherited")).alias("shorter")
            lower_order = estimates[-1].select(
                F.col("key").alias("suffix"), probability
            )
            joined = level.withColumn("suffix", _ngram_suffix(length)).join(
                lower_order, "suffix"
            )
            estimates.append(
                joined.withColumn("inherited", F.col("backoff") * F.col("shorter"))
            )
        weights = reduce(
            DataFrame.unionByName,
            map(_compute_ngram_weights, estimates, [*contexts[1:], None]),
        )
        return cls(
            vocabulary,
            order,
            math.log10(uniform_prob),
            materialize_to_parquet(weights, "weights"),
        )

    def log_likelihoods(
        self, texts: DataFrame, head: int = counts.HEAD_KEYS
    ) -> DataFrame:
        """Return `n_tokens` (including the end token) and `log10_probability` per `DOC_KEY`."""
        vocabulary, order = self.vocabulary, self.order

        def extract_all_ngrams(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            keys, offsets = vocabulary.ngrams(block, order)
            return keys.ravel(), offsets * order

        weight_sums = counts.sum_weights(
            texts, extract_all_ngrams, self.weights, ["weight"], head
        )
        n_tokens = F.expr(f"n_keys DIV {order} - 1")
        log_prob = n_tokens * self.floor + F.col("weight") * counts.WEIGHT_UNIT
        return weight_sums.select(
            DOC_KEY, n_tokens.alias("n_tokens"), log_prob.alias("log10_probability")
        )


def discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of one, two, and three or more."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    estimated = tuple(k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS


def _ngram_suffix(length: int) -> Column:
    return F.col("key").bitwiseAND(2 ** (TOKEN_BITS * length) - 1)


def _apply_discounts(level: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the n-grams with discounted probability (`kept`) and `backoff`, and their contexts."""
    count = F.col("count")
    level_discounts = discounts(
        dict(level.where(count <= 4).groupBy(count).agg(F.count("*")).collect())
    )
    agg_exprs = [F.sum(count), *map(F.count_if, (count == 1, count == 2, count >= 3))]

    def compute_backoff(total: Column, *bucket_counts: Column) -> Column:
        return (
            sum(
                amount * n_ngrams
                for amount, n_ngrams in zip(level_discounts, bucket_counts)
            )
            / total
        )

    ngrams = level.withColumn("context", F.shiftright("key", TOKEN_BITS))
    context_totals = [expr.over(Window.partitionBy("context")) for expr in agg_exprs]
    discount = F.element_at(
        F.lit(list(level_discounts)), F.least(count, F.lit(3)).cast("int")
    )
    probability_cols = {
        "kept": (count - discount) / context_totals[0],
        "backoff": compute_backoff(*context_totals),
    }
    contexts = ngrams.groupBy(F.col("context").alias("key")).agg(
        F.sum("frequency").alias("frequency"),
        compute_backoff(*agg_exprs).alias("backoff"),
    )
    return ngrams.withColumns(probability_cols), contexts


def _compute_ngram_weights(level: DataFrame, contexts: DataFrame | None) -> DataFrame:
    """Sum each n-gram's log10 gain over backing off and its log10 backoff weight, for one order."""

    def to_log_weights(df: DataFrame, factor: Column) -> DataFrame:
        return df.select(
            "key", "frequency", counts.to_fixed_point(F.log10(factor)).alias("weight")
        )

    gains = to_log_weights(level, 1 + F.col("kept") / F.col("inherited"))
    if contexts is None:
        return gains
    terms_by_key = gains.unionByName(
        to_log_weights(contexts, F.col("backoff"))
    ).groupBy("key")
    return terms_by_key.agg(
        F.max("frequency").alias("frequency"), F.sum("weight").alias("weight")
    )
