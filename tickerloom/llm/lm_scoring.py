"""Document scoring with a GRU language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words plus an end token. The network predicts units:
frequent tokens get their own unit, and the rest are bucketed by suffix. A bucket's probability is
split among its words in proportion to their corpus counts, so the vocabulary size is unbounded.

Training is data parallel. Texts are hash-partitioned into fixed-size shards, each task trains a
replica of the network on one shard, and the replicas' weights are averaged. Training rounds start
with a single shard and grow, since replicas can only be averaged once their hidden representations
are aligned. Sharding depends only on the texts, so the model does not depend on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import counts
from tickerloom.llm.arrays import (
    from_binary_array,
    iter_segment_slices,
    to_binary_array,
)
from tickerloom.llm.batches import map_batches, map_blocks, small_batches
from tickerloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELD,
    join_results,
    document_key,
    select_keyed_texts,
    text_or_empty,
)
from tickerloom.llm.gru import GruNetwork, NetworkShape
from tickerloom.llm.words import Words
from tickerloom.sources.workspace import materialize_to_parquet

# Additive smoothing constant, applied to every count including those of unseen words.
SMOOTHING = 0.1
END_KEY = 0
_SUFFIX_BYTES = 3


@dataclass(frozen=True)
class LMTrainingConfig:
    """Hyperparameters for one training epoch over the distinct training texts.

    Backpropagation is truncated to `window` tokens. The first shard trains for `first_steps` steps
    at learning rate `first_rate`, and each later shard for `steps` at `rate`. Each round uses
    `growth` times as many shards as the previous one.
    """

    shape: NetworkShape = NetworkShape()
    window: int = 16
    shard_tokens: int = 2**21
    growth: int = 8
    first_steps: int = 600
    first_rate: float = 0.02
    steps: int = 250
    rate: float = 0.01


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps tokens to units: one per `shortlist` key, followed by `n_endings` suffix buckets.

    `numbers` assigns unit ids by frequency rank, so units of similar frequency share a class.
    `masses` holds each unit's smoothed count, indexed by unit id.
    """

    shortlist: pd.Index
    n_endings: int
    numbers: np.ndarray
    masses: np.ndarray

    @classmethod
    def choose(cls, vocabulary: DataFrame, n_units: int) -> UnitVocabulary:
        """Build the mapping, reserving half the units for the most frequent keys and `END_KEY`."""
        n_buckets = n_units // 2
        is_end = F.col("key") == END_KEY
        top_keys = counts.collect_top_keys(
            vocabulary.where(~is_end), n_units - n_buckets - 1
        )
        keys = np.append(top_keys["key"].to_numpy(), END_KEY)
        n_end_tokens = vocabulary.where(is_end).agg(F.sum("frequency")).first()[0] or 0
        unit_counts = np.full(n_units, SMOOTHING)
        unit_counts[: len(keys)] += np.append(
            top_keys["frequency"].to_numpy(), n_end_tokens
        )
        rare_tokens = vocabulary.where(~F.col("key").isin(keys.tolist()))
        by_bucket = rare_tokens.groupBy(F.pmod("key", F.lit(n_buckets)))
        for bucket, total, n_distinct in by_bucket.agg(
            F.sum("frequency"), F.count("*")
        ).collect():
            unit_counts[len(keys) + bucket] += total + SMOOTHING * n_distinct
        order = np.argsort(-unit_counts, kind="stable")
        return cls(
            pd.Index(keys),
            n_buckets,
            np.argsort(order).astype("<u2"),
            unit_counts[order],
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the unit id for each token key."""
        indices = self.shortlist.get_indexer(keys)
        return self.numbers[
            np.where(indices >= 0, indices, len(self.shortlist) + keys % self.n_endings)
        ]


def score_documents(
    docs: DataFrame, train_filter: Column, config: LMTrainingConfig = LMTrainingConfig()
) -> DataFrame:
    """Train on the rows matching `train_filter` and add each text's log-likelihood.

    `score` is the model's log10 probability of the whole text, and `base_score` is that of a
    smoothed unigram baseline. `n_tokens` counts the text's tokens, `n_known` those seen in
    training, and `train_tokens` all training tokens. An empty or NULL text has only an end token.
    Duplicate rows each contribute to the counts. With no training rows, every token is unknown and
    the network predicts a uniform distribution.
    """
    n_buckets = config.shape.units // 2

    def extract_keys(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return compute_token_keys(block, n_buckets)

    # Use small batches only for the raw text scans. The network processes a batch's texts in
    # parallel, with one step per token of the longest text, so it is faster on large batches.
    with small_batches(docs.sparkSession):
        train_texts = select_keyed_texts(docs.where(train_filter))
        vocabulary = counts.count_keys(
            train_texts, lambda block: extract_keys(block)[0]
        )
        vocabulary = materialize_to_parquet(vocabulary, "vocabulary")
        unit_vocab = UnitVocabulary.choose(vocabulary, config.shape.units)
        encoded = materialize_to_parquet(
            _encode_documents(docs, train_filter, extract_keys, unit_vocab), "units"
        )
        token_scores = materialize_to_parquet(
            _score_known_tokens(docs, extract_keys, vocabulary), "known-tokens"
        )

    n_train, n_distinct = vocabulary.agg(F.sum("frequency"), F.count("*")).first()
    n_train = n_train or 0
    [end_unit] = unit_vocab.of(np.array([END_KEY]))
    network = GruNetwork.initial(config.shape, int(end_unit), unit_vocab.masses)
    network = train(network, encoded.where("learn"), n_train, config)

    n_tokens = F.col("n_keys")
    log_counts = F.col("gain") * counts.WEIGHT_UNIT + n_tokens * math.log10(SMOOTHING)
    smoothed_total = n_train + SMOOTHING * (n_distinct + 1)
    scores = token_scores.join(
        _score_units(encoded, network, unit_vocab.masses), DOC_KEY
    ).select(
        DOC_KEY,
        n_tokens.alias("n_tokens"),
        "n_known",
        F.lit(n_train).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(smoothed_total)).alias("base_score"),
        (log_counts + F.col("unit_score")).alias("score"),
    )
    return join_results(docs, scores)


def compute_token_keys(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return token keys and per-text offsets. A key modulo `n_buckets` is its suffix bucket."""
    words = Words.split(pc.ascii_lower(texts))
    suffix_buckets = words.endings(_SUFFIX_BYTES).hashes() % n_buckets
    keys = words.hashes() // n_buckets * n_buckets + suffix_buckets
    return np.insert(keys, words.offsets[1:], END_KEY), words.offsets + np.arange(
        len(texts) + 1
    )


def train(
    network: GruNetwork, encoded: DataFrame, n_tokens: int, config: LMTrainingConfig
) -> GruNetwork:
    """Train on the distinct `units` of a materialized DataFrame with about `n_tokens` tokens."""
    n_shards = math.ceil(n_tokens / config.shard_tokens)
    shard = (
        F.pmod(F.col(f"{DOC_KEY}.text_hash"), F.lit(n_shards))
        .cast("int")
        .alias("shard")
    )
    start_shard = 0
    round_size = 1
    steps = config.first_steps
    learning_rate = config.first_rate
    while start_shard < n_shards:
        round_size = min(round_size, n_shards - start_shard)
        in_round = F.col("shard").between(start_shard, start_shard + round_size - 1)
        sequences = encoded.select(shard, "units").where(in_round)
        shards = sequences.distinct().repartitionById(round_size, "shard")
        shuffled = shards.sortWithinPartitions(F.xxhash64("units")).select("units")
        network = _train_and_average(
            network, shuffled, config.window, steps, learning_rate
        )
        start_shard = start_shard + round_size
        round_size = round_size * config.growth
        steps, learning_rate = config.steps, config.rate
    return network


def _encode_documents(
    docs: DataFrame,
    train_filter: Column,
    extract_keys: counts.KeyExtractor,
    unit_vocab: UnitVocabulary,
) -> DataFrame:
    """Return each row's `DOC_KEY`, training flag (`learn`) and `units` as 16-bit integers."""

    def encode(block: pa.RecordBatch) -> dict:
        keys, offsets = extract_keys(block["text"])
        encoded = to_binary_array(unit_vocab.of(keys), 2 * offsets)
        return {DOC_KEY: block[DOC_KEY], "learn": block["learn"], "units": encoded}

    flagged_docs = docs.select(
        document_key().alias(DOC_KEY),
        train_filter.alias("learn"),
        text_or_empty().alias("text"),
    )
    return map_blocks(
        flagged_docs, encode, f"{DOC_KEY_FIELD}, learn boolean, units binary"
    )


def _score_known_tokens(
    docs: DataFrame, extract_keys: counts.KeyExtractor, vocabulary: DataFrame
) -> DataFrame:
    """Return `n_keys`, `n_known` and the log10 `gain` over unseen tokens per `DOC_KEY`."""
    gain = counts.to_fixed_point(F.log10(1 + F.col("frequency") / SMOOTHING))
    weights = vocabulary.withColumns({"gain": gain, "n_known": F.lit(1).cast("long")})
    return counts.sum_weights(
        select_keyed_texts(docs), extract_keys, weights, ["gain", "n_known"]
    )


def _train_and_average(
    network: GruNetwork,
    shards: DataFrame,
    window: int,
    steps: int,
    learning_rate: float,
) -> GruNetwork:
    """Train a replica of `network` on each partition and average the weights."""

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if chunks := [from_binary_array(batch["units"])[0] for batch in batches]:
            replica = GruNetwork(network.shape, network.end, network.flat)
            replica.train(
                np.concatenate(chunks).view("<u2"), window, steps, learning_rate
            )
            yield {"place": np.arange(len(replica.flat)), "value": replica.flat}

    weights = map_batches(shards, train_replica, "place int, value float")
    mean = (
        F.sum(counts.to_fixed_point(F.col("value"))) / F.count("*") * counts.WEIGHT_UNIT
    )
    means = weights.groupBy("place").agg(mean.alias("value")).toArrow().sort_by("place")
    return (
        GruNetwork(network.shape, network.end, means["value"].to_numpy())
        if len(means)
        else network
    )


def _score_units(
    encoded: DataFrame, network: GruNetwork, unit_counts: np.ndarray
) -> DataFrame:
    """Sum log10(unit probability / smoothed unit count) over the tokens of each `DOC_KEY`."""
    log_counts = np.log10(unit_counts)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            data, offsets = from_binary_array(batch["units"])
            units, offsets = data.view("<u2"), offsets // 2
            scores = network.log_likelihoods(units, offsets) / math.log(10)
            for chunk in iter_segment_slices(offsets, 2**20):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                chunk_log_counts = log_counts[
                    units[chunk_offsets[0] : chunk_offsets[-1]]
                ]
                scores[chunk] -= np.add.reduceat(
                    chunk_log_counts, chunk_offsets[:-1] - chunk_offsets[0]
                )
            yield {DOC_KEY: batch[DOC_KEY], "unit_score": scores}

    scored = map_batches(
        encoded.select(DOC_KEY, "units"),
        score_batches,
        f"{DOC_KEY_FIELD}, unit_score double",
    )
    return scored.groupBy(DOC_KEY).agg(F.max("unit_score").alias("unit_score"))
