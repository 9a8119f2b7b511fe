"""Tests for temporarily limiting Arrow batch sizes and restoring the session config."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import session_settings
from tickerloom.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONF,
    coalesce_text_blocks,
    map_batches,
    small_batches,
)


def get_batch_sizes(spark) -> list[int]:
    texts = spark.range(100, numPartitions=1).select(
        F.repeat(F.lit("a"), 100_000).alias("text")
    )
    sizes = map_batches(
        texts, lambda batches: ({"n": [batch.nbytes]} for batch in batches), "n long"
    )
    return [row.n for row in sizes.collect()]


def test_batch_size_limit_applies_only_within_context(spark):
    with small_batches(spark):
        assert max(get_batch_sizes(spark)) < BATCH_BYTES + 200_000
    assert len(get_batch_sizes(spark)) == 1


def test_coalesce_merges_small_batches_and_splits_large_ones():
    texts = [
        ["a" * 40],
        [],
        ["b" * 40],
        ["c" * 40],
        ["d" * 500, "e" * 60, "f" * 60],
        [""],
    ]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())}) for values in texts
    ]
    blocks = [block["text"].to_pylist() for block in coalesce_text_blocks(batches, 100)]
    assert sum(blocks, []) == sum(texts, [])
    assert list(map(len, blocks)) == [2, 1, 1, 1, 2]


def test_restores_config_on_error(spark):
    with pytest.raises(RuntimeError), small_batches(spark):
        raise RuntimeError
    assert spark.conf.get(BATCH_BYTES_CONF, None) is None


def test_respects_session_batch_size(spark):
    session = spark.newSession()
    with session_settings(session, {BATCH_BYTES_CONF: "1000000"}):
        with small_batches(session):
            assert len(get_batch_sizes(session)) == 10
        assert len(get_batch_sizes(session)) == 10
