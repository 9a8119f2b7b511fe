"""Storage for a corpus as a single stream of token ids in Re-Pair compressed shards.

A store is a directory with two Parquet tables. `shards` has one row per few hundred thousand ids,
holding the shard's `doc_ids` and `doc_lengths`, its `repair.Grammar`, and its `offset` within its
`part` (the partition written by one task). `parts` holds each partition's offset in the stream. It
is written last, so a store without it is incomplete.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerloom.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    to_list_array,
)
from tickerloom.llm.batches import coalesce_text_blocks, map_batches, small_batches
from tickerloom.llm.bpe import pack_token_ids
from tickerloom.llm.bpe_transducer import require_byte_level, get_token_bytes
from tickerloom.llm.documents import DOC_KEY, select_keyed_texts
from tickerloom.llm.fragments import FragmentCache, encode_by_fragments, merge_fragments
from tickerloom.llm.repair import Grammar

# Target bytes of text per partition. Each task tokenizes every distinct word once, so smaller
# partitions repeat more work.
PART_BYTES = 2**26

_BLOCK_BYTES = 2**24
_SHARD_FIELDS = (
    "offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "terminals binary, rules binary, rule_lengths binary, sequence binary"
)
# Rows can reach 1 MB, so Parquet must check the row group size after every row.
_WRITE_OPTIONS = {"parquet.block.size": 2**24, "parquet.page.size.row.check.min": 1}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    part_bytes: int = PART_BYTES,
) -> None:
    """Write each text's token ids, followed by `end_id`, to a new directory at `path`.

    `tokenizer` is a byte-level `tokenizers` definition, as returned by `bpe.read_tokenizer`.
    Documents are sorted by `doc_id` (ascending, NULLs last), then by text hash. Duplicate rows are
    preserved, and an empty or NULL text is written as just `end_id`. One partition is created per
    `part_bytes` of text, regardless of the session's shuffle partition count.
    """
    definition = json.loads(tokenizer)
    require_byte_level(definition)
    special_tokens = [token["content"] for token in definition["added_tokens"]]
    token_sizes = np.array(
        [len(token_bytes) for token_bytes in get_token_bytes(definition)]
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = _make_fragment_encoder(tokenizer, token_sizes, special_tokens)
        offset = 0
        cache = FragmentCache()
        for block in coalesce_text_blocks(batches, _BLOCK_BYTES):
            doc_ids = block["doc_id"]
            for token_ids in encode_by_fragments(
                block["text"], encode, special_tokens, cache
            ):
                ids, offsets = from_list_array(token_ids)
                ids = np.insert(ids, offsets[1:], end_id)
                shard = {
                    "offset": offset,
                    "n_tokens": len(ids),
                    "doc_ids": doc_ids[: len(token_ids)].to_pylist(),
                    "doc_lengths": np.diff(offsets) + 1,
                    **Grammar.compress(ids).to_bytes(),
                }
                yield {name: [value] for name, value in shard.items()}
                offset = offset + len(ids)
                doc_ids = doc_ids[len(token_ids) :]

    sort_keys = F.asc_nulls_last("doc_id"), "text_hash"
    texts = select_keyed_texts(docs).select(f"{DOC_KEY}.*", "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    n_partitions = math.ceil((n_bytes or 1) / part_bytes)
    ordered = texts.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = map_batches(ordered, compress, _SHARD_FIELDS)
    writer = shards.withColumn("part", F.spark_partition_id()).write
    with small_batches(docs.sparkSession):
        writer.options(**_WRITE_OPTIONS).parquet(f"{path}/shards")

    sizes = (
        _read_shards(docs.sparkSession, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes.select("part", start.alias("part_start")).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `token_bytes`.

    `token_bytes` holds the ids, including the end id, as little-endian unsigned 32-bit integers.
    """

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in _iter_rows(batches):
            offsets = lengths_to_offsets(np.array(shard["doc_lengths"]))
            ids = Grammar.from_bytes(shard).expand(0, shard["n_tokens"])
            yield {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + offsets[:-1],
                "n_tokens": shard["doc_lengths"],
                "token_bytes": pack_token_ids(ids, offsets),
            }

    schema = "doc_id long, start long, n_tokens long, token_bytes binary"
    return map_batches(_read_shards_with_offsets(spark, path), decompress, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the range `[start, stop)` as one row of `start` and `token_ids` per overlapping shard.

    Only files containing those shards are read, and only the requested range is decompressed.
    """
    shard_start = F.col("start")
    shard_end = F.col("start") + F.col("n_tokens")
    overlapping = _read_shards_with_offsets(spark, path).filter(
        (shard_start < stop) & (shard_end > start) & (start < stop)
    )
    parts = [row.part for row in overlapping.select("part").distinct().collect()]

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in _iter_rows(batches):
            ids = Grammar.from_bytes(shard).expand(
                start - shard["start"], stop - shard["start"]
            )
            yield {
                "start": [max(start, shard["start"])],
                "token_ids": [ids.astype(np.int32)],
            }

    shards = overlapping.filter(F.col("part").isin(parts))
    return map_batches(shards, decompress, "start long, token_ids array<int>")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_FIELDS}, part int").parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read shards with their `start` offsets. The broadcast table has one row per write task."""
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    start = F.col("part_start") + F.col("offset")
    return _read_shards(spark, path).join(parts, "part").withColumn("start", start)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _make_fragment_encoder(
    definition: str, token_sizes: np.ndarray, special_tokens: list[str]
) -> Callable[[pa.StringArray], pa.ListArray]:
    """Build an encoder that tokenizes all fragments in one call and splits ids by byte offset."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(fragments: pa.StringArray) -> pa.ListArray:
        merged_fragments = merge_fragments(fragments, special_tokens).to_pylist()
        [encoding] = tokenizer.encode_batch_fast(
            [merged_fragments], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        byte_offsets = lengths_to_offsets(token_sizes[ids])
        return to_list_array(
            ids, np.searchsorted(byte_offsets, from_binary_array(fragments)[1])
        )

    return encode
