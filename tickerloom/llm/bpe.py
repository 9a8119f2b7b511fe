"""Shuffle-free BPE encoding and decoding of a corpus."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import from_list_array, to_binary_array
from tickerloom.llm.batches import map_text_column
from tickerloom.llm.bpe_transducer import Decoder, Encoder, MergeList
from tickerloom.llm.documents import with_struct_fields
from tickerloom.llm.fragments import MAX_CACHE_BYTES, encode_by_fragments

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Maximum number of characters or token ids fed to a transducer per call.
INPUT_CHUNK_SIZE = 2**14


def read_tokenizer(path: str | None = None) -> str:
    """Read a `tokenizers` JSON file, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    The file is read on the driver, and its contents are serialized with the tasks.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, merges: MergeList) -> DataFrame:
    """Add `token_ids`, which is empty for empty or NULL text. Special tokens map to their ids."""
    token_ids = map_text_column(
        lambda texts: _encode(texts, merges), "array<int>", MAX_CACHE_BYTES
    )
    return docs.withColumn("token_ids", token_ids)


def decode(encoded_df: DataFrame, merges: MergeList) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, preserving special tokens.

    NULL and out-of-vocabulary ids are skipped, and a NULL list decodes to an empty string.
    """
    vocab_bytes = pa.array(merges.spellings, pa.binary())

    @F.arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode(token_ids, vocab_bytes)

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, merges: MergeList) -> DataFrame:
    """Encode and decode in a single pass, adding `n_tokens`, `token_bytes` and `decoded`.

    `token_bytes` holds the ids as little-endian unsigned 32-bit integers.
    """
    vocab_bytes = pa.array(merges.spellings, pa.binary())
    fields = {"n_tokens": "long", "token_bytes": "binary", "decoded": "string"}

    def encode_and_decode(texts: pa.Array) -> Iterator[pa.Array]:
        for token_ids in _encode(texts, merges):
            ids, offsets = from_list_array(token_ids)
            columns = (
                np.diff(offsets),
                pack_token_ids(ids, offsets),
                _decode(token_ids, vocab_bytes),
            )
            yield pa.StructArray.from_arrays(columns, list(fields))

    result_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return with_struct_fields(
        docs, map_text_column(encode_and_decode, result_type, MAX_CACHE_BYTES), fields
    )


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ids as little-endian unsigned 32-bit integers."""
    return to_binary_array(ids.astype("<u4"), 4 * offsets)


def _encode(texts: pa.Array, merges: MergeList) -> Iterator[pa.ListArray]:
    encoder = Encoder(merges)

    def encode_text(text: str) -> list[int]:
        ids = []
        for start in range(0, len(text), INPUT_CHUNK_SIZE):
            end = start + INPUT_CHUNK_SIZE
            ids += encoder.feed(text[start:end], final=end >= len(text))
        return ids

    def encode_fragments(fragments: pa.StringArray) -> pa.ListArray:
        return pa.array(
            list(map(encode_text, fragments.to_pylist())), pa.list_(pa.int32())
        )

    return encode_by_fragments(texts, encode_fragments, merges.special_ids)


def _decode(token_ids: pa.ListArray, vocab_bytes: pa.BinaryArray) -> pa.StringArray:
    decoder = Decoder(vocab_bytes)
    values, offsets = from_list_array(token_ids)

    def decode_segment(start: int, end: int) -> str:
        parts = []
        for chunk_start in range(start, end, INPUT_CHUNK_SIZE):
            ids = values[chunk_start : min(chunk_start + INPUT_CHUNK_SIZE, end)]
            valid_ids = ids[(ids >= 0) & (ids < len(vocab_bytes))]
            parts.append(
                decoder.feed(valid_ids, final=chunk_start + INPUT_CHUNK_SIZE >= end)
            )
        return "".join(parts)

    return pa.array(list(map(decode_segment, offsets[:-1], offsets[1:])), pa.string())
