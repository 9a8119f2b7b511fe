"""Tests that the streaming BPE transducer matches the `tokenizers` library for any chunking."""

from __future__ import annotations

import itertools
import json
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    assert_adds_columns,
    collect_by_id,
    make_corpus,
    make_edge_case_rows,
)
from tickerloom.llm import bpe
from tickerloom.llm.bpe_transducer import Decoder, Encoder, MergeList, compute_lookahead
from tickerloom.llm.fragments import encode_by_fragments, merge_fragments

TEXT_FRAGMENTS = [
    *"abesdt01 \n\t\r'!.<|>é😀中  \x1c\x85\x00",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 30]))
).map(lambda runs: "".join(fragment * count for fragment, count in runs))


@pytest.fixture(scope="module")
def merges():
    return MergeList.from_json(bpe.read_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(bpe.read_tokenizer())


def ids_of(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(TEXT_STRATEGY, st.integers(1, 40))
def test_encoding_is_independent_of_chunk_size(merges, library, text, chunk_size):
    encoder = Encoder(merges)
    ids = [
        token
        for start in range(0, len(text), chunk_size)
        for token in encoder.feed(text[start:][:chunk_size])
    ]
    assert ids + encoder.feed("", final=True) == ids_of(library, text)


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_fragments_split_only_at_token_boundaries(library, texts):
    def encode(fragments):
        fragment_ids = [ids_of(library, fragment) for fragment in fragments.to_pylist()]
        merged_texts = merge_fragments(fragments, ["<|endoftext|>"]).to_pylist()
        assert sum((ids_of(library, merged) for merged in merged_texts), []) == sum(
            fragment_ids, []
        )
        return pa.array(fragment_ids, pa.list_(pa.int32()))

    chunks = encode_by_fragments(
        pa.array(texts, pa.string()), encode, ["<|endoftext|>"]
    )
    expected = [ids_of(library, text) for text in texts]
    assert [ids for chunk in chunks for ids in chunk.to_pylist()] == expected


@pytest.mark.parametrize("letters", ["a", "-=", "etaoinshr", "01", " ", "ÃÂ"])
def test_streams_long_word_with_bounded_state(merges, library, letters):
    text = "".join(random.Random(4).choices(letters, k=20_000))
    encoder = Encoder(merges)
    ids = []
    for start in range(0, len(text), 50):
        ids += encoder.feed(text[start : start + 50])
        assert len(encoder.unstable) <= encoder.window and len(encoder.unsplit) < 30
    assert ids + encoder.feed("", final=True) == ids_of(library, text)


def test_character_classes_match_reference_pre_tokenizer(merges, library):
    pattern = re.compile(merges.piece_pattern)
    for block_start in [*range(0, 0xD800, 0x800), *range(0xE000, 0x40000, 0x800)]:
        chars = map(chr, range(block_start, block_start + 0x800))
        text = "".join(f"a{char}1{char}!{char}" for char in chars)
        spans = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [match.span() for match in pattern.finditer(text)] == spans


def test_recent_unicode_letters_match_reference_tokenizer(merges, library):
    text = "".join(
        f"{letter}'s 1{letter}'ll " for letter in "\u088f\ua7ce\U00010940\U000323b0"
    )
    assert Encoder(merges).feed(text, final=True) == ids_of(library, text)


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(5)
    for _ in range(60):
        vocab, rules = [b"\0", b"\1"], []
        while len(rules) < 5:
            left, right = rng.choices(range(len(vocab)), k=2)
            if vocab[left] + vocab[right] not in vocab:
                rules.append((left, right, len(vocab)))
                vocab.append(vocab[left] + vocab[right])
        lookahead = compute_lookahead(rules, list(map(len, vocab)))
        ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
        merged_ids = [rule[2] for rule in rules]
        merge = MergeList(ranks, merged_ids, [0, 1], vocab, {}, lookahead, ".+").merge
        for _ in range(200):
            data = bytes(rng.choices([0, 1], k=40))
            prefix_tokens = merge(data[:30])
            end_offsets = itertools.accumulate(
                len(vocab[token]) for token in prefix_tokens
            )
            n_stable = sum(end <= 30 - lookahead for end in end_offsets)
            assert merge(data)[:n_stable] == prefix_tokens[:n_stable]


def test_lookahead_equals_merge_chain_length():
    assert (
        compute_lookahead([(2, 3, 4), (1, 2, 5), (0, 1, 6)], [1, 1, 1, 1, 2, 2, 2]) == 3
    )
    with pytest.raises(ValueError, match="made later"):
        compute_lookahead([(2, 0, 3), (0, 1, 2)], [1, 1, 2, 3])


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_256)))
def test_incremental_decoding_handles_partial_and_invalid_utf8(merges, library, ids):
    decoder = Decoder(pa.array(merges.spellings, pa.binary()))
    text = "".join(decoder.feed([token]) for token in ids) + decoder.feed(
        [], final=True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, merges, library):
    docs = make_corpus(spark, [*make_edge_case_rows(), (1, "one  <|endoftext|> two's")])
    round_tripped = bpe.round_trip(docs, merges)
    assert_adds_columns(round_tripped, docs, "n_tokens", "token_bytes", "decoded")
    results = bpe.encode(round_tripped, merges).collect()
    assert len(results) == docs.count()
    for row in results:
        assert row.token_ids == ids_of(library, row.text) and row.n_tokens == len(
            row.token_ids
        )
        assert row.token_bytes == b"".join(
            token.to_bytes(4, "little") for token in row.token_ids
        )
        assert row.decoded == (row.text or "")
    assert bpe.round_trip(make_corpus(spark, []), merges).collect() == []


def test_decode_skips_unknown_ids(spark, merges):
    rows = [(1, [64, None, -1, 99_999, 65]), (2, None), (3, [])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), merges
    )
    assert collect_by_id(decoded, "decoded") == {1: "ab", 2: "", 3: ""}


def test_rejects_unsupported_tokenizer():
    lowercase_config = json.loads(bpe.read_tokenizer()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        MergeList.from_json(json.dumps(lowercase_config))
