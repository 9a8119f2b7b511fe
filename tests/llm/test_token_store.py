"""Tests for Re-Pair compression and the token store built on it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text
from tickerloom.llm.bpe import read_tokenizer
from tickerloom.llm.fragments import FragmentCache, encode_by_fragments
from tickerloom.llm.repair import Grammar
from tickerloom.llm.token_store import read_documents, read_range, write_token_store

PHRASE_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 40))
)


@settings(deadline=None, max_examples=300)
@given(PHRASE_STRATEGY, st.integers(0, 300), st.integers(0, 300))
def test_any_range_expands_to_original_ids(phrases, start, stop):
    ids = [token for phrase, n_repeats in phrases for token in phrase * n_repeats]
    grammar = Grammar.from_bytes(Grammar.compress(np.array(ids, np.int32)).to_bytes())
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("n_distinct", [1, 500, 40_000])
def test_repeated_sequences_compress_to_nested_rules(n_distinct):
    ids = np.resize(np.random.default_rng(6).permutation(n_distinct), 400_000)
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert len(grammar.sequence) < len(ids) / 100 and grammar.rule_lengths.max() > 100
    np.testing.assert_array_equal(grammar.expand(0, len(ids)), ids)


@pytest.mark.parametrize("max_bytes, n_encoded", [(2**20, 4), (0, 8)])
def test_fragment_cache_avoids_reencoding_and_preserves_ids(max_bytes, n_encoded):
    cache = FragmentCache(max_bytes)
    encoded_fragments = []

    def encode_as_bytes(fragments):
        encoded_fragments.extend(fragments)
        return pa.array(
            [list(fragment.as_py().encode()) for fragment in fragments],
            pa.list_(pa.int32()),
        )

    for text in ["a red red rose", "", "a wild red rose", "a"]:
        [ids] = encode_by_fragments(pa.array([text]), encode_as_bytes, [], cache)
        assert ids.to_pylist() == [list(text.encode())]
    assert len(encoded_fragments) == n_encoded


def test_store_round_trips_all_rows_in_doc_id_order(spark, many_partitions, tmp_path):
    path = str(tmp_path)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    rows = [
        (n * 37 % 101, generate_text(n)) for n in range(101)
    ] + make_edge_case_rows()
    rows += [
        (-1, "a \n<|endoftext|>b! it's\n"),
        (-2, " "),
        (-3, "'s\n"),
        (-4, " <|endoftext|>"),
    ]
    write_token_store(
        make_corpus(spark, rows), path, read_tokenizer(), part_bytes=2**12
    )
    stored_rows, stream = read_documents(spark, path).orderBy("start").collect(), []
    for row in stored_rows:
        assert row.start == len(stream) and 4 * row.n_tokens == len(row.token_bytes)
        stream += np.frombuffer(row.token_bytes, "<u4").tolist()
    non_null_ids = sorted(n for n, _ in rows if n is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    actual = [(row.doc_id, stream[row.start :][: row.n_tokens]) for row in stored_rows]
    expected = [
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for n, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    parts = read_range(spark, path, 1234, 4321).orderBy("start").collect()
    assert len(parts) > 1 and parts[0].start == 1234
    assert [token for part in parts for token in part.token_ids] == stream[1234:4321]


def test_empty_store_is_readable_and_overwrite_raises(spark, tmp_path):
    write_token_store(make_corpus(spark, []), str(tmp_path), read_tokenizer())
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(make_corpus(spark, []), str(tmp_path), read_tokenizer())
