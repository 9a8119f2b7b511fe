"""Small synthetic corpora and helpers for the LLM tests."""

from __future__ import annotations

import itertools
import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ba de ki lo mu ne pa ri so tu vé".split()
WORDS = ["".join(parts) for parts in itertools.product(SYLLABLES, repeat=2)]

# Column names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = (
    "document Result row key count language kind seed digest pii removed_lines overlaps keep "
    "perplexity_limit n_tokens score toxicity component_id decoded dotted.name"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate language-like text from a Markov chain with a few likely successors per word."""
    rng, index, words = random.Random(seed), seed, []
    for _ in range(n_words):
        step = rng.choice((1, 2, 5, 11)) if rng.random() < 0.8 else rng.randrange(1, 99)
        index = (index + step) % len(WORDS)
        words.append(WORDS[index])
    return " ".join(words)


def replace_words(text: str, positions, prefix: str = "other") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split()
    return " ".join(
        f"{prefix}{n}" if n in positions else word for n, word in enumerate(words)
    )


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering NULLs, empty and very long texts, a duplicate row and an id collision."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n "),
        (9004, "Ünïcödé 😀 中文 text\x00with odd\x0bblanks"),
        (9005, generate_text(9005, 30_000)),
        (9006, "x" * 20_000),
        (9007, generate_text(9007)),
        (9007, generate_text(9007)),
        (9008, generate_text(9008)),
        (9008, generate_text(9009)),
        (None, generate_text(9010)),
        (None, None),
    ]


def make_corpus(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` pairs, adding `lang` and `CLASHING_COLUMNS`."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = {name: F.lit("mine") for name in CLASHING_COLUMNS}
    language = F.when(F.col("doc_id") % 10 > 0, "xx")
    docs = spark.createDataFrame(table).coalesce(num_partitions)
    return docs.withColumns({"lang": language, **extra_cols})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect into a dict keyed by `doc_id`. Values are scalars for one column, otherwise tuples."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def assert_adds_columns(result: DataFrame, docs: DataFrame, *added_cols: str) -> None:
    """Assert that `result` has exactly the input columns plus `added_cols`, without duplicates."""
    assert sorted(result.columns) == sorted({*docs.columns, *added_cols})
