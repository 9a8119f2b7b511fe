"""Tests for PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.llm.corpora import (
    WORDS,
    assert_adds_columns,
    collect_by_id,
    make_corpus,
    make_edge_case_rows,
)
from tickerloom.llm.pii import BootstrapConfig, find_personal_data, redact_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_base_spans(text: str | None) -> list[tuple[int, int, str]]:
    return sorted(
        (*match.span(), kind)
        for kind, pattern in REFERENCE_PATTERNS.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    )


def test_base_spans_match_reference_patterns(spark):
    parts = "a@b.c x.y+z@m-1.example.org 10.0.0.255 1.2.3.256 007 4111-1111-1111-1111".split()
    parts += ["4111 1111 1111 1112", "+1 (555) 010-9999", "+49", *" .-@+_é😀\n1"]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(parts, k=12))) for n in range(300)
    ] + make_edge_case_rows()
    rows += [(None, "a@b.c"), (7, "a@b.c_d@e.f"), (7, "a@b.c_d@e.f")]
    docs = make_corpus(spark, rows)
    pii_df = find_personal_data(docs)
    assert_adds_columns(pii_df, docs, "pii")
    results = pii_df.collect()
    assert len(results) == len(rows)
    for row in results:
        base_spans = [
            (span.start, span.end, span.kind) for span in row.pii if span.is_base
        ]
        assert base_spans == reference_base_spans(row.text)
        for learned_span in (span for span in row.pii if not span.is_base):
            assert all(
                end <= learned_span.start or learned_span.end <= start
                for start, end, _ in base_spans
            )


def test_bootstrapping_iteratively_learns_new_identifiers_and_patterns(spark):
    local_numbers = [f"(555) 010-{n:04d}" for n in range(12)]
    texts = [f"{WORDS[n]} ring +1 555 020 {n:04d} {WORDS[-n]}" for n in range(60)]
    texts += [
        f"{WORDS[n]} ring {number} {WORDS[n]}" for n, number in enumerate(local_numbers)
    ]
    texts += [f"{WORDS[n]} hotline: {number}" for n, number in enumerate(local_numbers)]
    texts += [f"patient K{n:06d}" for n in range(9)]
    rows = list(enumerate(texts, start=10))
    rows += [
        (1, "the hotline 555-0177 is new"),
        (2, "invoice 555-0188"),
        (3, "ring twice, 4.0"),
    ]
    docs = make_corpus(spark, rows + [(4, "😀 patient K999999, a@b.cc")])
    seeds = spark.createDataFrame(
        [("record", f"K{n:06d}") for n in range(9)], ["kind", "value"]
    )

    pii_df = find_personal_data(docs, seeds)
    masked = collect_by_id(
        pii_df.withColumn("masked", redact_spans(F.col("text"), F.col("pii"))), "masked"
    )
    assert masked[70] == f"{WORDS[0]} ring [phone] {WORDS[0]}"
    assert masked[1] == "the hotline [phone] is new"
    assert (masked[2], masked[3]) == ("invoice 555-0188", "ring twice, 4.0")
    assert masked[4] == "😀 patient [record], [email]"
    single_iteration_spans = collect_by_id(
        find_personal_data(docs, settings=BootstrapConfig(iterations=1)), "pii"
    )
    assert len(single_iteration_spans[70]) == 1 and single_iteration_spans[1] == []


def test_handles_long_character_runs_and_many_matches(spark):
    rows = [
        (1, "1" * 300_000),
        (2, "a" * 300_000 + "@"),
        (3, "a@" + "b." * 100_000 + "c"),
    ]
    pii_df = find_personal_data(
        make_corpus(spark, [*rows, (4, "1.2.3.4 or " * 20_000)])
    )
    assert collect_by_id(pii_df.withColumn("n", F.size("pii")), "n") == {
        1: 0,
        2: 0,
        3: 1,
        4: 20_000,
    }


def test_empty_corpus_returns_no_rows(spark):
    assert find_personal_data(make_corpus(spark, [])).select("pii").collect() == []
