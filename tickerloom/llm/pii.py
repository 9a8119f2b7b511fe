"""PII detection by bootstrapped contextual extraction, using only DataFrame functions.

Validated e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The words
around each mention form lexical patterns, such as `call me _`. Patterns and the values they match
form a bipartite graph that is scored iteratively. A pattern's confidence measures how consistently
its values belong to one kind. An identifier-like value matched by a high-confidence pattern is
assigned that kind and counts as evidence for its other patterns in the next iteration.
See Agichtein and Gravano, "Snowball" (2000).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.documents import (
    DOC_KEY,
    join_results,
    select_keyed_texts,
    bind_once,
)
from tickerloom.operators.joins import join_aggregate
from tickerloom.sources.workspace import materialize_to_parquet

# Seed regexes by kind, in reporting order. Lookbehinds and possessive quantifiers do not change the
# matches; they keep matching linear and avoid stack overflows on long runs of letters or digits.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Candidate identifiers: a handle or obfuscated address, a number of at least six digits with
# optional separators, or a code of at least six characters that contains a digit.
IDENTIFIER_PATTERN = (
    r"(?<![\w.+-])(?:"
    r"[\w.+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+"
    r"|[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){5,}+\w*+"
    r"|(?=[A-Za-z_-]*+[0-9])\w[\w-]{5,}+)"
)
_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"
_CANDIDATE = "candidate"
_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for scoring and accepting patterns during bootstrapping.

    A pattern's confidence is the weight of its distinct values of the dominant kind, divided by the
    sum of `prior` and the weight of all its values. Known values are weighted by their confidence,
    and others by `unknown_weight`. By default, a pattern needs five seeds to extract new values.
    """

    iterations: int = 3
    min_confidence: float = 0.8
    unknown_weight: float = 0.2
    prior: float = 1.0


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a `pii` array of the PII spans in `text`, sorted by start. Empty texts have no spans.

    Each span has `start` and `end` (zero-based code point offsets, end exclusive), `kind`,
    `confidence` and `is_base`, which is true for validated matches and false for discovered ones.
    Base spans of different kinds may overlap; discovered spans never overlap another span.
    `seeds` optionally supplies more known identifiers as `kind` and `value`, and may use custom
    kinds. Duplicate texts add no evidence.
    """
    mentions = materialize_to_parquet(
        _extract_mentions(select_keyed_texts(docs)), "pii-mentions"
    )
    is_base = F.col("kind") != _CANDIDATE
    known = mentions.filter(is_base).select("kind", "value")
    if seeds is not None:
        known = known.unionByName(seeds.select("kind", "value").dropna())
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    identifiers = bootstrap_seeds(
        materialize_to_parquet(edges, "pii-graph"), known, settings
    )

    def select_spans(df: DataFrame, confidence: Column, base: bool) -> DataFrame:
        fields = "start", "end", "kind", confidence.alias("confidence")
        return df.select(
            DOC_KEY, F.struct(*fields, F.lit(base).alias("is_base")).alias("span")
        )

    discovered = mentions.filter(~is_base).drop("kind").join(identifiers, "value")
    spans = select_spans(mentions.filter(is_base), F.lit(1.0), True).unionByName(
        select_spans(discovered, F.col("confidence"), False)
    )
    spans_by_doc = spans.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("pii")
    )
    return join_results(docs, spans_by_doc).withColumn(
        "pii", F.coalesce("pii", F.array())
    )


def bootstrap_seeds(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row of `value`, `kind` and `confidence` per seed or discovered value.

    `edges` holds the distinct co-occurring (`pattern`, `value`) pairs. Each value is assigned the
    kind of its highest-confidence pattern, with ties broken by the alphabetically last kind.
    """
    seeds = seeds.groupBy("value").agg(
        F.max("kind").alias("kind"), F.lit(1.0).alias("confidence")
    )
    known = seeds = materialize_to_parquet(seeds, "pii-seeds")
    n_discovered = 0
    for _ in range(settings.iterations):
        patterns = score_patterns(edges, known, settings)
        accepted_patterns = patterns.filter(
            F.col("confidence") >= settings.min_confidence
        )
        discovered = (
            join_aggregate(edges, accepted_patterns, "pattern")
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .join(seeds, "value", "left_anti")
        )
        discovered = materialize_to_parquet(
            discovered.select("value", "best.*"), "pii-found"
        )
        known = seeds.unionByName(discovered)
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return known


def score_patterns(
    edges: DataFrame, known: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the dominant `kind` and its `confidence` for each `pattern` matching a known value."""
    weight = F.sum(F.coalesce("confidence", F.lit(settings.unknown_weight)))
    by_kind = edges.join(known, "value", "left").groupBy("pattern", "kind")
    dominant = F.max(F.when(F.col("kind").isNotNull(), F.struct("weight", "kind")))
    # Round so that floating-point summation order cannot move a pattern across the threshold.
    confidence = F.round(dominant["weight"] / (F.sum("weight") + settings.prior), 9)
    return (
        by_kind.agg(weight.alias("weight"))
        .groupBy("pattern")
        .agg(dominant["kind"].alias("kind"), confidence.alias("confidence"))
        .filter(F.col("kind").isNotNull())
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each PII span in `text` with `[kind]`. Overlapping spans share one placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        before = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted = F.concat(acc["text"], before, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.when(span["start"] < acc["end"], acc["text"])
            .otherwise(redacted)
            .alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid base matches and candidates not overlapping them, with offsets and patterns."""
    matches_by_kind = [
        F.struct(F.lit(kind).alias("kind"), _find_matches(pattern).alias("matches"))
        for kind, pattern in {**BASE_PATTERNS, _CANDIDATE: IDENTIFIER_PATTERN}.items()
    ]
    matches = (
        texts.filter(F.col("text").rlike(_PREFILTER_PATTERN))
        .select(DOC_KEY, F.inline(F.array(*matches_by_kind)))
        .select(DOC_KEY, "kind", F.posexplode("matches").alias("number", "match"))
        .select(
            DOC_KEY,
            "kind",
            "number",
            "match.value",
            (F.length("match.before") + F.length("match.value")).alias("advance"),
            _context_patterns(F.col("match.before"), F.col("match.after")).alias(
                "patterns"
            ),
        )
        .distinct()
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy(DOC_KEY, "kind").orderBy("number"))
        .cast("int")
    )
    spans = (
        matches.repartition(DOC_KEY)
        .withColumn("end", end)
        .filter(_is_valid(F.col("value")))
    )
    spans = spans.withColumn("start", F.col("end") - F.length("value"))

    is_base = F.col("kind") != _CANDIDATE
    doc_window = Window.partitionBy(DOC_KEY)
    prev_end = F.max(F.when(is_base, F.col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    return (
        spans.withColumn("wanted", is_base | ~overlaps)
        .filter("wanted")
        .select(DOC_KEY, "kind", "start", "end", "value", "patterns")
    )


def _find_matches(pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, each with context up to the adjacent matches."""
    values = F.regexp_extract_all("text", F.lit(pattern), 0)

    def add_context(gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                value.alias("value"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            ),
        )

    return bind_once(
        F.split("text", pattern),
        lambda gaps: F.when(F.size(gaps) > 1, add_context(gaps)),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build the lexical patterns around a mention: `b _`, `a b _`, `b _ c` and `_ c d`."""

    def get_word(context: Column, index: int) -> Column:
        words = F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        return F.try_element_at(words, F.lit(index))

    left = F.right(before, F.lit(_CONTEXT_CHARACTERS))
    right = F.left(after, F.lit(_CONTEXT_CHARACTERS))
    a = get_word(left, -2)
    b = get_word(left, -1)
    c = get_word(right, 1)
    d = get_word(right, 2)
    space, slot = F.lit(" "), F.lit("_")
    return F.array_compact(
        F.array(
            F.concat(b, space, slot),
            F.concat(a, space, b, space, slot),
            F.concat(b, space, slot, space, c),
            F.concat(slot, space, c, space, d),
        )
    )


def _is_valid(value: Column) -> Column:
    kind = F.col("kind")
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets_in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        F.when(kind == "ip", octets_in_range)
        .when(kind == "card", F.length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
    )
    return F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x) % 10 == 0
