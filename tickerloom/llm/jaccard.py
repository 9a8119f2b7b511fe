"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

1. Collapse documents with identical shingle sets into one node.
2. Generate candidates by prefix filtering. Each shingle shared by two or more prefixes maps to a
   cell (blocking key) identified by the first node that contains it, so the many shingles of a
   near-duplicate cluster map to a few cells. Most documents share too few to be assigned any cell.
3. Split large cells into tiles of bounded size, and process each pair of tiles in one task.
4. Within a task, prune candidates with an R-tree of count vectors that bounds each overlap, then
   verify the remaining pairs on their shingle sets. The task emits only a spanning forest and each
   node's link count, never the full list of pairs.
5. Merge the forests into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm import counts
from tickerloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from tickerloom.llm.batches import (
    map_batches,
    map_blocks,
    small_batches,
    split_text_blocks,
)
from tickerloom.llm.components import connected_components
from tickerloom.llm.count_tree import CountTree, build_count_vectors
from tickerloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELD,
    join_results,
    document_key,
    select_keyed_texts,
    unique_column_name,
)
from tickerloom.llm.key_filter import BloomFilter
from tickerloom.llm.shingles import PrefixOrder, min_prefix_overlap, shingle_sets
from tickerloom.operators.joins import join_aggregate
from tickerloom.session import shuffle_partitions
from tickerloom.sources.workspace import materialize_to_parquet

# A shingle must occur twice within this many bytes of text to count towards the prefix order.
_SAMPLE_BYTES = 2**24


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their `shingle_words`-word shingles is at
    least `percent` percent. Tiles are limited to roughly `tile_sets` sets and `tile_shingles`
    shingles; these two limits do not affect the results.
    """

    shingle_words: int = 5
    percent: int = 75
    tile_sets: int = 2**9
    tile_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words <= 64 and 1 <= self.percent <= 100):
            raise ValueError(
                "shingles hold 1 to 64 words, and the similarity is 1 to 100 percent"
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, adding `n_shingles`, `component_id`, `n_links` and `is_first`.

    `component_id` is the smallest `doc_id` in the document's connected component, and `is_first`
    flags the document with that id. `n_links` counts the other directly linked documents.
    Text is split on ASCII whitespace and ASCII-lowercased. Texts with no words, including NULL,
    have no links. Duplicate rows are treated as one document.
    """
    return join_results(docs, _assign_components(select_keyed_texts(docs), config))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the first document of each component, preserving the schema of `docs`."""
    key_col = unique_column_name(docs, DOC_KEY)
    duplicates = _assign_components(select_keyed_texts(docs), config).where(
        "NOT is_first"
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        duplicates.select(F.col(DOC_KEY).alias(key_col)), key_col, "left_anti"
    ).drop(key_col)


def _assign_components(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    with small_batches(texts.sparkSession):
        prefix_order = _build_prefix_order(texts, config)
        shared_shingles = materialize_to_parquet(
            _find_shared_prefix_shingles(texts, prefix_order, config), "shared-shingles"
        )
        shared_filter = BloomFilter.of(shared_shingles, "shingle")
        sets = materialize_to_parquet(
            _build_shingle_sets(texts, prefix_order, shared_filter, config),
            "shingle-sets",
        )
    doc_digests = sets.select(DOC_KEY, "digest", "n_shingles").distinct()
    first_doc = F.min(
        F.struct(F.col(f"{DOC_KEY}.doc_id").isNull().alias("no_id"), DOC_KEY)
    )
    nodes = (
        doc_digests.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(first_doc.alias("first"), F.count("*").alias("copies"))
    )
    nodes = materialize_to_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    forests = materialize_to_parquet(
        _find_similar_pairs(sets, nodes, shared_shingles, config), "forests"
    )

    components = connected_components(forests).join(
        nodes.select("node", "first"), "node"
    )
    canonical_docs = components.groupBy("root").agg(F.min("first").alias("leader"))
    node_results = (
        nodes.drop("n_shingles")
        .join(
            join_aggregate(components, canonical_docs, "root").select("node", "leader"),
            "node",
            "left",
        )
        .join(
            forests.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
    )
    canonical_key = F.coalesce(f"leader.{DOC_KEY}", f"first.{DOC_KEY}", DOC_KEY)
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    return doc_digests.join(node_results, "digest", "left").select(
        DOC_KEY,
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        n_links.alias("n_links"),
        (canonical_key == F.col(DOC_KEY)).alias("is_first"),
    )


def _build_prefix_order(texts: DataFrame, config: SimilarityConfig) -> PrefixOrder:
    """Rank a bounded number of shingles by how often they repeat among neighbouring documents."""

    def count_repeats(hashes_by_digest: dict[bytes, np.ndarray]) -> dict:
        hashes = np.concatenate(list(hashes_by_digest.values()))
        hashes.sort()
        repeats = hashes[1:][hashes[1:] == hashes[:-1]]
        run_offsets = find_run_offsets(repeats)
        return {"key": repeats[run_offsets[:-1]], "frequency": np.diff(run_offsets)}

    def count_repeats_per_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        hashes_by_digest, n_bytes = {}, 0
        for block in split_text_blocks(batches):
            sets = shingle_sets(block["text"], config.shingle_words)
            hashes_by_digest |= {s.digest: s.hashes for s in sets}
            if (n_bytes := n_bytes + block.nbytes) >= _SAMPLE_BYTES:
                yield count_repeats(hashes_by_digest)
                hashes_by_digest, n_bytes = {}, 0
        if hashes_by_digest:
            yield count_repeats(hashes_by_digest)

    partial_counts = map_batches(
        texts.select("text"), count_repeats_per_sample, "key long, frequency long"
    )
    totals = materialize_to_parquet(
        partial_counts.groupBy("key").agg(F.sum("frequency").alias("frequency")),
        "recurring",
    )
    top_shingles = counts.collect_top_keys(totals, counts.HEAD_KEYS)
    levels = 1 + np.log2(top_shingles["frequency"].to_numpy()).astype(np.uint8)
    return PrefixOrder(pd.Index(top_shingles["key"].to_numpy()), levels)


def _find_shared_prefix_shingles(
    texts: DataFrame, prefix_order: PrefixOrder, config: SimilarityConfig
) -> DataFrame:
    """Return each `shingle` in the prefixes of two or more distinct sets, with its `cell`."""

    def extract_prefixes(block: pa.RecordBatch) -> dict:
        sets = shingle_sets(block["text"], config.shingle_words)
        return {
            "tag": np.frombuffer(b"".join(s.digest[:8] for s in sets), np.int64),
            "prefix": prefix_order.prefixes(sets, config.percent),
        }

    prefixes = map_blocks(
        texts.select("text"), extract_prefixes, "tag long, prefix array<long>"
    )
    by_shingle = prefixes.select(F.explode("prefix").alias("shingle"), "tag").groupBy(
        "shingle"
    )
    tag_ranges = by_shingle.agg(F.min("tag").alias("cell"), F.max("tag").alias("last"))
    return tag_ranges.where("cell != last").drop("last")


def _build_shingle_sets(
    texts: DataFrame,
    prefix_order: PrefixOrder,
    shared_filter: BloomFilter,
    config: SimilarityConfig,
) -> DataFrame:
    """Compute each document's set `digest` and size, plus `shingles` and `probes` for candidates.

    Probes are the shared shingles in a document's prefix. Linked documents have at least
    `n_required` probes in common.
    """

    def build_set_columns(block: pa.RecordBatch) -> dict:
        sets = shingle_sets(block["text"], config.shingle_words)
        prefixes = prefix_order.prefixes(sets, config.percent)
        prefix_ends = np.cumsum([len(prefix) for prefix in prefixes])
        shared_masks = np.split(
            shared_filter.may_hold(np.concatenate(prefixes)), prefix_ends
        )
        min_overlaps = [
            min_prefix_overlap(s.least_overlap(config.percent)) for s in sets
        ]
        shingles, probes = [], []
        for shingle_set, prefix, is_shared, n_required in zip(
            sets, prefixes, shared_masks, min_overlaps
        ):
            is_candidate = 0 < n_required <= is_shared.sum()
            shingles.append(shingle_set.hashes if is_candidate else None)
            probes.append(prefix[is_shared] if is_candidate else None)
        return {
            DOC_KEY: block[DOC_KEY],
            "digest": [s.digest for s in sets],
            "n_shingles": [len(s) for s in sets],
            "n_required": min_overlaps,
            "shingles": shingles,
            "probes": probes,
        }

    schema = (
        f"{DOC_KEY_FIELD}, digest binary, n_shingles long, n_required int, "
        "shingles array<long>, probes array<long>"
    )
    return map_blocks(texts, build_set_columns, schema)


def _assign_cells(sets: DataFrame, shared_shingles: DataFrame) -> DataFrame:
    """Return one row per `digest` and assigned `cell`, with its preceding cells in `earlier`.

    A set skips its least-used cells as long as they total less than half of the probes required
    for a link. Two linked sets therefore still share a cell, whichever cells each one skips.
    """
    candidates = sets.where(F.col("probes").isNotNull()).select(
        "digest", "n_required", "probes"
    )
    probes = candidates.dropDuplicates(["digest"]).withColumn(
        "shingle", F.explode("probes")
    )
    probe_counts = (
        probes.join(shared_shingles, "shingle")
        .groupBy("digest", "n_required", "cell")
        .count()
    )
    digest_window = Window.partitionBy("digest")
    running_total = F.sum("count").over(digest_window.orderBy("count", "cell"))
    assigned_cells = probe_counts.withColumn("given_up", running_total).where(
        "2 * given_up >= n_required"
    )
    preceding_window = digest_window.orderBy("cell").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return assigned_cells.select(
        "digest", "cell", F.collect_list("cell").over(preceding_window).alias("earlier")
    )


def _find_similar_pairs(
    sets: DataFrame,
    nodes: DataFrame,
    shared_shingles: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return each linked `node` per tile pair, with its local root (`other`) and `n_links`."""
    assignments = materialize_to_parquet(
        _assign_cells(sets, shared_shingles).join(nodes.drop("first"), "digest"),
        "cells",
    )
    load_factor = F.greatest(
        F.count("*") / config.tile_sets, F.sum("n_shingles") / config.tile_shingles
    )
    cell_sizes = assignments.groupBy("cell").agg(
        F.count("*").alias("n_sets"), F.ceil(load_factor).alias("n_tiles")
    )
    tile_pairs = (
        join_aggregate(assignments, cell_sizes.where("n_sets > 1"), "cell")
        .withColumn("tile", F.pmod(F.xxhash64("digest"), "n_tiles"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .withColumns(
            {"left": F.least("tile", "partner"), "right": F.greatest("tile", "partner")}
        )
    )
    candidate_sets = sets.where(F.col("shingles").isNotNull()).select(
        "digest", "shingles"
    )
    group_cols = "cell", "left", "right"
    tiles = (
        tile_pairs.join(candidate_sets.dropDuplicates(["digest"]), "digest")
        .select(*group_cols, "tile", "node", "copies", "earlier", "shingles")
        .repartition(shuffle_partitions(sets.sparkSession), *group_cols)
    )
    return tiles.groupBy(*group_cols).applyInArrow(
        lambda table: _join_tile_pair(table, config.percent),
        "node long, other long, n_links long",
    )


def _join_tile_pair(table: pa.Table, percent: int) -> pa.Table:
    """Query the right tile's R-tree with each set in the left tile and verify the candidates."""
    tile, nodes, copies = (
        table[name].to_numpy() for name in ("tile", "node", "copies")
    )
    left = table["left"][0].as_py()
    right = table["right"][0].as_py()
    hashes, offsets = from_list_array(table["shingles"])
    shingles = _SetIntersector(hashes, offsets)
    earlier_cells = _SetIntersector(*from_list_array(table["earlier"]))
    vectors = build_count_vectors(hashes, offsets)
    right_indices = np.flatnonzero(tile == right)
    tree = CountTree(vectors[right_indices])
    roots = np.arange(len(table))
    n_links = np.zeros(len(table), np.int64)
    for query in np.flatnonzero(tile == left):
        candidates = right_indices[tree.search(vectors[query], percent)]
        if left == right:
            candidates = candidates[candidates > query]
        # Verify a pair that shares several cells only in the first of them.
        candidates = candidates[earlier_cells.overlaps(query, candidates) == 0]
        intersection = shingles.overlaps(query, candidates)
        union = shingles.sizes[query] + shingles.sizes[candidates] - intersection
        if len(candidates := candidates[100 * intersection >= percent * union]):
            n_links[query] += copies[candidates].sum()
            n_links[candidates] += copies[query]
            roots[np.isin(roots, roots[candidates], kind="table")] = roots[query]
    has_links = n_links > 0
    return pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links}).filter(
        has_links
    )


class _SetIntersector:
    """Computes one-to-many intersection sizes over a collection of sets of longs."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.codes, uniques = pd.factorize(values)
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        self._marks = np.zeros(len(uniques), bool)

    def overlaps(self, query: int, candidates: np.ndarray) -> np.ndarray:
        if not (self.sizes[query] and len(candidates)):
            return np.zeros(len(candidates), np.int64)
        query_codes = self.codes[self.offsets[query] : self.offsets[query + 1]]
        sizes = self.sizes[candidates]
        self._marks[query_codes] = True
        is_common = self._marks[
            self.codes[concat_ranges(self.offsets[candidates], sizes)]
        ]
        self._marks[query_codes] = False
        return segment_sums(is_common, lengths_to_offsets(sizes))
