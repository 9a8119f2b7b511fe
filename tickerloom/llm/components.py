"""Join-based connected components, with an iteration count that scales with log component size.

Alternates large-star and small-star operations until every component is a star rooted at its
minimum node. See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbours
are only aggregated to a minimum, so no task has to collect a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import join_aggregate
from tickerloom.sources.workspace import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` with the minimum node of its component as `root`.

    `edges` must have the long columns `node` and `other`.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    edges = materialize_to_parquet(
        edges.filter("node != other").select(*endpoints).distinct(), "links"
    )
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.unionByName(roots).withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_leaf_or_root = (F.count("*") == 1) | (F.min("other") > F.col("node"))
    nodes = _symmetrize_edges(edges).groupBy("node").agg(is_leaf_or_root.alias("fits"))
    return nodes.filter("NOT fits").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "smallest")
    joined_df = join_aggregate(edges, min_neighbours, "other", "left")
    return joined_df.select("node", F.coalesce("smallest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    new_edges = join_aggregate(edges, min_neighbours, "node").select(
        source_node, "smallest"
    )
    return new_edges.toDF("node", "other").distinct()
