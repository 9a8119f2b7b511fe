"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards on a key that includes the id, so identical vectors do not
cause skew. Queries are partitioned into blocks the same way. Every block searches every shard, and
the per-shard results are merged. No task holds more than one shard and one block, and nothing is
broadcast.

Both inputs need `vec_id` and `embedding` columns. A row is skipped if its id is NULL or its vector
is NULL, zero, or has a NULL or non-finite component. Duplicate rows are dropped, and vectors are
compared only with others of the same dimension.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import from_list_array, to_list_array
from tickerloom.llm.vp_tree import VantagePointTree
from tickerloom.session import shuffle_partitions
from tickerloom.sources.workspace import materialize_to_parquet

# Upper bounds on the average number of vector components per shard and per query block.
SHARD_VALUES = 2**20
BLOCK_VALUES = 2**18
DEFAULT_RELAXATION = 1.25


@dataclass(frozen=True)
class VantageIndex:
    """A sharded vantage-point tree index, materialized as a table with one row per vector."""

    rows: DataFrame
    n_shards: int
    leaf_size: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_values: int = SHARD_VALUES, leaf_size: int = 64
    ) -> VantageIndex:
        """Index every valid row of `vectors`."""

        def build_tree(shard: pa.Table) -> pa.Table:
            tree = VantagePointTree.build(
                shard["vec_id"].to_numpy(), _to_matrix(shard), leaf_size
            )
            slots = np.arange(len(shard) + 1)
            return pa.table(
                {
                    "dimension": shard["dimension"],
                    "shard": shard["shard"],
                    "slot": slots[:-1],
                    "vec_id": tree.ids,
                    "embedding": to_list_array(
                        tree.vectors.ravel(), slots * tree.vectors.shape[1]
                    ),
                    "vantage": tree.vantages,
                    "radius": tree.radii,
                }
            )

        sharded_vectors, n_shards = _partition_vectors(vectors, "shard", shard_values)
        schema = (
            "dimension int, shard int, slot long, vec_id long, embedding array<double>, "
            "vantage long, radius double"
        )
        trees = sharded_vectors.groupBy("dimension", "shard").applyInArrow(
            build_tree, schema
        )
        return cls(materialize_to_parquet(trees, "vantage-trees"), n_shards, leaf_size)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        relaxation: float = DEFAULT_RELAXATION,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return each query's `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

        `rank` starts at 1 and `score` is the cosine similarity. A query never matches its own id,
        and ties go to the smaller id. The search is exact when `relaxation` is 1. Larger values
        prune more, and each result is then at most `relaxation` times as distant as the true
        neighbour of the same rank. Query vectors with the same id are ranked together.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and the relaxation are at least 1")
        leaf_size = self.leaf_size
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )

        def search_tree(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return schema.empty_table()
            shard = shard.sort_by("slot")
            query_ids = block["vec_id"].to_numpy()
            nodes = shard["vantage"].to_numpy(), shard["radius"].to_numpy()
            tree = VantagePointTree(
                shard["vec_id"].to_numpy(), _to_matrix(shard), *nodes, leaf_size
            )
            neighbour_ids, scores, _ = tree.search(
                query_ids, _to_matrix(block), k, relaxation
            )
            valid_indices = np.nonzero(np.isfinite(scores))
            return pa.table(
                [
                    query_ids[valid_indices[0]],
                    neighbour_ids[valid_indices],
                    scores[valid_indices],
                ],
                schema=schema,
            )

        blocks, n_blocks = _partition_vectors(queries, "block", block_values)
        group_cols = "dimension", "shard", "block"
        n_partitions = min(
            shuffle_partitions(queries.sparkSession), 2 * self.n_shards * n_blocks
        )
        shards = self.rows.withColumn("block", _explode_range(n_blocks)).repartition(
            n_partitions, *group_cols
        )
        blocks = blocks.withColumn("shard", _explode_range(self.n_shards)).repartition(
            n_partitions, *group_cols
        )
        cogrouped = shards.groupBy(*group_cols).cogroup(blocks.groupBy(*group_cols))
        candidates = cogrouped.applyInArrow(
            search_tree, "query_id long, vec_id long, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(f"rank <= {k}")

    def recall(
        self, queries: DataFrame, k: int = 5, relaxation: float = DEFAULT_RELAXATION
    ) -> float:
        """Return recall@k of the approximate search, or 1 if there are no exact neighbours."""
        join_keys = ["query_id", "vec_id"]
        approx_results = (
            self.search(queries, k, relaxation)
            .select(*join_keys, F.lit(1).alias("hit"))
            .distinct()
        )
        hits = self.search(queries, k, relaxation=1.0).join(
            approx_results, join_keys, "left"
        )
        return hits.agg(
            F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
        ).first()[0]


def _partition_vectors(
    vectors: DataFrame, group_col: str, values_per_group: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid vectors with `dimension` and `group_col`, and the group count."""
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)
    n_values = df.agg(F.sum(F.array_size("embedding"))).first()[0]
    n_groups = math.ceil((n_values or 1) / values_per_group)
    is_valid = (
        F.col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    group_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_groups)).cast("int")
    partition_cols = {"dimension": F.array_size("embedding"), group_col: group_id}
    return df.filter(is_valid).distinct().withColumns(partition_cols), n_groups


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return from_list_array(table["embedding"])[0].reshape(len(table), -1)
