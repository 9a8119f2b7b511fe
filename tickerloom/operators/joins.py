"""Join helpers that handle skewed keys and joins without a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.session import shuffle_partitions

LISTS_PER_SALT = 1000
MAX_BROADCAST_ROWS = 100_000


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to an aggregated DataFrame.

    Spark only splits a skewed partition when both sides come directly from a shuffle, which a
    final aggregation does not. The rebalance hint adds that shuffle. It also lets Spark measure
    `agg_df` at runtime and broadcast it if it is small enough.
    """
    return df.join(agg_df.hint("rebalance"), join_key, how)


def join_small_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast join `agg_df` if it has at most `max_rows` rows, otherwise use `join_aggregate`.

    `agg_df` should have few columns and be cheap to count.
    """
    if agg_df.count() <= max_rows:
        return df.join(F.broadcast(agg_df), join_key)
    return join_aggregate(df, agg_df, join_key)


def full_outer_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames that are each unique on `join_keys`.

    Uses a union and aggregation, so it can also combine two single-row inputs with no join keys.
    """
    union_df = left.unionByName(right, allowMissingColumns=True)
    agg_exprs = [
        F.max(name).alias(name) for name in union_df.columns if name not in join_keys
    ]
    merged_df = union_df.groupBy(*join_keys).agg(
        *agg_exprs, F.count("*").alias("_sides")
    )
    return merged_df.filter(F.col("_sides") > 0).drop("_sides")


def join_list_members(
    df: DataFrame, members_df: DataFrame, lists_per_salt: int = LISTS_PER_SALT
) -> DataFrame:
    """Join each ticker's rows to every list containing that ticker, adding `list_id`.

    A popular ticker has few rows on either side but a very large join output, which AQE skew
    handling cannot detect. Its lists are therefore salted into buckets of about `lists_per_salt`,
    and its rows are replicated once per bucket. Other tickers are not replicated. `members_df` is
    read several times, so it should be materialized.
    """
    salt_counts_df = members_df.groupBy("ticker").agg(
        F.ceil(F.count("*") / lists_per_salt).alias("_salts")
    )
    salted_df = join_aggregate(members_df, salt_counts_df, "ticker").select(
        "list_id", "ticker", F.pmod(F.xxhash64("list_id"), "_salts").alias("_salt")
    )
    replicated_df = df.join(salt_counts_df, "ticker").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    # A broadcast join would keep all of a ticker's replicas in one task. The explicit partition
    # count stops AQE from coalescing the small inputs back into a single partition.
    join_keys = ["ticker", "_salt"]
    num_partitions = shuffle_partitions(df.sparkSession)
    replicated_df = replicated_df.repartition(num_partitions, *join_keys)
    salted_df = salted_df.repartition(num_partitions, *join_keys)
    return replicated_df.join(salted_df.hint("shuffle_hash"), join_keys).select(
        "list_id", *df.columns
    )
