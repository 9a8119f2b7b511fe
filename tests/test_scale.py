"""Tests that query plans scale to large inputs and that hot keys are split across tasks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, session_settings
from tickerloom.operators.blocks import (
    BLOCK_COLUMN,
    assign_range_blocks,
    with_running_totals,
)
from tickerloom.operators.joins import join_small_aggregate, join_list_members
from tickerloom.operators.universe import filter_to_small_universe
from tickerloom.plans import all_queries
from tickerloom.sources import schemas, tables
from tickerloom.sources.catalog import DAILY_BARS


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query_name: str) -> str:
        all_queries()[query_name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(("max_listed", "is_pushed"), [(2, True), (1, False)])
def test_ticker_filter_is_pushed_down_for_small_batch(
    spark, awkward_dir, capsys, max_listed, is_pushed
):
    bars = DAILY_BARS.read(spark, awkward_dir)
    batch_df = spark.createDataFrame([("AA",), ("AA",), ("007",)], ["ticker"])
    filtered_df = filter_to_small_universe(bars, batch_df, max_listed)
    filtered_df.explain("formatted")
    assert ("In(ticker" in capsys.readouterr().out) == is_pushed
    assert filtered_df.count() == bars.where("ticker = 'AA' OR ticker = '007'").count()


def test_small_table_with_wide_rows_is_repartitioned(spark, tmp_path):
    path = str(tmp_path / "packed")
    spark.range(60_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256)"
    ).write.parquet(path)
    df = tables.repartition_if_small(spark.read.parquet(path), path)
    assert df.groupBy(F.spark_partition_id()).count().count() == 3


@pytest.mark.parametrize(
    ("ticker", "is_split"), [('say "A"', True), ("two\nlines", False)]
)
def test_large_watchlist_csv_is_split_unless_multiline(
    spark, tmp_path, monkeypatch, ticker, is_split
):
    watchlists = spark.range(2000, numPartitions=1).selectExpr(
        "id AS list_id", "id AS line_no"
    )
    watchlists = watchlists.withColumn("ticker", F.lit(ticker))
    path = tables.write_csv(watchlists, str(tmp_path))
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 10_000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        loaded_df = tables.read_csv(spark, path, schemas.WATCHLISTS)
        assert_same_rows(loaded_df, watchlists)
        assert (
            loaded_df.groupBy(F.spark_partition_id()).count().count() > 1
        ) == is_split


def test_trades_with_same_ticker_and_timestamp_split_into_balanced_blocks(
    spark, many_partitions
):
    trades = spark.range(23_000).selectExpr(
        "'HOT' AS ticker", "0 AS traded_at", "id AS trade_id"
    )
    block_sizes = (
        assign_range_blocks(trades, trades.columns).groupBy(BLOCK_COLUMN).count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < 2000


def test_running_totals_continue_across_blocks(spark, many_partitions):
    df = spark.range(500).selectExpr("id < 450 AS is_large", "id", "1L AS one")
    totals = with_running_totals(df, ["is_large"], [F.desc("id")], {"rank": "one"})
    assert (
        totals.where("rank != if(is_large, 450, 500) - id").isEmpty()
        and totals.count() == 500
    )


def test_hot_key_is_split_when_aggregate_is_too_large_to_broadcast(
    spark, many_partitions
):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        joined = join_small_aggregate(
            df, df.groupBy("key").count(), "key", max_rows=100
        )
        partition_ids = (
            joined.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
    assert len(partition_ids) == 90_000 and partition_ids.value_counts().max() < 15_000


def test_hot_ticker_is_salted_across_partitions_with_default_config(spark):
    members = spark.range(400).selectExpr(
        "id AS list_id", "if(id < 390, 'HOT', 'RARE') AS ticker"
    )
    bars = spark.range(10).selectExpr(
        "if(id < 5, 'HOT', 'RARE') AS ticker", "id AS bar"
    )
    joined = join_list_members(bars, members, lists_per_salt=10)
    assert_same_rows(joined, bars.join(members, "ticker").select(joined.columns))
    max_partition_rows = (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 2000 / 4
