"""Test tables too large to broadcast, and data skew where one key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from starsift.operators import joins, sizing
from starsift.operators.cleaning import clean
from starsift.sources.scratch import materialize
from starsift.sources.tables import read_table
from tests.support import get_executed_plan, collect_sorted_rows, override_conf


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with override_conf(spark, overrides):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id") % 1000)
    return spark.range(12_000, numPartitions=16).withColumn("key", key.cast("int"))


@pytest.fixture(scope="module")
def table(spark):
    return materialize(
        spark.range(0, 900, 2).select(col("id").alias("key"), lit("x").alias("x"))
    )


def test_small_table_is_broadcast(spark, skewed, table):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_executed_plan(
            joins.join_table(skewed, table, "key")
        )


def test_only_small_tables_are_coalesced_to_avoid_shuffle(table, monkeypatch):
    assert "Exchange" not in get_executed_plan(
        sizing.coalesce_if_small(table).groupBy("x").count()
    )
    monkeypatch.setattr(
        sizing, "_MAX_GATHERED_BYTES", sizing.estimate_size_bytes(table) - 1
    )
    assert sizing.coalesce_if_small(table) is table


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(nothing_is_small, skewed, table, how):
    salted_df = joins.join_table(skewed, table, "key", how)
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(table, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, nothing_is_small, skewed, table
):
    with override_conf(spark, {"spark.sql.shuffle.partitions": "48"}):
        joined_df = joins.join_table(skewed, table, "key", "left")
        partition_counts = joined_df.groupBy(spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] < 12_000 / 10


def test_cleaning_deduplicates_map_side_before_single_shuffle(spark, small_data):
    post_shuffle, pre_shuffle = get_executed_plan(
        clean(read_table(spark, small_data, "raw_reviews"))
    ).split("Exchange")
    assert "partial_max_by" in pre_shuffle and "Window" not in post_shuffle
