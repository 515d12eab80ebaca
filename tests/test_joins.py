"""Tests that skew joins match native Spark joins and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha1, spark_partition_id, when

from firmfold.operators.frames import repartition_small_scan
from firmfold.operators.joins import (
    skew_join,
    broadcast_if_small,
    count_join_rows,
    build_key_filter,
    lookup,
)
from firmfold.session import BROADCAST_BYTES, TASK_BUDGET, get_task_budget
from tests.support import to_multiset, get_final_plan, create_df, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def random_join_input(spark, value_column, key_counts):
    rng = random.Random(value_column)
    rows = [
        (key, rng.randrange(4))
        for key, count in key_counts.items()
        for _ in range(count)
    ]
    return create_df(spark, rows, f"key string, {value_column} int")


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_skew_join_matches_native_join(spark, tiny_budget, how):
    left = random_join_input(
        spark, "x", {"both": 30, "left": 40, "thin": 1, None: 25, "calm": 2}
    )
    right = random_join_input(
        spark, "y", {"both": 9, "right": 40, "thin": 70, None: 25, "calm": 3}
    )
    assert to_multiset(skew_join(left, right, ["key"], how)) == to_multiset(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize(
    ("key", "rows", "joined"), [("hot", 400, 160_000), (None, 8000, 16_000)]
)
def test_skew_join_distributes_hot_key_across_partitions(spark, key, rows, joined):
    skewed_df = spark.range(rows).select(lit(key).cast("string").alias("key"))
    with settings(spark, {TASK_BUDGET: 400}):
        result = skew_join(skewed_df, skewed_df, ["key"], "full")
        partition_sizes = dict(
            result.groupBy(spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) == joined
    assert max(partition_sizes) < joined / 5


def test_count_join_rows_returns_inner_join_cardinality(spark):
    left = random_join_input(spark, "x", {"both": 30, "left": 40, None: 25})
    right = random_join_input(spark, "y", {"both": 9, "right": 40, None: 25})
    assert count_join_rows(left, right, ["key"]) == 270
    assert count_join_rows(left, right.limit(0), ["key"]) == 0


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = create_df(spark, [("a",), ("",), (None,)], "key string")
    lookup_df = create_df(spark, [("", 1), (None, 2)], "key string, found int")
    assert dict(lookup(df, lookup_df, ["key"]).collect()) == {
        "a": None,
        "": 1,
        None: None,
    }
    assert dict(lookup(df, lookup_df, ["key"], nulls_match=True).collect())[None] == 2


def test_lookup_allows_aqe_skew_join_after_aggregation(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, sha1(F.hex("id")).alias("payload")
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        assert "skew=true" in get_final_plan(
            lookup(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (10, False)])
def test_broadcast_if_small_respects_size_threshold(spark, limit, broadcast):
    with settings(spark, NO_BROADCAST | {BROADCAST_BYTES: limit}):
        joined_df = lookup(
            spark.range(100), broadcast_if_small(spark.range(50)), ["id"], "inner"
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == broadcast


def test_key_filter_keeps_null_keys_and_avoids_shuffle(spark):
    df = create_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, n int"
    )
    with settings(spark, NO_BROADCAST):
        filtered_df = df.transform(
            build_key_filter(create_df(spark, [("a",), ("a",), (None,)], "key string"))
        )
        assert "Exchange hashpartitioning" not in get_final_plan(filtered_df)
    assert sorted(row.n for row in filtered_df.collect()) == [1, 2, 4]


@pytest.mark.parametrize(("split_bytes", "shuffled"), [("1m", True), ("20b", False)])
def test_only_small_scans_are_repartitioned(spark, tmp_path, split_bytes, shuffled):
    path = f"{tmp_path}/100% odd+name"
    spark.range(1000, numPartitions=1).write.parquet(path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = repartition_small_scan(spark.read.parquet(path))
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert ("Exchange" in get_final_plan(df)) == (shuffled and has_multiple_cores)


def test_task_budget_scales_with_advisory_partition_size_unless_overridden(spark):
    assert get_task_budget(spark) == 2**21
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB"}):
        assert get_task_budget(spark) == 2**22
    with settings(spark, {TASK_BUDGET: 5}):
        assert get_task_budget(spark) == 5


def test_partition_count_grows_sublinearly_with_join_cardinality(spark):
    num_keys = max(64 * spark.sparkContext.defaultParallelism, 1024)

    def count_partitions(rows_per_key):
        df = spark.range(num_keys * rows_per_key).select(
            (col("id") % num_keys).alias("key")
        )
        return skew_join(df, df, ["key"]).rdd.getNumPartitions()

    with settings(spark, NO_BROADCAST | {TASK_BUDGET: 200 * 200}):
        assert count_partitions(100) <= 2 * count_partitions(50)
