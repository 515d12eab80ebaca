"""Tests that linking shuffles each source row once and matches the output of chained joins."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from firmfold.operators.joins import plain_join
from firmfold.operators.linking import MAX_LISTED_ROWS, LinkRule, link
from tests.support import to_multiset, get_final_plan, create_df, settings, shuffled

RULE = LinkRule(("key",), {"B": ("code",), "C": ("area",)})
KEYS = RULE.key_columns("ABC")


@pytest.mark.parametrize("how", ["full", "left"])
def test_link_matches_chained_joins_with_one_shuffle(spark, how):
    rng = random.Random(0)
    rule = replace(RULE, how=how)
    sources = {
        tag: create_df(
            spark,
            [
                (rng.randrange(30), *rng.choices([None, 1, 2], k=2), n % 9)
                for n in range(60)
            ],
            "key int, code int, area int, value int",
        )
        for tag in KEYS
    }
    join_inputs = {
        tag: df.select(*KEYS[tag], col("value").alias(f"{tag.lower()}_value"))
        for tag, df in sources.items()
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        linked_df = link(sources, rule, dict.fromkeys(sources, ["value"]))
        assert shuffled(linked_df) == [3 * 60]
    assert to_multiset(linked_df) == to_multiset(
        rule.chain(join_inputs, plain_join), *linked_df.columns
    )


def test_link_avoids_collect_list_for_hot_key(spark):
    constant_keys = dict.fromkeys(["key", "code", "area"], lit(1))
    sizes = {"A": 1, "B": MAX_LISTED_ROWS, "C": 1}
    sources = {
        tag: spark.range(size).withColumns(constant_keys) for tag, size in sizes.items()
    }
    linked_df = link(sources, RULE, dict.fromkeys(sources, ["id"]))
    assert "collect_list" not in get_final_plan(linked_df)
    assert linked_df.count() == MAX_LISTED_ROWS


def test_partition_count_scales_with_input_rows(spark, monkeypatch):
    monkeypatch.setattr("firmfold.operators.linking._ROWS_PER_TASK", 30)
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    df = spark.range(10 * num_partitions).withColumns(
        dict.fromkeys(["key", "code", "area"], col("id"))
    )
    assert (
        RULE.meet(dict.fromkeys(KEYS, df), None).rdd.getNumPartitions()
        == num_partitions
    )
