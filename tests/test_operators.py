"""Tests for connected components, lag/lead, blocking and similarity joins against brute force."""

import random
from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lead

from firmfold.operators.assignment import match_one_to_one
from firmfold.operators.components import connected_components
from firmfold.operators.neighbours import OrderedGroups
from firmfold.operators.similarity_join import partial_similarity_join
from firmfold.session import TASK_BUDGET
from tests.support import (
    to_multiset,
    get_final_plan,
    create_df,
    settings,
    reference_similarity,
)


def variants(rng, base_texts, count):
    """Apply a few random edits to the base texts so that many pairs score near any threshold."""
    texts = set()
    for _ in range(count):
        chars = list(rng.choice(base_texts))
        for _ in range(rng.randrange(2 + len(chars) // 12)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "x", "é", "𝒜"]
            )
        texts.add("".join(chars))
    return sorted(texts)


def sides(spark, left, right):
    return (
        create_df(spark, left, "key string, left_text string"),
        create_df(spark, right, "key string, right_text string"),
    )


def scored_pairs(left, right, min_score):
    pairs = [
        (k, a, b, reference_similarity(a, b))
        for (k, a), (j, b) in product(left, right)
        if k == j
    ]
    return [pair for pair in pairs if pair[3] >= min_score]


def greedy_pairs(left, right):
    matches, matched_nodes = [], set()
    for key, a, b, score in sorted(
        scored_pairs(left, right, 50), key=lambda p: (-p[3], p[1:3])
    ):
        endpoints = {(key, "left", a), (key, "right", b)}
        if not endpoints & matched_nodes:
            matched_nodes |= endpoints
            matches.append((key, a, b, score))
    return matches


def test_connected_components_handles_long_paths_and_star_graphs(spark, either_route):
    ids = random.Random(0).sample(range(10**6), 260)
    path = ids[:200]
    star = ids[200:258]
    pair = ids[258:]
    edges = [
        *zip(path, path[1:], strict=False),
        *((star[0], s) for s in star),
        tuple(pair),
    ] * 2
    components_df = connected_components(create_df(spark, edges, "a long, b long"))
    labels = components_df.orderBy("component").collect()
    actual = [
        sorted(row.node for row in rows)
        for _, rows in groupby(labels, lambda row: row[1])
    ]
    assert sorted(actual) == sorted(map(sorted, (path, star, pair)))


def test_ordered_groups_match_lag_and_lead_across_empty_slices(spark):
    rows = [
        (key, n)
        for key, size in {"hot": 400, None: 90, "": 1}.items()
        for n in range(size)
    ]
    groups = OrderedGroups(["key"], ["n"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sliced_df = groups.cut(create_df(spark, rows, "key string, n int"))
    assert sliced_df.filter("key = 'hot'").select("_slice").distinct().count() > 4

    filtered_df = sliced_df.filter(~col("n").between(50, 300))
    result = groups.with_next(
        groups.with_previous(filtered_df, "before", col("n")), "after", col("n")
    )
    window = Window.partitionBy("key").orderBy("n")
    expected_columns = {
        "before": lag("n").over(window),
        "after": lead("n").over(window),
    }
    assert to_multiset(result) == to_multiset(filtered_df.withColumns(expected_columns))


def generate_similar_names(seed):
    rng = random.Random(seed)
    base_texts = ["a", "ab", "kitchen", "brakrunaplace"]
    base_texts += ["twentyletterslongabc", "the quick brown foxes ran"]
    return [
        [("big", text) for text in [*variants(rng, base_texts, 70), None, "--"]]
        + [("small", "Ab Cd")]
        for _ in range(2)
    ]


@pytest.mark.parametrize("min_score", [60, 85])
def test_partial_similarity_join_matches_brute_force(spark, either_route, min_score):
    left, right = generate_similar_names(min_score)
    matches_df = partial_similarity_join(*sides(spark, left, right), ["key"], min_score)
    assert to_multiset(matches_df) == Counter(scored_pairs(left, right, min_score))


@pytest.mark.parametrize("min_score", [80, 90, 100])
def test_segment_index_matches_brute_force(spark, min_score):
    shared_prefix_rows = [("alike", f"aaaaaaaaaaaaaaaaaaaa{n}") for n in range(40)]
    left, right = (
        names + shared_prefix_rows for names in generate_similar_names(min_score)
    )
    with settings(spark, {TASK_BUDGET: 1}):
        matches_df = partial_similarity_join(
            *sides(spark, left, right), ["key"], min_score
        )
        assert "piece" in get_final_plan(matches_df)
        assert to_multiset(matches_df) == Counter(scored_pairs(left, right, min_score))


def test_one_to_one_matching_equals_sequential_greedy_matching(spark, either_route):
    rng = random.Random(3)
    streets = ["12 mill road", "7 high street", "3 mill lane"]
    left, right = (
        [(key, text) for key in ("a", "b") for text in variants(rng, streets, 14)]
        + [("all tied", "same" + "!" * n) for n in range(7)]
        + [("small", "1 elm"), ("small", None)]
        for _ in range(2)
    )
    expected = greedy_pairs(left, right)
    assert to_multiset(
        match_one_to_one(*sides(spark, left, right), ["key"], 50)
    ) == Counter(expected)


def test_one_to_one_matching_by_score_tier_equals_greedy_matching(spark, tiny_budget):
    rng = random.Random(4)
    streets = ["".join(rng.choices("abcdefgh", k=20)) for _ in range(36)]
    left = [("hot", street) for street in streets]
    right = [
        ("hot", "x" * (n % 9) + street[n % 9 :]) for n, street in enumerate(streets)
    ]
    expected = greedy_pairs(left, right)
    assert {score for *_, score in expected} >= {100, 95, 90, 85, 60}
    assert to_multiset(
        match_one_to_one(*sides(spark, left, right), ["key"], 50)
    ) == Counter(expected)


@pytest.mark.parametrize("match", [partial_similarity_join, match_one_to_one])
def test_many_keys_just_under_task_budget_are_scored_in_parallel(spark, match):
    left, right = (
        create_df(
            spark,
            [(n % 24, f"{n} mill road") for n in range(24 * 30)],
            f"key int, {column} string",
        )
        for column in ("left_text", "right_text")
    )
    expected = to_multiset(match(left, right, ["key"], 85))
    with settings(spark, {TASK_BUDGET: 30 * 30 + 1}):
        matches_df = match(left, right, ["key"], 85)
        plan = get_final_plan(matches_df)
    assert to_multiset(matches_df) == expected
    # Before scoring, both sides are repartitioned to a fixed count that AQE does not coalesce.
    upstream_plan = plan.partition("ArrowEvalPython")[2]
    assert (
        upstream_plan.count("96), REPARTITION_BY_NUM") == 2
        and "coalesced" not in upstream_plan
    )
