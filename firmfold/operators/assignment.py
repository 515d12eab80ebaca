"""Greedy one-to-one matching of left and right texts in descending score order."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from firmfold.operators.frames import union_all
from firmfold.operators.joins import JoinSides, count_join_rows, lookup, route_by_skew
from firmfold.operators.similarity_join import score_small_groups, score_skewed_groups
from firmfold.session import map_concurrently, get_shuffle_partitions, get_task_budget
from firmfold.workspace import release, stage

_PAIR_COLUMNS = ("left_text", "right_text")

# Successive score thresholds for matching a skewed group before all remaining pairs are scored.
_SCORE_TIERS = (100, 95, 90, 85)


def match_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], min_score: int
) -> DataFrame:
    """Within each `keys` group, accept pairs by descending score if both texts are unmatched.

    Each side contains the keys and `left_text` or `right_text`; duplicates count once. Ties are
    broken by left text, then by right text, both ascending.
    """

    def match_small_groups(sides: JoinSides, tasks: int | None) -> DataFrame:
        return _accept_in_order(score_small_groups(sides, keys, min_score, tasks), keys)

    return route_by_skew(
        {"left": left, "right": right},
        keys,
        calm=match_small_groups,
        crowded=lambda sides: _accept_in_tiers(sides, keys, min_score),
    )


def _accept_in_tiers(
    sides: JoinSides, keys: Sequence[str], min_score: int
) -> DataFrame:
    """Match high-scoring pairs first, since they can be found without scoring every pair.

    Lower-scoring pairs cannot override these matches, so matched texts are excluded from later
    tiers. The remaining tiers are skipped once a single wave of tasks can score the rest.
    """
    spark = sides["left"].sparkSession
    pairs_per_wave = get_task_budget(spark) * get_shuffle_partitions(spark)

    def match_tier(unmatched: JoinSides, threshold: int) -> DataFrame:
        return _accept_iteratively(
            score_skewed_groups(unmatched, keys, threshold), keys
        )

    matches, unmatched = [], {side: df.distinct() for side, df in sides.items()}
    for tier in _SCORE_TIERS:
        if (
            tier <= min_score
            or count_join_rows(*unmatched.values(), keys) <= pairs_per_wave
        ):
            break
        matches.append(match_tier(unmatched, tier))
        unmatched = _filter_unmatched_sides(unmatched, matches[-1], keys)
    return union_all([*matches, match_tier(unmatched, min_score)])


def _filter_unmatched_sides(
    sides: JoinSides, matches: DataFrame, keys: Sequence[str]
) -> JoinSides:
    def stage_unmatched(side: str) -> DataFrame:
        return stage(
            _filter_unmatched_rows(sides[side], matches, [*keys, f"{side}_text"])
        )

    return map_concurrently(matches.sparkSession, stage_unmatched, sides)


def _filter_unmatched_rows(
    rows: DataFrame, matches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return lookup(rows, matches.select(*columns), columns, "left_anti")


def _pair_sort_key() -> Column:
    return struct(-col("score"), *_PAIR_COLUMNS)


def _accept_in_order(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Greedily match each group's sorted pairs in one pass. Groups must fit the task budget."""
    columns = [*keys, *_PAIR_COLUMNS]

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = None
        matched_left = set()
        matched_right = set()
        for batch in batches:
            match_mask = []
            values = (
                batch[column].to_numpy(zero_copy_only=False) for column in columns
            )
            for *group, left, right in zip(*values, strict=True):
                if group != current_group:
                    current_group = group
                    matched_left = set()
                    matched_right = set()
                both_unmatched = left not in matched_left and right not in matched_right
                if both_unmatched:
                    matched_left.add(left)
                    matched_right.add(right)
                match_mask.append(both_unmatched)
            yield batch.filter(pa.array(match_mask, pa.bool_()))

    candidates = _drop_dominated_pairs(pairs.repartition(*keys), keys)
    sorted_pairs = candidates.sortWithinPartitions(*keys, desc("score"), *_PAIR_COLUMNS)
    return sorted_pairs.mapInArrow(match_partition, pairs.schema)


def _drop_dominated_pairs(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop pairs that conflict with a mutual best pair, which is guaranteed to be accepted."""
    left_window, right_window = (
        Window.partitionBy(*keys, column).orderBy(desc("score"), *_PAIR_COLUMNS)
        for column in _PAIR_COLUMNS
    )
    return (
        pairs.withColumn("_sure", row_number().over(left_window) == 1)
        .withColumn("_sure", col("_sure") & (row_number().over(right_window) == 1))
        .withColumn("_beaten", first("_sure").over(right_window))
        .withColumn("_beaten", col("_beaten") | first("_sure").over(left_window))
        .filter(col("_sure") | ~col("_beaten"))
        .select(*pairs.columns)
    )


def _accept_iteratively(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same result as `_accept_in_order` iteratively, for groups of any size.

    Two kinds of match are final without scanning the whole group: those among its top-ranked
    pairs, and mutual best pairs. The first converges quickly when scores tie, the second when
    they differ. Pairs that conflict with these matches are removed after each iteration.
    """
    matches = []
    pairs = stage(pairs)
    while not matches or not pairs.isEmpty():
        top_matches = _accept_in_order(
            _select_top_pairs(pairs, keys, seed=len(matches)), keys
        )
        matches.append(
            stage(
                top_matches.unionByName(_find_mutual_best_pairs(pairs, keys)).distinct()
            )
        )
        previous_pairs = pairs
        for column in _PAIR_COLUMNS:
            pairs = _filter_unmatched_rows(pairs, matches[-1], [*keys, column])
        pairs = stage(pairs)
        release(previous_pairs)
    return union_all(matches)


def _select_top_pairs(pairs: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Select about one task budget of top-ranked pairs per group, using a hash-sampled cutoff."""
    is_sampled = (
        pmod(
            xxhash64(lit(seed), *_PAIR_COLUMNS),
            lit(get_task_budget(pairs.sparkSession)),
        )
        == 0
    )
    cutoffs = (
        pairs.filter(is_sampled)
        .groupBy(*keys)
        .agg(F.min(_pair_sort_key()).alias("cut"))
    )
    within_cutoff = col("cut").isNull() | (_pair_sort_key() <= col("cut"))
    return lookup(pairs, cutoffs, keys).filter(within_cutoff).drop("cut")


def _find_mutual_best_pairs(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    best_pair = min_by(struct(*_PAIR_COLUMNS, "score"), _pair_sort_key()).alias("best")
    best_per_left, best_per_right = (
        pairs.groupBy(*keys, column).agg(best_pair).select(*keys, "best.*")
        for column in _PAIR_COLUMNS
    )
    return best_per_left.intersect(best_per_right)
