"""Find similar text pairs in each group without scoring every pair. All filters are lossless.

The two sides hold their texts in `left_text` and `right_text`. Both sides are deduplicated.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from firmfold.functions.similarity import form_similarity
from firmfold.functions.text import has_token, ngrams, or_empty, token_form
from firmfold.operators.frames import pushdown_barrier
from firmfold.operators.gram_masks import only_in, with_mask
from firmfold.operators.joins import (
    JoinFunction,
    JoinSides,
    skew_join,
    repartition_by_keys,
    lookup,
    plain_join,
    route_by_skew,
    tiled_join,
)
from firmfold.workspace import checkpoint_all

# Below this score, too few bigrams and segments are guaranteed to match to prune candidates.
_MIN_INDEXED_SCORE = 80
_MAX_SEGMENT_LENGTH = 3

# Bitmask comparisons are cheap, so an index only pays off for groups with more tiles than this.
_MIN_TILES_TO_INDEX = 1000


def partial_similarity_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], min_score: int
) -> DataFrame:
    """Return the pairs with equal `keys` whose similarity `score` is at least `min_score`."""
    return route_by_skew(
        {"left": left, "right": right},
        keys,
        calm=lambda sides, tasks: score_small_groups(sides, keys, min_score, tasks),
        crowded=lambda sides: score_skewed_groups(sides, keys, min_score),
    )


def score_small_groups(
    sides: JoinSides, keys: Sequence[str], min_score: int, tasks: int | None
) -> DataFrame:
    """Return the matching pairs in small groups, deduplicating and joining in one shuffle."""
    deduplicated = {
        side: repartition_by_keys(rows, keys, tasks).distinct()
        for side, rows in sides.items()
    }
    forms = {
        side: _with_token_form(rows, side, min_score)
        for side, rows in deduplicated.items()
    }
    return _join_and_score(forms, keys, min_score, plain_join)


def score_skewed_groups(
    sides: JoinSides, keys: Sequence[str], min_score: int
) -> DataFrame:
    """Return the matching pairs in large groups, distributing each group's work across tiles.

    In the largest groups, a pair is a candidate only if the longer text contains a rare segment
    of the shorter one.
    """
    forms = {
        side: _with_token_form(rows.distinct(), side, min_score)
        for side, rows in sides.items()
    }
    if min_score < _MIN_INDEXED_SCORE:
        return _join_and_score(forms, keys, min_score, tiled_join)
    return route_by_skew(
        forms,
        keys,
        calm=lambda subset, _: _join_and_score(subset, keys, min_score, tiled_join),
        crowded=lambda subset: _score_segment_matches(subset, keys, min_score),
        budgets=_MIN_TILES_TO_INDEX,
    )


def _join_and_score(
    forms: JoinSides, keys: Sequence[str], min_score: int, join: JoinFunction
) -> DataFrame:
    pairs = join(forms["left"], forms["right"], keys, "inner")
    return _score_and_filter(
        pairs.filter(_passes_bigram_filter(min_score)), keys, min_score
    )


def with_text_signature(rows: DataFrame, side: str, text_column: str) -> DataFrame:
    """Add the token form as `<side>_form`, plus the length and bitmask for `score_upper_bound`."""
    form_column = f"{side}_form"
    forms = rows.withColumn(form_column, token_form(or_empty(text_column)))
    return with_mask(
        forms.withColumn(f"{side}_length", F.length(form_column)),
        side,
        ngrams(form_column, 2),
    )


def score_upper_bound(left: str, right: str) -> Column:
    """Return an upper bound on the similarity score of two texts, based on their signatures.

    A mismatched character breaks two bigrams, and the extra character that replaces it in the
    comparison window breaks at most one.
    """
    length = least(f"{left}_length", f"{right}_length")
    min_mismatches = ceil(_min_missing_bigrams(left, right) / 3)
    return when(length > 0, ceil(100 * (length - min_mismatches) / length)).otherwise(0)


def _min_missing_bigrams(left: str, right: str) -> Column:
    """Return a lower bound on how many of the shorter form's bigrams the longer form lacks."""
    is_left_shorter = col(f"{left}_length") <= col(f"{right}_length")
    return when(is_left_shorter, only_in(left, right)).otherwise(only_in(right, left))


def _with_token_form(rows: DataFrame, side: str, min_score: int) -> DataFrame:
    """Drop texts without tokens, then add the token form and any `_passes_bigram_filter` inputs."""
    text_column = f"{side}_text"
    if min_score < _MIN_INDEXED_SCORE:
        return rows.filter(has_token(text_column)).withColumn(
            f"{side}_form", token_form(text_column)
        )
    return with_text_signature(rows.filter(has_token(text_column)), side, text_column)


def _allowed_misses(length: Column, min_score: int) -> Column:
    """Return how many characters of the shorter form may be missing from the common subsequence."""
    return floor(length * (201 - 2 * min_score) / 200).cast("int")


def _passes_bigram_filter(min_score: int) -> Column:
    """Check whether a pair can reach `min_score`, using the bigram bound of `score_upper_bound`."""
    if min_score < _MIN_INDEXED_SCORE:
        return lit(True)
    max_mismatches = _allowed_misses(least("left_length", "right_length"), min_score)
    return _min_missing_bigrams("left", "right") <= 3 * max_mismatches


def _score_segment_matches(
    forms: JoinSides, keys: Sequence[str], min_score: int
) -> DataFrame:
    """Score the pairs found when each side, as `shorter`, probes the other's substring index."""
    checkpointed = dict(zip(forms, checkpoint_all(forms.values()), strict=True))
    substrings = {
        side: _explode_substrings(rows, side) for side, rows in checkpointed.items()
    }

    def build_index_entries(side: str, other_side: str) -> DataFrame:
        probes = _select_probes(
            checkpointed[side], side, substrings[other_side], keys, min_score
        )
        tagged_probes = probes.withColumn("shorter", lit(side))
        return tagged_probes.unionByName(
            substrings[side].withColumn("shorter", lit(other_side))
        )

    index_keys = [*keys, "shorter", "piece"]
    candidates = skew_join(
        build_index_entries("left", "right"),
        build_index_entries("right", "left"),
        index_keys,
    )
    is_probe_shorter = (col("left_length") <= col("right_length")) == (
        col("shorter") == "left"
    )
    return _score_and_filter(
        candidates.filter(is_probe_shorter & _passes_bigram_filter(min_score)),
        keys,
        min_score,
    ).distinct()


def _explode_substrings(forms: DataFrame, side: str) -> DataFrame:
    """Return one row per text and substring (`piece`) of length 0 to `_MAX_SEGMENT_LENGTH`."""
    grams = concat(
        *(ngrams(f"{side}_form", size + 1) for size in range(_MAX_SEGMENT_LENGTH))
    )
    return forms.withColumn("piece", explode(array_append(grams, "")))


def _select_probes(
    forms: DataFrame,
    side: str,
    other_substrings: DataFrame,
    keys: Sequence[str],
    min_score: int,
) -> DataFrame:
    """Select probe segments for each text such that any longer match contains at least one.

    With m missing and m extra characters, one of any 2m + 1 disjoint segments stays intact, so the
    rarest are selected. If their total document frequency reaches the number of texts in the
    group, fall back to the empty string, which matches each text once.
    """
    num_probes = 2 * _allowed_misses(col(f"{side}_length"), min_score) + 1
    candidate_probes = forms.withColumn(
        "piece", explode(array_append(_split_segments(side, num_probes), ""))
    )
    frequencies = other_substrings.groupBy(*keys, "piece").agg(
        count("*").alias("holders")
    )
    segments = collect_list(when(col("piece") != "", struct("holders", "piece")))
    rarest = array_distinct(F.slice(sort_array(segments), 1, num_probes))
    total_frequency = aggregate("rarest.holders", lit(0).cast("long"), operator.add)
    probes = when(total_frequency < col("texts"), col("rarest.piece")).otherwise(
        lit([""])
    )
    return (
        lookup(candidate_probes, frequencies, [*keys, "piece"])
        .fillna(0, ["holders"])
        .groupBy(*forms.columns)
        .agg(rarest.alias("rarest"), F.max("holders").alias("texts"))
        .select(*forms.columns, explode(probes).alias("piece"))
    )


def _split_segments(side: str, min_segments: Column) -> Column:
    """Split the form into at least `min_segments` disjoint segments.

    Segments have `_MAX_SEGMENT_LENGTH` characters unless that would yield too few.
    """
    form = col(f"{side}_form")
    length = col(f"{side}_length").cast("long")
    num_segments = greatest(min_segments, floor(length / _MAX_SEGMENT_LENGTH))

    def get_segment(index: Column) -> Column:
        start, end = (
            floor(i * length / num_segments).cast("int") for i in (index, index + 1)
        )
        return substring(form, start + 1, least(end - start, lit(_MAX_SEGMENT_LENGTH)))

    return transform(sequence(lit(0), num_segments - 1), get_segment)


def _score_and_filter(
    pairs: DataFrame, keys: Sequence[str], min_score: int
) -> DataFrame:
    score = pushdown_barrier(form_similarity("left_form", "right_form")).alias("score")
    return pairs.select(*keys, "left_text", "right_text", score).filter(
        col("score") >= min_score
    )
