"""Evaluate candidate join keys by how well they separate labelled matches from non-matches."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from firmfold.functions.cleaning import clean_value
from firmfold.operators.frames import alias_columns
from firmfold.sources.tables import read_table

EVALUATED_KEYS = (
    ("domain",),
    ("phone",),
    ("address",),
    ("domain", "city"),
    ("domain", "name"),
    ("domain", "phone"),
    ("name", "city"),
    ("phone", "city"),
)


def evaluate_link_keys(reviews: DataFrame) -> DataFrame:
    """Compute precision and recall for each of `EVALUATED_KEYS`, on raw and cleansed values."""

    def values_match(attribute: str, cleansed: bool) -> Column:
        left = col(f"left_{attribute}")
        right = col(f"right_{attribute}")
        if cleansed:
            left = clean_value(attribute, left)
            right = clean_value(attribute, right)
        return (left == right).eqNullSafe(True)

    attributes = sorted({attribute for key in EVALUATED_KEYS for attribute in key})
    match_flags = {
        f"{a}_{c}": values_match(a, c) for a, c in product(attributes, (False, True))
    }

    def build_key_metrics(key: tuple[str, ...], cleansed: bool) -> Column:
        is_linked = least(lit(True), *(f"{attribute}_{cleansed}" for attribute in key))
        true_pos = count_if(is_linked & col("is_match"))
        metrics = {
            "join_key": ",".join(key),
            "cleansed": cleansed,
            "true_pos": true_pos,
            "false_pos": count_if(is_linked) - true_pos,
            "false_neg": count_if("is_match") - true_pos,
            "match_precision": try_divide(true_pos, count_if(is_linked)),
            "match_recall": try_divide(true_pos, count_if("is_match")),
        }
        return struct(*alias_columns(metrics))

    key_metrics = array(
        *(build_key_metrics(*args) for args in product(EVALUATED_KEYS, (False, True)))
    )
    return (
        reviews.filter(col("is_match").isNotNull())
        .select("is_match", *alias_columns(match_flags))
        .agg(key_metrics.alias("ratings"))
        .select(inline("ratings"))
    )


def link_key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the precision and recall of each candidate join key against the manual labels."""
    return evaluate_link_keys(read_table(spark, data_dir, "match_reviews"))
