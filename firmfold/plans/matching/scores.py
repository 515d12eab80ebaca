"""Table-level text normalization, similarity scoring and match threshold evaluation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    sequence,
    try_divide,
)

from firmfold.functions.conflict import is_valid_score, pick_by_score
from firmfold.functions.similarity import similarity
from firmfold.functions.text import token_form
from firmfold.operators.frames import (
    constant_rows,
    alias_columns,
    repartition_small_scan,
)
from firmfold.sources.catalog import Sources, union_named_records
from firmfold.sources.tables import read_sources, read_table

COMPARED_ATTRIBUTES = ("name", "address", "phone")


def score_reviews(pairs: DataFrame) -> DataFrame:
    """Add `<attribute>_score` for the `left_` and `right_` values of each compared attribute."""
    scores = {
        f"{a}_score": similarity(f"left_{a}", f"right_{a}") for a in COMPARED_ATTRIBUTES
    }
    return repartition_small_scan(pairs).withColumns(scores)


def evaluate_thresholds(reviews: DataFrame) -> DataFrame:
    """Compute precision and recall per attribute for pairs scoring at or above each threshold.

    Pairs are first aggregated into a histogram, so each window partition has only 101 rows.
    """
    scored = score_reviews(reviews.filter(col("is_match").isNotNull())).select(
        "is_match",
        *alias_columns(
            {attribute: col(f"{attribute}_score") for attribute in COMPARED_ATTRIBUTES}
        ),
    )
    all_thresholds = constant_rows(
        reviews.sparkSession,
        ({"attribute": attribute} for attribute in COMPARED_ATTRIBUTES),
    ).withColumn("threshold", explode(sequence(lit(0), lit(100))))
    histogram = (
        scored.unpivot("is_match", list(COMPARED_ATTRIBUTES), "attribute", "threshold")
        .unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("attribute", "threshold")
        .agg(
            count_if("is_match").alias("matches"),
            count_if(~col("is_match")).alias("others"),
        )
    )
    attribute_window = Window.partitionBy("attribute")
    cumulative_window = attribute_window.orderBy(desc("threshold"))
    true_pos = F.sum("matches").over(cumulative_window)
    false_pos = F.sum("others").over(cumulative_window)
    total_matches = F.sum("matches").over(attribute_window)
    metrics = {
        "true_pos": true_pos,
        "false_pos": false_pos,
        "false_neg": total_matches - true_pos,
        "match_precision": try_divide(true_pos, true_pos + false_pos),
        "match_recall": try_divide(true_pos, total_matches),
    }
    return histogram.select("attribute", "threshold", *alias_columns(metrics))


def normalize_names(sources: Sources) -> DataFrame:
    """Return each distinct name with its lowercase form, token form and row count."""
    forms = {"lower_name": lower("name"), "token_form": token_form("name")}
    return (
        union_named_records(sources)
        .groupBy("name")
        .agg(*alias_columns(forms | {"row_count": count("*")}))
    )


def similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score name, address and phone similarity for every record pair sent for review."""
    scored = score_reviews(read_table(spark, data_dir, "match_reviews"))
    return scored.select(
        "review_id", *(f"{attribute}_score" for attribute in COMPARED_ATTRIBUTES)
    )


def collision_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the conflict resolution rule to each record pair, using the external tool's score."""
    resolved_values = {
        a: pick_by_score(f"left_{a}", f"right_{a}", "tool_score")
        for a in COMPARED_ATTRIBUTES
    }
    return read_table(spark, data_dir, "match_reviews").select(
        "review_id",
        is_valid_score("tool_score").alias("score_valid"),
        *alias_columns(resolved_values),
    )


def threshold_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the precision and recall of every similarity threshold against the manual labels."""
    return evaluate_thresholds(read_table(spark, data_dir, "match_reviews"))


def normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every company name with the normalized forms used for comparison."""
    return normalize_names(read_sources(spark, data_dir))
