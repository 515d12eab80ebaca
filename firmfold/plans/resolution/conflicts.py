"""Detect and resolve conflicts between linked rows using value similarity."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, struct, when

from firmfold.functions.conflict import AGREEMENT_SCORE
from firmfold.functions.similarity import form_similarity, similarity
from firmfold.functions.text import filled, is_non_empty
from firmfold.operators.frames import pushdown_barrier, alias_columns, constant_at
from firmfold.operators.linking import Comparison, get_linked_values, prefixed_name
from firmfold.plans.directory.addresses import BY_LOCATION
from firmfold.sources.catalog import FB, GG, LOCATION_KEY, WB, Sources
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_sources
from firmfold.workspace import make_unique_path

REVIEW_ATTRIBUTES = {FB: ("name", "address", "phone"), WB: ("name", "phone")}
WEIGHTED_ATTRIBUTES = ("name", "region_name", "phone", "category")


def pair_linked_values(
    sources: Sources, attributes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Pair the map source's values and token forms with each other source's, for its `attributes`."""
    comparisons = [
        Comparison(a, (GG, tag)) for tag, names in attributes.items() for a in names
    ]
    other_columns = {
        f"other_{column}": coalesce(*(prefixed_name(tag, column) for tag in attributes))
        for column in ("value", "form")
    }
    return get_linked_values(sources, BY_LOCATION, comparisons, required="name").select(
        *LOCATION_KEY,
        constant_at((c.attribute for c in comparisons), "comparison").alias(
            "attribute"
        ),
        constant_at((c.tags[1] for c in comparisons), "comparison").alias("other_src"),
        "gg_value",
        "gg_form",
        *alias_columns(other_columns),
        "linked_rows",
    )


def list_conflicts(sources: Sources) -> DataFrame:
    """Return distinct pairs of linked values that both have tokens but score below `AGREEMENT_SCORE`.

    Pairs are scored and filtered in the join stage, so only conflicts are shuffled.
    """
    return (
        pair_linked_values(sources, REVIEW_ATTRIBUTES)
        .filter(col("gg_value") != col("other_value"))
        .withColumn("score", pushdown_barrier(form_similarity("gg_form", "other_form")))
        .filter(
            (col("score") < AGREEMENT_SCORE)
            & is_non_empty("gg_form")
            & is_non_empty("other_form")
        )
        .groupBy(
            *LOCATION_KEY, "attribute", "other_src", "gg_value", "other_value", "score"
        )
        .agg(F.sum("linked_rows").alias("linked_rows"))
    )


def pick_by_agreement(sources: Sources) -> DataFrame:
    """Among two or more linked values, pick the one with the highest total similarity to the rest."""
    value_columns = {tag: prefixed_name(tag, "value") for tag in sources}
    comparisons = [
        Comparison(attribute, tuple(sources)) for attribute in WEIGHTED_ATTRIBUTES
    ]
    linked_values = (
        get_linked_values(sources, BY_LOCATION, comparisons, required="name")
        .select(
            *LOCATION_KEY,
            constant_at(WEIGHTED_ATTRIBUTES, "comparison").alias("attribute"),
            *alias_columns(
                {column: filled(column) for column in value_columns.values()}
            ),
        )
        .dropna(thresh=2, subset=list(value_columns.values()))
        .distinct()
    )
    score_columns = {pair: "_".join(pair) for pair in combinations(sources, 2)}
    scored = linked_values.withColumns(
        {
            name: similarity(value_columns[left], value_columns[right])
            for (left, right), name in score_columns.items()
        }
    )
    candidates = []
    for position, (tag, column) in enumerate(value_columns.items()):
        candidate = {
            "weight": sum(
                col(name) for pair, name in score_columns.items() if tag in pair
            ),
            "precedence": -position,
            "picked_value": col(column),
            "picked_src": tag,
        }
        candidates.append(
            when(col(column).isNotNull(), struct(*alias_columns(candidate)))
        )
    return scored.withColumn("winner", greatest(*candidates)).select(
        *linked_values.columns,
        "winner.picked_value",
        "winner.picked_src",
        "winner.weight",
    )


def conflict_review_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the conflicts between linked sources to a manual review queue and return them."""
    conflicts = list_conflicts(read_sources(spark, data_dir))
    return write_parquet(conflicts, output or make_unique_path(spark, "conflicts"))


def similarity_weighted_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each conflict with the value most similar to those of the other sources."""
    return pick_by_agreement(read_sources(spark, data_dir))
