"""Record linkage quality: coverage, join fan-out, candidate keys and attribute agreement.

Linked rows are counted by multiplying per-key row counts, without materializing the joined rows.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)

from firmfold.functions.conflict import SCORE_BANDS, in_band
from firmfold.functions.similarity import form_similarity
from firmfold.functions.text import is_non_empty
from firmfold.operators.frames import (
    all_not_null,
    constant_rows,
    fan_out,
    alias_columns,
    constant_at,
    sum_if,
)
from firmfold.operators.joins import lookup
from firmfold.plans.resolution.conflicts import pair_linked_values
from firmfold.sources.catalog import FB, GG, LOCATION_KEY, WB, Sources, union_sources
from firmfold.sources.tables import read_sources

CANDIDATE_KEYS = (
    ("domain",),
    ("phone",),
    ("domain", "phone"),
    ("domain", "category"),
    ("domain", "country_name"),
    ("domain", "country_name", "city"),
    ("country_name", "region_name", "city"),
)

AGREEMENT_ATTRIBUTES = {
    FB: ("name", "region_name", "address", "phone", "category"),
    WB: ("name", "region_name", "phone", "category"),
}

_LINK_KEY = ("domain", "country_code", "country_name", "city")


def _build_row_count_columns(*tags: str) -> list[Column]:
    counts = {}
    for tag in tags:
        is_source = col("src") == tag
        counts[f"{tag.lower()}_rows"] = count_if(is_source)
        counts[f"{tag.lower()}_nameless"] = count_if(is_source & col("name").isNull())
    return alias_columns(counts)


def _aggregate_link_groups(sources: Sources) -> DataFrame:
    """Return one row per group of linked map and social rows, with per-source row counts."""
    # Null join keys never match, so those rows are grouped separately by source.
    link_groups = union_sources({tag: sources[tag] for tag in (GG, FB)}).groupBy(
        *_LINK_KEY, when(~all_not_null(*_LINK_KEY), col("src")).alias("alone")
    )
    site_counts = sources[WB].groupBy(*LOCATION_KEY).agg(*_build_row_count_columns(WB))
    linked_site_counts = {
        column: when(col("gg_rows") > 0, coalesce(column, lit(0))).otherwise(0)
        for column in ("wb_rows", "wb_nameless")
    }
    return lookup(
        link_groups.agg(*_build_row_count_columns(GG, FB)), site_counts, LOCATION_KEY
    ).withColumns(linked_site_counts)


def _count_row_combinations(count_suffix: str) -> Column:
    """Multiply the row counts of the sources present in the group."""
    factors = [
        when(col(f"{prefix}_rows") > 0, col(f"{prefix}_{count_suffix}")).otherwise(1)
        for prefix in ("gg", "fb", "wb")
    ]
    return math.prod(factors)


def measure_coverage(sources: Sources) -> DataFrame:
    """Count linked rows, and those with no name in any source, per country and source combination."""
    present_tags = [when(col(f"{tag.lower()}_rows") > 0, tag) for tag in sources]
    linked = _aggregate_link_groups(sources).select(
        "country_name",
        concat_ws("-", *present_tags).alias("sources"),
        _count_row_combinations("rows").alias("linked_rows"),
        _count_row_combinations("nameless").alias("nameless_rows"),
    )
    map_locations = sources[GG].select(*LOCATION_KEY).distinct()
    unmatched_sites = lookup(
        sources[WB], map_locations, LOCATION_KEY, "left_anti"
    ).select(
        "country_name",
        *alias_columns({"sources": WB, "linked_rows": 1}),
        col("name").isNull().cast("long").alias("nameless_rows"),
    )
    totals = {column: F.sum(column) for column in ("linked_rows", "nameless_rows")}
    return (
        linked.unionByName(unmatched_sites)
        .groupBy("country_name", "sources")
        .agg(*alias_columns(totals))
    )


def rank_fanout(sources: Sources, top_n: int = 100) -> DataFrame:
    """Return the `top_n` join keys in the map source that produce the most linked rows."""
    sort_order = [desc("linked_rows"), *map(asc_nulls_first, _LINK_KEY)]
    top_keys = (
        _aggregate_link_groups(
            {tag: df.filter(all_not_null(*LOCATION_KEY)) for tag, df in sources.items()}
        )
        .filter(col("gg_rows") > 0)
        .select(
            *_LINK_KEY,
            "gg_rows",
            "fb_rows",
            "wb_rows",
            _count_row_combinations("rows").alias("linked_rows"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_keys.select(
        row_number().over(Window.orderBy(*sort_order)).alias("key_rank"), "*"
    )


def profile_keys(sources: Sources) -> DataFrame:
    """Compute matched row counts and join cardinality per source pair and `CANDIDATE_KEYS` entry."""
    keyed = union_sources(sources).select(
        "src",
        fan_out(
            {"key": i, "value": array(*key)} for i, key in enumerate(CANDIDATE_KEYS)
        ),
    )
    counts = (
        keyed.filter(size(array_compact("value")) == size("value"))
        .groupBy("key", "value")
        .agg(*alias_columns({tag: count_if(col("src") == tag) for tag in sources}))
    )
    all_keys = constant_rows(
        keyed.sparkSession, ({"key": i} for i in range(len(CANDIDATE_KEYS)))
    )

    def build_profile(left: str, right: str) -> Column:
        pair_count = col(left) * col(right)
        metrics = {
            "left_src": left,
            "right_src": right,
            "join_key": constant_at(map(",".join, CANDIDATE_KEYS), "key"),
            "left_matched": sum_if(left, pair_count > 0),
            "right_matched": sum_if(right, pair_count > 0),
            "shared_keys": count_if(pair_count > 0),
            "pair_count": sum_if(pair_count, pair_count > 0),
            "largest_key_pairs": coalesce(F.max(pair_count), lit(0)),
        }
        return struct(*alias_columns(metrics))

    profiles = array(*(build_profile(*pair) for pair in combinations(sources, 2)))
    per_key = counts.unionByName(all_keys, allowMissingColumns=True).groupBy("key")
    return per_key.agg(profiles.alias("profiles")).select(inline("profiles"))


def measure_agreement(sources: Sources) -> DataFrame:
    """Aggregate similarity scores between the map source and each other source over linked rows.

    Pairs are scored and partially aggregated in the join stage, so each task shuffles nine rows.
    """
    scored = (
        pair_linked_values(sources, AGREEMENT_ATTRIBUTES)
        .filter(is_non_empty("gg_value") & is_non_empty("other_value"))
        .withColumn("score", form_similarity("gg_form", "other_form"))
    )
    comparisons = [
        {"other_src": tag, "attribute": attribute}
        for tag, attributes in AGREEMENT_ATTRIBUTES.items()
        for attribute in attributes
    ]
    row_count = col("linked_rows")
    metrics = {
        "compared": coalesce(F.sum(row_count), lit(0)),
        "identical": sum_if(row_count, col("gg_value") == col("other_value")),
        **{band: sum_if(row_count, in_band("score", band)) for band in SCORE_BANDS},
        "mean_score": F.sum(row_count.cast("double") * col("score")) / F.sum(row_count),
    }
    all_comparisons = constant_rows(scored.sparkSession, comparisons)
    padded = scored.unionByName(all_comparisons, allowMissingColumns=True)
    return padded.groupBy("other_src", "attribute").agg(*alias_columns(metrics))


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report linked row counts by country and combination of contributing sources."""
    return measure_coverage(read_sources(spark, data_dir))


def join_fanout_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 join keys with the highest fan-out during consolidation."""
    return rank_fanout(read_sources(spark, data_dir))


def join_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate join keys by matched row count and join cardinality."""
    return profile_keys(read_sources(spark, data_dir))


def attribute_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attribute agreement between linked sources, using the conflict rule's score bands."""
    return measure_agreement(read_sources(spark, data_dir))
