"""Estimate per-country source trust scores from agreement on phone numbers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_repeat,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from firmfold.functions.text import extract_phone_digits
from firmfold.operators.frames import all_not_null, alias_columns, constant_at
from firmfold.sources.catalog import LOCATION_KEY, Sources, union_sources
from firmfold.sources.tables import read_sources

TRUST_ITERATIONS = 10


def count_agreement_patterns(sources: Sources) -> DataFrame:
    """Count locations with at least two claims, grouped by country and agreement pattern.

    A source makes a claim when it reports exactly one distinct phone number for a location. The
    `sides` array encodes the pattern: sources that agree share a group ID, and sources without a
    claim are null.
    """
    phones_df = (
        union_sources(sources)
        .filter(all_not_null(*LOCATION_KEY))
        .withColumn("number", extract_phone_digits("phone"))
    )
    claims = {}
    for tag in sources:
        source_phone = when(col("src") == tag, col("number"))
        claims[tag] = when(
            F.min(source_phone) == F.max(source_phone), F.min(source_phone)
        )
    group_ids = array(*(array_position(array(*claims), col(tag)) for tag in claims))
    return (
        phones_df.groupBy(*LOCATION_KEY)
        .agg(*alias_columns(claims))
        .dropna(thresh=2, subset=list(claims))
        .groupBy("country_name", group_ids.alias("sides"))
        .agg(count("*").alias("locations"))
    )


def estimate_trust(sources: Sources, iterations: int = TRUST_ITERATIONS) -> DataFrame:
    """Iteratively set each source's trust, initially 1, to the mean confidence of its claims.

    A claim's confidence is the total trust of the agreeing sources divided by the total trust of
    all sources with a claim at that location. It depends only on the agreement pattern, and three
    sources have at most eleven patterns, so the data is scanned once and the iterations run on one
    small row per country.
    """
    source_indices = lit(list(range(len(sources))))

    def sum_array(values: Column) -> Column:
        return aggregate(array_compact(values), lit(0.0), lambda acc, x: acc + x)

    def sum_over_claims(
        source_idx: Column, value_fn: Callable[[Column], Column]
    ) -> Column:
        source_patterns = F.filter(
            "patterns", lambda pattern: pattern["sides"][source_idx].isNotNull()
        )
        return sum_array(
            transform(source_patterns, lambda p: p["locations"] * value_fn(p["sides"]))
        )

    def count_claims(source_idx: Column) -> Column:
        return sum_over_claims(source_idx, lambda _: lit(1.0))

    def update_trust(trust: Column, source_idx: Column) -> Column:
        def compute_confidence(group_ids: Column) -> Column:
            agreeing_trust = zip_with(
                group_ids,
                trust,
                lambda group_id, t: when(group_id == group_ids[source_idx], t),
            )
            claiming_trust = zip_with(
                group_ids, trust, lambda group_id, t: when(group_id.isNotNull(), t)
            )
            return sum_array(agreeing_trust) / sum_array(claiming_trust)

        return try_divide(
            sum_over_claims(source_idx, compute_confidence), count_claims(source_idx)
        )

    final_trust = aggregate(
        array_repeat(lit(0), iterations),
        array_repeat(lit(1.0), len(sources)),
        lambda trust, _: transform(
            source_indices, lambda source_idx: update_trust(trust, source_idx)
        ),
    )
    patterns = sort_array(collect_list(struct("sides", "locations"))).alias("patterns")
    return (
        count_agreement_patterns(sources)
        .groupBy("country_name")
        .agg(patterns)
        .select("*", posexplode(final_trust).alias("position", "trust"))
        .select(
            "country_name",
            constant_at(sources, "position").alias("src"),
            count_claims(col("position")).cast("long").alias("claims"),
            "trust",
        )
        .filter(col("claims") > 0)
    )


def source_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a trust score per source and country, as an alternative to a fixed priority."""
    return estimate_trust(read_sources(spark, data_dir))
