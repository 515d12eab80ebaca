"""Alternative merge strategies: symmetric, by completeness, by vote, or retaining all values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lower,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from firmfold.functions.text import filled, has_token, is_non_empty, token_form
from firmfold.operators.frames import alias_columns, constant_at
from firmfold.operators.joins import broadcast_if_small, lookup
from firmfold.operators.linking import LinkRule
from firmfold.operators.survivorship import merge_sources, ranked_candidate
from firmfold.operators.votes import elect
from firmfold.plans.directory.addresses import (
    ADDRESS_COLUMNS,
    ADDRESS_FIELDS,
    BY_LOCATION,
)
from firmfold.sources.catalog import (
    GG,
    LOCATION_KEY,
    MAP,
    SOCIAL,
    Sources,
    union_named_records,
    source_priority,
    union_sources,
)
from firmfold.sources.tables import read_sources

MULTI_VALUE_ATTRIBUTES = ("address", "phone", "category")

_COMPANY_KEY = (*LOCATION_KEY, "name_key")


def consolidate_symmetric(sources: Sources) -> DataFrame:
    """Merge ranked sources on the location key without an anchor source, tracking provenance."""
    candidates = {
        field: {
            tag: ranked_candidate(filled(column), rank)
            for rank, tag in enumerate(sources)
        }
        for field, column in ADDRESS_FIELDS.items()
    }
    provenance_cols = {
        "name_src": constant_at(sources, "company_name_rank"),
        "phone_src": constant_at(sources, "phone_rank"),
    }
    return (
        merge_sources(sources, LinkRule(LOCATION_KEY, anchored=False), candidates)
        .filter(col("company_name").isNotNull())
        .select(*ADDRESS_COLUMNS, *alias_columns(provenance_cols), "sources")
        .distinct()
    )


def rank_by_completeness(sources: Sources) -> DataFrame:
    """Return `<field>_rank` per country and source, where 1 is the highest fill rate."""
    fill_rates = {
        field: count_if(is_non_empty(column)) / count("*")
        for field, column in ADDRESS_FIELDS.items()
    }
    country_window = Window.partitionBy("country_name")
    rank_cols = {
        f"{field}_rank": row_number().over(
            country_window.orderBy(desc(field), source_priority(sources))
        )
        for field in fill_rates
    }
    fill_rates_df = (
        union_sources(sources)
        .groupBy("country_name", "src")
        .agg(*alias_columns(fill_rates))
    )
    return fill_rates_df.select("country_name", "src", *alias_columns(rank_cols))


def consolidate_by_completeness(sources: Sources) -> DataFrame:
    """Merge sources, preferring the one with the highest fill rate per country and field."""
    ranks_df = broadcast_if_small(rank_by_completeness(sources))
    ranked_sources = {
        tag: lookup(df, ranks_df, ["country_name", "src"], nulls_match=True)
        for tag, df in sources.items()
    }
    candidates = {
        field: dict.fromkeys(
            sources, ranked_candidate(filled(column), col(f"{field}_rank"))
        )
        for field, column in ADDRESS_FIELDS.items()
    }
    # An empty name is never selected, but its row is still retained in the directory.
    has_name = when(col("name").isNotNull(), "yes")
    candidates["has_name"] = {
        tag: ranked_candidate(has_name, rank) for rank, tag in enumerate(sources)
    }
    merged_df = merge_sources(ranked_sources, BY_LOCATION, candidates)
    return (
        merged_df.filter(col("has_name").isNotNull())
        .select(*ADDRESS_COLUMNS)
        .distinct()
    )


def vote_on_addresses(sources: Sources) -> DataFrame:
    """Return each company's most frequent address, grouping variants with the same tokens."""
    vote_counts_df = (
        union_named_records(sources)
        .filter(col("domain").isNotNull() & has_token("address"))
        .groupBy(
            *LOCATION_KEY,
            lower("name").alias("name_key"),
            token_form("address").alias("form"),
        )
        .agg(
            count("*").alias("votes"),
            count_if(col("src") == GG).alias("map_votes"),
            F.min("address").alias("address"),
        )
    )
    return elect(
        vote_counts_df, _COMPANY_KEY, ["address"], [-col("map_votes"), col("form")]
    )


def list_values(sources: Sources) -> DataFrame:
    """Return one row per company, attribute and distinct value, with its row count and sources.

    Use this long format when a company may have too many values to concatenate into one cell.
    """
    unpivoted_df = (
        union_named_records(sources)
        .withColumn("name_key", lower("name"))
        .unpivot(
            ["src", *_COMPANY_KEY], list(MULTI_VALUE_ATTRIBUTES), "attribute", "value"
        )
        .filter(is_non_empty("value"))
    )
    return unpivoted_df.groupBy(*_COMPANY_KEY, "attribute", "value").agg(
        count("*").alias("row_count"),
        _collect_source_tags("value", sources).alias("sources"),
    )


def concat_distinct_values(sources: Sources) -> DataFrame:
    """Return one row per company and attribute, with its distinct values concatenated."""

    def summarise_attribute(attribute: str) -> Column:
        values = collect_set(filled(attribute))
        fields = {
            "attribute": attribute,
            "all_values": array_join(sort_array(values), "/"),
            "value_count": size(values).cast("long"),
            "sources": _collect_source_tags(attribute, sources),
        }
        return struct(*alias_columns(fields))

    return (
        union_named_records(sources)
        .groupBy(*LOCATION_KEY, lower("name").alias("name_key"))
        .agg(
            array(*map(summarise_attribute, MULTI_VALUE_ATTRIBUTES)).alias("summaries")
        )
        .select(*_COMPANY_KEY, inline("summaries"))
        .filter(col("value_count") > 0)
    )


def _collect_source_tags(column: str, tags: Iterable[str]) -> Column:
    """Build an aggregate that concatenates the sorted tags of sources with a non-empty `column`."""
    has_value_by_tag = {
        tag: bool_or((col("src") == tag) & is_non_empty(column)) for tag in sorted(tags)
    }
    return concat_ws(
        "-", *(when(has_value, tag) for tag, has_value in has_value_by_tag.items())
    )


def addresses_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with provenance, allowing matches that lack the top-priority source."""
    return consolidate_symmetric(read_sources(spark, data_dir))


def addresses_by_fullness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with conflicts resolved by each source's fill rate."""
    return consolidate_by_completeness(read_sources(spark, data_dir))


def address_frequency_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's most frequent address across the map and social sources."""
    return vote_on_addresses(read_sources(spark, data_dir, (MAP, SOCIAL)))


def keep_all_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's distinct categories, phones and addresses, one row per attribute."""
    return concat_distinct_values(read_sources(spark, data_dir))


def company_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and distinct category, phone or address, with its sources."""
    return list_values(read_sources(spark, data_dir))
