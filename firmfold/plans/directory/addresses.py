"""Build the consolidated addresses and the linked tables that show their provenance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    repeat,
    substr,
    try_sum,
)

from firmfold.functions.similarity import similarity
from firmfold.functions.text import filled
from firmfold.operators.frames import repartition_small_scan
from firmfold.operators.linking import LinkRule, link, prefixed_name
from firmfold.operators.survivorship import merge_sources, ranked_candidate
from firmfold.sources.catalog import FB, GG, LOCATION_KEY, WB, Sources, union_sources
from firmfold.sources.sinks import write_ordered_csv
from firmfold.sources.tables import read_sources
from firmfold.workspace import make_unique_path

BY_LOCATION = LinkRule(LOCATION_KEY, {FB: ("country_code",)})
BY_REGION = LinkRule(
    ("domain", "city"),
    {FB: ("region_code", "country_code"), WB: ("region_name", "country_name")},
    how="left",
)

ADDRESS_COLUMNS = (
    "domain",
    "region_name",
    "country_name",
    "city",
    "address",
    "phone",
    "company_name",
    "category",
)

LISTING_COLUMNS = tuple(column for column in ADDRESS_COLUMNS if column != "category")

# Maps each resolved address field to the common column it is read from.
ADDRESS_FIELDS = {
    "region_name": "region_name",
    "address": "address",
    "phone": "phone",
    "company_name": "name",
    "category": "category",
}

# Candidate sources for each field, highest priority first.
PRIORITY = {
    "region_name": (FB, GG),
    "address": (GG, FB),
    "phone": (GG, FB, WB),
    "company_name": (GG, FB, WB),
    "category": (GG, FB, WB),
}

# These fields default to '' when no source has a value; the others stay null.
_NON_NULL_FIELDS = ("region_name", "address")

PROVENANCE_COLUMNS = (
    "region_code",
    "region_name",
    "country_code",
    "country_name",
    "city",
    "address",
    "company_name",
    "category",
)

SIDE_BY_SIDE_ORDER = ("domain", "country_code")

# Published column order of the two linked tables.
_LINKED_LAYOUT = """
    domain country_name country_code city fb_address gg_address
    fb_region_name fb_country_code fb_country_name fb_city
    gg_region_name gg_country_code gg_country_name gg_city
    wb_main_region wb_main_country wb_city fb_categories gg_category wb_category
    fb_name fb_phone region_code zip_code gg_name gg_phone phone_country_code wb_name wb_phone
""".split()
_SIDE_BY_SIDE_LAYOUT = """
    domain country_code fb_address gg_address gg_fb_address_ratio
    fb_region_name fb_country_code fb_country_name fb_city fb_region_code
    gg_region_name gg_country_code gg_country_name gg_city gg_fb_region_ratio gg_wb_region_ratio
    wb_main_region wb_main_country wb_city
    fb_categories gg_category wb_category gg_fb_category_ratio gg_wb_category_ratio
    fb_name gg_name wb_name fb_phone gg_phone wb_phone gg_fb_phone_ratio gg_wb_phone_ratio
""".split()
_PUBLISHED_NAMES = {
    "fb_category": "fb_categories",
    "wb_region_name": "wb_main_region",
    "wb_country_name": "wb_main_country",
}
_DISPLAY_COLUMNS = ("region_name", "country_name", "city", "category", "name", "phone")
_POSTAL_DISPLAY_COLUMNS = (*_DISPLAY_COLUMNS, "address", "country_code")

# Each ratio compares the map listing with one other source on one common column.
_SIMILARITY_RATIOS = {
    "gg_fb_address_ratio": (FB, "address"),
    "gg_fb_region_ratio": (FB, "region_name"),
    "gg_wb_region_ratio": (WB, "region_name"),
    "gg_fb_category_ratio": (FB, "category"),
    "gg_wb_category_ratio": (WB, "category"),
    "gg_fb_phone_ratio": (FB, "phone"),
    "gg_wb_phone_ratio": (WB, "phone"),
}


def _candidate_value(field: str, tag: str, column: str) -> Column:
    """Treat empty strings as null, except for company names and the final fallback source (`WB`)."""
    return col(column) if field == "company_name" or tag == WB else filled(column)


def resolve_address_fields(
    sources: Sources, fields: Sequence[str] = tuple(ADDRESS_FIELDS)
) -> DataFrame:
    """Return one row per distinct location and resolved `fields`, with its `combinations` count.

    Each field takes the first usable value in `PRIORITY` order. This is equivalent to the conflict
    resolution rule, where an empty string always scores 0 and falls back to the next source, so no
    similarity has to be computed. Linked rows without a company name are dropped.
    """
    candidates = {
        field: {
            tag: ranked_candidate(
                _candidate_value(field, tag, ADDRESS_FIELDS[field]), rank
            )
            for rank, tag in enumerate(PRIORITY[field])
        }
        for field in fields
    }

    def aggregate_duplicates(records: DataFrame) -> DataFrame:
        combinations = coalesce(try_sum("combinations"), lit(2**63 - 1))
        return (
            records.filter(col("company_name").isNotNull())
            .fillna("", [field for field in _NON_NULL_FIELDS if field in fields])
            .groupBy(*LOCATION_KEY, *fields)
            .agg(combinations.alias("combinations"))
        )

    return merge_sources(sources, BY_LOCATION, candidates, aggregate_duplicates)


def consolidate(sources: Sources) -> DataFrame:
    """Return one row per distinct consolidated address that has a company name."""
    return resolve_address_fields(sources).select(*ADDRESS_COLUMNS)


def enrich_listings(sources: Sources) -> DataFrame:
    """Fill each map listing's missing values from its matches, one row per match combination."""
    columns = [column for column in ADDRESS_FIELDS.values() if column != "category"]
    return resolve_linked(
        link(sources, BY_REGION, dict.fromkeys(sources, columns)), LISTING_COLUMNS
    )


def resolve_linked(
    linked_df: DataFrame, columns: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Resolve the address `columns` of each linked row by coalescing in source priority order."""
    resolved_columns = {
        field: coalesce(
            *(
                _candidate_value(field, tag, prefixed_name(tag, column))
                for tag in PRIORITY[field]
            )
        )
        for field, column in ADDRESS_FIELDS.items()
        if field in columns
    }
    internal_names = {published: name for name, published in _PUBLISHED_NAMES.items()}
    resolved_df = linked_df.withColumnsRenamed(internal_names).withColumns(
        resolved_columns
    )
    return resolved_df.select(*columns).fillna("", _NON_NULL_FIELDS)


def link_by_location(sources: Sources) -> DataFrame:
    """Join the sources by location, keeping each source's values and dropping rows with no name."""
    columns = {
        GG: (*_POSTAL_DISPLAY_COLUMNS, "phone_country_code"),
        FB: (*_POSTAL_DISPLAY_COLUMNS, "region_code", "zip_code"),
        WB: _DISPLAY_COLUMNS,
    }
    unprefixed_names = {
        "gg_phone_country_code": "phone_country_code",
        "fb_region_code": "region_code",
        "fb_zip_code": "zip_code",
    }
    return (
        link(sources, BY_LOCATION, columns)
        .dropna(how="all", subset=[prefixed_name(tag, "name") for tag in sources])
        .withColumnsRenamed(_PUBLISHED_NAMES | unprefixed_names)
        .select(*_LINKED_LAYOUT)
    )


def compare_listings(sources: Sources) -> DataFrame:
    """Left join map listings to their matches in the same region and add seven similarity scores."""
    columns = {
        GG: _POSTAL_DISPLAY_COLUMNS,
        FB: (*_POSTAL_DISPLAY_COLUMNS, "region_code"),
        WB: _DISPLAY_COLUMNS,
    }
    ratios = {
        name: similarity(prefixed_name(GG, column), prefixed_name(tag, column))
        for name, (tag, column) in _SIMILARITY_RATIOS.items()
    }
    scored_df = repartition_small_scan(link(sources, BY_REGION, columns)).withColumns(
        ratios
    )
    return scored_df.withColumnsRenamed(_PUBLISHED_NAMES).select(*_SIDE_BY_SIDE_LAYOUT)


def enrich_compared(comparison_df: DataFrame) -> DataFrame:
    """Derive the `enrich_listings` result from `compare_listings` output without joining again."""
    location_renames = {
        prefixed_name(GG, column): column for column in ("country_name", "city")
    }
    return resolve_linked(
        comparison_df.withColumnsRenamed(location_renames), LISTING_COLUMNS
    )


def trace_provenance(sources: Sources) -> DataFrame:
    """Return each distinct address record with one source tag per contributing row.

    Websites have no address, so they are included without one. The tag string is built from
    counts to avoid collecting the rows of a heavily duplicated record into a list.
    """
    records = (
        union_sources(sources)
        .filter(
            col("name").isNotNull() & (col("address").isNotNull() | (col("src") == WB))
        )
        .withColumnRenamed("name", "company_name")
    )
    repeated_tags = [
        repeat(lit(f"-{tag}"), count_if(col("src") == tag).cast("int"))
        for tag in sorted(sources)
    ]
    list_src = substr(concat(*repeated_tags), lit(2))
    return records.groupBy(*PROVENANCE_COLUMNS).agg(list_src.alias("list_src"))


def addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate category, address, phone and company name across three conflicting sources."""
    return consolidate(read_sources(spark, data_dir))


def linked_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of all three sources side by side, before conflict resolution."""
    return link_by_location(read_sources(spark, data_dir))


def addresses_left_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the map listings from the other sources with a left join, adding no new companies."""
    return enrich_listings(read_sources(spark, data_dir))


def addresses_side_by_side(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the map listings with their matches and similarity scores to CSV, and return them."""
    comparison_df = compare_listings(read_sources(spark, data_dir))
    output = output or make_unique_path(spark, "side-by-side")
    return write_ordered_csv(comparison_df, output, SIDE_BY_SIDE_ORDER)


def address_provenance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the address records with their contributing sources to CSV, and return them."""
    provenance_df = trace_provenance(read_sources(spark, data_dir))
    return write_ordered_csv(
        provenance_df,
        output or make_unique_path(spark, "provenance"),
        PROVENANCE_COLUMNS,
    )
