"""Map the sources' place name spellings to standard places and codes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from firmfold.functions.text import Text, filled, lower_trimmed
from firmfold.operators.frames import all_not_null, alias_columns, constant_at
from firmfold.operators.joins import broadcast_if_small, lookup
from firmfold.operators.votes import elect
from firmfold.sources.catalog import FB, GG, WB, Sources, union_sources
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_sources, read_table
from firmfold.workspace import checkpoint, make_unique_path

MAX_EDIT_DISTANCE = 2
MIN_FUZZY_MATCH_LENGTH = 5
MATCH_KINDS = ("exact", "alias", "near")

_SPELLING_KEYS = ("country_name", "city")


def match_places(
    spellings: DataFrame,
    gazetteer: DataFrame,
    normalize: Callable[[Text], Column] = lower_trimmed,
) -> DataFrame:
    """Add `match_kind`, `place_id` and `standard_city` to distinct (country_name, city) rows.

    Names are compared after `fold`. A spelling meets only the gazetteer's names of its own
    country and of about its own length, and the edit distance gives up beyond `MAX_EDITS`.
    """
    names = concat(array("city"), coalesce("aliases", array()))
    length_tolerance = when(col("is_alias"), 0).otherwise(MAX_EDIT_DISTANCE)
    lengths = sequence(
        length("known") - length_tolerance, length("known") + length_tolerance
    )
    gazetteer_index = (
        gazetteer.select("*", posexplode(names).alias("position", "spelled"))
        .select(
            "place_id",
            col("city").alias("standard_city"),
            normalize("country_name").alias("country"),
            normalize("spelled").alias("known"),
            (col("position") > 0).alias("is_alias"),
        )
        .withColumn("length", explode(lengths))
    )
    normalized = spellings.withColumns(
        {"country": normalize("country_name"), "asked": normalize("city")}
    )
    candidates = lookup(
        normalized.withColumn("length", length("asked")),
        gazetteer_index,
        ["country", "length"],
    )

    edit_distance = col("edits")
    is_fuzzy_match = (
        (edit_distance > 0)
        & ~col("is_alias")
        & (col("length") >= MIN_FUZZY_MATCH_LENGTH)
    )
    kind = when(edit_distance == 0, col("is_alias").cast("int")).when(
        is_fuzzy_match, MATCH_KINDS.index("near")
    )
    match = struct(kind.alias("kind"), edit_distance, "place_id", "standard_city")
    match_kind = coalesce(constant_at(MATCH_KINDS, "best.kind"), lit("none"))
    return (
        candidates.withColumn("edits", levenshtein("asked", "known", MAX_EDIT_DISTANCE))
        .groupBy(*spellings.columns)
        .agg(F.min(when(kind.isNotNull(), match)).alias("best"))
        .select(
            *spellings.columns,
            match_kind.alias("match_kind"),
            "best.place_id",
            "best.standard_city",
        )
    )


def enrich_site_codes(sources: Sources) -> DataFrame:
    """Enrich website rows with the other sources' most frequent codes for their places."""
    place_columns = ["country_name", "region_name", "country_code", "region_code"]
    normalized = {column: filled(lower_trimmed(column)) for column in place_columns}
    spellings = (
        union_sources({tag: sources[tag] for tag in (GG, FB)})
        .groupBy(*place_columns)
        .count()
    )
    place_counts = checkpoint(spellings.withColumns(normalized))

    sites = sources[WB].select(
        col("domain").alias("root_domain"),
        col("country_name").alias("main_country"),
        col("region_name").alias("main_region"),
        col("city").alias("main_city"),
        *alias_columns(
            {column: normalized[column] for column in ("country_name", "region_name")}
        ),
    )
    keys_by_code = {
        "country_code": ["country_name"],
        "region_code": ["country_name", "region_name"],
    }
    for code, join_keys in keys_by_code.items():
        grouped = place_counts.filter(all_not_null(code)).groupBy(*join_keys, code)
        most_frequent = elect(
            grouped.agg(F.sum("count").alias("votes")), join_keys, [code]
        )
        sites = lookup(
            sites, broadcast_if_small(most_frequent.select(*join_keys, code)), join_keys
        )
    return sites.drop("country_name", "region_name")


def standardize_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the mapping table from the sources' city spellings to gazetteer places."""
    records = union_sources(read_sources(spark, data_dir)).filter(
        all_not_null(*_SPELLING_KEYS)
    )
    spellings = records.groupBy(*_SPELLING_KEYS).agg(count("*").alias("row_count"))
    mapping = match_places(spellings, read_table(spark, data_dir, "gazetteer"))
    return write_parquet(mapping, output or make_unique_path(spark, "place-mapping"))


def site_code_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the website records enriched with country and region codes."""
    return enrich_site_codes(read_sources(spark, data_dir))
