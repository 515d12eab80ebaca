"""Impute a record's missing place columns from its address and from other records.

A record without a country or city cannot be linked by location, but both can often be inferred
from its address or zip code.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, struct, when

from firmfold.functions.postal import ADDRESS_PARTS, with_address_parts
from firmfold.operators.frames import all_not_null
from firmfold.operators.joins import broadcast_if_small, lookup
from firmfold.operators.votes import count_votes, elect
from firmfold.plans.cleansing.records import cleanse
from firmfold.sources.tables import read_sources
from firmfold.workspace import checkpoint

# Pairs of (target column, predictor columns). Later rules use values imputed by earlier ones.
IMPUTATION_RULES = (
    ("country_name", ("city",)),
    ("country_name", ("zip_code",)),
    ("city", ("country_name", "zip_code")),
    ("region_name", ("country_name", "city")),
)

# Minimum number and share of supporting rows required to impute a value.
MIN_VOTES = 2
MIN_SHARE = 0.8

_IMPUTED_COLUMNS = ("country_name", "region_name", "city")
_PLACE_COLUMNS = (*_IMPUTED_COLUMNS, "zip_code")


def impute_places(records: DataFrame) -> DataFrame:
    """Impute missing place columns in cleansed records; `inferred` lists the imputed columns.

    The town in a record's own address takes precedence, as villages often share a town's zip code.
    The other rules run on the distinct places, so the records themselves are joined only once.
    """
    records = _fill_city_from_address(
        records.withColumn("delivered", struct(*_IMPUTED_COLUMNS))
    )
    place_counts = checkpoint(count_votes(records, *_PLACE_COLUMNS))
    places = place_counts.filter(~all_not_null(*_IMPUTED_COLUMNS)).select(
        *_PLACE_COLUMNS, struct(*_PLACE_COLUMNS).alias("given")
    )
    for column, predictors in IMPUTATION_RULES:
        joined = lookup(
            places, _find_majority_values(place_counts, column, predictors), predictors
        )
        places = joined.withColumn(column, coalesce(column, "guess")).drop("guess")

    imputed_places = broadcast_if_small(
        places.select("given.*", struct(*_IMPUTED_COLUMNS).alias("whole"))
    )
    values = {
        column: coalesce(column, f"whole.{column}") for column in _IMPUTED_COLUMNS
    }
    imputed_names = [
        when(all_not_null(name) & ~all_not_null(f"delivered.{name}"), name)
        for name in _IMPUTED_COLUMNS
    ]
    return (
        lookup(records, imputed_places, _PLACE_COLUMNS, nulls_match=True)
        .withColumns(values)
        .withColumn("inferred", concat_ws(",", *imputed_names))
        .drop("delivered", "whole")
    )


def _fill_city_from_address(records: DataFrame) -> DataFrame:
    """Fill a null city from an address that has a comma. Single-part addresses are ambiguous."""
    should_parse = col("city").isNull() & col("address").contains(",")
    parsed = with_address_parts(records, when(should_parse, col("address")))
    return parsed.withColumn("city", coalesce("city", "town")).drop(*ADDRESS_PARTS)


def _find_majority_values(
    place_counts: DataFrame, column: str, predictors: Sequence[str]
) -> DataFrame:
    grouped = place_counts.filter(all_not_null(column)).groupBy(
        *predictors, col(column).alias("guess")
    )
    most_frequent = elect(
        grouped.agg(F.sum("votes").alias("votes")), predictors, ["guess"]
    )
    meets_thresholds = (col("votes") >= MIN_VOTES) & (
        col("votes") / col("total_votes") >= MIN_SHARE
    )
    return most_frequent.filter(meets_thresholds).select(*predictors, "guess")


def fill_missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed records with a missing country, region or city imputed where reliable."""
    return impute_places(cleanse(read_sources(spark, data_dir)))
