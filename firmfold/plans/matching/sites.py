"""Match each map listing to a website, falling back to progressively weaker join keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct, when

from firmfold.functions.text import extract_phone_digits
from firmfold.operators.frames import alias_columns
from firmfold.operators.joins import lookup
from firmfold.sources.catalog import (
    COMPANY_KEY,
    GG,
    LOCATION_KEY,
    MAP,
    SITE,
    WB,
    Sources,
)
from firmfold.sources.tables import read_sources

# Join key for each tier, in priority order (strongest first).
MATCH_TIERS = {"location": LOCATION_KEY, "phone": ("number",), "domain": ("domain",)}


def match_sites(sources: Sources) -> DataFrame:
    """Match each distinct listing using the first tier whose candidates all share one domain.

    Websites are pre-aggregated to one row per join key to prevent join fan-out.
    """
    phone_digits = extract_phone_digits("phone").alias("number")
    sites = sources[WB].dropna(subset="domain").select(*COMPANY_KEY, phone_digits)
    listings = (
        sources[GG].select(*COMPANY_KEY, "phone").distinct().select("*", phone_digits)
    )
    for tier, key in MATCH_TIERS.items():
        summary = {
            "tier": tier,
            "root_domain": F.min("domain"),
            "legal_name": F.min("name"),
            "candidates": count("*"),
        }
        match = when(
            F.min("domain") == F.max("domain"), struct(*alias_columns(summary))
        )
        listings = lookup(
            listings, sites.groupBy(*key).agg(match.alias(f"by_{tier}")), key
        )
    return (
        listings.withColumn("match", coalesce(*(f"by_{tier}" for tier in MATCH_TIERS)))
        .select(*COMPANY_KEY, "phone", "match.*")
        .fillna({"tier": "none", "candidates": 0})
    )


def tiered_site_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each map listing to a website record by location, then phone, then domain alone."""
    return match_sites(read_sources(spark, data_dir, (MAP, SITE)))
