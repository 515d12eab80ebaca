"""Data quality checks on source records: completeness, validity, duplicates and weak join keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    lower,
    row_number,
    when,
)

from firmfold.functions.cleaning import is_well_formed_phone
from firmfold.functions.text import (
    has_token,
    is_non_empty,
    extract_phone_digits,
    token_form,
)
from firmfold.operators.frames import all_not_null, fan_out, alias_columns, union_all
from firmfold.operators.joins import lookup
from firmfold.operators.votes import count_votes, elect
from firmfold.sources.catalog import (
    MAP,
    SOCIAL,
    Sources,
    source_priority,
    union_sources,
)
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_sources
from firmfold.workspace import make_unique_path

MEASURED_ATTRIBUTES = (
    "domain",
    "name",
    "country_name",
    "region_name",
    "city",
    "address",
    "phone",
    "category",
)


def measure_completeness(sources: Sources) -> DataFrame:
    """Compute the fill rate per source and attribute, and rank the sources for each attribute."""

    def count_filled(tag: str, df: DataFrame) -> DataFrame:
        filled_counts = {
            attribute: count_if(is_non_empty(attribute))
            for attribute in MEASURED_ATTRIBUTES
        }
        attribute_rows = fan_out(
            {
                "src": tag,
                "attribute": a,
                "row_count": col("rows"),
                "filled_count": col(a),
            }
            for a in filled_counts
        )
        return df.agg(count("*").alias("rows"), *alias_columns(filled_counts)).select(
            attribute_rows
        )

    rank_window = Window.partitionBy("attribute").orderBy(
        desc("fill_rate"), source_priority(sources)
    )
    return (
        union_all(count_filled(tag, df) for tag, df in sources.items())
        .withColumn("fill_rate", col("filled_count") / greatest("row_count", lit(1)))
        .withColumn("source_rank", row_number().over(rank_window))
    )


def failed_rules() -> Column:
    """Return the comma-separated names of the validation rules that a harmonised row fails."""
    rules = {
        "name": col("name").rlike(r"[\p{L}\p{N}]"),
        "domain": col("domain").rlike(r"\A[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++\z"),
        "country_code": col("country_code").isNull()
        | col("country_code").rlike(r"\A[A-Za-z]{2}\z"),
        "phone": col("phone").isNull() | is_well_formed_phone("phone"),
    }
    return concat_ws(
        ",",
        *(when(~is_valid.eqNullSafe(True), rule) for rule, is_valid in rules.items()),
    )


def validate_records(sources: Sources, output: str) -> DataFrame:
    """Write full rows to `outcome=usable` or `outcome=quarantine` and return the quarantined ones.

    A single write produces both partitions, so each row lands in exactly one of them.
    """
    outcome = when(col("failed_rules") == "", "usable").otherwise("quarantine")
    validated = union_all(sources.values(), pad=True).withColumn(
        "failed_rules", failed_rules()
    )
    written = write_parquet(
        validated.withColumn("outcome", outcome), output, partition_by=["outcome"]
    )
    return written.filter(col("outcome") == "quarantine").drop("outcome")


def find_code_conflicts(sources: Sources) -> DataFrame:
    """Find (code, name) pairs where the code maps to multiple names or the name to multiple codes."""
    mapping_rows = fan_out(
        {
            "kind": kind,
            "within_country": scope,
            "code": col(f"{kind}_code"),
            "name": col(f"{kind}_name"),
        }
        for kind, scope in (("country", ""), ("region", col("country_code")))
    )
    mappings = union_sources(sources).select(mapping_rows).dropna()
    pairs = mappings.groupBy(*mappings.columns).agg(count("*").alias("row_count"))
    with_counts = pairs
    for column, count_column in (
        ("code", "names_for_code"),
        ("name", "codes_for_name"),
    ):
        key = ["kind", "within_country", column]
        with_counts = lookup(
            with_counts, pairs.groupBy(*key).agg(count("*").alias(count_column)), key
        )
    return with_counts.filter(greatest("names_for_code", "codes_for_name") > 1)


def find_shared_domains(sources: Sources, min_names: int = 10) -> DataFrame:
    """Find domains with at least `min_names` names. Chains have a dominant name; platforms do not."""
    records = union_sources(sources).filter(
        is_non_empty("domain") & is_non_empty("name")
    )
    names_by_domain = records.select("domain", lower("name").alias("top_name"))
    top_names = elect(
        count_votes(names_by_domain, "domain", "top_name"), ["domain"], ["top_name"]
    )
    city_counts = records.groupBy("domain").agg(
        count_distinct("city").alias("city_count")
    )
    return (
        top_names.filter(col("candidates") >= min_names)
        .join(city_counts, "domain")
        .select(
            "domain",
            col("total_votes").alias("row_count"),
            col("candidates").alias("name_count"),
            "city_count",
            "top_name",
            (col("votes") / col("total_votes")).alias("top_name_share"),
        )
    )


def find_duplicates(sources: Sources) -> DataFrame:
    """Find groups of rows within a source that share a city, name tokens and phone digits."""
    group_columns = ["src", "city", "name_key", "phone_digits"]
    variants = count_votes(
        union_sources(sources).filter(all_not_null("name", "phone")),
        *("src", "city", "domain", "name", "address", "phone"),
    )
    keys = {
        "name_key": token_form("name"),
        "phone_digits": extract_phone_digits("phone"),
    }
    return (
        variants.filter(has_token("name") & keys["phone_digits"].isNotNull())
        .withColumns(keys)
        .groupBy(*group_columns)
        .agg(F.sum("votes").alias("row_count"), count("*").alias("variants"))
        .filter(col("row_count") > 1)
    )


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's fill rate and completeness rank for each attribute."""
    return measure_completeness(read_sources(spark, data_dir))


def record_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split source records into usable and quarantined partitions and return the quarantined rows."""
    quarantined = validate_records(
        read_sources(spark, data_dir), output or make_unique_path(spark, "valid")
    )
    return quarantined.select(
        "src", "domain", "name", "country_code", "city", "phone", "failed_rules"
    )


def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report country and region codes with multiple names, and names with multiple codes."""
    return find_code_conflicts(read_sources(spark, data_dir, (MAP, SOCIAL)))


def shared_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report domains that make poor join keys because many company names share them."""
    return find_shared_domains(read_sources(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate records within each source, comparing normalized names and phones."""
    return find_duplicates(read_sources(spark, data_dir))
