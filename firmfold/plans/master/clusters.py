"""Cluster the records of all sources into companies and build each golden record by voting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct, when

from firmfold.functions.text import fingerprint, is_non_empty, extract_phone_digits
from firmfold.operators.components import connected_components
from firmfold.operators.frames import all_not_null, alias_columns
from firmfold.operators.joins import (
    broadcast_if_small,
    repartition_by_keys,
    lookup,
    route_by_skew,
)
from firmfold.operators.votes import vote_on_fields
from firmfold.sources.catalog import COMPANY_KEY, SOURCE_TAGS, union_sources
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_sources
from firmfold.workspace import checkpoint, make_unique_path

# A domain or phone shared by more companies than this is treated as a platform or a placeholder.
MAX_COMPANIES_PER_KEY = 25

# A cluster is identified by its first member when sorted by these columns.
LEAD_COLUMNS = {
    f"lead_{column}": column for column in ("name", "domain", "country_name", "city")
}

GOLDEN_FIELDS = {
    "company_name": "name",
    "domain": "domain",
    "address": "address",
    "phone": "phone",
    "category": "category",
}


def with_cluster(
    records: DataFrame,
    max_companies: int = MAX_COMPANIES_PER_KEY,
    *,
    companies_only: bool = False,
) -> DataFrame:
    """Return the named records with a `cluster` ID, linking them by shared domains and phones.

    Companies that share a non-platform domain are collapsed into one graph node. The only edges
    are then phone numbers shared by several nodes, with those nodes connected to a single hub per
    number. With `companies_only`, the result is deduplicated to distinct companies.
    """
    records = records.filter(all_not_null("name")).withColumn(
        "company", fingerprint(*COMPANY_KEY)
    )
    match_keys_df = checkpoint(
        records.select(
            "company", "domain", extract_phone_digits("phone").alias("number")
        ).distinct()
    )
    platforms = broadcast_if_small(_find_platform_domains(match_keys_df, max_companies))

    def with_node(rows: DataFrame) -> DataFrame:
        has_own_domain = is_non_empty("domain") & col("is_platform").isNull()
        node = when(has_own_domain, fingerprint("domain")).otherwise(col("company"))
        return lookup(rows, platforms, ["domain"]).withColumn("node", node)

    components = connected_components(
        _build_phone_edges(with_node(match_keys_df), max_companies)
    )
    if companies_only:
        # A node has at most `max_companies` companies, so this join needs no skew handling.
        companies = _deduplicate_by_node(
            with_node(records).select(*COMPANY_KEY, "node")
        )
        labelled_df = companies.join(components, "node", "left")
    else:
        labelled_df = lookup(with_node(records), components, ["node"])
    clustered_df = labelled_df.withColumn("cluster", coalesce("component", "node"))
    return clustered_df.drop("company", "is_platform", "node", "component")


def _deduplicate_by_node(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. Unless `node` is skewed, a later join on it needs no further shuffle."""
    return route_by_skew(
        {"rows": rows},
        ["node"],
        calm=lambda inputs, num_partitions: repartition_by_keys(
            inputs["rows"], ["node"], num_partitions
        ).distinct(),
        crowded=lambda inputs: inputs["rows"].distinct(),
    )


def _find_platform_domains(match_keys_df: DataFrame, max_companies: int) -> DataFrame:
    # Prefilter by row count so only the few candidate domains are shuffled for the distinct count.
    hash_counts = match_keys_df.groupBy(F.hash("domain").alias("_busy")).count()
    frequent_hashes = broadcast_if_small(
        hash_counts.filter(col("count") > max_companies).select("_busy")
    )
    candidates = match_keys_df.join(
        frequent_hashes, F.hash("domain") == col("_busy"), "left_semi"
    )
    is_platform = (count_distinct("company") > max_companies).alias("is_platform")
    return candidates.groupBy("domain").agg(is_platform).filter("is_platform")


def _build_phone_edges(match_keys_df: DataFrame, max_companies: int) -> DataFrame:
    phone_nodes = match_keys_df.filter(all_not_null("number")).select(
        "number", col("node").alias("b")
    )
    hubs = (
        phone_nodes.groupBy("number")
        .agg(
            F.min("b").alias("a"), F.max("b").alias("last"), count("*").alias("holders")
        )
        .filter((col("holders") <= max_companies) & (col("a") != col("last")))
    )
    return lookup(phone_nodes, hubs, ["number"], "inner").filter(col("a") != col("b"))


def assign_clusters(
    records: DataFrame, max_companies: int = MAX_COMPANIES_PER_KEY
) -> DataFrame:
    """Return each distinct named company with its `cluster` ID."""
    return with_cluster(records, max_companies, companies_only=True)


def describe_clusters(members: DataFrame) -> DataFrame:
    """Replace each member's `cluster` with that cluster's lead columns and size."""
    members = checkpoint(members)
    lead_members = members.groupBy("cluster").agg(
        _select_lead_member(), count("*").alias("cluster_size")
    )
    return lookup(members, lead_members, ["cluster"], "inner").select(
        *COMPANY_KEY, "lead.*", "cluster_size"
    )


def _select_lead_member() -> Column:
    member = struct(
        *alias_columns({name: col(column) for name, column in LEAD_COLUMNS.items()})
    )
    return F.min(member).alias("lead")


def build_master(records: DataFrame, output: str) -> DataFrame:
    """Write the clustered records to `<output>/members` and golden records to `<output>/master`.

    `cluster` is the join key between the two tables. Returns the master table without that column.
    """
    members = write_parquet(with_cluster(records), f"{output}/members")
    golden_records = vote_on_fields(members, ["cluster"], GOLDEN_FIELDS, SOURCE_TAGS)
    lead_members = (
        members.groupBy("cluster")
        .agg(_select_lead_member())
        .select("cluster", "lead.*")
    )
    return write_parquet(
        lead_members.join(golden_records, "cluster"), f"{output}/master"
    ).drop("cluster")


def company_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the record-to-company mapping, following matches transitively."""
    clusters = describe_clusters(
        assign_clusters(union_sources(read_sources(spark, data_dir)))
    )
    return write_parquet(clusters, output or make_unique_path(spark, "clusters"))


def golden_companies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one golden record per cluster from the most frequent values in its source rows."""
    records = union_sources(read_sources(spark, data_dir))
    return build_master(records, output or make_unique_path(spark, "golden"))
