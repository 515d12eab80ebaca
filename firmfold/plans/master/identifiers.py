"""Assign company IDs that remain stable as clusters grow, merge and split."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from firmfold.operators.frames import generate_surrogate_ids, union_all
from firmfold.operators.joins import lookup
from firmfold.operators.votes import count_votes, elect
from firmfold.plans.master.clusters import assign_clusters
from firmfold.sources.batch_tables import BatchLog
from firmfold.sources.catalog import COMPANY_KEY, union_sources, build_string_schema
from firmfold.sources.feed import is_delete
from firmfold.sources.tables import read_sources, read_table
from firmfold.workspace import checkpoint, make_unique_path


def update_register(members: DataFrame, path: str) -> DataFrame:
    """Assign IDs to the clustered `members`, append them to the registry at `path`, and return them.

    Each previous ID is a candidate for the new cluster containing most of its members, and each
    cluster inherits the candidate with the largest overlap. Clusters without a candidate get IDs
    greater than any assigned before. `status` is 'new' if no member had an ID, 'kept' if those
    that did form one complete previous cluster, and 'regrouped' otherwise. `old_id` is the
    member's most recent ID, even if the member was absent from later runs.
    """
    registry = _open_id_registry(members.sparkSession, path)
    batch_ids = registry.batches()
    if batch_ids:
        members = _with_previous_ids(members, registry.read_batches(batch_ids))
    else:
        members = members.withColumn("old_id", lit(None).cast("long"))
    members = checkpoint(members)

    overlaps = count_votes(members, "cluster", "old_id")
    successors = elect(overlaps.dropna(subset="old_id"), ["old_id"], ["cluster"])
    candidate_ids = successors.select(
        "cluster", "old_id", "votes", (col("candidates") == 1).alias("whole")
    )
    inherited_ids = elect(candidate_ids, ["cluster"], ["old_id", "whole"])
    status = (
        when(col("origins") == 0, "new")
        .when((col("origins") == 1) & col("whole"), "kept")
        .otherwise("regrouped")
    )
    company_id = coalesce(
        "old_id", generate_surrogate_ids(registry.read(), "company_id")
    )
    clusters = checkpoint(
        overlaps.groupBy("cluster")
        .agg(count("old_id").alias("origins"))
        .join(inherited_ids, "cluster", "left")
        .select("cluster", status.alias("status"), company_id.alias("company_id"))
    )
    batch_id = max(batch_ids, default=0) + 1
    registry.commit(batch_id, lookup(members, clusters, ["cluster"], "inner"))
    return registry.read_batches([batch_id]).drop("batch")


def _with_previous_ids(members: DataFrame, id_history: DataFrame) -> DataFrame:
    """Add each member's latest ID in one shuffle. A window holds one company's row from each run."""
    combined = union_all(
        [members, id_history.select(*COMPANY_KEY, "company_id", "batch")], pad=True
    )
    latest_id = max_by("company_id", "batch").over(Window.partitionBy(*COMPANY_KEY))
    return (
        combined.withColumn("old_id", latest_id)
        .filter("batch IS NULL")
        .drop("company_id", "batch")
    )


def _open_id_registry(spark: SparkSession, path: str) -> BatchLog:
    schema = (
        build_string_schema([*COMPANY_KEY, "status"])
        .add("old_id", "long")
        .add("company_id", "long")
    )
    return BatchLog(spark, path, schema)


def stable_company_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign IDs to the companies in the sources and change feed, using the registry at `output`.

    An empty registry is first bootstrapped from the sources alone. Reruns do not change any ID.
    """
    registry_path = output or make_unique_path(spark, "id-register")
    source_records = union_sources(
        read_sources(spark, data_dir), [*COMPANY_KEY, "phone"]
    )
    upserts = read_table(spark, data_dir, "source_changes").filter(~is_delete())
    if not _open_id_registry(spark, registry_path).batches():
        update_register(assign_clusters(source_records), registry_path)
    all_records = source_records.unionByName(upserts.select(*source_records.columns))
    return update_register(assign_clusters(all_records), registry_path)
