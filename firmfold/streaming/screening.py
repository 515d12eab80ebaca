"""Classify incoming records against the consolidated directory as they arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    posexplode,
    when,
)

from firmfold.functions.text import fingerprint, is_non_empty
from firmfold.operators.frames import all_not_null, constant_at
from firmfold.operators.joins import lookup
from firmfold.plans.directory.addresses import resolve_address_fields
from firmfold.sources.batch_tables import BatchLog, KeyedTable
from firmfold.sources.catalog import COMPANY_KEY, LOCATION_KEY
from firmfold.sources.feed import CHANGE_ORDER, is_delete, deduplicate_changes
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_sources, stream_table
from firmfold.streaming.runner import LiveTable, start_stream
from firmfold.workspace import make_unique_path

# Keys for matching a record against the master table, from most to least specific.
MATCH_KEYS_BY_STATUS = {
    "known_company": COMPANY_KEY,
    "known_location": LOCATION_KEY,
    "known_domain": ("domain",),
}


def screen_changes(
    changes: DataFrame,
    master: DataFrame,
    output: str,
    interval: str | None = None,
    horizon: str | None = None,
) -> LiveTable:
    """Append each deduplicated upsert with a `status` for its most specific match in `master`.

    The master table is first reduced to a key-only index, and each micro-batch reads only the
    index partitions containing its keys. Restarts reuse the stored index, so screening against
    an updated master table requires a new `output`.
    """
    index = KeyedTable(changes.sparkSession, f"{output}/index", "key binary", ["key"])
    if not index.batches():
        master_keys_df = master.select(*_normalized_company_key("company_name")).select(
            explode(_keys()).alias("key")
        )
        index.commit(0, master_keys_df.dropna().distinct())
    schema = "change_id bigint, src string, status string"
    screened_log = BatchLog(changes.sparkSession, f"{output}/screened", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query's session disables adaptive query execution, so it cannot split skewed
        # keys. Reload the batch in the original session instead.
        write_parquet(batch_df, f"{output}/arrived")
        reloaded_df = changes.sparkSession.read.schema(batch_df.schema).parquet(
            f"{output}/arrived"
        )
        screened_log.commit(batch_id, _classify(reloaded_df, index))

    upserts_df = changes.filter(~is_delete()).select(
        *CHANGE_ORDER, "src", *_normalized_company_key("name")
    )
    deduplicated_df = deduplicate_changes(upserts_df, horizon)
    return LiveTable(
        start_stream(deduplicated_df, output, write_batch, interval), screened_log.read
    )


def _normalized_company_key(name: str) -> list[Column | str]:
    return [*LOCATION_KEY, lower(name).alias("name")]


def _keys() -> Column:
    """Return one fingerprint per key in `MATCH_KEYS_BY_STATUS`, null where a key column is null."""
    return array(
        *(
            when(all_not_null(*key), fingerprint(*key))
            for key in MATCH_KEYS_BY_STATUS.values()
        )
    )


def _classify(upserts_df: DataFrame, index: KeyedTable) -> DataFrame:
    group_columns = ["change_id", "src", "has_domain"]
    lookup_keys_df = upserts_df.withColumn("has_domain", is_non_empty("domain")).select(
        *group_columns, posexplode(_keys()).alias("level", "key")
    )
    master_keys_df = index.read(
        around=lookup_keys_df.filter(all_not_null("key"))
    ).withColumn("is_known", lit(True))
    best_match = constant_at(
        MATCH_KEYS_BY_STATUS, F.min(when(col("is_known"), col("level")))
    )
    status = coalesce(when(~col("has_domain"), "no_domain"), best_match, lit("new"))
    return (
        lookup(lookup_keys_df, master_keys_df, ["key"])
        .groupBy(*group_columns)
        .agg(status.alias("status"))
    )


def stream_check_against_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Screen all available changes against the master table to find new companies and locations."""
    master = resolve_address_fields(read_sources(spark, data_dir), ["company_name"])
    changes = stream_table(spark, data_dir, "source_changes")
    return screen_changes(
        changes, master, output or make_unique_path(spark, "screening")
    ).result()
