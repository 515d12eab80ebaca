"""Ingest a source's extract files as they arrive, exactly once across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_date, lit

from firmfold.operators.frames import empty_dataframe
from firmfold.plans.ingest.loading import STAMP_COLUMNS, stamp
from firmfold.sources.catalog import SourceSpec, build_string_schema
from firmfold.sources.extracts import Extract
from firmfold.sources.files import exists
from firmfold.sources.landing import number_lines, stream_lines
from firmfold.sources.sinks import write_parquet
from firmfold.streaming.runner import LiveTable, start_stream
from firmfold.workspace import releasing_stages


def start_file_ingest(
    spark: SparkSession,
    landing: str,
    spec: SourceSpec,
    output: str,
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> LiveTable:
    """Append records from new files to `<output>/table` and quarantine malformed lines.

    Files must be delivered atomically, for example by a rename. The ingestion date is the delivery
    date in the file path, falling back to the current date. Output is partitioned by version, date
    and batch ID, so a replayed batch overwrites its previous output.
    """
    table_path = f"{output}/table"
    schema = build_string_schema([*spec.columns, "version"]).add(
        "ingestion_date", "date"
    )

    @releasing_stages()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        extract = Extract.of(number_lines(batch_df), spec)
        records_df = stamp(extract.records(), col("delivered_on")).select(*schema.names)
        write_parquet(
            records_df.withColumn("batch", lit(batch_id)),
            table_path,
            partition_by=[*STAMP_COLUMNS, "batch"],
            keep_other_partitions=True,
        )
        write_parquet(extract.set_aside(), f"{output}/quarantine/batch={batch_id}")

    def read_output() -> DataFrame:
        if not exists(spark, table_path):
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(table_path).select(*schema.names)

    # In a stream, current_date() is fixed per micro-batch and keeps the same value on replay.
    lines_df = stream_lines(spark, landing, spec.stem, files_per_batch).withColumn(
        "delivered_on", coalesce("delivered_on", current_date())
    )
    return LiveTable(start_stream(lines_df, output, write_batch, interval), read_output)
