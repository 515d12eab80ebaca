"""CSV and Parquet writers, with matching readers that round-trip the data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import asc_nulls_first, monotonically_increasing_id

from firmfold.sources.catalog import build_string_schema
from firmfold.workspace import checkpoint

log = logging.getLogger(__name__)

# RFC 4180 without trimming or line-ending detection. Lossless, except that '' is read as null.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so read parallelism depends on the number of files.
_CSV_ROWS_PER_FILE = 500_000


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads the saved data.

    With `keep_other_partitions`, use dynamic partition overwrite to replace only the partitions
    present in `rows`.
    """
    options = {
        "partitionOverwriteMode": "dynamic" if keep_other_partitions else "static"
    }
    options |= {"maxRecordsPerFile": "0"} if single_file else {}
    writer = (
        _repartition_for_write(rows, partition_by, single_file)
        .write.mode("overwrite")
        .options(**options)
    )
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_report(metrics_df: DataFrame, path: str) -> None:
    """Write a single row of metrics as Parquet and log it."""
    log.info("%s: %s", path, write_parquet(metrics_df, path).first().asDict())


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    delimiter: str = ",",
    partition_by: Sequence[str] = (),
    single_file: bool = False,
    compression: str | None = None,
) -> None:
    """Overwrite `path` with CSV files that include a header, optionally compressed."""
    writer = _csv_writer(
        _repartition_for_write(rows, partition_by, single_file), single_file
    )
    writer.partitionBy(*partition_by).csv(path, sep=delimiter, compression=compression)


def write_ordered_csv(
    rows: DataFrame, path: str, order_by: Sequence[str], *, single_file: bool = False
) -> DataFrame:
    """Write CSV globally sorted by `order_by`, nulls first, and return the checkpointed rows.

    The input is checkpointed because a global sort scans it twice. Row position in the checkpoint
    breaks ties, so rows with the same sort key can be split across range partitions.
    """
    sort_columns = [asc_nulls_first(column) for column in order_by]
    # Pre-sorting clusters similar rows, which greatly improves shuffle compression.
    rows = checkpoint(rows.sortWithinPartitions(*sort_columns))
    if single_file:
        sorted_df = rows.repartition(1).sortWithinPartitions(*sort_columns)
    else:
        indexed_df = rows.withColumn("_position", monotonically_increasing_id())
        sorted_df = indexed_df.orderBy(*sort_columns, "_position").drop("_position")
    _csv_writer(sorted_df, single_file).csv(path)
    return rows


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Read CSV with a header as string columns. Empty fields become null; others are unchanged.

    The job fails if a file's header does not match `columns`, since its values would end up in
    the wrong columns. If `columns` is omitted, column names are taken from the header.
    """
    reader = spark.read.options(
        **_CSV_DIALECT, sep=delimiter, multiLine=True, enforceSchema=False
    )
    if columns is None:
        return reader.csv(path)
    return reader.schema(build_string_schema(columns)).csv(path).select(*columns)


def _repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], single_file: bool
) -> DataFrame:
    if single_file and partition_by:
        raise ValueError("One file cannot be spread over partition folders.")
    return rows.repartition(1) if single_file else rows


def _csv_writer(rows: DataFrame, single_file: bool) -> DataFrameWriter:
    return rows.write.mode("overwrite").options(
        **_CSV_DIALECT,
        lineSep="\n",
        quoteAll=True,
        partitionOverwriteMode="static",
        maxRecordsPerFile=0 if single_file else _CSV_ROWS_PER_FILE,
    )
