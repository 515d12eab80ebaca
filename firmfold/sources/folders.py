"""Write CSV or Parquet results partitioned by column, supporting partition values of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    sha2,
    when,
)

from firmfold.functions.text import filled
from firmfold.operators.joins import lookup
from firmfold.sources.files import exists
from firmfold.sources.sinks import read_csv, write_csv, write_parquet
from firmfold.workspace import release, stage

FILE_FORMATS = ("parquet", "csv")

# Escaping can triple a value's length, and file systems limit names to 255 bytes.
_MAX_PARTITION_NAME_BYTES = 72
_SPARK_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DIGEST_PREFIX = "~"
_DIGEST_TABLE = "_folder_names/digests"


def save_result(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    *,
    many_files: bool = False,
) -> DataFrame:
    """Overwrite `path` with `rows` and return a DataFrame that reads the saved data.

    Output is partitioned by `partition_by`. Unpartitioned output is written to a single file by
    a single task, so set `many_files` for large results. CSV output includes a header, and empty
    strings are read back as null.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose {' or '.join(FILE_FORMATS)}."
        )
    spark = rows.sparkSession
    single_file = not (partition_by or many_files)
    # Stage the input because partitioned writes need a second pass to build the digest lookup.
    staged_dfs = [rows := stage(rows)] if partition_by else []
    if file_format == "parquet":
        prepared_df = _prepare_partitions(rows, partition_by)
        written_df = write_parquet(
            prepared_df, path, partition_by=partition_by, single_file=single_file
        )
        _write_digest_lookup(rows, path, partition_by)
        saved_df = _restore_partition_values(written_df, path, partition_by)
    else:
        write_partitioned_csv(rows, path, *partition_by, single_file=single_file)
        raw_df = read_partitioned_csv(spark, path, rows.columns, *partition_by)
        saved_df = raw_df.select(
            *(raw_df[i].cast(field.dataType) for i, field in enumerate(rows.schema))
        )
    release(*staged_dfs)
    return saved_df


def write_partitioned_csv(
    rows: DataFrame, path: str, *partition_by: str, single_file: bool = False
) -> None:
    """Overwrite `path` with CSV files partitioned by the `partition_by` columns.

    Values that are unsafe as directory names are replaced by their digests and recorded in a
    lookup table alongside the partitions. Rebalancing compacts each small partition into one
    file and splits large ones.
    """
    rows = rows.withColumns(
        {column: filled(column) for column in _get_string_columns(rows, partition_by)}
    )
    write_csv(
        _prepare_partitions(rows, partition_by),
        path,
        partition_by=partition_by,
        single_file=single_file,
    )
    _write_digest_lookup(rows, path, partition_by)


def read_partitioned_csv(
    spark: SparkSession, path: str, columns: Sequence[str], *partition_by: str
) -> DataFrame:
    """Read the output of `write_partitioned_csv`, with all `columns` as strings."""
    return _restore_partition_values(read_csv(spark, path, columns), path, partition_by)


def _get_string_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        column for column, dtype in rows.select(*columns).dtypes if dtype == "string"
    ]


def _digest_if_path_unsafe(value: Column) -> Column:
    is_unsafe = (
        (octet_length(value) > _MAX_PARTITION_NAME_BYTES)
        | value.rlike(r"\p{Cntrl}")
        | value.startswith(_DIGEST_PREFIX)
        | value.isin("", _SPARK_NULL_PARTITION)
    )
    return when(is_unsafe, concat(lit(_DIGEST_PREFIX), sha2(value, 256)))


def _prepare_partitions(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    safe_values = {
        name: coalesce(_digest_if_path_unsafe(col(name)), name)
        for name in _get_string_columns(rows, partition_by)
    }
    return (
        rows.withColumns(safe_values).hint("rebalance", *map(col, partition_by))
        if partition_by
        else rows
    )


def _write_digest_lookup(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    if string_columns := _get_string_columns(rows, partition_by):
        values_df = rows.select(explode(array(*string_columns)).alias("value"))
        digests_df = values_df.select(
            _digest_if_path_unsafe(col("value")).alias("digest"), "value"
        ).dropna()
        if not digests_df.isEmpty():
            write_parquet(digests_df.distinct(), f"{path}/{_DIGEST_TABLE}")


def _restore_partition_values(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    spark = rows.sparkSession
    if not exists(spark, f"{path}/{_DIGEST_TABLE}"):
        return rows
    digests_df = spark.read.parquet(f"{path}/{_DIGEST_TABLE}")
    for column in _get_string_columns(rows, partition_by):
        joined_df = lookup(rows, digests_df.toDF(column, "_value"), [column])
        rows = joined_df.withColumn(column, coalesce("_value", column)).drop("_value")
    return rows
