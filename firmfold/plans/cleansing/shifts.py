"""Repair rows in which an extra field has shifted the subsequent values one column to the right.

This happens when a value contains an unquoted delimiter. Detection needs no per-column rules.
Instead, each column's distribution of text shapes is estimated from the table itself, and a row is
repaired if its values are far more likely when shifted one column to the left.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    get,
    least,
    length,
    lit,
    log2,
    posexplode,
    size,
    transform,
    when,
)

from firmfold.operators.frames import alias_columns, constant_at, repartition_small_scan
from firmfold.session import map_concurrently
from firmfold.sources.catalog import (
    COMMON_COLUMNS,
    SOURCE_SPECS,
    SourceSpec,
    union_sources,
)
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_table
from firmfold.workspace import make_unique_path

# Minimum log-likelihood gain for a repair, in bits (a likelihood ratio of about 65,000).
MIN_EVIDENCE = 16

# The surprisal of a stray field and the cap for any other field, in bits. The cap prevents a
# single outlier from being misclassified as a shifted row.
_STRAY_SURPRISAL = 9
_MAX_SURPRISAL = 13


def realign_rows(rows: DataFrame) -> DataFrame:
    """Realign the shifted rows of an all-string DataFrame by removing the stray field.

    Repaired rows report the field's original column in `stray_column` and its value in
    `stray_value`. Their last column is null, because that value was lost before the row was stored.
    """
    shapes_df = (
        repartition_small_scan(rows)
        .select(array(*rows.columns).alias("cells"))
        .withColumn("shapes", transform("cells", _encode_text_shape))
    )
    stray_index = col("stray")
    realigned_columns = {
        column: get("kept", index) for index, column in enumerate(rows.columns)
    }
    audit_columns = {
        "stray_column": constant_at(rows.columns, stray_index),
        "stray_value": get("cells", stray_index),
    }
    return (
        _with_stray_position(shapes_df, _fit_surprisals(shapes_df, len(rows.columns)))
        .withColumn(
            "kept",
            F.filter("cells", lambda _, position: ~position.eqNullSafe(stray_index)),
        )
        .select(*alias_columns(realigned_columns | audit_columns))
    )


def _encode_text_shape(text: Column) -> Column:
    """Encode a string's length bucket and character classes as one of 513 shape codes."""
    char_flags = [
        text.startswith(" "),
        text.contains(" "),
        text.contains("."),
        text.contains(","),
        text.rlike("[0-9]"),
        text.rlike(r"\p{Lu}"),
    ]
    length_bucket = least(log2(length(text) + 1).cast("int"), lit(7))
    bitmask = sum(flag.cast("int") * 2**bit for bit, flag in enumerate(char_flags))
    return coalesce(bitmask * 8 + length_bucket, lit(-1))


def _fit_surprisals(shapes_df: DataFrame, num_columns: int) -> Column:
    """Return an array literal with one map per column, from shape code to surprisal in bits.

    Shapes are counted in Spark, so at most 513 rows per column are collected for any table size.
    """
    cells_df = shapes_df.select(posexplode("shapes").alias("column", "shape"))
    shape_counts = cells_df.groupBy("column", "shape").count().collect()

    def format_map_entries(column_index: int) -> str:
        counts = {
            row["shape"]: row["count"]
            for row in shape_counts
            if row["column"] == column_index
        }
        total = sum(counts.values())
        shapes_by_frequency = sorted(counts, key=counts.get, reverse=True)
        return ", ".join(
            f"{shape}, {math.log2(total / counts[shape])}D"
            for shape in shapes_by_frequency
        )

    maps_sql = ", ".join(
        f"map({format_map_entries(index)})" for index in range(num_columns)
    )
    return expr(f"array({maps_sql})").cast("array<map<int, double>>")


def _with_stray_position(shapes_df: DataFrame, surprisals: Column) -> DataFrame:
    """Add `stray`, the index of the field whose removal most reduces the row's surprisal.

    The index is null if the reduction is below `MIN_EVIDENCE`.
    """

    def get_surprisal(shape: Column, column_index: Column) -> Column:
        return least(get(surprisals, column_index)[shape], lit(_MAX_SURPRISAL))

    def compute_shift_gain(shape: Column, position: Column) -> Column:
        return get_surprisal(shape, position) - get_surprisal(shape, position - 1)

    def compute_removal_gain(shape: Column, position: Column) -> Column:
        trailing_gains = F.slice("gains", position + 2, size("gains"))
        stray_gain = get_surprisal(shape, position) - _STRAY_SURPRISAL
        return aggregate(trailing_gains, stray_gain, lambda acc, gain: acc + gain)

    max_evidence = array_max("evidence")
    position = array_position("evidence", max_evidence).cast("int") - 1
    return (
        shapes_df.withColumn("gains", transform("shapes", compute_shift_gain))
        .withColumn("evidence", transform("shapes", compute_removal_gain))
        .withColumn("stray", when(max_evidence >= MIN_EVIDENCE, position))
    )


def repair_shifted_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all three sources with their shifted rows repaired, and return the repaired rows.

    `output` can be used as the `data_dir` of any job that reads the three sources.
    """
    output = output or make_unique_path(spark, "repaired")

    def repair_source(spec: SourceSpec) -> DataFrame:
        realigned_df = realign_rows(read_table(spark, data_dir, spec.table))
        return spec.harmonise(
            write_parquet(realigned_df, f"{output}/{spec.table}.parquet")
        )

    sources = {
        spec.tag: df
        for spec, df in map_concurrently(spark, repair_source, SOURCE_SPECS).items()
    }
    records = union_sources(sources, [*COMMON_COLUMNS, "stray_column", "stray_value"])
    return records.filter(col("stray_column").isNotNull())
