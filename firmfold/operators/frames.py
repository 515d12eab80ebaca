"""Utilities for building and reshaping DataFrames."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from firmfold.session import split_bytes
from firmfold.sources.files import get_file_size


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With `pad`, fill missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=pad), dfs)


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal in the mapping with its key."""
    return [lit(value).alias(name) for name, value in columns.items()]


def fan_out(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator for `select` that explodes each input row into one row per variant."""
    return inline(array(*(struct(*alias_columns(variant)) for variant in variants)))


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator to block pushdown of later filters on it.

    Otherwise Spark inlines the expression into the filter and pushes it below aggregations.
    """
    return explode(array(expr))


def constant_at(constants: Iterable[Any], index: Column | str) -> Column:
    """Return the constant at the zero-based `index`, or null if the index is null."""
    return get(lit(list(constants)), index)


def constant_map(entries: Mapping[Any, Any]) -> Column:
    """Build a literal map column from a small mapping."""
    return map_from_arrays(lit(list(entries)), lit(list(entries.values())))


def constant_rows(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Build a small DataFrame of literals, such as report rows that appear even without data."""
    return spark.range(1, numPartitions=1).select(fan_out(rows))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins to it."""
    null_columns = {field.name: lit(None).cast(field.dataType) for field in schema}
    return spark.range(0).select(*alias_columns(null_columns)).filter(lit(False))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan with at least one file or split per core is unchanged, so large inputs never shuffle.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores:
        return df
    cumulative_bytes = accumulate(get_file_size(spark, file) for file in files)
    min_bytes = num_cores * split_bytes(spark)
    return (
        df
        if any(size >= min_bytes for size in cumulative_bytes)
        else df.repartition(num_cores)
    )


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def sum_if(amount: Column | str, condition: Column) -> Column:
    """Sum `amount` over the rows that satisfy `condition`, returning 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0))


def generate_surrogate_ids(existing_df: DataFrame, column: str) -> Column:
    """Generate unique ids greater than any in `existing_df`.

    The ids are nondeterministic, so materialize them immediately.
    """
    max_id = existing_df.agg(F.max(column)).first()[0] or 0
    return monotonically_increasing_id() + max_id + 1
