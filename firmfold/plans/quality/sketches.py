"""Approximate profiling with sketches: one scan, fixed memory, and only sketches are shuffled."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    lower,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from firmfold.functions.text import extract_digits, filled
from firmfold.operators.frames import fan_out, alias_columns, union_all
from firmfold.sources.catalog import SOURCE_SPECS, SOURCE_TAGS, Sources
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_sources, read_table
from firmfold.workspace import make_unique_path

# 2^14 registers or hashes give a standard error of about 0.8%.
SKETCH_PRECISION = 14

JOIN_ATTRIBUTES = ("domain", "phone", "city", "name")

# At this size, the frequent-items sketch's error is below 0.05% of the row count. A 0.375%
# threshold therefore reports every value with a share of at least 0.5%, and none below 0.25%.
TRACKED_VALUES = 8192
HOT_KEY_MIN_SHARE = 0.00375
_MAX_HOT_VALUES = 400


def _hash_value(value: Column) -> Column:
    """Hash non-null values so that empty strings, which sketches ignore, are still counted."""
    return when(value.isNotNull(), xxhash64(value))


def estimate_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact null count and approximate distinct count of every column in `tables`."""

    def build_profile(tag: str, column: str) -> Column:
        sketch = hll_sketch_agg(_hash_value(col(column)), SKETCH_PRECISION)
        metrics = {
            "src": tag,
            "column_name": column,
            "null_count": count_if(col(column).isNull()),
            "distinct_estimate": hll_sketch_estimate(sketch),
        }
        return struct(*alias_columns(metrics))

    profiles = union_all(
        table.agg(
            array(*(build_profile(tag, column) for column in table.columns)).alias(
                "columns"
            )
        )
        for tag, table in tables.items()
    )
    return profiles.select(inline("columns"))


def build_theta_sketches(sources: Sources) -> DataFrame:
    """Build one theta sketch per source for each of domain, name and phone."""
    values = {
        "domain": lower("domain"),
        "name": lower("name"),
        "phone": extract_digits("phone"),
    }
    sketches = {
        a: theta_sketch_agg(filled(v), SKETCH_PRECISION) for a, v in values.items()
    }
    return union_all(
        df.agg(*alias_columns(sketches)).select(
            fan_out({"src": tag, "attribute": a, "sketch": col(a)} for a in sketches)
        )
        for tag, df in sources.items()
    )


def estimate_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate union and intersection sizes per source pair from `build_theta_sketches` output."""
    sketch_columns = {
        tag: F.max(when(col("src") == tag, col("sketch"))) for tag in SOURCE_TAGS
    }

    def build_overlap_metrics(left: str, right: str) -> dict[str, Column | str]:
        union_size = theta_sketch_estimate(theta_union(left, right, SKETCH_PRECISION))
        intersection_size = theta_sketch_estimate(theta_intersection(left, right))
        return {
            "left_src": left,
            "right_src": right,
            "attribute": col("attribute"),
            "union_estimate": union_size,
            "shared_estimate": least(intersection_size, union_size),
        }

    pivoted = sketches.groupBy("attribute").agg(*alias_columns(sketch_columns))
    return pivoted.select(
        fan_out(build_overlap_metrics(*pair) for pair in combinations(SOURCE_TAGS, 2))
    )


def estimate_hot_keys(sources: Sources) -> DataFrame:
    """Find `JOIN_ATTRIBUTES` values estimated to cover at least `HOT_KEY_MIN_SHARE` of a source."""
    top_k_args = lit(_MAX_HOT_VALUES), lit(TRACKED_VALUES)
    top_values = {
        a: call_function("approx_top_k", col(a), *top_k_args) for a in JOIN_ATTRIBUTES
    }
    source_stats = union_all(
        df.agg(*alias_columns({"src": tag, "source_rows": count("*"), **top_values}))
        for tag, df in sources.items()
    )
    return (
        source_stats.unpivot(
            ["src", "source_rows"], list(top_values), "attribute", "leaders"
        )
        .select("src", "attribute", inline("leaders"), "source_rows")
        .withColumnsRenamed({"item": "key_value", "count": "row_estimate"})
        .filter(col("key_value").isNotNull())
        .filter(col("row_estimate") >= HOT_KEY_MIN_SHARE * col("source_rows"))
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column to help evaluate join keys and detect broken loads."""
    return estimate_cardinality(
        {s.tag: read_table(spark, data_dir, s.table) for s in SOURCE_SPECS}
    )


def approx_source_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate domain, name and phone overlap per source pair from small stored theta sketches."""
    sketches = build_theta_sketches(read_sources(spark, data_dir))
    return estimate_overlap(
        write_parquet(sketches, output or make_unique_path(spark, "summaries"))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys in the join columns before they skew a join."""
    return estimate_hot_keys(read_sources(spark, data_dir))
