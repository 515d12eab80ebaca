"""Apply data stewards' corrections as address overrides so they persist across rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from firmfold.operators.frames import alias_columns
from firmfold.operators.joins import broadcast_if_small, build_key_filter, lookup
from firmfold.plans.directory.addresses import ADDRESS_COLUMNS, resolve_address_fields
from firmfold.sources.catalog import LOCATION_KEY
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_sources, read_table
from firmfold.workspace import checkpoint, make_unique_path

FIXABLE_FIELDS = ("region_name", "address", "phone", "category")

_FIX_TARGET_KEY = (*LOCATION_KEY, "company_name")


def apply_fixes(addresses: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the latest fix per field and return distinct addresses with a `fixed_fields` count."""
    fix = struct("fixed_at", "fix_id", "new_value")
    fix_columns = {
        f"{f}_fix": F.max(when(col("field_name") == f, fix)) for f in FIXABLE_FIELDS
    }
    latest_fixes = broadcast_if_small(
        fixes.groupBy(*_FIX_TARGET_KEY).agg(*alias_columns(fix_columns))
    )
    corrected = {
        field: when(col(fix_column).isNull(), col(field)).otherwise(
            col(fix_column)["new_value"]
        )
        for field, fix_column in zip(FIXABLE_FIELDS, fix_columns, strict=True)
    }
    fixed_field_count = sum(
        col(fix_column).isNotNull().cast("int") for fix_column in fix_columns
    )
    return (
        lookup(addresses, latest_fixes, _FIX_TARGET_KEY, nulls_match=True)
        .withColumns(corrected)
        .select(*ADDRESS_COLUMNS, fixed_field_count.alias("fixed_fields"))
        .distinct()
    )


def find_unusable_fixes(addresses: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return fixes that cannot be applied, with a `reason` of 'unknown_field' or 'no_target'."""
    is_fixable = col("field_name").isin(*FIXABLE_FIELDS)
    targets = (
        addresses.select(*_FIX_TARGET_KEY)
        .transform(build_key_filter(fixes.select(*_FIX_TARGET_KEY)))
        .distinct()
    )
    unmatched_fixes = lookup(
        fixes.filter(is_fixable),
        targets,
        _FIX_TARGET_KEY,
        "left_anti",
        nulls_match=True,
    )
    unknown_field_fixes = fixes.filter(~is_fixable).withColumn(
        "reason", lit("unknown_field")
    )
    return unknown_field_fixes.unionByName(
        unmatched_fixes.withColumn("reason", lit("no_target"))
    )


def apply_manual_fixes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the corrected addresses and write any fixes that cannot be applied to `output`."""
    addresses = checkpoint(
        resolve_address_fields(read_sources(spark, data_dir)).select(*ADDRESS_COLUMNS)
    )
    fixes = read_table(spark, data_dir, "manual_fixes")
    report_path = output or make_unique_path(spark, "unusable-fixes")
    write_parquet(find_unusable_fixes(addresses, fixes), report_path)
    return apply_fixes(addresses, fixes)
