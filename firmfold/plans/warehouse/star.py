"""Load addresses into a star schema with three dimensions and one fact table."""

from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firmfold.operators.frames import (
    fan_out,
    generate_surrogate_ids,
    alias_columns,
    union_all,
)
from firmfold.operators.joins import lookup
from firmfold.plans.directory.addresses import ADDRESS_COLUMNS, consolidate
from firmfold.session import map_concurrently
from firmfold.sources.batch_tables import BatchLog
from firmfold.sources.catalog import build_string_schema
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_sources
from firmfold.workspace import checkpoint, make_unique_path


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one surrogate key per distinct natural key, including nulls."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    def extend(self, rows: DataFrame, warehouse: str) -> DataFrame:
        """Append new members from `rows` with surrogate keys, and return the full dimension."""
        schema = build_string_schema(self.columns).add(self.key, "long")
        table = BatchLog(rows.sparkSession, f"{warehouse}/dim_{self.name}", schema)
        existing_df = table.read()
        incoming_df = rows.select(*self.columns).distinct()
        new_df = lookup(
            incoming_df, existing_df, self.columns, "left_anti", nulls_match=True
        )
        table.commit(
            len(table.batches()),
            new_df.withColumn(self.key, generate_surrogate_ids(existing_df, self.key)),
        )
        return table.read()


DIMENSIONS = (
    Dimension("company", ("domain", "company_name")),
    Dimension("place", ("country_name", "region_name", "city")),
    Dimension("category", ("category",)),
)


def load_star_schema(addresses_df: DataFrame, warehouse: str) -> DataFrame:
    """Extend the dimensions, overwrite the fact table, and return it joined to the dimensions.

    Dimensions are append-only, so surrogate keys are stable across loads.
    """
    addresses_df = checkpoint(addresses_df)
    extend_dimension = partial(Dimension.extend, rows=addresses_df, warehouse=warehouse)
    dim_dfs = map_concurrently(addresses_df.sparkSession, extend_dimension, DIMENSIONS)
    key_cols = [dimension.key for dimension in DIMENSIONS]

    for dimension, dim_df in dim_dfs.items():
        addresses_df = lookup(addresses_df, dim_df, dimension.columns, nulls_match=True)
    fact_df = write_parquet(
        addresses_df.select(*key_cols, "address", "phone"), f"{warehouse}/fact_address"
    )
    check_referential_integrity(fact_df, dim_dfs)

    for dimension, dim_df in dim_dfs.items():
        fact_df = lookup(fact_df, dim_df, [dimension.key])
    return fact_df.select(*key_cols, *ADDRESS_COLUMNS)


def check_referential_integrity(
    fact_df: DataFrame, dim_dfs: dict[Dimension, DataFrame]
) -> None:
    """Raise ValueError if a foreign key has no dimension row or a dimension key is duplicated."""

    def build_key_row(dimension: Dimension, rows: int) -> dict[str, Any]:
        return {"dimension": dimension.name, "key": col(dimension.key), "rows": rows}

    fact_keys_df = fact_df.select(
        fan_out(build_key_row(dimension, 0) for dimension in dim_dfs)
    )
    dim_key_dfs = [
        dim_df.select(*alias_columns(build_key_row(dimension, 1)))
        for dimension, dim_df in dim_dfs.items()
    ]
    grouped_keys = union_all([fact_keys_df, *dim_key_dfs]).groupBy("dimension", "key")
    invalid_key_count = (
        grouped_keys.agg(F.sum("rows").alias("rows")).filter(col("rows") != 1).count()
    )
    if invalid_key_count:
        raise ValueError(
            f"{invalid_key_count} keys do not have exactly one dimension row."
        )


def warehouse_star_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load consolidated addresses into the star schema at `output`, and return the stored facts."""
    addresses_df = consolidate(read_sources(spark, data_dir))
    return load_star_schema(
        addresses_df, output or make_unique_path(spark, "warehouse")
    )
