"""Explore the sources with previews and ad hoc SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from firmfold.functions.sql import register_functions
from firmfold.operators.frames import repartition_small_scan
from firmfold.sources.catalog import COMPANY_KEY, SITE, Sources, union_sources
from firmfold.sources.tables import read_sources, read_table
from firmfold.workspace import checkpoint

PREVIEW_ROWS = 10

DISPLAY_NAMES_SQL = f"""
    SELECT *, normalize_text(pick_by_score(legal_name, site_name, name_score)) AS display_name
    FROM (
        SELECT root_domain, legal_name, site_name, similarity(legal_name, site_name) AS name_score
        FROM {SITE.view}
    )
"""


def show_sources(sources: Sources, rows: int = PREVIEW_ROWS) -> Sources:
    """Print a few rows of each source with all their columns; return them with a `row_no`."""
    # After the limit, the rows are in a single partition, so the IDs are consecutive from 0.
    row_no = (monotonically_increasing_id() + 1).cast("int").alias("row_no")
    previews = {
        tag: checkpoint(source.limit(rows).coalesce(1).select(row_no, "*"))
        for tag, source in sources.items()
    }
    for preview in previews.values():
        preview.show(rows)
    return previews


def execute_sql(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    result_view: str,
) -> DataFrame:
    """Register the text functions and `views`, run the SQL, and expose the result as a temp view."""
    register_functions(spark)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(statement)
    result.createOrReplaceTempView(result_view)
    return result


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show ten rows of each source and return their company keys."""
    return union_sources(
        show_sources(read_sources(spark, data_dir)), ["row_no", *COMPANY_KEY]
    )


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a display name for each website in SQL and register the `display_names` temp view."""
    views = {SITE.view: repartition_small_scan(read_table(spark, data_dir, SITE.table))}
    return execute_sql(spark, DISPLAY_NAMES_SQL, views, "display_names")
