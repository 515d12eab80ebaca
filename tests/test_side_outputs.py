"""Tests for job side outputs (reports, tables and views), using synthetic records."""

import datetime
from collections import Counter

from firmfold.plans.cleansing.categories import remap_categories
from firmfold.plans.directory.explore import sql_over_views
from firmfold.plans.master.clusters import golden_companies
from firmfold.plans.quality.records import record_validation
from firmfold.plans.resolution.fixes import apply_manual_fixes
from firmfold.sources.catalog import COMMON_COLUMNS, union_sources
from firmfold.sources.tables import read_sources
from tests.support import to_multiset, write_tables


def test_rejected_fixes_are_reported(spark, tmp_path):
    base_fix = {
        "fixed_at": datetime.datetime(2025, 3, 1),
        "company_name": "Mill",
        "new_value": "1",
    }
    fixes = [
        base_fix | {"fix_id": 1, "field_name": "phone"},
        base_fix | {"fix_id": 2, "field_name": "colour"},
        base_fix | {"fix_id": 3, "field_name": "phone", "company_name": "Gone"},
    ]
    data_dir = write_tables(
        tmp_path, map_listings=[{"name": "Mill"}], manual_fixes=fixes
    )
    apply_manual_fixes(spark, data_dir, f"{tmp_path}/report")
    report = to_multiset(spark.read.parquet(f"{tmp_path}/report"), "fix_id", "reason")
    assert report == Counter([(2, "unknown_field"), (3, "no_target")])


def test_every_record_is_either_usable_or_quarantined(spark, sample_dir, tmp_path):
    invalid_df = record_validation(spark, sample_dir, str(tmp_path))
    usable_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/outcome={outcome}")
        for outcome in ("usable", "quarantine")
    )
    stored_df = usable_df.union(quarantine_df).select("src", *COMMON_COLUMNS)
    assert to_multiset(stored_df) == to_multiset(
        union_sources(read_sources(spark, sample_dir))
    )
    assert set(to_multiset(usable_df, "failed_rules")) == {("",)}
    assert to_multiset(quarantine_df, *invalid_df.columns) == to_multiset(invalid_df)


def test_source_records_map_to_master_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        map_listings=[
            {"name": "Mill", "domain": "mill.test"},
            {"name": "Oak", "domain": "oak.test"},
        ],
        social_pages=[{"name": "The Mill", "domain": "mill.test"}],
    )
    golden_companies(spark, data_dir, f"{tmp_path}/out")
    members_df, master_df = (
        spark.read.parquet(f"{tmp_path}/out/{table}") for table in ("members", "master")
    )
    mapping_df = members_df.select("src", "name", "cluster").join(master_df, "cluster")
    assert to_multiset(mapping_df, "src", "name", "lead_name") == Counter(
        [("GG", "Mill", "Mill"), ("FB", "The Mill", "Mill"), ("GG", "Oak", "Oak")]
    )


def test_unmapped_categories_are_reported(spark, tmp_path):
    listings = [
        {"name": "Mill", "category": category} for category in ("Bakery", "Windmill")
    ]
    data_dir = write_tables(
        tmp_path, map_listings=listings, category_map=[("bakery", "food")]
    )
    remap_categories(spark, data_dir, f"{tmp_path}/report")
    assert list(to_multiset(spark.read.parquet(f"{tmp_path}/report"))) == [
        ("GG", "windmill", 1)
    ]


def test_display_names_are_registered_as_temp_view(spark, awkward_dir):
    spark.catalog.dropTempView("display_names")
    assert to_multiset(sql_over_views(spark, awkward_dir)) == to_multiset(
        spark.table("display_names")
    )
