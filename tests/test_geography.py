"""Tests that geographic aggregation shuffles a bounded number of rows per address."""

from firmfold.plans.directory.addresses import ADDRESS_COLUMNS
from firmfold.plans.warehouse.exports import aggregate_by_geography
from firmfold.sources.catalog import build_string_schema
from tests.support import to_multiset, create_df, shuffled


def test_each_shuffle_writes_at_most_two_rows_per_address(spark):
    rows = [
        {"country_name": str(n % 2), "region_name": str(n % 4), "city": str(n % 8)}
        | {"domain": f"{n // 2}.example", "company_name": f"Shop {n}", "phone": "1"}
        for n in range(80)
    ]
    totals_df = aggregate_by_geography(
        create_df(spark, rows, build_string_schema(ADDRESS_COLUMNS))
    )
    assert max(shuffled(totals_df)) <= 2 * len(rows)
    assert to_multiset(
        totals_df, "geo_level", "address_count", "domain_count", "name_count"
    ) == {
        ("city", 10, 10, 10): 8,
        ("region", 20, 20, 20): 4,
        ("country", 40, 40, 40): 2,
        ("total", 80, 40, 80): 1,
    }
