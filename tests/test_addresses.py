"""Tests for address consolidation rules, invariants and query plans."""

from firmfold.plans.directory.addresses import addresses, consolidate
from firmfold.plans.resolution.strategies import consolidate_symmetric
from tests.support import to_multiset, get_final_plan, settings, create_sources

BASE_LOCATION = {
    "domain": "a.example",
    "country_code": "xa",
    "country_name": "norland",
    "city": "ely",
}


def values(rows, *columns):
    return set(to_multiset(rows, *columns))


def test_map_source_takes_precedence_except_for_region(spark):
    def make_row(text):
        return BASE_LOCATION | dict.fromkeys(
            ["name", "region_name", "address", "phone", "category"], text
        )

    result = consolidate(
        create_sources(
            spark, GG=[make_row("g")], FB=[make_row("f")], WB=[make_row("w")]
        )
    )
    assert values(result) == {("a.example", "f", "norland", "ely", "g", "g", "g", "g")}


def test_empty_values_fall_back_but_whitespace_and_empty_names_are_preserved(spark):
    listing = BASE_LOCATION | {"name": "", "address": " ", "phone": "", "category": ""}
    page = BASE_LOCATION | {"name": "f", "address": "f", "phone": "f"}
    result = consolidate(create_sources(spark, GG=[listing], FB=[page]))
    assert values(result) == {("a.example", "", "norland", "ely", " ", "f", "", None)}


def test_pages_and_sites_join_only_via_listing_unless_symmetric(spark):
    sources = create_sources(
        spark,
        FB=[BASE_LOCATION | {"name": "f"}],
        WB=[BASE_LOCATION | {"name": "w", "phone": "1"}],
    )
    assert values(consolidate(sources), "company_name", "phone") == {
        ("f", None),
        ("w", "1"),
    }
    assert values(consolidate_symmetric(sources), "company_name", "phone") == {
        ("f", "1")
    }


def test_null_join_keys_never_match_and_null_names_are_dropped(spark):
    null_city_row = BASE_LOCATION | {"city": None}
    sources = create_sources(
        spark, GG=[null_city_row | {"phone": "1"}], FB=[null_city_row | {"name": "f"}]
    )
    assert values(consolidate(sources), "company_name", "phone") == {("f", None)}


def test_symmetric_consolidation_accepts_any_number_of_sources(spark):
    sources = create_sources(
        spark, GG=[BASE_LOCATION], WB=[BASE_LOCATION | {"name": "w"}]
    )
    registry_df = create_sources(
        spark, GG=[BASE_LOCATION | {"name": "r", "phone": "1"}]
    )["GG"]
    result = consolidate_symmetric({**sources, "RG": registry_df})
    assert values(result, "name_src", "phone_src", "sources") == {
        ("WB", "RG", "GG-WB-RG")
    }


def test_addresses_plan_avoids_python_udfs_and_prunes_text_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(addresses(spark, sample_dir))
    assert "phone:string" in plan
    assert not any(
        fragment in plan for fragment in ("Python", "text:string", "description:string")
    )
