"""Tests for data repair and imputation, using examples and deliberately masked or shifted values.

All phone numbers, locations and corrupted rows are synthetic.
"""

import datetime
import random

import pytest

from firmfold.plans.cleansing.gaps import fill_missing_places
from firmfold.plans.cleansing.phones import to_international_format
from firmfold.plans.cleansing.shifts import realign_rows, repair_shifted_rows
from firmfold.plans.ingest.deliveries import delivery_health
from firmfold.sources.catalog import SOURCE_SPECS
from firmfold.sources.tables import read_table
from tests.support import (
    to_multiset,
    create_df,
    create_sources,
    read_table_rows,
    write_tables,
)


@pytest.mark.parametrize("spec", SOURCE_SPECS, ids=lambda spec: spec.name)
def test_realign_rows_removes_injected_fields(spark, sample_dir, spec):
    rng = random.Random(0)
    source_rows = [
        list(row.values()) for row in read_table_rows(sample_dir, spec.table)
    ]
    valid_rows = [
        row
        for row in source_rows
        if not any((c or "").startswith(" floor") for c in row)
    ]
    injections = [
        (row, rng.randrange(1, 4))
        for row in rng.sample(valid_rows, len(valid_rows) // 100)
    ]
    shifted_rows = [[*row[:i], " rear door 2", *row[i:-1]] for row, i in injections]

    repaired_df = realign_rows(
        create_df(spark, valid_rows + shifted_rows, spec.schema)
    ).dropna(subset="stray_column")
    expected = {
        (*row[:-1], None, spec.columns[i], " rear door 2") for row, i in injections
    }
    actual = set(to_multiset(repaired_df))
    assert actual <= expected
    assert len(actual) >= 0.9 * len(expected)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_repair_writes_aligned_sources_unchanged(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    assert repair_shifted_rows(spark, data_dir, str(tmp_path)).count() == 0
    for spec in SOURCE_SPECS:
        output_df, input_df = (
            read_table(spark, path, spec.table) for path in (tmp_path, data_dir)
        )
        assert to_multiset(output_df) == to_multiset(input_df)


def test_phones_are_normalized_with_inferred_country_calling_code(spark):
    examples = {
        "+44 20 7946 0091": ("international", "+442079460091"),
        "(+44) 207-9460092": ("international", "+442079460092"),
        "00442079460093": ("international", "+442079460093"),
        "+44 (0)20 7946 0098": ("international", "+442079460098"),
        "442079460094": ("bare", "+442079460094"),
        "020 7946 0099": ("national", "+442079460099"),
        "0161.496.0001": ("national", "+441614960001"),
        "65550105": ("ambiguous", None),
        "9.95550E+09": ("invalid", None),
        "0000000000": ("invalid", None),
    }
    listings = [
        {"country_name": "Norland", "phone": phone} for phone in [*examples, " ", None]
    ]
    sites = [{"country_name": "elsewhere", "phone": "075550106"}]
    foreign_examples = {
        "+353 1 555 0100": ("international", "+35315550100"),
        "01 555 0101": ("national", "+35315550101"),
        "+39 06 555 0100": ("international", "+39065550100"),
        "06 555 0101": ("national", "+39065550101"),
    }
    pages = [
        {"country_name": f"land {n // 2}", "phone": phone}
        for n, phone in enumerate(foreign_examples)
    ]
    rows = to_international_format(
        create_sources(spark, GG=listings, FB=pages, WB=sites)
    ).collect()
    actual = {row.phone: (row.notation, row.standard_phone) for row in rows}
    assert actual == examples | foreign_examples | {"075550106": ("ambiguous", None)}


def test_locations_are_imputed_only_from_sufficient_unambiguous_evidence(
    spark, tmp_path
):
    ely = {
        "country_name": "norland",
        "region_name": "coast",
        "city": "ely",
        "zip_code": "0012",
    }
    ambiguous_cities = [
        {"country_name": country, "city": "twin"} for country in ("norland", "südland")
    ]
    rare_city = {"country_name": "norland", "city": "lone"}
    incomplete_rows = {
        "zip": {"zip_code": "0012", "city": " "},
        "village": {"zip_code": "0012", "address": "1 Mill Lane, Little Ely, 0012"},
        "abroad": {"zip_code": "0012", "country_name": "südland"},
        "tied": {"city": "Twin"},
        "rare": {"city": "lone"},
        "blank": {"address": "unknown"},
    }
    pages = [row | {"name": name} for name, row in incomplete_rows.items()]
    data_dir = write_tables(
        tmp_path,
        map_listings=[ely, *ambiguous_cities] * 8 + [rare_city],
        social_pages=pages,
    )
    imputed_rows = fill_missing_places(spark, data_dir).collect()
    assert len(imputed_rows) == 25 + len(incomplete_rows)
    locations = {
        r.name: (r.country_name, r.region_name, r.city, r.inferred)
        for r in imputed_rows
        if r.name
    }
    assert locations == {
        "zip": ("norland", "coast", "ely", "country_name,region_name,city"),
        "village": ("norland", None, "little ely", "country_name,city"),
        "abroad": ("südland", None, None, ""),
        "tied": (None, None, "twin", ""),
        "rare": (None, None, "lone", ""),
        "blank": (None, None, None, ""),
    }


def test_delivery_health_flags_missing_column(spark, tmp_path):
    first_date = datetime.date(2025, 2, 14)
    second_date = datetime.date(2025, 2, 21)
    lines = [
        ("a/site_dataset.csv", 1, first_date, "legal_name;phone"),
        ("a/site_dataset.csv", 2, first_date, "Acme;15550100"),
        ("b/site_dataset.csv", 1, second_date, "legal_name;telephone"),
        ("b/site_dataset.csv", 2, second_date, "Acme;15550100"),
    ]
    health_df = delivery_health(spark, write_tables(tmp_path, extract_lines=lines))
    assert list(to_multiset(health_df.filter("is_suspect"))) == [
        ("WB", second_date, 1, "phone", 0.0, 1.0, True)
    ]


def test_delivery_health_flags_unreadable_missing_or_low_volume_deliveries(
    spark, tmp_path
):
    deliveries = {
        ("map", 1): ["name", *["Acme"] * 10],
        ("map", 2): ["name", *["Acme"] * 8],
        ("map", 3): ["name", *["Acme"] * 3],
        ("site", 1): ["legal_name", "Acme"],
        ("site", 2): ['"legal_name', "Acme"],
    }
    lines = [
        (f"{day}/{source}_dataset.csv", line_no, datetime.date(2025, 2, day), text)
        for (source, day), texts in deliveries.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    health_rows = delivery_health(
        spark, write_tables(tmp_path, extract_lines=lines)
    ).collect()
    assert {
        (row.src, row.delivered_on.day, row.row_count, row.is_suspect)
        for row in health_rows
    } == {
        *(("GG", 1, 10, False), ("GG", 2, 8, False), ("GG", 3, 3, True)),
        *(("WB", 1, 1, False), ("WB", 2, 0, True), ("WB", 3, 0, True)),
    }
