"""End-to-end and CLI tests using CSV files written outside Spark."""

import csv
import datetime
import json
import shutil

import pytest

from firmfold.cli import main
from firmfold.jobs import discover_jobs
from firmfold.plans.directory.explore import source_preview
from firmfold.sources.catalog import COMPANY_KEY, SOURCE_SPECS, union_sources
from firmfold.sources.sinks import read_csv
from firmfold.sources.tables import read_sources
from tests.support import to_multiset, write_file, write_tables

BASE_LOCATION = {
    "domain": "a.example",
    "country_code": "xa",
    "country_name": "norland",
    "city": "ely",
}
ROWS = {
    "GG": [
        BASE_LOCATION | {"name": ' The "Mill"\\', "address": "1 Lane,\nEly"},
        {"name": "Elsewhere"},
    ],
    "FB": [
        BASE_LOCATION | {"name": "Mill", "region_name": "coast", "region_code": "01"}
    ],
    "WB": [BASE_LOCATION | {"phone": "+007", "category": "a;b"}],
}


@pytest.fixture
def extracts(tmp_path):
    extracts_dir = tmp_path / "extracts"
    extracts_dir.mkdir()
    for spec in SOURCE_SPECS:
        with open(
            extracts_dir / f"{spec.stem}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            common_names = [
                spec.common_names.get(column, column) for column in spec.columns
            ]
            rows = [[row.get(name) for name in common_names] for row in ROWS[spec.tag]]
            csv.writer(file, delimiter=spec.delimiter).writerows([spec.columns, *rows])
    return str(extracts_dir)


def test_preview_shows_up_to_ten_rows_per_source(spark, tmp_path, capsys):
    listings = [{"name": f"shop {i}", "text": "a snippet"} for i in range(25)]
    data_dir = write_tables(tmp_path, map_listings=listings, site_profiles=[{}, {}])
    preview_df = source_preview(spark, data_dir)
    expected = [("GG", row_no) for row_no in range(1, 11)] + [("WB", 1), ("WB", 2)]
    assert sorted(to_multiset(preview_df, "src", "row_no").elements()) == expected
    assert to_multiset(preview_df, "src", *COMPANY_KEY) <= to_multiset(
        union_sources(read_sources(spark, data_dir), COMPANY_KEY)
    )
    assert capsys.readouterr().out.count("a snippet") == 10


def test_cli_consolidates_extracts(spark, extracts, tmp_path, capsys):
    main(["consolidate", extracts, f"{tmp_path}/out", "--preview"])
    assert "Elsewhere" in capsys.readouterr().out
    assert list(tmp_path.glob("out/domainsV3/*.csv"))


def test_cli_accepts_custom_file_stems(spark, extracts, tmp_path, capsys):
    for spec in SOURCE_SPECS:
        shutil.copy(f"{extracts}/{spec.stem}.csv", tmp_path / f"{spec.tag}.csv")
    main(["consolidate", str(tmp_path), f"{tmp_path}/out", "--stems", "GG", "FB", "WB"])
    assert "Elsewhere" in capsys.readouterr().out


def test_cli_applies_csv_dialect_and_quarantines_malformed_records(
    spark, extracts, tmp_path
):
    write_file(
        tmp_path / "extracts/map_dataset.csv",
        ",".join(SOURCE_SPECS[0].columns),
        ',,,,,"\\"A\\""',
        '"b',
    )
    main(
        [
            "consolidate",
            extracts,
            f"{tmp_path}/out",
            "--escape",
            "backslash",
            "--one-line",
        ]
    )
    assert set(to_multiset(spark.table("ADDR_DF"), "company_name")) == {
        ('"A"',),
        ("Mill",),
    }
    (reject,) = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert (reject.src, reject.record, reject.reason) == ("GG", '"b', "badly_quoted")
    assert reject.file_path.endswith("map_dataset.csv")


@pytest.mark.parametrize("command", ["consolidate", "export-all"])
def test_cli_accepts_mixed_input_formats(spark, tmp_path, command):
    write_tables(
        tmp_path, social_pages=[{"domain": "a.test", "name": "", "city": "ely"}]
    )
    (tmp_path / "old.csv").write_bytes(
        'firm;town\n"Café\nZoë";ely\nshort'.encode("UTF-16LE")
    )
    (tmp_path / "fixed.txt").write_bytes("b.test  Müller".encode("ISO-8859-1"))
    csv_options = {"format": "small_csv", "delimiter": ";", "encoding": "UTF-16LE"}
    fixed_width_options = {
        "format": "small_fixed_width",
        "widths": [8, 9],
        "encoding": "ISO-8859-1",
    }
    config = {
        "map": [
            csv_options | {"path": f"{tmp_path}/old.csv", "columns": ["name", "city"]},
            fixed_width_options
            | {"path": f"{tmp_path}/fixed.txt", "columns": ["domain", "name"]},
            {
                "path": write_file(tmp_path / "new.csv", "firm", "Oak"),
                "columns": ["firm"],
                "rename": {"firm": "name"},
            },
        ],
        "social": [{"path": f"{tmp_path}/social_pages.parquet", "format": "parquet"}],
        "site": [
            {
                "path": write_file(tmp_path / "s.csv", "tld", '"x'),
                "format": "drifting_csv",
            }
        ],
    }
    main(
        [
            command,
            write_file(tmp_path / "in.json", json.dumps(config)),
            f"{tmp_path}/out",
        ]
    )
    names = to_multiset(read_csv(spark, f"{tmp_path}/out/adressesV3"), "company_name")
    assert set(names) == {("Café\nZoë",), ("Müller",), ("Oak",)}
    rejects = to_multiset(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "src", "record", "reason"
    )
    assert set(rejects) == {
        ("GG", "short", "wrong_cell_count"),
        ("WB", '"x', "badly_quoted"),
    }


def test_cli_queries_pipeline_views_and_saves_result(spark, extracts, tmp_path):
    views = "map_dataset social_dataset site_dataset DOMAINS_DF COMPANIES_DF INIT_ADDR_DF ADDR_DF"
    queries = (
        f"SELECT '{view}' AS name, count(*) AS size FROM {view}"
        for view in views.split()
    )
    output_args = ["--format", "csv", "--partition-by", "size"]
    main(
        ["ask", extracts, " UNION ALL ".join(queries), f"{tmp_path}/out", *output_args]
    )
    row_counts = {
        row.name: row["size"] for row in read_csv(spark, f"{tmp_path}/out").collect()
    }
    assert [row_counts[view] for view in views.split()] == [2, 1, 1, 2, 3, 2, 2]


def test_cli_registers_jobs_as_views(spark, awkward_dir, capsys):
    main(
        [
            "sql",
            awkward_dir,
            "SELECT max(company_name) FROM addresses",
            "--view",
            "addresses",
        ]
    )
    assert "Mart_1" in capsys.readouterr().out


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in discover_jobs().values())
