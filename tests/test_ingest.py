"""Tests for file ingestion. All malformed lines and invalid bytes are synthetic."""

import csv
import datetime
import io
import random

import pytest

from firmfold.plans.ingest.deliveries import reload_deliveries
from firmfold.plans.ingest.legacy import read_encoded_csv
from firmfold.plans.ingest.validation import header_drift
from firmfold.sources.catalog import SITE
from tests.support import to_multiset, write_file, write_tables

DELIVERY_DATE = datetime.date(2025, 2, 14)


def test_header_drift_reports_reordered_and_missing_headers(spark, tmp_path):
    lines = [
        ("site_dataset.1", 1, DELIVERY_DATE, ";".join(SITE.columns)),
        ("site_dataset.2", 1, DELIVERY_DATE, ";".join(SITE.columns[::-1])),
        ("site_dataset.3", 2, DELIVERY_DATE, "x"),
    ]
    assert set(
        to_multiset(header_drift(spark, write_tables(tmp_path, extract_lines=lines)))
    ) == {
        ("site_dataset.2", True, "", ""),
        ("site_dataset.3", False, ",".join(SITE.columns), ""),
    }


def test_reload_publishes_only_latest_delivery_and_recovers_from_partial_write(
    spark, tmp_path
):
    def run_reload():
        published_df = reload_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        return list(to_multiset(published_df, "company_name"))

    write_file(tmp_path / "in/2025-02-14/map_dataset.csv", "name", "Old")
    assert run_reload() == [("Old",)]
    write_file(
        tmp_path / "in/2025-02-21/site_dataset.csv", "legal_name", "New", '"broken'
    )
    assert run_reload() == [("New",)]
    write_file(tmp_path / "out/addresses/part-from-a-stopped-run.parquet", "junk")
    assert run_reload() == [("New",)]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1


def test_reload_validates_late_delivery_once_and_reports_undated_files(spark, tmp_path):
    def run_reload():
        published_df = reload_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        return list(to_multiset(published_df, "company_name"))

    write_file(tmp_path / "in/stray/map_dataset.csv", "name", "Undated")
    assert run_reload() == []
    (undated,) = spark.read.parquet(f"{tmp_path}/out/undated").collect()
    assert undated.file_path.endswith("stray/map_dataset.csv")
    write_file(tmp_path / "in/2025-02-21/map_dataset.csv", "name", "New")
    assert run_reload() == [("New",)]
    write_file(tmp_path / "in/2025-02-14/map_dataset.csv", "name", "Late", '"broken')
    assert run_reload() == [("New",)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert list(to_multiset(quarantine_df, "delivered_on", "line_text")) == [
        (DELIVERY_DATE, '"broken')
    ]

    quarantine_files = set(tmp_path.glob("out/quarantine/*/*"))
    assert run_reload() == [("New",)]
    assert set(tmp_path.glob("out/quarantine/*/*")) == quarantine_files


def read_legacy(spark, tmp_path, job, layout, files):
    rows = [
        (file_id, layout, charset, raw) for file_id, (charset, raw) in enumerate(files)
    ]
    valid_df = job(
        spark, write_tables(tmp_path, legacy_files=rows), f"{tmp_path}/rejects"
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects")
    return to_multiset(valid_df), set(
        to_multiset(rejects_df, "file_id", "record_no", "reason")
    )


def test_read_encoded_csv_rejects_malformed_records_and_files(spark, tmp_path):
    files = [
        ("UTF-8", b'\n\nheader\nshort\n\r\n""\na"b,,,,,c\rd\r'),
        ("UTF-8", b""),
        ("UTF-8", b'h\n"open,,,,,'),
        ("UTF-8", b'h\n"a"b,,,,,'),
        ("UTF-8", b"h\n\xff,,,,,"),
        ("UTF-16LE", b"h\x00a"),
        ("UTF-16LE", b"h\x00\x00\xd8a\x00"),
        ("utf-8", b"h\n,,,,,"),
    ]
    records, rejects = read_legacy(spark, tmp_path, read_encoded_csv, "csv", files)
    assert list(records) == [(0, 3, 'a"b', None, None, None, None, "c\rd\r")]
    assert rejects == {
        *((0, record_no, "wrong_cell_count") for record_no in (1, 2)),
        *((file_id, None, "badly_quoted") for file_id in (2, 3)),
        *((file_id, None, "invalid_bytes") for file_id in (4, 5, 6)),
        (7, None, "unknown_charset"),
    }
