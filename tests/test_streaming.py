"""Tests that streams match batch results regardless of event order, batching and restarts."""

import datetime
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmfold.definitions import load_sql_definition
from firmfold.plans.directory.addresses import addresses
from firmfold.sources.catalog import SITE
from firmfold.sources.tables import SCHEMAS, stream_table
from firmfold.streaming import current, ingest, pairs, runner, screening
from tests.support import (
    arrow_table,
    assert_same_rows,
    to_multiset,
    run_sql,
    read_table_rows,
    write_file,
)

STREAMS = {
    "stream_current_records": current.maintain_records,
    "stream_resolved_companies": current.maintain_locations,
    "stream_window_counts": current.maintain_hourly_counts,
    "stream_source_pairs": pairs.pair_updates,
    "stream_check_against_master": screening.screen_changes,
}


@pytest.fixture
def crash_once(monkeypatch):
    """Fail batch 1 once, after its output is written but before the checkpoint commit."""
    failing_batch_ids = [1]

    def start_stream(rows, output, write_batch, interval):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id in failing_batch_ids:
                raise InterruptedError(failing_batch_ids.pop())

        return runner.start_stream(rows, output, write_and_crash, interval)

    for module in (current, ingest, pairs, screening):
        monkeypatch.setattr(module, "start_stream", start_stream)


def write_change_file(data_dir, file_stem, changes):
    (data_dir / "source_changes.parquet").mkdir(exist_ok=True)
    table = arrow_table(changes, SCHEMAS["source_changes"])
    pq.write_table(table, data_dir / f"source_changes.parquet/{file_stem}.parquet")


@pytest.mark.parametrize("name", STREAMS)
def test_change_streams_handle_out_of_order_events_and_restart(
    spark, awkward_dir, tmp_path, crash_once, name
):
    changes = read_table_rows(awkward_dir, "source_changes")
    random.Random(0).shuffle(changes)
    master_args = (
        [addresses(spark, awkward_dir)] if name == "stream_check_against_master" else []
    )

    def run_stream():
        changes_df = stream_table(
            spark, str(tmp_path), "source_changes", files_per_batch=1
        )
        return STREAMS[name](changes_df, *master_args, f"{tmp_path}/out").result()

    write_change_file(tmp_path, "first", changes[:100])
    write_change_file(tmp_path, "second", changes[80:200])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_stream()
    write_change_file(tmp_path, "third", changes[200:] + changes[:20])
    assert_same_rows(run_stream(), run_sql(awkward_dir, load_sql_definition(name)))


@pytest.mark.parametrize("name", ["stream_source_pairs", "stream_check_against_master"])
def test_watermark_bounds_deduplication_state(spark, awkward_dir, tmp_path, name):
    master_args = (
        [addresses(spark, awkward_dir)] if name == "stream_check_against_master" else []
    )
    changes_df = stream_table(spark, awkward_dir, "source_changes")
    stream = STREAMS[name](changes_df, *master_args, str(tmp_path), horizon="1 day")
    assert_same_rows(stream.result(), run_sql(awkward_dir, load_sql_definition(name)))
    state_sizes = [
        progress.stateOperators[0].numRowsTotal
        for progress in stream.query.recentProgress
    ]
    assert state_sizes[-1] < state_sizes[0] / 2


def test_restart_does_not_rebuild_master_index(spark, awkward_dir, tmp_path):
    def run_and_list_index_files():
        screening.stream_check_against_master(spark, awkward_dir, str(tmp_path))
        return set(tmp_path.glob("index/**/*.parquet"))

    assert run_and_list_index_files() == run_and_list_index_files() != set()


def test_running_stream_publishes_updated_counts(spark, awkward_dir, tmp_path):
    changes = read_table_rows(awkward_dir, "source_changes")
    write_change_file(tmp_path, "first", changes[:3])
    changes_df = stream_table(spark, str(tmp_path), "source_changes")
    stream = current.maintain_hourly_counts(
        changes_df, f"{tmp_path}/out", "100 milliseconds", "30 days"
    )
    try:
        stream.query.processAllAvailable()
        assert sum(row.change_count for row in stream.read().collect()) == 3
    finally:
        stream.query.stop()


def test_landed_files_are_ingested_exactly_once(spark, tmp_path, crash_once):
    def run_ingest():
        stream = ingest.start_file_ingest(
            spark, f"{tmp_path}/in", SITE, f"{tmp_path}/out", None, 1
        )
        return stream.result()

    write_file(
        tmp_path / "in/2025-02-14/site_dataset.1.csv", "legal_name", "A", "A", '"broken'
    )
    write_file(
        tmp_path / "in/2025-02-14/site_dataset.2.csv",
        "tld;legal_name",
        "test;B",
        '"too',
    )
    write_file(
        tmp_path / "in/2025-02-14/map_dataset.1.csv", "legal_name", "other source"
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_ingest()
    write_file(tmp_path / "in/2025-02-21/site_dataset.1.csv", "legal_name", "C")

    first_date = datetime.date(2025, 2, 14)
    second_date = datetime.date(2025, 2, 21)
    expected = Counter(
        [("A", first_date), ("A", first_date), ("B", first_date), ("C", second_date)]
    )
    assert to_multiset(run_ingest(), "legal_name", "ingestion_date") == expected
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2
