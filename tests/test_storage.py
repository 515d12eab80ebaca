"""Tests for sinks, persisted tables and the shared workspace directory."""

import csv
from collections import Counter
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from firmfold.sources.batch_tables import BatchLog, KeyedTable
from firmfold.sources.folders import (
    read_partitioned_csv,
    save_result,
    write_partitioned_csv,
)
from firmfold.sources.sinks import read_csv, write_csv, write_ordered_csv, write_parquet
from firmfold.workspace import (
    SCRATCH,
    make_unique_path,
    release,
    get_shared_root,
    stage,
    stage_result,
)
from tests.support import to_multiset, create_df, settings, write_file

PAIRS_SCHEMA = "a string, b string"


@pytest.mark.parametrize("delimiter", [",", ";"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, delimiter):
    special_chars = [
        '"',
        "\\",
        ",",
        ";",
        "\n",
        "\r",
        " ",
        "#",
        "\x00",
        "\ufeff",
        "é",
        "",
    ]
    texts = sorted(
        {"".join(chars) for chars in product(special_chars, repeat=3)} - {""}
    )
    rows = [(text, text) for text in texts] + [(None, None), ("+007", "x" * 50_000)]
    write_csv(
        create_df(spark, [*rows, ("", "")], PAIRS_SCHEMA),
        str(tmp_path),
        delimiter=delimiter,
    )
    actual_df = read_csv(spark, str(tmp_path), ["a", "b"], delimiter)
    assert to_multiset(actual_df) == Counter([*rows, (None, None)])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_external_csv_is_read_as_strings(spark, tmp_path, ending):
    path = write_file(
        tmp_path / "x.csv", "a,b", "007, +1 ", '"say ""hi""",', ending=ending
    )
    assert to_multiset(read_csv(spark, path)) == Counter(
        [("007", " +1 "), ('say "hi"', None)]
    )


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_csv(
            spark, write_file(tmp_path / "x.csv", "b,a", "1,2"), ["a", "b"]
        ).collect()


def test_single_csv_file_is_ordered_with_nulls_first(spark, tmp_path):
    df = create_df(
        spark, [("b", "1"), (None, "2"), ("a", "3")], PAIRS_SCHEMA
    ).repartition(3)
    write_ordered_csv(df, str(tmp_path), ["a"], single_file=True)
    (file,) = tmp_path.glob("*.csv")
    assert [row[1] for row in csv.reader(file.read_text().splitlines())] == [
        "b",
        "2",
        "3",
        "1",
    ]


def test_ordered_csv_splits_duplicate_rows_across_files(spark, tmp_path):
    skewed_key = (
        when(col("id") % 2 == 0, "5").otherwise(col("id").cast("string")).alias("a")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_ordered_csv(spark.range(4000).select(skewed_key), str(tmp_path), ["a"])
    lines_per_file = [
        file.read_text().split()[1:] for file in sorted(tmp_path.glob("*.csv"))
    ]
    lines = [line for file_lines in lines_per_file for line in file_lines]
    assert (len(lines), lines) == (4000, sorted(lines))
    assert max(map(len, lines_per_file)) < 1000


def test_partitioned_csv_preserves_special_values_and_overwrites_old_partitions(
    spark, tmp_path
):
    edge_cases = ["a/b, é", "A/B, É", "007", " ", "%41"]
    edge_cases += ["~x", "ü" * 300, "__HIVE_DEFAULT_PARTITION__", "\x00"]
    df = create_df(
        spark, [(value, "x") for value in [*edge_cases, "", None]], PAIRS_SCHEMA
    )
    write_partitioned_csv(
        create_df(spark, [("old", "x")], PAIRS_SCHEMA), str(tmp_path), "a"
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_partitioned_csv(df, str(tmp_path), "a")
    actual_df = read_partitioned_csv(spark, str(tmp_path), ["a", "b"], "a")
    assert to_multiset(actual_df) == Counter(
        (value, "x") for value in [*edge_cases, None, None]
    )
    assert (tmp_path / "a=007").is_dir() and not (tmp_path / "a=old").exists()


@pytest.mark.parametrize(("keep", "left"), [(False, {"2"}), (True, {"1", "2"})])
def test_parquet_supports_static_and_dynamic_partition_overwrite(
    spark, tmp_path, keep, left
):
    for day in ("1", "2"):
        df = create_df(spark, [(day, "x")], PAIRS_SCHEMA)
        saved_df = write_parquet(
            df, str(tmp_path), partition_by=["a"], keep_other_partitions=keep
        )
    assert {row.a for row in saved_df.collect()} == left


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_save_result_round_trips_partitioned_and_single_file_output(
    spark, tmp_path, file_format
):
    rows = [
        ("a/b", 1, "ü" * 300, "x\ny"),
        (None, None, "007", None),
        ("ü" * 300, 2, " ", "z"),
    ]
    df = create_df(spark, rows, "a string, n bigint, b string, c string").repartition(3)
    for partition_by, file_count in ((["a", "n", "b"], 3), ([], 1)):
        saved_df = save_result(df, str(tmp_path), file_format, partition_by)
        assert (saved_df.dtypes, to_multiset(saved_df)) == (df.dtypes, Counter(rows))
        assert (
            len(list(tmp_path.glob("*/" * len(partition_by) + f"*.{file_format}")))
            == file_count
        )
    assert not list(tmp_path.glob("a=*"))


def test_single_parquet_file(spark, tmp_path):
    write_parquet(spark.range(100, numPartitions=5), str(tmp_path), single_file=True)
    assert len(list(tmp_path.glob("*.parquet"))) == 1
    with pytest.raises(ValueError, match="One file"):
        write_parquet(
            spark.range(1), str(tmp_path), single_file=True, partition_by=["id"]
        )


def test_batch_is_visible_only_after_commit(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id long")
    assert log.read().count() == 0
    log.commit(1, spark.range(2))
    spark.range(50).write.parquet(f"{tmp_path}/batch=2")
    assert (log.batches(), log.read().count()) == ([1], 2)
    log.commit(2, spark.range(3))
    log.commit(2, spark.range(3))
    assert (log.read().count(), log.read(before=2).count()) == (5, 2)


@pytest.mark.parametrize("snapshot_every", [1, 50])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, snapshot_every):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["a"], snapshot_every)
    batches = [
        [
            ("kept", "1"),
            ("kept", "1"),
            (None, "1"),
            (None, "2"),
            ("gone", "1"),
            ("back", "1"),
        ],
        [(None, "3"), ("gone", None), ("back", None)],
        [("new", "1"), ("new", "2")],
        [("back", "2")],
    ]
    for batch_id, rows in [*enumerate(batches), (3, batches[3])]:
        table.commit(
            batch_id,
            create_df(spark, rows, PAIRS_SCHEMA).withColumn(
                "_removed", col("b").isNull()
            ),
        )
    expected = [("kept", "1")] * 2 + [
        (None, "3"),
        ("new", "1"),
        ("new", "2"),
        ("back", "2"),
    ]
    assert to_multiset(table.read()) == Counter(expected)


def test_keyed_table_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    def create_keyed_df(num_keys, value):
        return create_df(
            spark, [(str(i), value) for i in range(num_keys)], PAIRS_SCHEMA
        )

    KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["a"], parts=20).commit(
        0, create_keyed_df(1000, "old")
    )
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["a"], snapshot_every=1)
    for batch_id in (1, 2):
        table.commit(batch_id, create_keyed_df(1, "new"))
    assert len(list(tmp_path.glob("snapshots/*/_part=*"))) == 1
    pruned_df = table.read(around=create_keyed_df(1, None))
    assert (list(to_multiset(pruned_df)), len(pruned_df.inputFiles())) == (
        [("0", "new")],
        1,
    )
    assert to_multiset(table.read(around=create_keyed_df(400, None)), "b") == {
        ("old",): 399,
        ("new",): 1,
    }
    assert len(table.read().inputFiles()) == 20


def test_release_deletes_only_staged_tables(spark, tmp_path):
    def list_scratch_paths():
        return set(
            Path(get_shared_root(spark).removeprefix("file:")).glob(f"{SCRATCH}/*")
        )

    initial_paths = list_scratch_paths()
    external_df = write_parquet(spark.range(3), str(tmp_path))
    staged_df = stage_result(lambda: stage(stage(external_df)))
    assert (len(list_scratch_paths() - initial_paths), staged_df.count()) == (1, 3)
    release(staged_df, external_df)
    assert (list_scratch_paths(), external_df.count()) == (initial_paths, 3)


def test_unique_paths_are_under_shared_root(spark):
    first_path = make_unique_path(spark, "x")
    second_path = make_unique_path(spark, "x")
    assert first_path != second_path
    assert Path(first_path).parent == Path(get_shared_root(spark))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///w/"}
    )
    assert get_shared_root(mock_spark) == "hdfs:///w"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
