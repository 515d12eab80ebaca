"""Tests for minimax sharding against a brute-force search over all text groups."""

from collections import Counter, defaultdict
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest

from firmfold.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    create_docs_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan


def reference_shards(rows, n_shards):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows):
        ids_by_text[text].append(doc_id)
    sizes = [(len(text.encode()) + 1) * len(ids) for text, ids in ids_by_text.items()]
    for capacity in count(max(*sizes, sum(sizes) // n_shards)):
        assignments, shard_bytes = [[]], 0
        for ids, size in zip(ids_by_text.values(), sizes, strict=True):
            if shard_bytes + size > capacity:
                assignments, shard_bytes = [*assignments, []], 0
            assignments[-1] += ids
            shard_bytes += size
        if len(assignments) <= n_shards:
            return Counter(
                (i, shard, slot)
                for shard, ids in enumerate(assignments)
                for slot, i in enumerate(ids)
            )


@pytest.mark.parametrize(
    ("shards", "hot_share", "cells_per_scan"),
    [(8, 0, 16_384), (5, 0.1, 64), (8, 0.34, 64), (1, 0, 2)],
)
def test_shard_boundaries_use_minimum_feasible_capacity(
    spark, shards, hot_share, cells_per_scan
):
    rng = Random(shards)
    texts = ["é" * rng.randrange(90) + str(rng.randrange(5)) for _ in range(600)]
    rows = [
        (n, "hot " * 20 if rng.random() < hot_share else text)
        for n, text in enumerate(texts)
    ]
    sharded_df = assign_shards(
        create_docs_df(spark, rows), shards, cells_per_scan=cells_per_scan
    )
    assert to_multiset(sharded_df, "doc_id", "shard", "slot") == reference_shards(
        rows, shards
    )


def test_trailing_shards_are_empty_with_fewer_groups_than_shards(spark):
    sharded_df = assign_shards(
        create_docs_df(spark, [(1, "aa"), (2, "bb"), (3, "cc")]), 8
    )
    assert to_multiset(sharded_df, "doc_id", "shard", "slot") == Counter(
        [(1, 0, 0), (2, 1, 0), (3, 2, 0)]
    )
    assert not any(
        keyword in get_final_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_edge_case_rows_get_contiguous_slots_and_are_written_in_slot_order(
    spark, tmp_path
):
    rows = make_edge_case_documents()
    sharded_df = assign_shards(
        with_conflicting_columns(create_docs_df(spark, rows), "shard", "slice", "rank"),
        3,
    )
    results = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    assert all(row["size"] == len((row.text or "").encode()) + 1 for row in results)
    assert all(row["start"] == row["a.b"] == "extra" for row in results)
    assert len({(row.text or "", row.shard) for row in results}) == len(
        {t or "" for _, t in rows}
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, n_rows in Counter(row.shard for row in results).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(n_rows))
