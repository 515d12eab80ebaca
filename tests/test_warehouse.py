"""Tests for stateful jobs: star schema loads, merges, incremental updates and the ID register."""

import datetime

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from firmfold.definitions import load_sql_definition
from firmfold.plans.directory.addresses import ADDRESS_COLUMNS
from firmfold.plans.master import identifiers
from firmfold.plans.master.identifiers import stable_company_ids, update_register
from firmfold.plans.warehouse.changes import (
    IncrementalDirectory,
    RecordStore,
    addresses_incremental,
)
from firmfold.plans.warehouse.star import (
    DIMENSIONS,
    check_referential_integrity,
    load_star_schema,
    warehouse_star_load,
)
from firmfold.sources.catalog import (
    COMPANY_KEY,
    LOCATION_KEY,
    SOURCE_SPECS,
    build_string_schema,
)
from firmfold.sources.tables import read_sources, read_table
from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    run_sql,
    read_table_rows,
    write_tables,
)


def test_star_schema_loads_addresses_with_stable_surrogate_keys(
    spark, awkward_dir, tmp_path
):
    facts = warehouse_star_load(spark, awkward_dir, str(tmp_path)).toArrow()
    assert to_multiset(facts, *ADDRESS_COLUMNS) == to_multiset(
        run_sql(awkward_dir, load_sql_definition("addresses"))
    )
    for dim in DIMENSIONS:
        dim_rows = to_multiset(facts, dim.key, *dim.columns)
        assert (
            len(dim_rows)
            == len(to_multiset(facts, dim.key))
            == len(to_multiset(facts, *dim.columns))
        )
    assert to_multiset(
        warehouse_star_load(spark, awkward_dir, str(tmp_path))
    ) == to_multiset(facts)

    old_fact = facts.to_pylist()[0]
    update_df = create_df(
        spark, [old_fact | {"category": "unseen"}], build_string_schema(ADDRESS_COLUMNS)
    )
    (new_fact,) = load_star_schema(update_df, str(tmp_path)).collect()
    assert (new_fact.company_key, new_fact.place_key) == (
        old_fact["company_key"],
        old_fact["place_key"],
    )
    assert new_fact.category_key not in facts["category_key"].to_pylist()


@pytest.mark.parametrize("keys", [[2], [1, 1]])
def test_integrity_check_rejects_missing_and_duplicate_dimension_keys(spark, keys):
    dim_df = create_df(spark, [(key,) for key in keys], "company_key long")
    with pytest.raises(ValueError, match="exactly one"):
        check_referential_integrity(
            create_df(spark, [(1,)], "company_key long"), {DIMENSIONS[0]: dim_df}
        )


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    changes_df = read_table(spark, awkward_dir, "source_changes")
    store = RecordStore(spark, str(tmp_path))
    store.initialise(read_sources(spark, awkward_dir))
    is_recent = col("changed_at") >= "2025-03-02"
    for predicate in (is_recent, ~is_recent, ~is_recent):
        store.merge(changes_df.filter(predicate))
    assert_same_rows(
        store.read(), run_sql(awkward_dir, load_sql_definition("merge_changes"))
    )


def test_incremental_update_resumes_after_failure_between_table_commits(
    spark, awkward_dir, tmp_path
):
    def fail_commit(*_):
        raise InterruptedError

    changes_df = read_table(spark, awkward_dir, "source_changes")
    interrupted = IncrementalDirectory(spark, str(tmp_path))
    interrupted.initialise(read_sources(spark, awkward_dir))
    interrupted.addresses.commit = fail_commit
    with pytest.raises(InterruptedError):
        interrupted.follow(changes_df, batches=3)

    resumed = IncrementalDirectory(spark, str(tmp_path))
    for _ in range(2):
        resumed.follow(changes_df, batches=1)
    assert len(resumed.addresses.batches()) == 3
    expected = run_sql(awkward_dir, load_sql_definition("addresses_incremental"))
    assert_same_rows(resumed.addresses.read(), expected)


def test_incremental_update_applies_backdated_changes(spark, tmp_path):
    changes = []
    for change_id, day in enumerate((5, 5, 2)):
        timestamp = datetime.datetime(2025, 3, day)
        change = {
            "change_id": change_id,
            "src": "GG",
            "op": "upsert",
            "name": f"shop {change_id}",
        }
        changes.append(change | {"changed_at": timestamp, "received_at": timestamp})
        data_dir = write_tables(tmp_path / f"feed{change_id}", source_changes=changes)
        stored_df = addresses_incremental(spark, data_dir, f"{tmp_path}/store")
        assert set(to_multiset(stored_df, "company_name")) == {
            (row["name"],) for row in changes
        }


def test_incremental_update_reads_and_rewrites_only_affected_data(
    spark, sample_dir, tmp_path
):
    change_df = (
        read_table(spark, sample_dir, "source_changes")
        .dropna()
        .orderBy("change_id")
        .limit(1)
    )
    directory = IncrementalDirectory(spark, str(tmp_path))
    directory.initialise(read_sources(spark, sample_dir))
    # Corrupt every partition except the changed location's, so reading any other one fails.
    partition_id = change_df.select(
        pmod(xxhash64(*LOCATION_KEY), lit(directory.addresses.parts))
    ).first()[0]
    other_files = set(tmp_path.rglob("*.parquet")) - set(
        tmp_path.rglob(f"_part={partition_id}/*")
    )
    assert len(other_files) == 2 * (directory.addresses.parts - 1)
    for file in other_files:
        file.write_text("junk")
    directory.follow(change_df)
    written_df = directory.addresses.written_by(directory.addresses.batches()[-1])
    assert set(to_multiset(written_df, "domain", "city")) == set(
        to_multiset(change_df, "domain", "city")
    )


def test_ids_track_cluster_growth_merges_and_splits_without_reuse(spark, tmp_path):
    def register_clusters(*clusters):
        rows = [
            {"name": name, "cluster": cluster}
            for cluster in clusters
            for name in cluster
        ]
        members_df = create_df(
            spark, rows, build_string_schema([*COMPANY_KEY, "cluster"])
        )
        return {
            row.name: row
            for row in update_register(members_df, str(tmp_path)).collect()
        }

    first_run = register_clusters("ab", "cd", "e", "fgh", "z")
    second_run = register_clusters("abx", "cde", "fg", "h", "y")
    third_run = register_clusters("w")
    statuses = {name: second_run[name].status for name in "xcehy"}
    assert statuses == {"x": "kept", "y": "new"} | dict.fromkeys("ceh", "regrouped")
    for successor, predecessor in ("xa", "ec", "ff"):
        assert second_run[successor].company_id == first_run[predecessor].company_id
    new_ids = {
        second_run["h"].company_id,
        second_run["y"].company_id,
        third_run["w"].company_id,
    }
    assert len(new_ids - {row.company_id for row in first_run.values()}) == 3
    assert register_clusters("z")["z"].company_id == first_run["z"].company_id


def test_ids_are_stable_across_reruns_after_failure(
    spark, sample_dir, tmp_path, monkeypatch
):
    def update_register_and_fail(members, path):
        update_register(members, path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(identifiers, "update_register", update_register_and_fail)
        stable_company_ids(spark, sample_dir, str(tmp_path))
    initial_ids = to_multiset(
        spark.read.parquet(str(tmp_path)), *COMPANY_KEY, "company_id"
    )
    second_run_df, third_run_df = (
        stable_company_ids(spark, sample_dir, str(tmp_path)) for _ in range(2)
    )
    assert (
        to_multiset(second_run_df.dropna(subset="old_id"), *COMPANY_KEY, "old_id")
        == initial_ids
    )
    assert to_multiset(third_run_df, *COMPANY_KEY, "company_id") == to_multiset(
        second_run_df, *COMPANY_KEY, "company_id"
    )


def collect_groups(rows, *group_cols):
    groups = {}
    for row in rows.to_pylist():
        groups.setdefault(tuple(row[c] for c in group_cols), set()).add(
            tuple(row[c] for c in COMPANY_KEY)
        )
    return {frozenset(members) for key, members in groups.items() if key != (None,)}


def test_ids_match_clusters_in_both_runs(spark, sample_dir, tmp_path):
    tables = {
        spec.table: read_table_rows(sample_dir, spec.table) for spec in SOURCE_SPECS
    }
    changes = read_table_rows(sample_dir, "source_changes")
    tables["map_listings"] += [change for change in changes if change["op"] != "delete"]
    lead_cols = ("lead_name", "lead_domain", "lead_country_name", "lead_city")
    old_clusters, new_clusters = (
        collect_groups(
            run_sql(data_dir, load_sql_definition("company_clusters")), *lead_cols
        )
        for data_dir in (sample_dir, write_tables(tmp_path, **tables))
    )
    id_register = stable_company_ids(spark, sample_dir).toArrow()
    assert collect_groups(id_register, "old_id") == old_clusters
    assert collect_groups(id_register, "company_id") == new_clusters

    old_nodes = frozenset().union(*old_clusters)
    status_by_node = {
        row[:-1]: row[-1] for row in to_multiset(id_register, *COMPANY_KEY, "status")
    }
    for cluster in new_clusters:
        old_members = cluster & old_nodes
        expected = (
            "new"
            if not old_members
            else "kept" if old_members in old_clusters else "regrouped"
        )
        assert {status_by_node[node] for node in cluster} == {expected}
