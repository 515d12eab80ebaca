"""Tests that clustering shuffles company text columns only once."""

from firmfold.plans.master.clusters import assign_clusters, with_cluster
from firmfold.sources.catalog import COMPANY_KEY, build_string_schema
from tests.support import to_multiset, create_df, settings, shuffled


def test_assign_clusters_labels_and_deduplicates_in_one_shuffle(spark):
    # Synthetic companies with long names, two per phone number.
    rows = [
        {"domain": f"{n}.example", "name": f"{n:01000}", "phone": f"+1555{n // 2:04}"}
        for n in range(100)
    ]
    companies_df = create_df(
        spark, [*rows, *rows[:5]], build_string_schema([*COMPANY_KEY, "phone"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        clustered_df = assign_clusters(companies_df)
        assert 100_000 < sum(shuffled(clustered_df, "dataSize")) < 160_000
    assert to_multiset(clustered_df) == to_multiset(
        with_cluster(companies_df).select(*COMPANY_KEY, "cluster").distinct()
    )
    assert set(to_multiset(clustered_df, "cluster").values()) == {2}
