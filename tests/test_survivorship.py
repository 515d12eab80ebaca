"""Tests that merging sources shuffles each input row only once."""

from pyspark.sql.functions import lit

from firmfold.operators.linking import LinkRule
from firmfold.operators.survivorship import merge_sources, ranked_candidate
from tests.support import to_multiset, shuffled


def test_three_sources_are_merged_in_one_shuffle(spark):
    sources = {"A": spark.range(40), "B": spark.range(20, 50), "C": spark.range(30, 60)}
    candidates = {
        "name": {
            tag: ranked_candidate(lit(tag), rank) for rank, tag in enumerate("CAB")
        }
    }
    merged_df = merge_sources(sources, LinkRule(("id",)), candidates)
    assert shuffled(merged_df) == [100]
    assert to_multiset(merged_df, "sources", "name") == {
        ("A", "A"): 20,
        ("A-B", "A"): 10,
        ("A-B-C", "C"): 10,
        ("B", "B"): 10,
        ("C", "C"): 20,
    }
