"""Tests for link key quality metrics against reference counts."""

import pytest

from firmfold.plans.matching.keys import EVALUATED_KEYS, link_key_quality
from tests.support import read_table_rows, write_tables


def ratings(spark, data_dir):
    return {row[:2]: row[2:] for row in link_key_quality(spark, data_dir).collect()}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_metrics_match_confusion_counts_from_labelled_pairs(spark, request, data):
    data_dir = request.getfixturevalue(data)
    metrics = ratings(spark, data_dir)
    assert len(metrics) == 2 * len(EVALUATED_KEYS)

    def evaluate_pair(pair, key):
        left, right = (
            [pair[f"{side}_{column}"] for column in key] for side in ("left", "right")
        )
        return left == right and None not in left, pair["is_match"]

    for key in EVALUATED_KEYS:
        outcomes = [
            evaluate_pair(pair, key)
            for pair in read_table_rows(data_dir, "match_reviews")
        ]
        counts = tuple(
            map(outcomes.count, [(True, True), (True, False), (False, True)])
        )
        assert metrics[",".join(key), False][:3] == counts


def test_cleansing_improves_link_key_recall(spark, tmp_path):
    pair = {
        "review_id": 1,
        "left_domain": "https://www.Acme.example/",
        "right_domain": "acme.example",
        "is_match": True,
    }
    metrics = ratings(spark, write_tables(tmp_path, match_reviews=[pair]))
    assert metrics["domain", False] == (0, 0, 1, None, 0.0)
    assert metrics["domain", True] == (1, 0, 0, 1.0, 1.0)
