"""Tests for ML jobs: holdout accuracy, label leakage, and edge-case or missing training data."""

import random

import pytest
from firmfold.plans.learning.categories import learned_category_fill
from firmfold.plans.learning.unsupervised import unsupervised_pair_matcher
from firmfold.sources.tables import read_table
from tests.support import read_table_rows, write_tables


def collect_by_review_id(df):
    return {row.review_id: row for row in df.collect()}


def random_brand(rng):
    return "".join(rng.choices("abcdefghiklmnoprstu", k=9))


def f1(predictions, reviews):
    predicted = {
        r["review_id"] for r in reviews if predictions[r["review_id"]].predicted
    }
    actual = {r["review_id"] for r in reviews if r["is_match"]}
    return 2 * len(predicted & actual) / (len(predicted) + len(actual))


def test_unsupervised_matcher_is_accurate_without_labels(spark, sample_dir, tmp_path):
    reviews = read_table_rows(sample_dir, "match_reviews")
    predictions = collect_by_review_id(
        unsupervised_pair_matcher(spark, sample_dir, f"{tmp_path}/weights")
    )
    assert f1(predictions, [r for r in reviews if r["is_match"] is not None]) >= 0.85
    weights_df = spark.read.parquet(f"{tmp_path}/weights")
    weights = {row[:2]: row.match_weight for row in weights_df.collect()}
    assert weights["phone", "equal"] > 0 > weights["phone", "different"]

    unlabelled_reviews = [
        review | {"is_match": None, "tool_score": None} for review in reviews[::-1]
    ]
    unlabelled_dir = write_tables(tmp_path, match_reviews=unlabelled_reviews)
    assert (
        collect_by_review_id(unsupervised_pair_matcher(spark, unlabelled_dir))
        == predictions
    )


@pytest.mark.parametrize("matcher", [unsupervised_pair_matcher])
@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_matchers_score_all_pairs_in_edge_case_tables(spark, request, matcher, data):
    data_dir = request.getfixturevalue(data)
    predictions = matcher(spark, data_dir).collect()
    assert len(predictions) == len(read_table_rows(data_dir, "match_reviews"))
    assert all(0 <= row.match_probability <= 1 for row in predictions)
    assert all(row.predicted == (row.match_probability >= 0.5) for row in predictions)


def test_category_prediction_is_accurate_on_held_out_listings(
    spark, sample_dir, tmp_path
):
    rows = learned_category_fill(spark, sample_dir, str(tmp_path)).collect()
    is_correct = [
        row.predicted_category == row.category
        for row in rows
        if row.data_split == "test"
    ]
    assert all(row.predicted_category for row in rows)
    assert sum(is_correct) / len(is_correct) >= 0.8
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics.accuracy == pytest.approx(sum(is_correct) / len(is_correct))


@pytest.mark.parametrize(
    ("training", "expected"), [([], None), ([{"category": "Only "}], "Only ")]
)
def test_category_prediction_with_zero_or_one_training_row(
    spark, tmp_path, training, expected
):
    held_out = {"category": "Held out", "zip_code": "10", "name": "x"}
    listings = [*training, {"category": " "}, held_out]
    rows = learned_category_fill(
        spark, write_tables(tmp_path, map_listings=listings)
    ).collect()
    predicted = {row.data_split: row.predicted_category for row in rows}
    assert predicted == {"missing": expected, "test": expected}
