"""Tests for token forms, similarity and conflict resolution, using brute force and examples."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from firmfold.functions.conflict import pick_by_score
from firmfold.functions.similarity import similarity
from firmfold.functions.text import fingerprint, ngrams, token_form
from firmfold.functions.window_lcs import window_scores
from firmfold.plans.directory.explore import execute_sql
from tests.awkward import VALUES
from tests.support import (
    to_multiset,
    create_df,
    reference_form_score,
    reference_similarity,
    reference_token_form,
)

TEXTS = [None, "", " ", "İstanbul éa", *VALUES["name"][:12], *VALUES["address"]]
TOKEN_FORMS = st.none() | st.text("ab é𝒜", max_size=40)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TOKEN_FORMS, TOKEN_FORMS), max_size=12))
def test_window_scores_match_brute_force(pairs):
    left, right = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    expected = [reference_form_score(*pair) for pair in pairs]
    assert window_scores(left, right).to_pylist() == expected
    assert window_scores(right, left).to_pylist() == expected


@pytest.mark.parametrize("lengths", [(127, 128), (127, 129), (65, 300)])
def test_window_scores_are_correct_when_labels_exceed_byte_range(lengths):
    rng = random.Random(0)
    a, b = ("".join(rng.choices("abc", k=length)) for length in lengths)
    assert window_scores(pa.array([a]), pa.array([b])).to_pylist() == [
        reference_form_score(a, b)
    ]


def test_long_texts_are_not_truncated():
    haystack = "x" * 70_000 + "needle"
    assert window_scores(pa.array(["nee-le"]), pa.array([haystack])).to_pylist() == [83]


def test_token_form_and_similarity_match_brute_force(spark):
    pairs_df = create_df(
        spark, [(a, b) for a in TEXTS for b in TEXTS], "a string, b string"
    )
    for a, b, form, score in pairs_df.select(
        "*", token_form("a"), similarity("a", "b")
    ).collect():
        assert form == (None if a is None else reference_token_form(a))
        assert score == reference_similarity(a, b)


def test_conflicts_are_resolved_by_score_range(spark):
    expected_if_empty = {
        0: "b",
        1: "",
        49: "",
        50: "b",
        99: "b",
        100: "",
        -1: None,
        101: None,
        None: None,
    }
    cases = [
        (first, "b", score)
        for first in ("a", " ", "", None)
        for score in expected_if_empty
    ]
    df = create_df(spark, cases, "x string, y string, score int")
    for first, _, score, actual in df.select(
        "*", pick_by_score("x", "y", "score")
    ).collect():
        assert actual == (
            first
            if first and expected_if_empty[score] is not None
            else expected_if_empty[score]
        )


def test_sql_functions_match_column_functions(spark):
    scores = (None, -1, 0, 49, 50, 100)
    cases = [(a, b, score) for a in TEXTS for b in TEXTS[:6] for score in scores]
    df = create_df(spark, cases, "a string, b string, score int")
    query = "SELECT *, token_form(a) f, similarity(a, b) s, pick_by_score(a, b, score) p FROM t"
    execute_sql(spark, query, {"t": df}, "answered")
    expected_df = df.withColumns(
        {
            "f": token_form("a"),
            "s": similarity("a", "b"),
            "p": pick_by_score("a", "b", "score"),
        }
    )
    assert to_multiset(spark.table("answered")) == to_multiset(expected_df)


def test_ngrams_count_code_points(spark):
    df = create_df(spark, [("𝒜b 𝒜b ",), ("ab",)], "text string")
    trigrams = [row[0] for row in df.select(ngrams("text", 3)).collect()]
    assert trigrams == [["𝒜b ", "b 𝒜", " 𝒜b"], []]


def test_fingerprint_distinguishes_nulls_and_column_positions(spark):
    rows = [(a, b) for a in (None, "", "x") for b in (None, "", "x")]
    fingerprints_df = create_df(spark, rows, "a string, b string").select(
        fingerprint("a", "b")
    )
    assert fingerprints_df.dropna().distinct().count() == len(rows)
