"""Tests for text metrics, the beta prior and host-level quality filtering."""

from collections import Counter
from random import Random

import pytest

from firmfold.llm.host_rules import (
    METRIC_COLUMNS,
    apply_host_rules,
    add_text_metrics,
    compute_host_failure_rates,
)
from tests.llm.support import (
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, create_df

GOOD, BAD = generate_text("good", 60), "too short"
HOST_DOCS_SCHEMA = "source string, text string"


def reference_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        len(lines),
    )


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    rows = make_edge_case_documents()
    metrics_df = add_text_metrics(
        with_conflicting_columns(create_docs_df(spark, rows), "n_words")
    )
    expected = Counter(
        (doc_id, "extra", *reference_text_metrics(text)) for doc_id, text in rows
    )
    assert to_multiset(metrics_df, "doc_id", "result", *METRIC_COLUMNS) == expected


def test_drops_large_low_quality_host_but_keeps_host_with_few_samples(spark):
    rows = [
        (f"site{n}.example", BAD if i < 2 + n % 4 else GOOD)
        for n in range(60)
        for i in range(30)
    ]
    rows += [("https://WWW.Spam.example:8080/page", BAD)] * 50 + [
        ("spam.example", GOOD)
    ] * 10
    rows += [("tiny.example", BAD)] * 2 + [("tiny.example", GOOD)]
    rows += [(None, BAD)] * 40 + [(None, GOOD), (" ", GOOD), (" ", None)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, HOST_DOCS_SCHEMA), "kept", "verdict", "domain", "n_docs"
    )
    results = apply_host_rules(add_text_metrics(docs_df)).collect()

    assert len(results) == len(rows)
    assert {row.verdict for row in results} == {"extra"}
    for row in results:
        assert row.base_failed == (row.text != GOOD)
        assert row.kept == (row.text == GOOD and row.source != "spam.example")
        assert (row.host_failure_rate is None) == (row.source in (None, " "))


def test_prior_recovers_beta_distribution_of_host_failure_rates(spark):
    rng = Random(0)
    rates = [rng.betavariate(2, 8) for _ in range(500)]
    rows = [
        (f"h{n}", BAD if rng.random() < rate else GOOD)
        for n, rate in enumerate(rates)
        for _ in range(20)
    ]
    for host in compute_host_failure_rates(
        add_text_metrics(create_df(spark, rows, HOST_DOCS_SCHEMA))
    ).collect():
        assert host.host_failure_rate == pytest.approx(
            (host.n_failed + 2) / (20 + 10), abs=0.03
        )


def test_text_and_failure_rate_thresholds_are_inclusive(spark):
    half_repeated = (
        f"{generate_text(1, 13)} {generate_text(2, 26)} {generate_text(1, 13)}"
    )
    rows = [
        ("a", generate_text(3, 50)),
        ("a", half_repeated),
        ("a", generate_text(4, 49)),
        ("a", "ha " * 50),
    ]
    result_df = apply_host_rules(
        add_text_metrics(create_df(spark, rows, HOST_DOCS_SCHEMA))
    )
    assert to_multiset(result_df, "n_words", "kept", "host_failure_rate") == Counter(
        [(50, True, 0.5), (52, True, 0.5), (49, False, 0.5), (50, False, 0.5)]
    )
