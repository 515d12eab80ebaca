"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from firmfold.llm.arrays import sigmoid
from firmfold.llm.pii.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    find_precision_threshold,
)
from firmfold.llm.pii.candidates import find_base_spans
from firmfold.llm.pii.examples import ANNOTATED_SCHEMA, generate_synthetic_examples
from firmfold.llm.pii.redaction import Redactor
from firmfold.llm.queries import personal_data_spans
from tests.llm.support import (
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, read_table_rows

# Unoptimized reference regexes for the base PII formats.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = (
    *"a_é@..+- (01",
    "255",
    "256",
    "0007",
    "1.2",
    "x.org",
    "4111 1111 1111 1111",
    "555 0100",
)
DIGEST = "3f786850e387550fdab836ed7e6dc881de23001b"


def reference_base_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in value if char.isdigit()]
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return {
            "email": lambda: True,
            "ip": lambda: max(map(int, value.split("."))) <= 255,
            "card": lambda: 13 <= len(digits) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0,
            "phone": lambda: 9 <= len(digits) <= 15,
        }[kind]()

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def contexts(spark):
    return create_docs_df(
        spark,
        [(n, generate_text(n, 60)) for n in range(50)] + make_edge_case_documents(),
    )


@pytest.fixture(scope="module")
def redactor(contexts):
    return Redactor.fit(generate_synthetic_examples(contexts))


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert find_base_spans(text) == reference_base_spans(text)


def test_trees_learn_feature_interaction_and_are_calibrated_on_held_out_rows():
    rng = np.random.default_rng(0)
    samples = rng.random((9000, 3))
    true_probabilities = np.where(
        (samples[:, 0] > 0.3) ^ (samples[:, 1] > 0.6), 0.9, 0.1
    )
    labels = rng.random(9000) < true_probabilities
    margins = BoostedTrees.fit(samples[:6000], labels[:6000], 8, 3).margins(
        samples[6000:]
    )
    slope, intercept = fit_platt_scaling(0.3 * margins + 1, labels[6000:])
    assert (
        np.abs(
            sigmoid(slope * (0.3 * margins + 1) + intercept) - true_probabilities[6000:]
        ).mean()
        < 0.06
    )


def test_threshold_maximizes_recall_at_target_precision():
    probabilities = np.array([0.9, 0.8, 0.7, 0.7, 0.6, 0.2])
    labels = np.array([1, 1, 1, 0, 0, 1])
    thresholds = [
        find_precision_threshold(probabilities, labels, precision)
        for precision in (1, 0.75, 0.6)
    ]
    assert thresholds == [0.7, 0.6, 0.5]
    assert find_precision_threshold(probabilities, 1 - labels, 0.9) == 1


def test_precision_and_recall_on_unseen_examples(redactor, contexts):
    unseen_df = generate_synthetic_examples(contexts, 3000, seed=1).withColumn(
        "marked", col("spans")
    )
    rows = list(enumerate(redactor.redact(unseen_df).collect()))
    labeled_spans = {(n, *span) for n, row in rows for span in row.marked}
    detected_spans = {(n, *span[:3]) for n, row in rows for span in row.spans}
    model_spans = {
        (n, *span[:3]) for n, row in rows for span in row.spans if span.chance
    }
    assert len(detected_spans & labeled_spans) > 0.97 * len(labeled_spans)
    assert len(model_spans & labeled_spans) > 0.97 * len(model_spans) > 1000


def test_redaction_depends_on_format_and_context(spark, redactor):
    redactions = {
        "é😀\nmail ann@mill.example from 10.0.0.7.": "é😀\nmail [EMAIL] from [IP].",
        "paid with 4111 1111 1111 1111, +1 (212) 555-0100": "paid with [CARD], [PHONE]",
        "write to ann [at] mill [dot] example today": "write to [EMAIL] today",
        "we are on (212) 555-0100 all day": "we are on [PHONE] all day",
        "call 2125550100 now": "call [PHONE] now",
        "my card 4111111111111112 was refused": "my card [CARD] was refused",
        "IBAN GB82 WEST 1234 5698 7654 32 please": "IBAN [IBAN] please",
        "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
        f'token = "{DIGEST}"': 'token = "[SECRET]"',
        "login ann@10.0.0.7 failed": "login [EMAIL] failed",
    }
    non_pii_texts = [
        "order 2125550100 shipped",
        f"see commit {DIGEST} there",
        "from 2019-04-12 to 12.05.1998",
    ]
    non_pii_texts += [
        "Version 2.0. of 1 250 000 copies",
        "ISBN 978-3-161-48410-0",
        "at 12:30:45 in 1990-2005",
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    results = redactor.redact(
        create_docs_df(spark, list(enumerate(expected)))
    ).collect()
    assert {row.text: row.redacted_text for row in results} == expected


def test_handles_edge_case_rows_and_long_repetitive_texts(spark, redactor):
    long_texts = [
        f"{fragment * 60_000} \n ann@mill.example"
        for fragment in ("a", "1", "0.", "1 ", "a@", "+1(", "a1-")
    ]
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows + [(500, text) for text in long_texts]),
        "spans",
        "redacted_text",
    )
    results = redactor.redact(docs_df).collect()
    unredacted = Counter(
        (row.doc_id, row.redacted_text) for row in results if not row.spans
    )
    assert unredacted == Counter(rows)
    assert sum(
        row.redacted_text.endswith(" [EMAIL]") for row in results if row.spans
    ) == len(long_texts)


def test_untrained_redactor_detects_only_base_spans(spark):
    untrained_redactor = Redactor.fit(
        create_df(spark, [(None, None)], ANNOTATED_SCHEMA)
    )
    docs_df = create_docs_df(spark, [(1, "call (212) 555-0100 or ann@mill.example")])
    (row,) = untrained_redactor.redact(docs_df).collect()
    assert row.redacted_text == "call (212) 555-0100 or [EMAIL]"


def test_sample_corpus_spans_match_reference(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    results = personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        base_spans = reference_base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search(r"[0-9]", texts[row.doc_id]) or not row.spans
