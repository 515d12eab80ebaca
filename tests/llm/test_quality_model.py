"""Tests for the attention quality model: gradients, attention weights and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pytest

from firmfold.llm.attention import GatedAttention
from firmfold.llm.quality_model import PASSAGE_WORDS, QualityModel
from firmfold.llm.queries import attention_quality_scores
from tests.llm.support import (
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, create_df, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(5)
    features = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 4, 9])
    labels = np.array([1.0, 0.0, 1.0])
    network.weights["score"] += rng.normal(size=network.weights["score"].shape)

    def compute_loss():
        score = network.forward(features, bounds).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, gradient in network.gradients(features, bounds, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_attention_identifies_corrupted_passage_in_long_document(spark):
    def make_text(n):
        passages = [generate_text(f"{n} {i}", PASSAGE_WORDS) for i in range(11)]
        # Corrupt one passage (possibly the last) in each odd-numbered document.
        passages[n % 11] = passages[n % 11].replace(" ", "$$ " if n % 2 else " ")
        return " ".join(passages)

    docs_df = create_docs_df(spark, [(n, make_text(n)) for n in range(400)])
    model = QualityModel.fit(
        docs_df,
        create_df(spark, [(n, 1 - n % 2) for n in range(300)], LABELS_SCHEMA),
        steps=300,
    )
    held_out = model.score(docs_df.filter("doc_id >= 300")).collect()
    assert all((row.score < 0.5) == row.doc_id % 2 for row in held_out)
    assert all(row.top_passage == row.doc_id % 11 for row in held_out if row.doc_id % 2)


def test_predicts_held_out_labels_without_label_leakage(spark, sample_dir, tmp_path):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2

    labels = read_table_rows(sample_dir, "labels")
    scores_df = attention_quality_scores(spark, sample_dir)
    scores_by_doc = {row.doc_id: row for row in scores_df.collect()}
    assert all(row.held_out == is_held_out(row) for row in scores_by_doc.values())
    assert all(row.predicted == (row.score >= 0.7) for row in scores_by_doc.values())
    for quality in (0, 1):
        held_out_ids = [
            row["doc_id"]
            for row in labels
            if is_held_out(row) and row["quality"] == quality
        ]
        assert (
            np.mean(
                [scores_by_doc[doc_id].predicted == quality for doc_id in held_out_ids]
            )
            >= 0.9
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row)} for row in labels
    ]
    docs_without_metadata = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in read_table_rows(sample_dir, "documents")
    ]
    modified_dir = write_corpus(
        tmp_path, documents=docs_without_metadata, labels=flipped_labels
    )
    assert to_multiset(attention_quality_scores(spark, modified_dir)) == to_multiset(
        scores_df
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_documents()
    labels = [(n, n % 2) for n in range(30)] + [
        (None, 1),
        (3, None),
        (4, 1),
        (4, 1),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "score", "label", "features"
    )
    model = QualityModel.fit(
        docs_df,
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA), "text"),
        max_passages=30,
        steps=20,
    )
    results = model.score(docs_df).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    assert all(
        0 <= row.score <= 1 and 0 <= row.top_passage < row.n_passages for row in results
    )
    assert len({round(row.score, 9) for row in results if not row.text}) == 1


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = create_docs_df(spark, [(1, generate_text(1, 100)), (2, None)])
    assert to_multiset(
        QualityModel.fit(docs_df, create_df(spark, [], LABELS_SCHEMA)).score(docs_df),
        "score",
    ) == {(0.5,): 2}


def test_training_sample_respects_max_documents_with_duplicate_ids(spark, monkeypatch):
    def fake_fit(network, rows, bounds, labels, steps):
        sample_sizes.append(len(labels))

    sample_sizes = []
    monkeypatch.setattr("firmfold.llm.attention.GatedAttention.fit", fake_fit)
    docs_df = create_docs_df(spark, [(7, generate_text(n, 20)) for n in range(200)])
    QualityModel.fit(
        docs_df, create_df(spark, [(7, 1)], LABELS_SCHEMA), max_documents=10
    )
    assert sample_sizes == [10]
