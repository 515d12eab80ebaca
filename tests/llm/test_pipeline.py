"""End-to-end pipeline tests on a synthetic corpus that exercises all five stages."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from firmfold.llm.tables import read_corpus_table
from firmfold.workspace import stage
from tests.llm.support import (
    as_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

BENCHMARK_ITEM = generate_text("item", 20)
TEXTS = {
    **{n: generate_text(n, 60 + 40 * n) for n in range(10)},
    10: "too short",
    11: "again and " * 60,
    12: None,
    20: generate_text(3, 180),
    21: replace_random_words(generate_text(5, 260), 0, 2),
    30: f"{generate_text('leak', 200)} {BENCHMARK_ITEM}",
    40: f"{generate_text('private', 80)} ann@mill.example",
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    rows = [
        (doc_id, text, "xx", "site", len(text or "")) for doc_id, text in TEXTS.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[0]], benchmark=[(1, BENCHMARK_ITEM)]
    )
    docs_df, remaining_ids = read_corpus_table(spark, data_dir, "documents"), set(TEXTS)
    schema = docs_df.dtypes
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], [{10, 11, 12}, {20, 21}, {30}, set()], strict=True
    ):
        docs_df, remaining_ids = (
            stage(transform(spark, docs_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == schema
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )

    expected_texts = {
        doc_id: TEXTS[doc_id].replace("ann@mill.example", "[EMAIL]")
        for doc_id in remaining_ids
    }
    assert sorted(docs_df.collect()) == [
        (i, expected_texts[i], "xx", "site", len(expected_texts[i]))
        for i in sorted(remaining_ids)
    ]
    tokens_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in expected_texts.items()
    }


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=as_documents(make_edge_case_documents()),
        benchmark=[(None, None)],
    )
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"), "kept", "contaminated", "spans"
    )
    for _, transform in corpus_pipeline.STAGES:
        assert {16, 17, 25, None} <= {
            row.doc_id for row in transform(spark, docs_df, data_dir).collect()
        }


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
