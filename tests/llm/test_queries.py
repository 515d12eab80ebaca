"""Tests for the full-table queries: SQL parity, empty inputs and shuffle output loss."""

import pytest

from firmfold.definitions import load_sql_definition
from firmfold.llm import queries
from firmfold.llm.__main__ import main
from tests.llm.support import (
    as_documents,
    make_edge_case_documents,
    run_corpus_sql,
    write_corpus,
)
from tests.support import assert_same_rows, to_multiset
from tests.test_lost_output import losing_shuffle_output

JOBS_BY_SQL_NAME = {
    "text_measures": queries.host_quality_rules,
    "jaccard_components": queries.jaccard_components,
    "repeated_passages": queries.repeated_passages,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    short_docs = [
        row for row in make_edge_case_documents() if len(row[1] or "") < 100_000
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=as_documents(short_docs)
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS_BY_SQL_NAME)
def test_query_matches_sql_definition(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_corpus_sql(data_dir, load_sql_definition(name))
    assert_same_rows(
        JOBS_BY_SQL_NAME[name](spark, data_dir).select(expected.column_names), expected
    )


@pytest.mark.parametrize("query", queries.QUERIES)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.minimax_shards, queries.repeated_passages, queries.packed_sequences],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_dir, query):
    expected = to_multiset(query(spark, odd_dir))
    with losing_shuffle_output(spark, every=2) as injected_failures:
        assert to_multiset(query(spark, odd_dir)) == expected
    assert injected_failures


def test_cli_writes_query_result(spark, odd_dir, tmp_path):
    main(["benchmark_leaks", odd_dir, f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert to_multiset(output_df) == to_multiset(
        queries.benchmark_leaks(spark, odd_dir)
    )
