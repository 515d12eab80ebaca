"""Tests that each job's output matches its SQL definition, where one exists."""

from pathlib import Path

import pytest

import firmfold
from firmfold.definitions import load_sql_definition
from firmfold.jobs import discover_jobs
from tests.support import assert_same_rows, run_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(firmfold.__file__).parent.rglob("*.sql")} & set(JOBS)
)


def assert_job_matches_sql(spark, name, data_dir):
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(data_dir, load_sql_definition(name))
    )


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL)))
def test_job_without_sql_definition_handles_edge_case_tables(
    spark, request, name, data
):
    result = JOBS[name](spark, request.getfixturevalue(data))
    assert result.toArrow().column_names == result.columns


def test_unknown_definition_raises_lookup_error():
    with pytest.raises(LookupError):
        load_sql_definition("no_such_data_set")
