"""Tests that jobs return the same rows after losing shuffle output, as on executor failure."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from firmfold.definitions import load_sql_definition
from firmfold.jobs import discover_jobs
from tests.support import assert_same_rows, run_sql

# These jobs repartition by tile, slice or range, so a task retry could drop or duplicate rows.
REPARTITIONING_JOBS = ["addresses_side_by_side", "company_clusters", "record_history"]


@contextmanager
def losing_shuffle_output(spark, every):
    """Unregister all shuffle output once per `every` jobs. Yield the list of affected job IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event, affected_jobs = threading.Event(), []

    def drop_shuffle_output():
        while not stop_event.wait(0.005):
            active_jobs = status_tracker.getActiveJobsIds()
            if active_jobs and (
                not affected_jobs or min(active_jobs) >= affected_jobs[-1] + every
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_jobs.append(max(active_jobs))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("name", REPARTITIONING_JOBS)
def test_job_recovers_from_lost_shuffle_output(spark, awkward_dir, tiny_budget, name):
    expected = run_sql(awkward_dir, load_sql_definition(name))
    with losing_shuffle_output(spark, every=2) as affected_jobs:
        assert_same_rows(discover_jobs()[name](spark, awkward_dir), expected)
    assert affected_jobs
