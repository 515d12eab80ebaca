"""Tests that sketch estimates stay within error bounds, even on inputs beyond sketch capacity."""

import random
import re
from collections import Counter

import pytest

from firmfold.plans.quality.sketches import (
    JOIN_ATTRIBUTES,
    approx_column_cardinality,
    approx_hot_keys,
    approx_source_overlap,
)
from firmfold.sources.catalog import SOURCE_SPECS
from tests.support import read_table_rows, write_tables


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    rng = random.Random(0)

    def generate_row(spec):
        number = (
            int(rng.paretovariate(0.6)) if rng.random() < 0.3 else rng.randrange(90_000)
        )
        values = {
            "domain": f"D{number}.example",
            "name": f"é{number}",
            "phone": f"+{number}",
        }
        return {
            name: values.get(spec.common_names.get(name, name)) for name in spec.columns
        }

    tables = {
        spec.table: [generate_row(spec) for _ in range(70_000)] for spec in SOURCE_SPECS
    }
    return write_tables(tmp_path_factory.mktemp("wide"), **tables)


@pytest.fixture(scope="module", params=["wide_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def counts(data_dir):
    """Return exact value counts by (source, column), under both raw and common column names."""
    counts_by_column = {}
    for spec in SOURCE_SPECS:
        rows = read_table_rows(data_dir, spec.table)
        for column in spec.columns:
            value_counts = Counter(row[column] for row in rows)
            counts_by_column[spec.tag, column] = value_counts
            counts_by_column[spec.tag, spec.common_names.get(column, column)] = (
                value_counts
            )
    return counts_by_column


def test_cardinality_estimates_are_within_tolerance(spark, data_dir, counts):
    profile = approx_column_cardinality(spark, data_dir).collect()
    assert len(profile) == 42
    for src, column, null_count, estimate in profile:
        distinct_count = len(counts[src, column].keys() - {None})
        assert null_count == counts[src, column][None]
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_overlap_estimates_are_within_tolerance(spark, data_dir, counts):
    def get_normalized_values(src, attribute):
        values = counts[src, attribute].keys() - {None}
        normalized = {
            re.sub("[^0-9]", "", v) if attribute == "phone" else v.lower()
            for v in values
        }
        return normalized - {""}

    overlaps = approx_source_overlap(spark, data_dir).collect()
    assert len(overlaps) == 9
    for left, right, attribute, union_size, intersection_size in overlaps:
        a = get_normalized_values(left, attribute)
        b = get_normalized_values(right, attribute)
        assert max(
            abs(union_size - len(a | b)), abs(intersection_size - len(a & b))
        ) <= 0.05 * len(a | b)
        assert 0 <= intersection_size <= union_size


def test_hot_keys_are_detected_within_tolerance(spark, data_dir, counts):
    reported = {row[:3]: row[3:] for row in approx_hot_keys(spark, data_dir).collect()}
    for (src, attribute, value), (estimate, row_count) in reported.items():
        exact_counts = counts[src, attribute]
        assert value is not None and row_count == exact_counts.total()
        assert (
            exact_counts[value]
            >= 0.0025 * row_count
            >= abs(estimate - exact_counts[value])
        )
    for spec in SOURCE_SPECS:
        for attribute in JOIN_ATTRIBUTES:
            exact_counts = counts[spec.tag, attribute]
            threshold = 0.005 * exact_counts.total()
            hot_keys = {
                value for value, count in exact_counts.items() if count >= threshold
            } - {None}
            assert all((spec.tag, attribute, value) in reported for value in hot_keys)
