"""Exhaustive tests that both malformed-quote checks agree on short synthetic CSV records."""

from itertools import product

import pytest

from firmfold.functions.csv_syntax import (
    has_malformed_quotes,
    split_cells,
    is_partially_parsed,
)
from tests.support import to_multiset, create_df


@pytest.mark.parametrize(("delimiter", "escape"), [(",", '"'), (",", "\\"), ("|", '"')])
def test_partial_parse_check_matches_malformed_quote_check(spark, delimiter, escape):
    alphabet = f'a"\\\n{delimiter}'
    lines = [
        ("".join(chars),)
        for length in range(7)
        for chars in product(alphabet, repeat=length)
    ]
    checks_df = create_df(spark, [*lines, (None,)], "line string").select(
        has_malformed_quotes("line", delimiter, escape).alias("by_match"),
        is_partially_parsed(
            split_cells("line", delimiter, escape), "line", delimiter
        ).alias("by_cells"),
    )
    assert set(to_multiset(checks_df)) == {(True, True), (False, False), (None, None)}
