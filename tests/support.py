"""Shared test helpers: table builders, row comparisons and reference text algorithms."""

import unicodedata
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmfold.sources.catalog import (
    COMMON_COLUMNS,
    split_by_source,
    build_string_schema,
)
from firmfold.sources.tables import SCHEMAS


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts and a Spark schema. Missing keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def create_sources(spark, **rows_by_tag):
    """Build source DataFrames with the common schema from dicts, e.g. `GG=[{"name": "A"}]`."""
    rows = [row | {"src": tag} for tag, rows in rows_by_tag.items() for row in rows]
    schema = build_string_schema(["src", *COMMON_COLUMNS, "phone_country_code"])
    return split_by_source(create_df(spark, rows, schema))


def write_tables(data_dir, **tables):
    """Write all tables to `data_dir` as Parquet, leaving unspecified tables empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_file(path, *lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return conn.sql(query).to_arrow_table()


def to_multiset(rows, *columns):
    """Convert a DataFrame or Arrow table to a multiset of tuples, rounding floats to 9 decimals."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    values = [table[column].to_pylist() for column in columns or table.column_names]
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in zip(*values, strict=True)
    )


def assert_same_rows(actual, expected):
    assert actual.columns == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration within a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def get_final_plan(rows):
    """Execute the DataFrame and return its physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def shuffled(rows, metric="shuffleRecordsWritten"):
    """Execute the DataFrame and return `metric` for each shuffle. `dataSize` is in bytes."""

    def iter_shuffle_metrics(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            yield from iter_shuffle_metrics(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from iter_shuffle_metrics(node.plan())
        elif name == "Exchange":
            yield node.metrics().apply(metric).value()
        for i in range(children.size()):
            yield from iter_shuffle_metrics(children.apply(i))

    rows.collect()
    return list(iter_shuffle_metrics(rows._jdf.queryExecution().executedPlan()))


def reference_token_form(text):
    chars = (
        c if c == "_" or unicodedata.category(c)[0] in "LN" else " " for c in text or ""
    )
    return " ".join(sorted(token.lower() for token in "".join(chars).split()))


def reference_lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
    return row[-1]


def reference_form_score(a, b):
    short, long = sorted((a or "", b or ""), key=len)
    n = len(short)
    max_lcs = max(
        reference_lcs(short, long[start : start + n])
        for start in range(len(long) - n + 1)
    )
    return (200 * max_lcs + n) // (2 * n) if n else 0


def reference_similarity(a, b):
    return reference_form_score(reference_token_form(a), reference_token_form(b))


def reference_typo_variants(text):
    if text is None or len(text) < 3:
        return {text} - {None}
    return {text[:i] + text[i + 1 :] for i in range(len(text) + 1)}
