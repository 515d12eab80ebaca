"""Spark helpers for the corpus operators: text columns, Arrow UDFs, sampling and broadcasts."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from firmfold.llm.arrays import slices_by_size

Kernel = Callable[..., Mapping[str, Any]]

# A kernel's arrays use roughly 30 times as much memory as its input text.
SLICE_BYTES = 1 << 20

_SAMPLE_HASH_RANGE = 1 << 62


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_digest() -> Column:
    """Return a 128-bit digest of the text, for use wherever only equality matters."""
    return unhex(substring(sha2(sanitized_text(), 256), 1, 32))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def annotate(
    docs: DataFrame, kernel: Kernel, schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns in `schema`, computed by `kernel` from the text and `extra_cols`.

    The kernel receives Arrow arrays holding about `SLICE_BYTES` of whole texts and returns arrays
    keyed by column name. All other columns stay in the JVM, and no shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)
    names = output_schema.names

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices_by_size(batch.field(0), SLICE_BYTES):
                columns = kernel(*batch[row_slice].flatten())
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in names], names
                )

    # Mark the UDF nondeterministic, or Spark would inline it into a later filter and run it twice.
    kernel_udf = arrow_udf(apply_kernel, output_schema).asNondeterministic()
    result_col = unique_column_name(docs, "result")
    annotated = docs.withColumn(
        result_col, kernel_udf(struct(sanitized_text(), *extra_cols))
    )
    return annotated.withColumns({name: col(result_col)[name] for name in names}).drop(
        result_col
    )


def bounded_sample(
    rows: DataFrame, limit: int, predicate: Column | None = None
) -> DataFrame:
    """Sample at most `limit` rows by hash, so the result does not depend on partitioning.

    Sampled rows that fail `predicate` are skipped. The scan emits only slightly more than `limit`
    rows, regardless of the number of partitions.
    """
    row_hash = pmod(xxhash64(*rows.columns), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (1.2 * limit + 100) / max(rows.count(), 1))
    sample = rows.filter(row_hash < int(fraction * _SAMPLE_HASH_RANGE))
    return (
        (sample if predicate is None else sample.filter(predicate))
        .orderBy(row_hash)
        .limit(limit)
    )


def sample_texts(docs: DataFrame, limit: int, max_bytes: int) -> DataFrame:
    """Return the `text` column of a `bounded_sample`, skipping texts larger than `max_bytes`."""
    rows = docs.select("doc_id", sanitized_text().alias("text"))
    return bounded_sample(rows, limit, octet_length("text") <= max_bytes).select("text")


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as that value.

    Broadcasts use standard pickle, which only serializes classes by reference.
    """

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
