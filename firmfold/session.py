"""SparkSession defaults and library-specific tuning settings."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

TASK_BUDGET = "spark.firmfold.taskBudget"
BROADCAST_BYTES = "spark.firmfold.broadcastBytes"
TABLE_PARTS = "spark.firmfold.tableParts"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLED_ROW_BYTES = 32
_MIN_TASK_BUDGET = 10_000
_MAX_TASK_BYTES = 256 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which halves the speed of wide text projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming and incremental jobs reuse the same few hundred generated classes in every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep state for every key, which is too much to hold on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the tuned defaults, overridden by `settings`."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("firmfold").config(map=options).getOrCreate()


def get_task_budget(spark: SparkSession) -> int:
    """Return the maximum rows, or row pairs, that a key may have in one task before it is split.

    The default is derived from the AQE advisory partition size. Spark's default of 64 MiB gives
    about two million.
    """
    partition_bytes = _parse_bytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    default = max(partition_bytes // _SHUFFLED_ROW_BYTES, _MIN_TASK_BUDGET)
    return int(spark.conf.get(TASK_BUDGET, str(default)))


def get_shuffle_partitions(spark: SparkSession, size_bytes: int = 0) -> int:
    """Return the configured shuffle partition count, increased if needed for `size_bytes`."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, math.ceil(size_bytes / _MAX_TASK_BYTES))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured table size, in bytes, for the library's broadcast hints."""
    return _parse_bytes(spark.conf.get(BROADCAST_BYTES, "32m"))


def get_table_bucket_count(spark: SparkSession) -> int:
    """Return the number of hash buckets for a new keyed table."""
    return int(spark.conf.get(TABLE_PARTS, "16"))


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes."""
    return _parse_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))


def _parse_bytes(setting: str) -> int:
    """Parse a Spark size string, such as '64m' or '67108864b', into bytes."""
    size_match = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting.strip().lower())
    if not size_match:
        raise ValueError(f"Not a size: {setting!r}")
    return int(size_match[1]) * 1024 ** "bkmgtp".index(size_match[2] or "b")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each query within this context.

    Otherwise, shuffle files remain until the application runs garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `action` to each item using `run_concurrently`, and return results keyed by item."""
    actions = {item: partial(action, item) for item in items}
    return dict(zip(actions, run_concurrently(spark, *actions.values()), strict=True))
