"""Materialise intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from firmfold.session import freeing_shuffles, run_concurrently
from firmfold.sources.files import resolve_hadoop_path

# Staged tables have their own directory so that a retention policy can exclude job outputs.
SCRATCH = "scratch"

_STAGED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_STAGED_INTERMEDIATES: ContextVar[list[DataFrame]] = ContextVar("staged_on_the_way")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A single-machine session without that setting gets a temporary folder. On a cluster
    no such folder is visible to all executors, so the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmfold-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise `frame` and truncate its lineage with a reliable checkpoint."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return frame.checkpoint()


def checkpoint_all(frames: Iterable[DataFrame]) -> list[DataFrame]:
    """Checkpoint multiple DataFrames concurrently."""
    frames = list(frames)
    return run_concurrently(
        frames[0].sparkSession, *(partial(checkpoint, frame) for frame in frames)
    )


def stage(frame: DataFrame) -> DataFrame:
    """Materialise `frame` as a Parquet table in the shared directory.

    Unlike a checkpoint, the table has accurate size statistics. Iterative jobs need these because
    size estimates multiply with every join and soon cost more to compute than the job itself.
    Shuffle files are cleaned up immediately, so chained calls need disk space for only one step.
    """
    spark = frame.sparkSession
    path = make_unique_path(spark, f"{SCRATCH}/stage")
    with freeing_shuffles(spark):
        frame.write.parquet(path, compression="zstd")
    staged_df = spark.read.schema(frame.schema).parquet(path)
    _STAGED_PATHS[staged_df] = path
    _STAGED_INTERMEDIATES.get([]).append(staged_df)
    return staged_df


def release(*frames: DataFrame) -> None:
    """Delete the tables backing DataFrames returned by `stage`, ignoring other DataFrames.

    Released tables must not be read again.
    """
    for frame in frames:
        if path := _STAGED_PATHS.pop(frame, None):
            file_system, hadoop_path = resolve_hadoop_path(frame.sparkSession, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def releasing_stages() -> Iterator[list[DataFrame]]:
    """Track this thread's staged tables in the yielded list, and release its contents on exit."""
    staged_dfs: list[DataFrame] = []
    token = _STAGED_INTERMEDIATES.set(staged_dfs)
    try:
        yield staged_dfs
    finally:
        _STAGED_INTERMEDIATES.reset(token)
        release(*staged_dfs)


def stage_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by `build` and release any intermediate tables it staged."""
    with releasing_stages() as staged_dfs:
        stage(build())
        return staged_dfs.pop()
