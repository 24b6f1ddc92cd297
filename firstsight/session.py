"""Spark session setup and scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from firstsight.sources.files import TemporaryFolder

T = TypeVar("T")
R = TypeVar("R")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of patterns, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("firstsight")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under ``spark.checkpoint.dir``.

    The folder is removed when the enclosing ``scratch_scope`` exits. Without one, it is kept for
    the lifetime of the application.
    """
    folder = TemporaryFolder(spark, _shared_folder(spark), purpose)
    if cleanups := _cleanups.get():
        cleanups.callback(folder.remove)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove this context's scratch folders on exit so they do not accumulate in long runs."""
    with ExitStack() as cleanups:
        cleanups.callback(_cleanups.reset, _cleanups.set(cleanups))
        yield


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates lineage and survives executor loss. Unlike ``checkpoint()``, it also allows
    downstream column pruning and gives the optimizer accurate sizes for join planning.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    rows.write.parquet(folder, mode="append", partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(folder)


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one independent Spark action per item concurrently, in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firstsight-"))
    return sc.getCheckpointDir()
