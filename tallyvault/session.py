"""Build a SparkSession and run Spark actions on it concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE convert sort-merge joins to hash joins when build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs and micro-batches reuse generated code; the default of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For local mode, where tables are a few small files and every file operation spawns a process.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Return a session with ``SETTINGS``; set resources via ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyvault").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=settings or {}).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions before returning or raising. Each inherits the caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
