"""Repartitioning that scales the partition count with input size to keep per-task load steady.

Spark sizes tasks by compressed bytes, but a transaction takes a few bytes on disk and over a
hundred in a task's hash tables. With nearly unique keys, a plain ``groupBy`` holds most of a file
split in memory, and then most of a coalesced shuffle partition.
"""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Target on-disk bytes per task: about a million transactions in Parquet.
TASK_BYTES = 4 * 2**20

# Beyond this, shuffle blocks get too small, and it is cheaper to let tasks grow and spill.
MAX_TASKS = 20_000

# Maximum multiple of TASK_BYTES that a task may process to stay within the shuffle bypass merge
# threshold. Up to this factor it uses less memory than a scan task buffering a whole file split.
MAX_STRETCH = 8


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate total source table size from plan statistics, ignoring tables of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(size for size in sizes if size < default_size)


def _estimate_partition_count(rows: DataFrame) -> int:
    """Allow one partition per ``TASK_BYTES``, or fewer if that enables a bypass merge shuffle.

    Up to the bypass merge threshold, Spark streams rows directly to shuffle files. Above it,
    each map task first sorts all its rows in memory.
    """
    num_partitions = math.ceil(_estimate_source_bytes(rows) / TASK_BYTES)
    threshold = int(
        rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if num_partitions <= threshold * MAX_STRETCH:
        num_partitions = min(num_partitions, threshold)
    return min(num_partitions, MAX_TASKS)


def spread(rows: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the source table size.

    Inputs that fit in one task or have unknown size are returned unchanged. For the small side of
    a join, pass the large side as ``like``, or Spark may use the smaller partition count for both.
    """
    num_partitions = _estimate_partition_count(rows if like is None else like)
    if num_partitions <= 1:
        return rows
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def group_by_high_cardinality(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by high-cardinality keys, repartitioning with ``spread`` before any aggregation.

    All rows for a key go to one task, so never use this with the customer as the only key.
    """
    return spread(rows, *keys).groupBy(*keys)


def group_by_skewed(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by high-cardinality keys that may be heavily skewed.

    Rows are repartitioned by key, salted with the input partition id. Partial aggregation is then
    as effective as it would be during the scan, but no task holds the groups of a whole file split.
    """
    salted_df = rows.withColumn("_reader", F.spark_partition_id())
    return spread(salted_df, *keys, "_reader").groupBy(*keys)
