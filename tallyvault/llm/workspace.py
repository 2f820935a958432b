"""Scratch space for multi-pass operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvault.llm.rows import literal_table
from tallyvault.sources.folders import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """A scratch directory on shared storage that enables shuffle cleanup in its ``with`` block.

    Once a table is staged, Spark can delete the shuffle files that produced it, so they don't
    accumulate across passes. An explicit cleanup setting on the session takes precedence.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._settings = spark.conf
        self._left_to_us = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None

    def __enter__(self) -> "Workspace":
        if self._left_to_us:
            self._settings.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        if self._left_to_us:
            self._settings.unset(_SHUFFLE_CLEANUP_CONF)
        super().__exit__(*exc_info)

    def numbered(
        self, df: DataFrame, order_by: Sequence[str], index_col: str
    ) -> DataFrame:
        """Stage ``df`` and add a zero-based global row number. ``order_by`` must have no ties.

        Each range partition of the sort numbers its own rows. Only one summary row per partition
        is collected to the driver.
        """
        local_id_cols = {
            "_range": F.spark_partition_id(),
            index_col: F.monotonically_increasing_id(),
        }
        staged = self.stage(df.orderBy(*order_by).withColumns(local_id_cols))
        partition_stats = (
            staged.groupBy("_range").agg(F.min(index_col), F.count("*")).collect()
        )
        offsets, preceding_rows = [], 0
        for partition_id, min_id, row_count in sorted(partition_stats):
            offsets.append({"_range": partition_id, "_shift": preceding_rows - min_id})
            preceding_rows += row_count
        lookup = literal_table(df.sparkSession, offsets, "_range: int, _shift: bigint")
        return staged.join(F.broadcast(lookup), "_range").select(
            *df.columns, (F.col(index_col) + F.col("_shift")).alias(index_col)
        )
