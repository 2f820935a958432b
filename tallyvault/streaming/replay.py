"""Stream a stored table that may have been appended to or rewritten since the last run.

Spark's file source reads whole files and tracks them by path, but a table may be a single file or
be rewritten at any time. Each run therefore copies rows not yet ingested into a staging table (the
*inbox*) as files of bounded size, and streams from there. An append-only directory needs no
staging: read it directly with ``read_file_stream``.
"""

import math
import time
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvault.session import run_concurrently
from tallyvault.sources.folders import Location
from tallyvault.sources.schemas import SCHEMAS, SourceChangedError
from tallyvault.sources.store import Change, Store, get_archive_name
from tallyvault.sources.tables import read_table, table_path
from tallyvault.streaming.runner import MAX_BATCH_BYTES, read_file_stream

REPLAY_BATCHES = 3

# Split large batches across files so that multiple tasks can read them in parallel.
_MAX_FILE_ROWS = 2_000_000


def replay_table(
    store: Store,
    data_dir: str,
    table: str,
    batches: int = REPLAY_BATCHES,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream each row of a table exactly once across all runs on the store.

    Produces about ``batches`` micro-batches, or more if needed to stay within ``batch_bytes``.
    Raises ``SourceChangedError`` if previously ingested rows have been updated or deleted.
    """
    inbox = _ingest_new_rows(
        store, table, _get_source_paths(store.spark, data_dir, table), batches
    )
    # Files rarely fill a batch exactly, so leave some headroom in each batch.
    bytes_per_trigger = min(batch_bytes, math.ceil(store.size(inbox) / (batches - 0.5)))
    stream = read_file_stream(
        store.spark, f"{store.path}/{inbox}/*", table, bytes_per_trigger
    )
    # Exclude orphaned files left by a run that stopped before committing.
    for folder in store.unused_folders(inbox):
        stream = stream.filter(
            ~F.col("_metadata.file_path").contains(folder.rpartition("/")[2])
        )
    return stream


def _get_source_paths(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """Validate a table's schema and return the paths of its files or directories."""
    read_table(spark, data_dir, table)
    source = Store(spark, data_dir)
    if not source.has(table):
        return [table_path(data_dir, table)]
    if source.keys(table):
        raise SourceChangedError(f"table {table} in {data_dir} has had rows replaced")
    source_tables = filter(source.has, (table, get_archive_name(table)))
    return [folder for name in source_tables for folder in source.folders(name)]


def _ingest_new_rows(store: Store, table: str, paths: list[str], batches: int) -> str:
    """Commit new rows together with the source file manifest and return the inbox table name."""
    spark = store.spark
    inbox = f"{table}_inbox"
    manifest = f"{table}_files"
    source_df = spark.read.schema(SCHEMAS[table]).parquet(*paths)
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    files_df = spark.read.format("binaryFile").load(paths).select(*metadata_cols)

    if not store.has(inbox):
        new_df = source_df
    elif store.read(manifest).subtract(files_df).isEmpty():
        new_paths = [
            file.file_path for file in files_df.subtract(store.read(manifest)).collect()
        ]
        if not new_paths:
            return inbox
        new_df = source_df.filter(F.col("_metadata.file_path").isin(new_paths))
    # Source files were rewritten, so finding new rows requires a row-level diff.
    elif store.read(inbox).exceptAll(source_df).isEmpty():
        new_df = source_df.exceptAll(store.read(inbox))
    else:
        raise SourceChangedError(
            f"table {table} has lost or changed rows that {store.path} has taken in; "
            "restore them, or start again with a new output folder"
        )

    def stage_rows(change: Change) -> None:
        rows_per_file = min(math.ceil(new_df.count() / batches), _MAX_FILE_ROWS)
        _set_mtimes_in_name_order(
            change.add_folder(inbox, new_df, maxRecordsPerFile=rows_per_file)
        )

    with store.commit() as change:
        run_concurrently(
            spark,
            [partial(stage_rows, change), partial(change.replace, manifest, files_df)],
        )
    return inbox


def _set_mtimes_in_name_order(staged_df: DataFrame) -> None:
    """Set modification times in file name order to preserve the table's row order.

    Spark streams the oldest file first, and write tasks can finish in any order.
    """
    now_ms = time.time_ns() // 1_000_000
    for age_ms, file in enumerate(sorted(staged_df.inputFiles(), reverse=True)):
        Location(staged_df.sparkSession, unquote(file)).set_modified(now_ms - age_ms)
