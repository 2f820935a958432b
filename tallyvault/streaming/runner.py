"""Read a directory as a stream and apply each micro-batch to a ``Store`` exactly once."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyvault.session import is_local
from tallyvault.sources.schemas import SCHEMAS
from tallyvault.sources.store import Change, Store

MAX_BATCH_BYTES = 16 * 2**30

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# State has one key per customer or transaction, too many for the heap. RocksDB keeps it on disk,
# and each batch checkpoints only its changes. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


def read_file_stream(
    spark: SparkSession, path: str, table: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema.

    Each micro-batch reads files totalling at most ``batch_bytes``, but always at least one file.
    """
    # By default, Spark skips files more than a week older than the newest file.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)


def start_transactional_query(
    stream: DataFrame,
    store: Store,
    job: str,
    process_batch: Callable[[DataFrame, Change], object],
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, with one commit per batch.

    Spark replays a batch if the query stops between the sink write and the checkpoint. Each commit
    records the batch ID, so a replay is detected and leaves the tables unchanged. The checkpoint
    is kept in the store, so restarting the job on the same store resumes it.
    """
    batch_id_key = f"{job}_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id < store.progress(batch_id_key):
            raise RuntimeError(
                f"the checkpoint of {job} is older than its tables in {store.path}"
            )
        if batch_id == store.progress(batch_id_key):
            # Spark's state store only advances if the replayed batch is fully evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit() as change:
            process_batch(batch, change)
            change.progress[batch_id_key] = batch_id

    sc = store.spark.sparkContext
    settings = dict(STATE_SETTINGS)
    if is_local(sc.master):
        # Streams don't coalesce small partitions; each of the default 200 would open a database.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _QUERY_START_LOCK, _temporary_conf_defaults(store.spark, settings):
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .option("checkpointLocation", f"{store.path}/_checkpoints/{job}")
            .trigger(**(trigger or AVAILABLE_NOW_TRIGGER))
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A query copies the session config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
