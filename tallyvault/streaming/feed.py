"""Deduplicate and ingest the transaction feed, which has unordered, at-least-once delivery."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyvault.functions.dates import month_label
from tallyvault.operators.accounts import REQUIRED_COLUMNS, get_valid_transactions
from tallyvault.sources.schemas import FEED
from tallyvault.sources.store import Change, Store, get_quarantine_name
from tallyvault.streaming.runner import start_transactional_query

LANDED = "landed_transactions"


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``txn_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark and state is never evicted.
    The state holds one key per transaction, is evenly partitioned by ID, and is stored on disk.
    """

    # Streaming dropDuplicates has no map-side combine, so a source repeating one message would
    # overload one task. As a nested function, this doesn't need tallyvault on the executors.
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["txn_id"], return_index=True)
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_arrow_batches, feed.schema).dropDuplicates(
        ["txn_id"]
    )


def counted_feed(feed: DataFrame) -> DataFrame:
    """Return valid, deduplicated transactions with the signed amount as ``net``."""
    return deduplicate_feed(get_valid_transactions(feed))


def start_landing(
    feed: DataFrame, store: Store, trigger: dict | None = None
) -> StreamingQuery:
    """Deduplicate the feed, append valid transactions to ``LANDED``, and quarantine the rest."""
    null_errors = [
        F.when(F.col(name).isNull(), f"{name}: null") for name in REQUIRED_COLUMNS
    ]
    validated_df = deduplicate_feed(feed).withColumn(
        "reason", F.concat_ws("; ", *null_errors)
    )

    def write_batch(batch: DataFrame, change: Change) -> None:
        is_valid = F.col("reason") == ""
        valid_df = batch.filter(is_valid).withColumn(
            "txn_month", month_label("txn_date")
        )
        batch.persist()
        try:
            change.append(LANDED, valid_df.drop("reason"))
            change.append(get_quarantine_name(FEED), batch.filter(~is_valid))
        finally:
            batch.unpersist()

    return start_transactional_query(
        validated_df, store, "landing", write_batch, trigger=trigger
    )
