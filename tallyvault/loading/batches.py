"""Idempotent batch appends to typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvault.operators.conform import conform_types, get_rejected_rows
from tallyvault.sources.schemas import LEDGER, SCHEMAS
from tallyvault.sources.store import Store, get_quarantine_name

APPENDED_FEED = "appended_feed"


def batch_log_name(table: str) -> str:
    """Return the name of the log table that tracks the batches loaded into ``table``."""
    return f"{table}_batches"


def append_batches(
    store: Store, table: str, staged_df: DataFrame, initial_df: DataFrame
) -> None:
    """Append the valid rows of each new ``batch_name`` and quarantine the invalid ones.

    If the table does not exist, it is seeded from ``initial_df``. Valid rows, rejected rows and
    the batch log are committed together, so each batch loads atomically.
    """
    new_df = store.unseen(staged_df, batch_log_name(table), "batch_name")
    valid_df = conform_types(new_df, SCHEMAS[table])
    if not store.has(table):
        valid_df = initial_df.unionByName(valid_df)
    elif new_df.isEmpty():
        return
    with store.commit() as commit:
        commit.append_all(
            {
                table: valid_df,
                get_quarantine_name(table): get_rejected_rows(new_df, SCHEMAS[table]),
                batch_log_name(table): new_df.groupBy("batch_name").agg(
                    F.count("*").alias("row_count")
                ),
            }
        )


def append_feed(store: Store, feed: DataFrame, initial_df: DataFrame) -> None:
    """Append one ledger row for each new ``txn_id``, with its values unchanged.

    If the ledger does not exist, it is seeded from ``initial_df``.
    """
    new_df = store.unseen(feed.distinct(), APPENDED_FEED, "txn_id")
    if store.has(LEDGER) and new_df.isEmpty():
        return
    with store.commit() as commit:
        appended_df = commit.append(APPENDED_FEED, new_df).select(SCHEMAS[LEDGER].names)
        commit.append(
            LEDGER,
            appended_df if store.has(LEDGER) else initial_df.unionByName(appended_df),
        )
