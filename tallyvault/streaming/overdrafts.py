"""Streaming alerts for customers who become overdrawn (losing their storage) or recover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyvault.operators.accounts import Accounts
from tallyvault.operators.ranking import with_running_sums
from tallyvault.operators.skew import broadcast_if_small
from tallyvault.sources.folders import Scratch
from tallyvault.sources.store import Change, Store
from tallyvault.streaming.feed import counted_feed
from tallyvault.streaming.runner import start_transactional_query

ALERTS = "overdraft_alerts"
BALANCES = "alert_balances"
POSTINGS = "alert_postings"

_POSTING_KEY_SCHEMA = "txn_id bigint, customer_id bigint, posted_at timestamp_ntz"
_ALERT_KEYS = ("txn_id", "customer_id", "posted_at")
_SORT_KEYS = ("posted_at", "txn_id")


def start_overdraft_alerts(
    feed: DataFrame, ledger: DataFrame, store: Store, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain overdraft alerts by applying the feed to ledger balances in posting order.

    A late row changes all of its customer's subsequent balances, so each batch replays affected
    customers from their earliest new posting and retracts alerts that are no longer valid.
    """
    if not store.has(BALANCES):
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        with store.commit() as change:
            opening_balances = (
                Accounts(ledger)
                .final_balances()
                .withColumn("replayed_from", null_timestamp)
            )
            change.replace(BALANCES, opening_balances, lookup="customer_id")
            change.create(
                POSTINGS,
                f"{_POSTING_KEY_SCHEMA}, posted_on date, net bigint",
                "customer_id",
            )
            change.create(
                ALERTS,
                f"{_POSTING_KEY_SCHEMA}, alert string, balance bigint",
                "customer_id",
            )
    postings = counted_feed(feed).select(
        "txn_id",
        "customer_id",
        "posted_at",
        F.to_date("posted_at").alias("posted_on"),
        "net",
    )
    return start_transactional_query(
        postings, store, ALERTS, _apply_batch, trigger=trigger
    )


def read_alerts(store: Store, customers: DataFrame | None = None) -> DataFrame:
    """Read alerts, optionally filtered by customer, excluding retracted ones (null ``alert``)."""
    return store.read(ALERTS, matching=customers).filter(F.col("alert").isNotNull())


def _apply_batch(batch: DataFrame, change: Change) -> None:
    store = change.store
    new_postings = change.append(POSTINGS, batch)
    first_day = new_postings.agg(F.min("posted_on")).first()[0]
    if first_day is None:
        return
    affected_customers = broadcast_if_small(_update_balances(new_postings, change))

    def filter_to_replay_range(df: DataFrame) -> DataFrame:
        in_replay_range = F.col("posted_at") >= F.col("replayed_from")
        return df.join(affected_customers, "customer_id").filter(in_replay_range)

    # The date predicate lets the scan skip files from earlier days.
    recent_postings = store.read(POSTINGS).filter(F.col("posted_on") >= first_day)
    retractions = filter_to_replay_range(
        read_alerts(store, affected_customers.select("customer_id"))
    ).select(*_ALERT_KEYS)
    with Scratch(store.spark) as scratch:
        alert_updates = (
            _find_zero_crossings(
                filter_to_replay_range(recent_postings.unionByName(new_postings)),
                scratch,
            )
            .unionByName(retractions, allowMissingColumns=True)
            .groupBy(*_ALERT_KEYS)
            .agg(F.max("alert").alias("alert"), F.max("balance").alias("balance"))
        )
        change.upsert(ALERTS, alert_updates, _ALERT_KEYS)


def _update_balances(new_postings: DataFrame, change: Change) -> DataFrame:
    """Upsert and return each affected customer's ``final_balance`` and earliest new posting time."""
    deltas = new_postings.select(
        "customer_id",
        F.col("net").alias("balance"),
        F.col("posted_at").alias("replayed_from"),
    )
    balances = (
        change.store.read(
            BALANCES, matching=new_postings.select("customer_id").distinct()
        )
        .drop("replayed_from")
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.sum("balance").alias("balance"),
            F.min("replayed_from").alias("replayed_from"),
        )
    )
    stored_balances = change.upsert(BALANCES, balances, ["customer_id"])
    return stored_balances.withColumnRenamed("balance", "final_balance")


def _find_zero_crossings(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Find postings where a customer's balance crosses zero, working back from ``final_balance``.

    Nightly jobs post many rows with the same timestamp, so any time bucket can be skewed. Rows are
    range-partitioned instead to split hot accounts, then materialized to keep partition IDs stable.
    """
    partitioned_df = scratch.stage(
        postings.repartitionByRange("customer_id", *_SORT_KEYS).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    balance_before = F.col("final_balance") - F.col("net_total") + F.col("net_before")
    balance_after = balance_before + F.col("net")
    return (
        with_running_sums(
            partitioned_df, ["customer_id"], _SORT_KEYS, ["net"], bands=[F.col("slice")]
        )
        .filter((balance_before < 0) != (balance_after < 0))
        .select(
            "txn_id",
            "customer_id",
            "posted_at",
            F.when(balance_after < 0, "overdrawn")
            .otherwise("recovered")
            .alias("alert"),
            balance_after.alias("balance"),
        )
    )
