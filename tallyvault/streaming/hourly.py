"""Streaming transaction metrics by hour and region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyvault.functions.dates import truncate_to_hour
from tallyvault.operators.history import get_latest_regions
from tallyvault.sources.folders import Scratch
from tallyvault.sources.store import Change, Store
from tallyvault.streaming.feed import counted_feed
from tallyvault.streaming.runner import start_transactional_query

HOURLY_ACTIVITY = "hourly_activity"
CUSTOMER_REGIONS = "home_regions"

_KEYS = ("hour_start", "region_id")
_METRICS = ("txn_count", "net_flow", "backdated_count")


def start_hourly_activity(
    feed: DataFrame, stays: DataFrame, store: Store, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain transaction counts, net flow and backdated counts in ``HOURLY_ACTIVITY``.

    Late rows update the hour they were posted in. Customer regions are read from ``stays`` only
    once, when the store is initialized.
    """
    if not store.has(HOURLY_ACTIVITY):
        schema = "hour_start timestamp_ntz, region_id int, " + ", ".join(
            f"{name} bigint" for name in _METRICS
        )
        with store.commit() as change:
            change.replace(
                CUSTOMER_REGIONS, get_latest_regions(stays), lookup="customer_id"
            )
            change.create(HOURLY_ACTIVITY, schema)
    return start_transactional_query(
        counted_feed(feed), store, HOURLY_ACTIVITY, _apply_batch, trigger=trigger
    )


def _apply_batch(batch: DataFrame, change: Change) -> None:
    store = change.store
    with Scratch(store.spark) as scratch:
        batch_metrics = scratch.stage(
            batch.groupBy(
                "customer_id", truncate_to_hour(F.col("posted_at")).alias("hour_start")
            ).agg(
                F.count("*").alias("txn_count"),
                F.sum("net").alias("net_flow"),
                F.count_if(F.col("txn_date") < F.to_date("posted_at")).alias(
                    "backdated_count"
                ),
            )
        )
        regions = store.read(
            CUSTOMER_REGIONS, matching=batch_metrics.select("customer_id")
        )
        updated_metrics = (
            batch_metrics.join(regions, "customer_id", "left")
            .drop("customer_id")
            .unionByName(
                store.read(
                    HOURLY_ACTIVITY,
                    matching=batch_metrics.select("hour_start").distinct(),
                )
            )
            .groupBy(*_KEYS)
            .agg(*[F.sum(name).alias(name) for name in _METRICS])
        )
        change.upsert(HOURLY_ACTIVITY, updated_metrics, _KEYS)
