"""Streaming version of option 2: each customer's trailing 30-day average balance."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyvault.functions.dates import days_inclusive
from tallyvault.functions.money import floor_at_zero, rounded_ratio
from tallyvault.operators.accounts import Accounts
from tallyvault.operators.calendar_balances import WINDOW_DAYS
from tallyvault.sources.store import Change, Store
from tallyvault.streaming.runner import start_transactional_query

AVERAGES = "trailing_averages"
WINDOW_FLOWS = "trailing_flows"

# Progress key for the latest transaction date across all customers, stored as a date ordinal.
_AS_OF_KEY = "trailing_as_of"


def start_trailing_average(
    ledger: DataFrame,
    store: Store,
    window_days: int = WINDOW_DAYS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain ``AVERAGES`` for the window ending on the latest transaction date.

    The window only moves forward, and earlier flows are rolled up into its first day, so
    ``WINDOW_FLOWS`` needs at most one row per customer and window day, even with late data.
    A batch that advances the date recomputes all customers; other batches recompute only the
    customers they contain.
    """
    if not store.has(AVERAGES):
        with store.commit() as change:
            change.create(WINDOW_FLOWS, "customer_id bigint, day date, net bigint")
            change.create(
                AVERAGES,
                "customer_id bigint, as_of date, average_balance double, data_needed double",
            )
    postings = Accounts(ledger).postings.select("customer_id", "day", "net")
    return start_transactional_query(
        postings, store, AVERAGES, partial(_apply_batch, window_days), trigger=trigger
    )


def _apply_batch(window_days: int, batch: DataFrame, change: Change) -> None:
    store = change.store
    latest_day = batch.agg(F.max("day")).first()[0]
    if latest_day is None:
        return
    as_of = date.fromordinal(max(latest_day.toordinal(), store.progress(_AS_OF_KEY)))

    def roll_up_flows(flows: DataFrame) -> DataFrame:
        day = F.greatest("day", F.date_sub(F.lit(as_of), window_days - 1)).alias("day")
        return flows.groupBy("customer_id", day).agg(F.sum("net").alias("net"))

    def compute_averages(flows: DataFrame) -> DataFrame:
        balance_days = F.sum(F.col("net") * days_inclusive("day", F.lit(as_of)))
        return (
            flows.groupBy("customer_id", F.lit(as_of).alias("as_of"))
            .agg(rounded_ratio(balance_days, window_days, 2).alias("average_balance"))
            .withColumn("data_needed", floor_at_zero(F.col("average_balance")))
        )

    stored_flows = store.read(WINDOW_FLOWS)
    if as_of.toordinal() > store.progress(_AS_OF_KEY):
        flows = change.replace(
            WINDOW_FLOWS, roll_up_flows(stored_flows.unionByName(batch)), "customer_id"
        )
        change.replace(AVERAGES, compute_averages(flows))
        change.progress[_AS_OF_KEY] = as_of.toordinal()
    else:
        new_flows = change.append(WINDOW_FLOWS, roll_up_flows(batch))
        prior_flows = store.read(WINDOW_FLOWS, matching=new_flows.select("customer_id"))
        change.upsert(
            AVERAGES,
            compute_averages(prior_flows.unionByName(new_flows)),
            ["customer_id"],
        )
