"""Streaming monthly accruals per customer for the interest option, restated by backdated postings.

Interest is stored as *storage days*, the sum of a customer's daily storage over a month. These are
integers, so the result is independent of arrival order. The rate is applied at read time.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyvault.functions.dates import days_inclusive, month_start, txn_month
from tallyvault.functions.money import (
    ANNUAL_RATE,
    daily_rate,
    floor_at_zero,
    to_wide_decimal,
)
from tallyvault.functions.spread import spread
from tallyvault.functions.windows import customer_window, cumulative_frame
from tallyvault.operators.accounts import Accounts
from tallyvault.operators.series import explode_by_month
from tallyvault.sources.store import Change, Store
from tallyvault.streaming.feed import counted_feed
from tallyvault.streaming.runner import start_transactional_query

ACCRUALS = "interest_accruals"
DAILY_NET_FLOWS = "interest_day_nets"

_KEYS = ("customer_id", "month")

# Progress counter for the latest transaction date across all customers, stored as a date ordinal.
_LATEST_DAY_KEY = "interest_latest_day"

# Placeholder for that date until the first transaction arrives: the earliest loadable date.
_SENTINEL_DATE = date(1000, 1, 1)


def start_interest_accrual(
    feed: DataFrame, ledger: DataFrame, store: Store, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain ``ACCRUALS`` from the feed. The ledger is read only to initialize the store.

    ``DAILY_NET_FLOWS`` holds each customer's daily net flow. A batch uses it to recompute only the
    affected customers, starting from the month of its earliest posting. Other customers get a new
    row only when a new month begins.
    """
    if not store.has(ACCRUALS):
        net_flows = _compute_daily_net_flows(ledger).withColumn(
            "ledger_net", F.col("net")
        )
        with store.commit() as change:
            _store_all_accruals(
                change.replace(DAILY_NET_FLOWS, net_flows, lookup="customer_id"), change
            )
    elif "balance" not in store.read(ACCRUALS).columns:
        # Migrate legacy stores: they hold only closing storage, which loses negative balances.
        with store.commit() as change:
            _store_all_accruals(store.read(DAILY_NET_FLOWS), change)
    return start_transactional_query(
        counted_feed(feed), store, ACCRUALS, _apply_batch, trigger=trigger
    )


def read_accruals(store: Store, annual_rate: float = ANNUAL_RATE) -> DataFrame:
    """Return ``interest``, ``revision`` and cumulative ``accrued`` per customer and month.

    ``interest`` covers the whole month, and ``revision`` is the adjustment due to the feed.
    ``accrued`` stops at the latest transaction date across all customers.
    """

    def compute_interest(storage_days: Column) -> Column:
        return storage_days.cast("double") * float(daily_rate(annual_rate))

    remaining_days = floor_at_zero(
        F.datediff(F.last_day("month"), F.lit(_get_latest_day(store)))
    )
    # Legacy stores hold closing storage instead of the balance; both yield the same interest.
    accruals = store.read(ACCRUALS).withColumnRenamed("storage", "balance")
    return accruals.select(
        "customer_id",
        txn_month(),
        compute_interest(F.col("storage_days")).alias("interest"),
        compute_interest(F.col("storage_days") - F.col("ledger_storage_days")).alias(
            "revision"
        ),
        compute_interest(
            F.col("accrued_days") - _compute_storage() * remaining_days
        ).alias("accrued"),
    )


def _compute_storage(prefix: str = "") -> Column:
    return to_wide_decimal(floor_at_zero(F.col(f"{prefix}balance")))


def _compute_daily_net_flows(transactions: DataFrame) -> DataFrame:
    return Accounts(transactions).day_flows().select("customer_id", "day", "net")


def _get_latest_day(store: Store) -> date:
    return date.fromordinal(
        max(store.progress(_LATEST_DAY_KEY), _SENTINEL_DATE.toordinal())
    )


def _update_latest_day(net_flows: DataFrame, change: Change) -> date:
    """Record and return the latest transaction date across the store and ``net_flows``."""
    latest_day = max(
        net_flows.agg(F.max("day")).first()[0] or _SENTINEL_DATE,
        _get_latest_day(change.store),
    )
    change.progress[_LATEST_DAY_KEY] = latest_day.toordinal()
    return latest_day


def _compute_accruals(
    net_flows: DataFrame, latest_day: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute closing balance, storage days and cumulative storage days per customer and month.

    Months run through ``latest_day``. The ``ledger_`` columns exclude the feed. ``earlier_days``
    holds storage days accrued before ``net_flows``, and ``keep`` lists pass-through columns that
    are constant per customer.
    """
    day_window = customer_window("day")
    prefixes = ("", "ledger_")
    # A day can have one row per batch. All get its closing balance, and all but one span 0 days.
    intervals = net_flows.withColumns(
        {
            f"{prefix}balance": F.sum(f"{prefix}net").over(day_window)
            for prefix in prefixes
        }
        | {"until": F.date_sub(F.lead("day").over(day_window), 1)}
    ).withColumn("month", month_start("day"))
    last_day = F.greatest("day", F.coalesce("until", F.lit(latest_day)))
    days = days_inclusive(
        F.greatest("day", "month"), F.least("until", F.last_day("month"))
    )
    accrued = F.sum(F.col("earlier_days") + F.col("storage_days"))
    return (
        explode_by_month(intervals, last_day, flows=["earlier_days"])
        .groupBy(*_KEYS, *keep)
        .agg(
            *[
                F.max_by(f"{prefix}balance", "day").alias(f"{prefix}balance")
                for prefix in prefixes
            ],
            *[
                F.sum(_compute_storage(prefix) * days).alias(f"{prefix}storage_days")
                for prefix in prefixes
            ],
            F.sum("earlier_days").alias("earlier_days"),
        )
        .withColumn(
            "accrued_days", accrued.over(cumulative_frame(customer_window("month")))
        )
        .drop("earlier_days")
    )


def _store_all_accruals(net_flows: DataFrame, change: Change) -> None:
    history = net_flows.withColumn("earlier_days", F.lit(0))
    change.replace(
        ACCRUALS,
        _compute_accruals(history, _update_latest_day(net_flows, change)),
        lookup="customer_id",
    )


def _forward_fill_accruals(
    closing_accruals: DataFrame, prev_latest_day: date, latest_day: date
) -> DataFrame:
    """Forward-fill the last stored month's accruals over inactive months through ``latest_day``."""
    month_end = F.last_day("month")
    days_in_month = F.dayofmonth(month_end)
    elapsed_days = F.datediff(month_end, F.last_day(F.lit(prev_latest_day)))
    next_month_df = closing_accruals.withColumn("month", F.add_months("month", 1))
    return explode_by_month(next_month_df, F.lit(latest_day), flows=[]).withColumns(
        {
            "storage_days": _compute_storage() * days_in_month,
            "ledger_storage_days": _compute_storage("ledger_") * days_in_month,
            "accrued_days": F.col("accrued_days") + _compute_storage() * elapsed_days,
        }
    )


def _get_flows_to_recompute(
    store: Store, new_flows: DataFrame, prev_latest_day: date
) -> DataFrame:
    """Return new and stored net flows from the first affected month onward.

    Covers the customers in ``new_flows`` and may include others. Earlier months cannot change, so
    the preceding month's closing row summarizes them as an opening balance with ``earlier_days``.
    """
    first_month = month_start(F.least(F.min("day"), F.lit(prev_latest_day)))
    start_date = F.date_from_unix_date(
        F.lit(new_flows.agg(F.unix_date(first_month)).first()[0])
    )
    customers = new_flows.select("customer_id")
    opening_balances = (
        store.read(ACCRUALS, matching=customers, exact=False)
        .filter(F.col("month") == F.add_months(start_date, -1))
        .select(
            "customer_id",
            start_date.alias("day"),
            F.col("balance").alias("net"),
            F.col("ledger_balance").alias("ledger_net"),
            F.col("accrued_days").alias("earlier_days"),
        )
    )
    stored_flows = store.read(DAILY_NET_FLOWS, matching=customers, exact=False).filter(
        F.col("day") >= start_date
    )
    return (
        stored_flows.unionByName(new_flows)
        .withColumn("earlier_days", F.lit(0))
        .unionByName(opening_balances)
    )


def _apply_batch(batch: DataFrame, change: Change) -> None:
    store = change.store
    net_flows = _compute_daily_net_flows(batch).withColumn(
        "ledger_net", F.lit(0).cast("long")
    )
    new_flows = change.append(DAILY_NET_FLOWS, net_flows)
    prev_latest_day = _get_latest_day(store)
    latest_day = _update_latest_day(new_flows, change)
    affected_customers = new_flows.groupBy("customer_id").agg(
        month_start(F.min("day")).alias("revised_from")
    )
    recent_flows = _get_flows_to_recompute(store, new_flows, prev_latest_day)
    # Later per-customer steps reuse this join's shuffle, whose task count scales with table size.
    history = recent_flows.join(
        spread(affected_customers, "customer_id", like=recent_flows), "customer_id"
    )
    updated_accruals = (
        _compute_accruals(history, latest_day, keep=["revised_from"])
        .filter(F.col("month") >= F.least("revised_from", F.lit(prev_latest_day)))
        .drop("revised_from")
    )
    if latest_day.replace(day=1) > prev_latest_day:
        closing_accruals = store.read(ACCRUALS).filter(
            F.col("month") == prev_latest_day.replace(day=1)
        )
        inactive_accruals = closing_accruals.join(
            affected_customers, "customer_id", "left_anti"
        )
        updated_accruals = updated_accruals.unionByName(
            _forward_fill_accruals(inactive_accruals, prev_latest_day, latest_day)
        )
    change.upsert(ACCRUALS, updated_accruals, _KEYS)
