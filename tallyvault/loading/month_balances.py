"""Incremental updates of the month-end balance table from new and backdated transactions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.dates import txn_month
from tallyvault.operators.accounts import Accounts, get_valid_transactions
from tallyvault.operators.series import explode_by_month
from tallyvault.sources.folders import Scratch
from tallyvault.sources.store import Store

BALANCES = "month_balances"
APPLIED = "applied_transactions"
KEYS = ("customer_id", "month")

# Progress key for the end date of all stored balances, saved as a date ordinal.
_LAST_DAY = "month_balances_last_day"


def _get_latest_month_end(transactions: DataFrame) -> date | None:
    return transactions.agg(F.last_day(F.max("txn_date"))).first()[0]


def initialize_balances(store: Store, ledger: DataFrame) -> None:
    """Create the balance table from the ledger if it does not exist."""
    if store.has(BALANCES):
        return
    end_date = _get_latest_month_end(get_valid_transactions(ledger))
    monthly_df = Accounts(ledger, as_of=end_date).all_months().select(*KEYS, "balance")
    with store.commit() as commit:
        initial_df = monthly_df.withColumn("ledger_balance", F.col("balance"))
        commit.replace(BALANCES, initial_df, lookup="customer_id")
        if end_date:
            commit.progress[_LAST_DAY] = end_date.toordinal()


def apply_increment(store: Store, feed: DataFrame) -> None:
    """Apply each ``txn_id`` exactly once to the balances of its month and all later months.

    Reads only the customers in the increment and upserts only the affected rows. All customers
    get a new row only when a new month begins.
    """
    with Scratch(store.spark) as scratch:
        valid_df = get_valid_transactions(feed).drop("net").distinct()
        new_df = scratch.stage(store.unseen(valid_df, APPLIED, "txn_id"))
        end_date = _get_latest_month_end(new_df)
        if end_date is None:
            return
        ordinal = store.progress(_LAST_DAY)
        stored_end_date = date.fromordinal(ordinal) if ordinal > 0 else end_date
        end_date = max(end_date, stored_end_date)
        with store.commit() as commit:
            commit.upsert(
                BALANCES,
                _compute_changed_balances(store, new_df, stored_end_date, end_date),
                KEYS,
            )
            if not store.has(APPLIED):
                commit.create(APPLIED, "txn_id bigint", lookup="txn_id")
            commit.append(APPLIED, new_df.select("txn_id"))
            commit.progress[_LAST_DAY] = end_date.toordinal()


def _compute_changed_balances(
    store: Store, new_df: DataFrame, stored_end_date: date, end_date: date
) -> DataFrame:
    """Add the increment's monthly deltas to the stored balances and return the affected rows."""
    deltas_df = Accounts(new_df, as_of=end_date).all_months().select(*KEYS, "balance")
    if end_date > stored_end_date:
        deltas_df = deltas_df.unionByName(
            _carry_balances_forward(store, stored_end_date, end_date)
        )
    return (
        store.read(BALANCES, matching=new_df.select("customer_id").distinct())
        .unionByName(
            deltas_df.withColumn("is_touched", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*KEYS)
        .agg(
            F.sum("balance").alias("balance"),
            F.max("ledger_balance").alias("ledger_balance"),
            F.bool_or("is_touched").alias("is_touched"),
        )
        .filter("is_touched")
        .drop("is_touched")
    )


def _carry_balances_forward(
    store: Store, stored_end_date: date, end_date: date
) -> DataFrame:
    latest_df = store.read(BALANCES).filter(
        F.col("month") == stored_end_date.replace(day=1)
    )
    next_month_df = latest_df.select(
        "customer_id", F.add_months("month", 1).alias("month"), "balance"
    )
    return explode_by_month(next_month_df, F.lit(end_date), flows=[])


def split_by_posting_time(feed: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split a feed into ``num_splits`` equal ``posted_at`` intervals; return ``[]`` if empty."""
    min_ts, max_ts = feed.agg(F.min("posted_at"), F.max("posted_at")).first()
    if min_ts is None:
        return []
    starts = [
        (min_ts + (max_ts - min_ts) * index / num_splits).isoformat()
        for index in range(num_splits)
    ]
    predicates = [
        F.col("posted_at") >= F.lit(start).cast("timestamp_ntz") for start in starts
    ]
    return [
        feed.filter(start & ~end)
        for start, end in zip(predicates, [*predicates[1:], F.lit(False)])
    ]


def read_month_balances(store: Store) -> DataFrame:
    """Read the stored balances, with a ``row_state`` relative to the original ledger balance."""
    balance = F.col("balance")
    ledger_balance = F.col("ledger_balance")
    row_state = (
        F.when(ledger_balance.isNull(), "inserted")
        .when(ledger_balance != balance, "updated")
        .otherwise("unchanged")
    )
    return store.read(BALANCES).select(
        "customer_id",
        txn_month(),
        balance.alias("closing_balance"),
        row_state.alias("row_state"),
    )
