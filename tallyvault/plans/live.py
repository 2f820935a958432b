"""Jobs that replay stored tables through the streaming queries and return their output tables.

Each job processes all input in several micro-batches and stops. When rerun with the same
``out_dir``, it resumes from its checkpoint and processes rows added since the last run. To
consume a live source instead, pass it to the ``start_`` functions in ``tallyvault.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyvault.functions.money import ANNUAL_RATE
from tallyvault.plans import sql
from tallyvault.sources.schemas import FEED, LEDGER, MOVES
from tallyvault.sources.store import Store
from tallyvault.sources.tables import read_ledger, read_stays
from tallyvault.streaming import (
    customers,
    feed,
    hourly,
    interest,
    node_storage,
    overdrafts,
    trailing_average,
)
from tallyvault.streaming.replay import replay_table


def allocation_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each customer's balance and storage allocation as transactions arrive (option 3)."""
    store = Store(spark, out_dir)
    customers.start_allocation(
        replay_table(store, data_dir, LEDGER), store
    ).awaitTermination()
    return store.read(customers.ALLOCATIONS)


ALLOCATION_STREAM_SQL = f"""
WITH {sql.POSTINGS}
SELECT customer_id, sum(net)::BIGINT AS balance, greatest(balance, 0) AS data_needed
FROM postings GROUP BY customer_id
"""


def stream_trailing_average(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's trailing 30-day mean balance and storage allocation (option 2)."""
    store = Store(spark, out_dir)
    ledger_stream = replay_table(store, data_dir, LEDGER)
    trailing_average.start_trailing_average(ledger_stream, store).awaitTermination()
    return store.read(trailing_average.AVERAGES)


STREAM_TRAILING_AVERAGE_SQL = f"""
WITH {sql.DAILY_BALANCES}
SELECT customer_id, (SELECT max(txn_date) FROM postings) AS as_of,
    {sql.round_quotient("sum(balance)", "30", 2)} AS average_balance,
    {sql.round_quotient("greatest(sum(balance), 0)", "30", 2)} AS data_needed
FROM daily WHERE (SELECT max(txn_date) FROM postings) - day BETWEEN 0 AND 29 GROUP BY customer_id
"""


def stream_feed_to_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the feed as ledger rows exactly once, handling redelivered and late records."""
    store = Store(spark, out_dir)
    feed.start_landing(replay_table(store, data_dir, FEED), store).awaitTermination()
    return store.read(feed.LANDED)


STREAM_FEED_TO_LEDGER_SQL = f"""
SELECT DISTINCT *, {sql.MONTH} AS txn_month FROM transaction_feed WHERE {sql.IS_COMPLETE_TRANSACTION}
"""


def stream_current_node(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a lookup table of each customer's current node."""
    store = Store(spark, out_dir)
    customers.start_node_directory(
        replay_table(store, data_dir, MOVES), store
    ).awaitTermination()
    return store.read(customers.NODE_DIRECTORY)


STREAM_CURRENT_NODE_SQL = f"""
SELECT customer_id, region_id, node_id, start_date, move_id FROM node_moves WHERE {sql.IS_COMPLETE_PLACEMENT}
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY start_date DESC, issued_at DESC, move_id DESC) = 1
"""


def stream_node_storage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain storage totals per node from the transaction and reallocation feeds."""
    store = Store(spark, out_dir)
    node_storage.start_node_storage(
        replay_table(store, data_dir, FEED),
        replay_table(store, data_dir, MOVES),
        read_ledger(spark, data_dir),
        read_stays(spark, data_dir),
        store,
    ).awaitTermination()
    return store.read(node_storage.NODE_TOTALS)


STREAM_NODE_STORAGE_SQL = f"""
WITH {sql.POSTINGS}, {sql.FEED_POSTINGS},
storage AS (
    SELECT customer_id, greatest(sum(net), 0) AS storage
    FROM (FROM postings UNION ALL BY NAME FROM feed) GROUP BY ALL),
placements AS (
    SELECT customer_id, region_id, node_id
    FROM (FROM customer_nodes UNION ALL BY NAME FROM node_moves) WHERE {sql.IS_COMPLETE_PLACEMENT}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY start_date DESC, issued_at DESC NULLS LAST, move_id DESC, region_id DESC,
            node_id DESC) = 1)
SELECT region_id, node_id, count(*) AS customers, sum(storage)::BIGINT AS data_needed
FROM storage LEFT JOIN placements USING (customer_id) GROUP BY ALL
"""


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the feed into hourly volume, net flow and backdated posting counts per region."""
    store = Store(spark, out_dir)
    stays = read_stays(spark, data_dir)
    hourly.start_hourly_activity(
        replay_table(store, data_dir, FEED), stays, store
    ).awaitTermination()
    return store.read(hourly.HOURLY_ACTIVITY)


STREAM_HOURLY_ACTIVITY_SQL = f"""
WITH {sql.FEED_POSTINGS}, {sql.LATEST_REGIONS}
SELECT date_trunc('hour', posted_at) AS hour_start, region_id, count(*) AS txn_count,
    sum(net)::BIGINT AS net_flow, count(*) FILTER (txn_date < posted_at::DATE) AS backdated_count
FROM feed LEFT JOIN homes USING (customer_id) GROUP BY ALL
"""


def stream_overdraft_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a customer goes overdrawn (losing their storage) or recovers."""
    store = Store(spark, out_dir)
    ledger = read_ledger(spark, data_dir)
    feed_stream = replay_table(store, data_dir, FEED)
    overdrafts.start_overdraft_alerts(feed_stream, ledger, store).awaitTermination()
    return overdrafts.read_alerts(store)


STREAM_OVERDRAFT_ALERTS_SQL = f"""
WITH {sql.POSTINGS}, {sql.FEED_POSTINGS},
applied AS (
    SELECT *, (coalesce(opening, 0)
        + sum(net) OVER (PARTITION BY customer_id ORDER BY posted_at, txn_id))::BIGINT AS balance
    FROM feed
    LEFT JOIN (SELECT customer_id, sum(net) AS opening FROM postings GROUP BY ALL)
        USING (customer_id))
SELECT txn_id, customer_id, posted_at, if(balance < 0, 'overdrawn', 'recovered') AS alert, balance
FROM applied WHERE (balance < 0) <> (balance - net < 0)
"""


def stream_interest_accrual(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Maintain monthly accruals per customer (interest option), restating for backdated rows."""
    store = Store(spark, out_dir)
    ledger = read_ledger(spark, data_dir)
    interest.start_interest_accrual(
        replay_table(store, data_dir, FEED), ledger, store
    ).awaitTermination()
    return interest.read_accruals(store, rate)


STREAM_INTEREST_ACCRUAL_SQL = f"""
WITH {sql.POSTINGS}, {sql.FEED_POSTINGS},
nets AS (
    SELECT customer_id, txn_date AS day, sum(net) AS net, sum(booked) AS booked
    FROM (SELECT *, net AS booked FROM postings UNION ALL BY NAME SELECT *, 0 AS booked FROM feed)
    GROUP BY ALL),
days AS (
    SELECT customer_id, day, day <= (SELECT max(day) FROM nets) AS has_passed,
        greatest(sum(net) OVER by_day, 0) AS storage, greatest(sum(booked) OVER by_day, 0) AS was
    FROM (
        SELECT customer_id, unnest(generate_series(
            min(day), (SELECT last_day(max(day)) FROM nets), INTERVAL 1 DAY))::DATE AS day
        FROM nets GROUP BY customer_id)
    LEFT JOIN nets USING (customer_id, day)
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY day))
SELECT customer_id, strftime(day, '%Y-%m') AS txn_month, 6 * sum(storage) / 36500 AS interest,
    6 * sum(storage - was) / 36500 AS revision,
    6 * sum(sum(storage) FILTER (has_passed)) OVER (PARTITION BY customer_id ORDER BY txn_month)
        / 36500 AS accrued
FROM days GROUP BY customer_id, txn_month
"""
