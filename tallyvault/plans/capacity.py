"""Capacity planning jobs that report storage requirements by node and by customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyvault.operators import customers, placement, reallocation
from tallyvault.plans import sql
from tallyvault.sources.tables import read_ledger, read_stays, replace_report


def transactions_with_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the customer's assigned node as of the transaction date."""
    ledger = read_ledger(spark, data_dir)
    return placement.join_transactions_to_nodes(ledger, read_stays(spark, data_dir))


TRANSACTIONS_WITH_NODE_SQL = f"""
WITH ledger AS (SELECT *, txn_date AS day FROM customer_transactions)
SELECT * EXCLUDE (day) FROM ledger LEFT JOIN {sql.build_active_stays_sql("ledger")} USING (customer_id, day)
"""


def node_peak_storage(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute each node's monthly peak storage under real-time allocation."""
    ledger = read_ledger(spark, data_dir)
    return placement.node_peak_storage(ledger, read_stays(spark, data_dir), as_of=as_of)


NODE_PEAK_STORAGE_SQL = f"""
WITH {sql.DAILY_BALANCES},
loads AS (
    SELECT txn_month, region_id, node_id, day, sum(storage)::BIGINT AS storage
    FROM daily LEFT JOIN {sql.build_active_stays_sql("daily")} USING (customer_id, day) GROUP BY ALL)
SELECT txn_month, region_id, node_id, max(storage) AS peak_storage,
    first(day ORDER BY storage DESC, day) AS peak_date
FROM loads GROUP BY ALL
"""


def node_failure_impact(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute the customers and storage each node would fail over to the rest of its region."""
    ledger = read_ledger(spark, data_dir)
    return placement.node_failure_impact(ledger, read_stays(spark, data_dir), as_of)


_EVERYONE_DAILY = (
    "(SELECT * FROM (SELECT DISTINCT customer_id FROM customer_nodes), days)"
)

NODE_FAILURE_IMPACT_SQL = f"""
WITH {sql.DAILY_BALANCES},
days AS (SELECT DISTINCT day FROM daily),
nodes AS (
    SELECT DISTINCT region_id, node_id FROM customer_nodes
    WHERE {sql.IS_COMPLETE_PLACEMENT} AND start_date <= {sql.END_OR_OPEN}),
loads AS (
    SELECT day, region_id, node_id, count(customer_id) AS customers,
        coalesce(sum(storage), 0)::BIGINT AS storage
    FROM (FROM days, nodes) LEFT JOIN {sql.build_active_stays_sql(_EVERYONE_DAILY)} USING (day, region_id, node_id)
    LEFT JOIN daily USING (customer_id, day) GROUP BY ALL)
SELECT day AS failure_date, region_id, node_id, customers, storage, other_nodes,
    customers / nullif(other_nodes, 0) AS customers_per_node,
    storage / nullif(other_nodes, 0) AS storage_per_node,
    fullest_node, most + storage_per_node AS fullest_storage_after
FROM (
    SELECT lost.*, count(other.node_id) AS other_nodes, max(other.storage) AS most,
        first(other.node_id ORDER BY other.storage DESC, other.node_id) AS fullest_node
    FROM loads lost LEFT JOIN loads other
        ON other.day = lost.day AND other.region_id = lost.region_id
        AND other.node_id <> lost.node_id
    GROUP BY ALL)
"""


def plan_reallocation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Write a random, balanced plan that moves each customer to another node in their region."""
    ledger = read_ledger(spark, data_dir)
    stays = read_stays(spark, data_dir)
    plan = reallocation.plan_reallocation(ledger, stays, seed)
    return replace_report(plan, out_dir, "reallocation_plan")


def month_end_storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up month-end storage (the basis for option 1) to node, region and bank level."""
    ledger = read_ledger(spark, data_dir)
    return placement.month_end_storage_rollup(ledger, read_stays(spark, data_dir))


MONTH_END_STORAGE_ROLLUP_SQL = f"""
WITH {sql.MONTH_ENDS}
SELECT txn_month,
    CASE grouping(region_id, node_id) WHEN 0 THEN 'node' WHEN 1 THEN 'region' ELSE 'bank' END
        AS grain,
    region_id, node_id, count(*) AS customers, sum(storage)::BIGINT AS data_needed
FROM month_ends LEFT JOIN {sql.build_active_stays_sql("month_ends")} USING (customer_id, day)
GROUP BY txn_month, ROLLUP (region_id, node_id)
"""


def reallocation_data_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly data volume transferred between nodes by reallocations."""
    stays = read_stays(spark, data_dir)
    return reallocation.reallocation_data_moved(stays, read_ledger(spark, data_dir))


REALLOCATION_DATA_MOVED_SQL = f"""
WITH {sql.POSTINGS}, {sql.ARRIVALS},
carried AS (
    SELECT *, (
        SELECT greatest(coalesce(sum(net), 0), 0) FROM postings
        WHERE postings.customer_id = arrivals.customer_id AND txn_date < start_date) AS storage
    FROM arrivals WHERE region_id <> from_region OR node_id <> from_node)
SELECT strftime(start_date, '%Y-%m') AS move_month, from_region, from_node,
    region_id AS to_region, node_id AS to_node, count(*) AS moves,
    sum(storage)::BIGINT AS data_moved
FROM carried GROUP BY ALL
"""


def top_storage_customers(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return the top ten customers by month-end storage for each month."""
    return customers.top_storage_customers(read_ledger(spark, data_dir), as_of=as_of)


TOP_STORAGE_CUSTOMERS_SQL = f"""
WITH {sql.MONTH_ENDS}
SELECT txn_month,
    (row_number() OVER (PARTITION BY txn_month ORDER BY storage DESC, customer_id))::INT AS rank_no,
    customer_id, storage AS data_needed,
    storage / sum(storage) OVER (PARTITION BY txn_month) AS storage_share
FROM month_ends WHERE storage > 0 QUALIFY rank_no <= 10
"""


def storage_concentration(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute the month-end storage distribution by customer decile, for sizing storage tiers."""
    return customers.storage_concentration(read_ledger(spark, data_dir), as_of=as_of)


STORAGE_CONCENTRATION_SQL = f"""
WITH {sql.MONTH_ENDS},
placed AS (
    SELECT *, (10 * (row_number() OVER (PARTITION BY txn_month ORDER BY storage) - 1)
        // count(*) OVER (PARTITION BY txn_month) + 1)::INT AS decile
    FROM month_ends)
SELECT txn_month, decile, count(*) AS customers, min(storage) AS min_storage,
    max(storage) AS max_storage, sum(storage)::BIGINT AS data_needed,
    sum(data_needed) OVER (PARTITION BY txn_month ORDER BY decile)
        / nullif(sum(data_needed) OVER (PARTITION BY txn_month), 0) AS cumulative_share
FROM placed GROUP BY txn_month, decile
"""


def customer_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one summary row per customer with their activity, balance and current node."""
    summary = customers.customer_summary(
        read_ledger(spark, data_dir), read_stays(spark, data_dir)
    )
    return replace_report(summary, out_dir, "customer_summary")


CUSTOMER_SUMMARY_SQL = f"""
WITH {sql.POSTINGS},
known AS (
    SELECT customer_id FROM customer_transactions UNION SELECT customer_id FROM customer_nodes),
money AS (
    SELECT customer_id, count(*) AS made, sum(net)::BIGINT AS net,
        min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
    FROM postings GROUP BY ALL),
places AS (
    SELECT customer_id, count(*) AS stays, count(DISTINCT region_id || '/' || node_id) AS nodes
    FROM customer_nodes GROUP BY ALL),
open_stays AS (
    SELECT customer_id, region_id, node_id FROM customer_nodes WHERE {sql.IS_COMPLETE_PLACEMENT} AND {sql.IS_OPEN_STAY}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY start_date DESC, region_id DESC, node_id DESC) = 1)
SELECT customer_id, coalesce(made, 0) AS txn_count, coalesce(net, 0) AS balance, first_txn_date,
    last_txn_date, coalesce(stays, 0) AS stay_count, coalesce(nodes, 0) AS nodes_used,
    region_id, node_id
FROM known LEFT JOIN money USING (customer_id) LEFT JOIN places USING (customer_id)
LEFT JOIN open_stays USING (customer_id)
WHERE customer_id IS NOT NULL
"""
