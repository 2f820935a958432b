"""Jobs that analyze customer transaction activity."""

from pyspark.sql import DataFrame, SparkSession

from tallyvault.operators import activity
from tallyvault.plans import sql
from tallyvault.sources.tables import read_ledger


def txn_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and total amount per transaction type."""
    return activity.txn_type_summary(read_ledger(spark, data_dir))


TXN_TYPE_SUMMARY_SQL = """
FROM customer_transactions
SELECT txn_type, count(*) FILTER (customer_id IS NOT NULL) AS number_of_customers,
    sum(txn_amount)::BIGINT AS total_amount
GROUP BY ALL
"""


def txn_type_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count, distinct customer count and total amount per type."""
    return activity.txn_type_unique_customers(read_ledger(spark, data_dir))


TXN_TYPE_UNIQUE_CUSTOMERS_SQL = """
SELECT txn_type, count(*) AS txn_count, count(DISTINCT customer_id) AS customer_count,
    sum(txn_amount)::BIGINT AS total_amount
FROM customer_transactions GROUP BY ALL
"""


def rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 80th and 95th percentile of amounts per type, by percent rank."""
    return activity.amount_percentiles(read_ledger(spark, data_dir))


RANK_PERCENTILES_SQL = """
SELECT txn_type, count(*) AS txn_count,
    max(txn_amount) FILTER (place <= 0.5) AS p50,
    max(txn_amount) FILTER (place <= 0.8) AS p80,
    max(txn_amount) FILTER (place <= 0.95) AS p95
FROM (
    SELECT *, percent_rank() OVER (PARTITION BY txn_type ORDER BY txn_amount) AS place
    FROM customer_transactions WHERE txn_amount IS NOT NULL)
GROUP BY ALL
"""


def avg_customer_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean deposit count and mean total deposit amount per depositing customer."""
    return activity.avg_customer_deposits(read_ledger(spark, data_dir))


AVG_CUSTOMER_DEPOSITS_SQL = f"""
WITH depositors AS (
    SELECT txn_type, customer_id, count(*) AS made, sum(txn_amount) AS paid_in
    FROM customer_transactions GROUP BY ALL HAVING txn_type = 'deposit')
SELECT txn_type, {sql.round_quotient("sum(made)", "count(*)", 4)} AS average_deposit_count,
    {sql.round_quotient("sum(paid_in)", "count(paid_in)", 4)} AS average_deposit_amount
FROM depositors GROUP BY ALL
"""


def signed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each transaction's signed amount under both sign conventions to show where they differ."""
    return activity.signed_transactions(read_ledger(spark, data_dir))


SIGNED_TRANSACTIONS_SQL = f"""
SELECT *, {sql.CREDIT_SIGNED} AS signed_by_credit_list, {sql.DEBIT_SIGNED} AS signed_by_debit_list
FROM customer_transactions
"""


def monthly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deposits, purchases and withdrawals per customer and month, one column per type."""
    return activity.monthly_type_counts(read_ledger(spark, data_dir))


MONTHLY_TYPE_COUNTS_SQL = f"""
SELECT customer_id, {sql.MONTH} AS txn_month,
    count(*) FILTER (txn_type = 'deposit') AS deposit_count,
    count(*) FILTER (txn_type = 'purchase') AS purchase_count,
    count(*) FILTER (txn_type = 'withdrawal') AS withdrawal_count
FROM customer_transactions GROUP BY ALL
"""


def monthly_engaged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per month with at least two deposits and a purchase or withdrawal."""
    return activity.monthly_engaged_customers(read_ledger(spark, data_dir))


MONTHLY_ENGAGED_CUSTOMERS_SQL = f"""
SELECT txn_month, count(customer_id) AS customers_meeting_criteria
FROM ({MONTHLY_TYPE_COUNTS_SQL})
WHERE deposit_count >= 2 AND purchase_count + withdrawal_count > 0 GROUP BY ALL
"""


def customer_base_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return activity.customer_base_growth(read_ledger(spark, data_dir))


CUSTOMER_BASE_GROWTH_SQL = f"""
WITH dated AS (
    SELECT * FROM customer_transactions WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL),
customers AS (
    SELECT min({sql.MONTH}) AS first_month, list(DISTINCT {sql.MONTH}) AS active_in
    FROM dated GROUP BY customer_id),
states AS (
    SELECT txn_month, txn_month = first_month AS is_new,
        list_contains(active_in, txn_month) AS is_active,
        list_contains(active_in, strftime(month - 1, '%Y-%m')) AS was_active
    FROM {sql.build_month_spine("dated")} JOIN customers ON first_month <= txn_month)
SELECT txn_month, count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (is_active AND was_active) AS retained_customers,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returning_customers,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers,
    count(*) AS total_customers
FROM states GROUP BY ALL
"""
