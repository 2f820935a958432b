"""Customer balance jobs: activity-based first, then calendar-based."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvault.functions.money import ANNUAL_RATE
from tallyvault.operators import activity_balances, calendar_balances, savings
from tallyvault.operators.activity_balances import GROWTH_THRESHOLD_PCT
from tallyvault.operators.calendar_balances import WINDOW_DAYS
from tallyvault.plans import sql
from tallyvault.sources.tables import read_ledger, replace_report


def monthly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net flow per customer and month, with and without deduplicating amounts."""
    return activity_balances.monthly_net_flow(read_ledger(spark, data_dir))


MONTHLY_NET_FLOW_SQL = f"""
SELECT customer_id, {sql.MONTH} AS txn_month, sum(DISTINCT amount)::BIGINT AS total_balance,
    sum(amount)::BIGINT AS full_net_flow, count(amount) - count(DISTINCT amount) AS collapsed_count
FROM (SELECT *, {sql.CREDIT_SIGNED} AS amount FROM customer_transactions) GROUP BY ALL
"""


def monthly_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closing balances per customer and active month from each month's distinct amounts."""
    return activity_balances.monthly_closing_balance(read_ledger(spark, data_dir))


MONTHLY_CLOSING_BALANCE_SQL = f"""
WITH {sql.ACTIVE_MONTHS}
SELECT customer_id, txn_month, closing AS closing_balance FROM active_months
"""


def period_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change in each closing balance from one active month to the next."""
    return activity_balances.period_pct_change(read_ledger(spark, data_dir))


PERIOD_PCT_CHANGE_SQL = f"""
WITH {sql.ACTIVE_MONTHS}
SELECT customer_id, txn_month, closing AS closing_balance,
    previous_closing AS last_month_closing_balance,
    100 * (closing - previous_closing) / nullif(previous_closing, 0) AS percentage_increase
FROM active_months
"""


def balance_growth_share(
    spark: SparkSession, data_dir: str, *, threshold: float = GROWTH_THRESHOLD_PCT
) -> DataFrame:
    """Compute the percentage of customers whose closing balance ever moved >= 5% away from zero."""
    ledger = read_ledger(spark, data_dir)
    return activity_balances.balance_growth_share(ledger, threshold_pct=threshold)


_PERCENT_GROWN = sql.round_quotient(
    "100 * count(DISTINCT customer_id) FILTER (grew)", "count(DISTINCT customer_id)", 2
)

BALANCE_GROWTH_SHARE_SQL = f"""
WITH {sql.ACTIVE_MONTHS}
SELECT {_PERCENT_GROWN} AS percentage_of_customers
FROM (
    SELECT customer_id,
        20 * (closing - previous_closing) // nullif(previous_closing, 0) >= 1 AS grew
    FROM active_months)
"""


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its signed amount and end-of-day balance."""
    return activity_balances.running_balance(read_ledger(spark, data_dir))


RUNNING_BALANCE_SQL = f"WITH {sql.RUNNING} SELECT * FROM running"


def running_balance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's minimum, maximum and average running balance."""
    return activity_balances.running_balance_stats(read_ledger(spark, data_dir))


RUNNING_BALANCE_STATS_SQL = f"""
WITH {sql.RUNNING}
SELECT customer_id, min(total) AS minimum_running_balance, max(total) AS maximum_running_balance,
    {sql.round_quotient("sum(total)", "count(total)", 1)} AS average_running_balance
FROM (SELECT customer_id, running_total AS total FROM running) GROUP BY ALL
"""


def calendar_month_balance(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute closing balances per customer and calendar month, forward-filling inactive months."""
    return calendar_balances.calendar_month_balance(
        read_ledger(spark, data_dir), as_of=as_of
    )


CALENDAR_MONTH_BALANCE_SQL = f"""
WITH {sql.MONTH_ENDS}
SELECT customer_id, txn_month, balance AS closing_balance FROM month_ends
"""


def true_growth_share(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = GROWTH_THRESHOLD_PCT,
    as_of: date | None = None,
) -> DataFrame:
    """Compute the percentage of customers whose closing balance rose by over 5% in any month."""
    ledger = read_ledger(spark, data_dir)
    return calendar_balances.true_growth_share(
        ledger, threshold_pct=threshold, as_of=as_of
    )


TRUE_GROWTH_SHARE_SQL = f"""
WITH {sql.MONTH_ENDS}
SELECT {_PERCENT_GROWN} AS percentage_of_customers
FROM (
    SELECT customer_id, lag(balance) OVER (PARTITION BY customer_id ORDER BY day) AS previous,
        previous <> 0 AND (balance - previous) * 100 > 5 * abs(previous) AS grew
    FROM month_ends)
"""


def sequenced_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance after each transaction, including intraday balances."""
    return calendar_balances.sequenced_running_balance(read_ledger(spark, data_dir))


SEQUENCED_RUNNING_BALANCE_SQL = f"""
WITH {sql.POSTINGS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY txn_date, net DESC) AS seq_no
    FROM postings)
SELECT customer_id, seq_no, txn_date, net AS signed_amount,
    (sum(net) OVER (PARTITION BY customer_id ORDER BY seq_no))::BIGINT AS balance
FROM numbered
"""


def daily_balance(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute each customer's end-of-day balance for every calendar day."""
    return calendar_balances.daily_balance(read_ledger(spark, data_dir), as_of=as_of)


DAILY_BALANCE_SQL = f"WITH {sql.DAILY_BALANCES} SELECT customer_id, day AS balance_date, balance FROM daily"


def rolling_average_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = WINDOW_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Compute the trailing 30-day average balance and option 2 storage per customer and day."""
    ledger = read_ledger(spark, data_dir)
    return calendar_balances.rolling_average_balance(
        ledger, window_days=window, as_of=as_of
    )


ROLLING_AVERAGE_BALANCE_SQL = f"""
WITH {sql.LOOKBACK_METRICS}
SELECT customer_id, day AS balance_date, {sql.round_quotient("window_sum", "30", 2)} AS average_balance,
    greatest(average_balance, 0) AS data_needed
FROM looking_back
"""


def monthly_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write a statement per customer and month, partitioned by month.

    With ``month`` (``yyyy-MM``), only that partition is overwritten. Returns all stored statements.
    """
    statements = calendar_balances.monthly_statements(read_ledger(spark, data_dir))
    if month:
        statements = statements.filter(F.col("txn_month") == month)
    return replace_report(
        statements, out_dir, "monthly_statements", partition_by="txn_month"
    )


MONTHLY_STATEMENTS_SQL = f"""
WITH {sql.DAILY_BALANCES},
ranges AS (
    SELECT customer_id, txn_month, arg_max(balance, day) AS closing_balance,
        min(balance) AS min_balance, max(balance) AS max_balance,
        {sql.round_quotient("sum(balance)", "count(*)", 2)} AS average_balance
    FROM daily GROUP BY ALL),
flows AS (
    SELECT customer_id, {sql.MONTH} AS txn_month, count(*) AS made,
        sum(txn_amount) FILTER (txn_type = 'deposit') AS paid_in,
        sum(txn_amount) FILTER (txn_type IS DISTINCT FROM 'deposit') AS paid_out
    FROM postings GROUP BY ALL)
SELECT customer_id, txn_month, coalesce(made, 0) AS txn_count,
    lag(closing_balance, 1, 0) OVER (PARTITION BY customer_id ORDER BY txn_month)
        AS opening_balance,
    coalesce(paid_in, 0)::BIGINT AS deposits, coalesce(paid_out, 0)::BIGINT AS outgoings,
    closing_balance, min_balance, max_balance, average_balance
FROM ranges LEFT JOIN flows USING (customer_id, txn_month)
"""


def overdraft_spells(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Find the contiguous periods in which a customer is overdrawn and so has no storage."""
    return calendar_balances.overdraft_spells(read_ledger(spark, data_dir), as_of=as_of)


OVERDRAFT_SPELLS_SQL = f"""
WITH {sql.DAILY_BALANCES},
overdrawn AS (
    SELECT *, day - (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INT AS spell
    FROM daily WHERE balance < 0)
SELECT customer_id, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS spell_days,
    min(balance) AS lowest_balance, max(day) = (SELECT max(day) FROM daily) AS ongoing
FROM overdrawn GROUP BY customer_id, spell
"""


def savings_compound_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = ANNUAL_RATE,
    as_of: date | None = None,
) -> DataFrame:
    """Compute monthly savings balances, with interest credited and compounded daily."""
    ledger = read_ledger(spark, data_dir)
    return savings.savings_compound_balance(ledger, annual_rate=rate, as_of=as_of)
