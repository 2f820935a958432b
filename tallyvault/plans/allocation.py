"""Storage allocation jobs for each option: activity-based first, then calendar-based."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyvault.functions.money import ANNUAL_RATE
from tallyvault.operators import activity_allocation, calendar_allocation
from tallyvault.operators.calendar_balances import WINDOW_DAYS
from tallyvault.plans import sql
from tallyvault.sources.schemas import FEED
from tallyvault.sources.tables import read_ledger, read_table, replace_report


def previous_period_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active customer's net flow and storage under activity-based option 1."""
    return activity_allocation.previous_period_value(read_ledger(spark, data_dir))


PREVIOUS_PERIOD_VALUE_SQL = f"""
WITH {sql.ACTIVE_MONTHS}
SELECT customer_id, txn_month, net AS total_balance, previous_net AS last_month_closing_balance,
    {sql.clamp_to_zero("previous_net")} AS data_needed
FROM active_months
"""


def allocation_previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity-based option 1: size storage from each active customer's previous active month."""
    return activity_allocation.allocation_previous_month(read_ledger(spark, data_dir))


ALLOCATION_PREVIOUS_MONTH_SQL = f"""
SELECT txn_month, sum(data_needed)::BIGINT AS data_needed_per_month
FROM ({PREVIOUS_PERIOD_VALUE_SQL}) GROUP BY ALL
"""


def allocation_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity-based option 2: average the per-customer storage of option 1 by month."""
    return activity_allocation.allocation_average(read_ledger(spark, data_dir))


ALLOCATION_AVERAGE_SQL = f"""
SELECT txn_month,
    {sql.round_quotient("sum(data_needed)", "count(data_needed)", 2)} AS data_needed_per_month
FROM ({PREVIOUS_PERIOD_VALUE_SQL}) GROUP BY ALL
"""


def allocation_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity-based option 3: sum the running balances of all transactions by month."""
    return activity_allocation.allocation_realtime(read_ledger(spark, data_dir))


ALLOCATION_REALTIME_SQL = f"""
WITH {sql.RUNNING}
SELECT {sql.MONTH} AS txn_month,
    sum({sql.clamp_to_zero("running_total")})::BIGINT AS data_needed_per_month
FROM running GROUP BY ALL
"""


def allocation_interest(
    spark: SparkSession, data_dir: str, *, rate: float = ANNUAL_RATE
) -> DataFrame:
    """Activity-based interest option: sum one day's interest per transaction by month."""
    return activity_allocation.allocation_interest(
        read_ledger(spark, data_dir), annual_rate=rate
    )


ALLOCATION_INTEREST_SQL = f"""
WITH {sql.RUNNING}
SELECT txn_month, {sql.round_quotient("6 * sum(storage)", "36500", 2)} AS data_required_per_month
FROM (SELECT {sql.MONTH} AS txn_month, {sql.clamp_to_zero("running_total")} AS storage FROM running)
GROUP BY ALL
"""


def daily_interest(
    spark: SparkSession, data_dir: str, *, rate: float = ANNUAL_RATE
) -> DataFrame:
    """Compute one day's simple interest on the running balance of every transaction."""
    return activity_allocation.daily_interest(
        read_ledger(spark, data_dir), annual_rate=rate
    )


DAILY_INTEREST_SQL = f"""
WITH {sql.RUNNING}
SELECT * EXCLUDE (signed_amount), running_total::DOUBLE * 0.06 / 365 AS daily_interest FROM running
"""


def allocation_month_end(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Option 1: size monthly storage from all customers' previous-month closing balances."""
    return calendar_allocation.allocation_month_end(
        read_ledger(spark, data_dir), as_of=as_of
    )


ALLOCATION_MONTH_END_SQL = f"""
WITH {sql.MONTHLY_ALLOCATIONS}
SELECT txn_month, sum(closing_grant)::BIGINT AS data_needed FROM grants GROUP BY ALL
"""


def allocation_trailing_average(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = WINDOW_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Option 2: size monthly storage from each customer's trailing 30-day average balance."""
    ledger = read_ledger(spark, data_dir)
    return calendar_allocation.allocation_trailing_average(
        ledger, window_days=window, as_of=as_of
    )


ALLOCATION_TRAILING_AVERAGE_SQL = f"""
WITH {sql.MONTHLY_ALLOCATIONS}
SELECT txn_month, {sql.round_quotient("sum(window_grant)", "30", 2)} AS data_needed
FROM grants GROUP BY ALL
"""


def allocation_peak(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Option 3: size capacity from each month's peak bank-wide daily storage."""
    return calendar_allocation.allocation_peak(
        read_ledger(spark, data_dir), as_of=as_of
    )


_BANK_DAYS = f"""{sql.DAILY_BALANCES},
bank_days AS (SELECT txn_month, day, sum(storage) AS storage FROM daily GROUP BY ALL)"""

ALLOCATION_PEAK_SQL = f"""
WITH {_BANK_DAYS}
SELECT txn_month, max(storage)::BIGINT AS data_needed FROM bank_days GROUP BY ALL
"""


def interest_simple(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = ANNUAL_RATE,
    as_of: date | None = None,
) -> DataFrame:
    """Size monthly storage from simple interest on daily balances (6% a year by default)."""
    ledger = read_ledger(spark, data_dir)
    return calendar_allocation.interest_simple(ledger, annual_rate=rate, as_of=as_of)


INTEREST_SIMPLE_SQL = f"""
WITH {sql.DAILY_BALANCES}
SELECT txn_month, {sql.round_quotient("6 * sum(storage)", "36500", 2)} AS data_needed
FROM daily GROUP BY ALL
"""


def interest_compound(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = ANNUAL_RATE,
    as_of: date | None = None,
) -> DataFrame:
    """Size monthly storage from interest compounded daily (6% a year by default)."""
    ledger = read_ledger(spark, data_dir)
    return calendar_allocation.interest_compound(ledger, annual_rate=rate, as_of=as_of)


INTEREST_COMPOUND_SQL = f"""
WITH {_BANK_DAYS},
accrued AS (
    SELECT txn_month, list_reduce(
        list(storage::DOUBLE) OVER (ORDER BY day),
        lambda earned, held: earned + (earned + held) * 0.06 / 365, 0::DOUBLE) AS earned
    FROM bank_days QUALIFY day = last_day(day))
SELECT txn_month, round(earned - lag(earned, 1, 0) OVER (ORDER BY txn_month), 2) AS data_needed
FROM accrued
"""


def allocation_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rate: float = ANNUAL_RATE,
    window: int = WINDOW_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Write the monthly comparison used to choose among the five storage policies."""
    ledger = read_ledger(spark, data_dir)
    comparison = calendar_allocation.allocation_comparison(ledger, as_of, rate, window)
    return replace_report(comparison, out_dir, "allocation_comparison")


ALLOCATION_COMPARISON_SQL = "UNION ALL\n".join(
    f"SELECT txn_month, '{policy}' AS policy, data_needed::DOUBLE AS data_needed FROM ({query})\n"
    for policy, query in {
        "allocation_month_end": ALLOCATION_MONTH_END_SQL,
        "allocation_trailing_average": ALLOCATION_TRAILING_AVERAGE_SQL,
        "allocation_peak": ALLOCATION_PEAK_SQL,
        "interest_simple": INTEREST_SIMPLE_SQL,
        "interest_compound": INTEREST_COMPOUND_SQL,
    }.items()
)


def allocation_shortfall(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = WINDOW_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Measure under- and over-provisioning of the two monthly options against real-time demand."""
    ledger = read_ledger(spark, data_dir)
    return calendar_allocation.allocation_shortfall(
        ledger, window_days=window, as_of=as_of
    )


ALLOCATION_SHORTFALL_SQL = f"""
WITH {sql.MONTHLY_ALLOCATIONS},
lacks AS (
    SELECT customer_id, txn_month, unnest([1, 2]) AS option_no,
        30 * storage - coalesce(unnest([30 * closing_grant, window_grant]), 0) AS thirtieths
    FROM daily LEFT JOIN grants USING (customer_id, txn_month))
SELECT txn_month, option_no, count(*) FILTER (thirtieths > 0) AS short_days,
    count(DISTINCT customer_id) FILTER (thirtieths > 0) AS short_customers,
    sum(greatest(thirtieths, 0)) / 30 AS shortfall, sum(greatest(-thirtieths, 0)) / 30 AS unused
FROM lacks GROUP BY ALL
"""


def allocation_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how backdated transactions change month-end storage that was already reported."""
    feed = read_table(spark, data_dir, FEED)
    return calendar_allocation.allocation_restatement(
        read_ledger(spark, data_dir), feed
    )


ALLOCATION_RESTATEMENT_SQL = f"""
WITH {sql.POSTINGS}, {sql.FEED_POSTINGS},
both_books AS (
    SELECT customer_id, txn_date, net, net AS booked FROM postings
    UNION ALL SELECT customer_id, txn_date, net, 0 FROM feed),
storage AS (
    SELECT txn_month, greatest(sum(booked), 0) AS was, greatest(sum(net), 0) AS now
    FROM {sql.build_month_spine("postings")} JOIN both_books ON txn_date <= last_day(month)
    GROUP BY txn_month, customer_id)
SELECT txn_month, sum(was)::BIGINT AS reported, sum(now)::BIGINT AS restated,
    count(*) FILTER (now > was) AS customers_up, count(*) FILTER (now < was) AS customers_down
FROM storage GROUP BY ALL
"""
