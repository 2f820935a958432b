"""Monthly storage allocation per option, using the activity-based rules in ``activity_balances``.

Idle customers are allocated no storage, and each day is counted once per transaction.
Use ``calendar_allocation`` for provisioning figures.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_start, txn_month
from tallyvault.functions.money import (
    ANNUAL_RATE,
    DAYS_PER_YEAR,
    daily_rate,
    floor_at_zero,
    rounded_ratio,
    rounded_interest,
    to_wide_decimal,
)
from tallyvault.operators.activity_balances import (
    daily_running_totals,
    monthly_nets,
    running_balance,
    with_previous_net,
)
from tallyvault.operators.skew import SkewedAccounts


def previous_period_value(ledger: DataFrame, collapse_equal: bool = True) -> DataFrame:
    """Compute each customer's option 1 storage from the net of their previous active month."""
    return with_previous_net(monthly_nets(ledger, collapse_equal)).select(
        "customer_id",
        txn_month(),
        F.col("net").alias("total_balance"),
        F.col("previous_net").alias("last_month_closing_balance"),
        floor_at_zero(F.col("previous_net")).alias("data_needed"),
    )


def storage_options_from_nets(monthly_nets_df: DataFrame) -> DataFrame:
    """Return the monthly sum (``option_1``) and mean (``option_2``) of active customers' storage."""
    storage = floor_at_zero(F.col("previous_net"))
    return (
        with_previous_net(monthly_nets_df)
        .groupBy("month")
        .agg(F.sum(storage).alias("option_1"), F.count(storage).alias("customers"))
        .withColumn("option_2", rounded_ratio(F.col("option_1"), F.col("customers"), 2))
        .select(txn_month(), "option_1", "option_2")
    )


def storage_options_from_totals(
    totals: DataFrame, annual_rate: float = ANNUAL_RATE, days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Sum per-transaction storage by month (``option_3``), with one day's ``interest`` on it.

    Each running total is weighted by its ``txn_count``.
    """
    storage = floor_at_zero(F.col("running_total"))
    txn_count = F.col("txn_count")
    # Sum as a wide decimal: the much smaller interest still fits when the plain sum overflows.
    interest = rounded_interest(
        F.sum(to_wide_decimal(storage) * txn_count), daily_rate(annual_rate, days)
    )
    return (
        totals.groupBy(month_start("txn_date").alias("month"))
        .agg(F.sum(storage * txn_count).alias("option_3"), interest.alias("interest"))
        .select(txn_month(), "option_3", "interest")
    )


def one_option(options: DataFrame, option: str) -> DataFrame:
    """Select one option from a ``storage_options_from_*`` result as a report ordered by month."""
    output_column = (
        "data_required_per_month" if option == "interest" else "data_needed_per_month"
    )
    return options.select("txn_month", F.col(option).alias(output_column)).orderBy(
        "txn_month"
    )


def allocation_previous_month(
    ledger: DataFrame, collapse_equal: bool = True
) -> DataFrame:
    """Compute option 1: the monthly sum of ``previous_period_value``."""
    return one_option(
        storage_options_from_nets(monthly_nets(ledger, collapse_equal)), "option_1"
    )


def allocation_average(ledger: DataFrame, collapse_equal: bool = True) -> DataFrame:
    """Compute option 2: the monthly mean of ``previous_period_value``, to 2 decimals."""
    return one_option(
        storage_options_from_nets(monthly_nets(ledger, collapse_equal)), "option_2"
    )


def allocation_realtime(ledger: DataFrame) -> DataFrame:
    """Compute option 3: the monthly sum of per-transaction running totals, each floored at 0."""
    return one_option(
        storage_options_from_totals(daily_running_totals(ledger)), "option_3"
    )


def allocation_interest(
    ledger: DataFrame,
    annual_rate: float = ANNUAL_RATE,
    days: int = DAYS_PER_YEAR,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Compute the interest option: one day's interest on the option 3 total, to 2 decimals.

    Pass the ledger's ``daily_running_totals`` as ``totals`` to avoid recomputing them.
    """
    totals = daily_running_totals(ledger) if totals is None else totals
    return one_option(
        storage_options_from_totals(totals, annual_rate, days), "interest"
    )


def daily_interest(
    ledger: DataFrame,
    annual_rate: float = ANNUAL_RATE,
    days: int = DAYS_PER_YEAR,
    accounts: SkewedAccounts | None = None,
) -> DataFrame:
    """Compute daily simple interest on each transaction's running total, negative if overdrawn."""
    interest = (F.col("running_total") * annual_rate / days).alias("daily_interest")
    running_totals_df = running_balance(ledger, accounts=accounts)
    return running_totals_df.select(
        "customer_id", "txn_date", "running_total", interest
    )
