"""Storage and growth reports for user-defined scenarios."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_start
from tallyvault.functions.money import (
    ANNUAL_RATE,
    DEPOSIT,
    signed_by_credit_list,
    signed_by_debit_list,
)
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.spread import group_by_high_cardinality
from tallyvault.functions.windows import customer_window
from tallyvault.operators.accounts import BalancedAccounts
from tallyvault.operators.activity_allocation import allocation_interest
from tallyvault.operators.activity_balances import (
    GROWTH_THRESHOLD_PCT,
    balance_growth_share,
    daily_running_totals,
    monthly_nets,
)
from tallyvault.operators.calendar_allocation import allocation_comparison
from tallyvault.operators.calendar_balances import WINDOW_DAYS, true_growth_share
from tallyvault.session import run_concurrently
from tallyvault.sources.folders import Scratch

MAX_WINDOW_DAYS = 1_100


class SettingError(ValueError):
    """Raised when a setting has an invalid value."""


@dataclass(frozen=True)
class Scenario:
    """Named settings: the annual ``rate``, growth ``threshold`` in percent, ``window`` in days."""

    scenario: str = "default"
    rate: float = ANNUAL_RATE
    threshold: float = GROWTH_THRESHOLD_PCT
    window: int = WINDOW_DAYS
    as_of: date | None = None

    def __post_init__(self) -> None:
        def require(name: str, expected_type: type, is_valid, description: str) -> None:
            value = getattr(self, name)
            if not (isinstance(value, expected_type) and is_valid(value)):
                raise SettingError(f"{name} must be {description}, not {value!r}")

        require(
            "scenario",
            str,
            re.compile(r"[^\W_][\w.-]*").fullmatch,
            "a name without spaces",
        )
        require(
            "rate", int | float, lambda rate: 0 <= rate <= 1, "a fraction from 0 to 1"
        )
        require(
            "threshold",
            int | float,
            lambda pct: 0 <= pct < math.inf,
            "a percentage from 0 up",
        )
        require(
            "window",
            int,
            lambda n: 0 < n <= MAX_WINDOW_DAYS,
            f"1 to {MAX_WINDOW_DAYS} days",
        )
        require("as_of", date | None, lambda _: True, "a date")


@dataclass(frozen=True)
class LedgerAggregates:
    """Ledger aggregates that are independent of settings and shared by all scenarios.

    ``days`` holds the ledger's ``daily_running_totals``. It also serves as the ledger for
    calendar-based reports: each day's net is one deposit, with the end-of-day ``balance``.
    ``months`` holds ``monthly_nets``.
    """

    days: DataFrame
    months: DataFrame


def stage_ledger_aggregates(
    ledger: DataFrame, scenarios: Sequence[Scenario], scratch: Scratch
) -> LedgerAggregates:
    """Stage the shared aggregates once, up to the scenarios' latest cutoff date."""
    cutoff_dates = [scenario.as_of for scenario in scenarios]
    if None not in cutoff_dates:
        ledger = _filter_as_of(ledger, max(cutoff_dates))
    aggregates = (_compute_day_totals_with_balance(ledger), monthly_nets(ledger))
    staging_tasks = [partial(scratch.stage, df) for df in aggregates]
    daily, monthly = run_concurrently(ledger.sparkSession, staging_tasks)
    return LedgerAggregates(daily.withColumn("txn_type", F.lit(DEPOSIT)), monthly)


def _compute_day_totals_with_balance(ledger: DataFrame) -> DataFrame:
    """Return ``daily_running_totals`` with the calendar-based net (``txn_amount``) and ``balance``.

    The two sign conventions differ only for unknown transaction types, so only those rows are
    aggregated twice.
    """
    delta = (signed_by_credit_list() - signed_by_debit_list()).alias("correction")
    mismatches = ledger.select("customer_id", "txn_date", delta).filter(
        F.col("correction") != 0
    )
    corrections = group_by_high_cardinality(mismatches, "txn_date", "customer_id").agg(
        F.sum("correction").alias("correction")
    )
    net = F.sum(
        F.when(all_not_null("customer_id", "txn_date"), F.coalesce("net", "correction"))
    )
    running_window = customer_window("txn_date")
    same_day_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        daily_running_totals(ledger, beside=corrections)
        .withColumns(
            {
                "txn_amount": net.over(same_day_window),
                "balance": net.over(running_window),
            }
        )
        .filter(all_not_null("txn_count"))
        .drop("net", "correction")
    )


def _filter_as_of(df: DataFrame, as_of: date) -> DataFrame:
    return df.filter(F.col("txn_date").isNull() | (F.col("txn_date") <= as_of))


def evaluate_scenario(
    ledger: DataFrame, scenario: Scenario, aggregates: LedgerAggregates | None = None
) -> DataFrame:
    """Compute the five policies, the interest report and both growth shares for a scenario.

    Each row includes the scenario's settings. Transactions after ``as_of`` are excluded; those with
    a null date are kept. Scenarios can share the ``aggregates`` from ``stage_ledger_aggregates``.
    """
    aggregates = aggregates or stage_ledger_aggregates(
        ledger, [scenario], Scratch(ledger.sparkSession)
    )
    daily = aggregates.days
    monthly = aggregates.months
    if scenario.as_of is not None:
        ledger = _filter_as_of(ledger, scenario.as_of)
        daily = _filter_as_of(daily, scenario.as_of)
        # Only the month containing the cutoff date needs to be re-aggregated.
        cutoff_month = month_start(F.lit(scenario.as_of))
        full_months = monthly.filter(
            F.col("month").isNull() | (F.col("month") < cutoff_month)
        )
        monthly = full_months.unionByName(
            monthly_nets(ledger.filter(F.col("txn_date") >= cutoff_month))
        )
    accounts = BalancedAccounts(daily, scenario.as_of)

    def to_long_format(name: str, result: DataFrame) -> DataFrame:
        month = (
            F.col("txn_month")
            if "txn_month" in result.columns
            else F.lit(None).cast("string")
        )
        return result.select(month, F.lit(name), result.columns[-1])

    results = [
        allocation_comparison(
            ledger, scenario.as_of, scenario.rate, scenario.window, accounts
        ),
        to_long_format(
            "allocation_interest",
            allocation_interest(ledger, scenario.rate, totals=daily),
        ),
        to_long_format(
            "balance_growth_share",
            balance_growth_share(ledger, scenario.threshold, nets=monthly),
        ),
        to_long_format(
            "true_growth_share", true_growth_share(daily, scenario.threshold)
        ),
    ]
    return (
        reduce(DataFrame.union, results)
        .toDF("txn_month", "result_name", "figure")
        .withColumns(
            {
                "scenario": F.lit(scenario.scenario),
                "rate": F.lit(float(scenario.rate)),
                "threshold": F.lit(float(scenario.threshold)),
                "window": F.lit(scenario.window),
                "as_of": F.lit(scenario.as_of).cast("date"),
            }
        )
    )
