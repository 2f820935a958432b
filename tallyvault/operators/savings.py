"""Savings interest that is credited to the balance, where it compounds and can be spent."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.dates import txn_month
from tallyvault.functions.money import ANNUAL_RATE, DAYS_PER_YEAR, daily_rate
from tallyvault.operators.accounts import Accounts

_MONTHLY_BALANCES_TYPE = (
    "array<struct<month:date,interest:double,closing_balance:double>>"
)


def savings_compound_balance(
    ledger: DataFrame,
    annual_rate: float = ANNUAL_RATE,
    days_per_year: int = DAYS_PER_YEAR,
    as_of: date | None = None,
) -> DataFrame:
    """Compute each customer's monthly interest and closing balance with daily compounding.

    Whether a day accrues interest depends on all earlier interest, so a window sum can't express
    this. A balance can't change sign between transactions, though, so each run of days is a single
    step. The steps, at most one per calendar day, are folded per customer.
    """
    accounts = Accounts(ledger, as_of)
    log_growth = math.log1p(daily_rate(annual_rate, days_per_year))
    is_period_end = F.col("last_day") == F.least(F.last_day("month"), accounts.last_day)
    step = F.struct(
        "first_day",
        "net",
        F.expm1(F.col("days") * log_growth).alias("rate"),
        F.when(is_period_end, F.col("month")).alias("ended_month"),
    )
    initial = _state(F.lit(0.0), F.lit(0.0), F.array().cast(_MONTHLY_BALANCES_TYPE))
    return (
        accounts.month_runs()
        .select("customer_id", step.alias("step"))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "customer_id",
            F.inline(F.aggregate("steps", initial, _apply_step)["months"]),
        )
        .select("customer_id", txn_month(), "interest", "closing_balance")
    )


def _state(balance: Column, interest: Column, months: Column) -> Column:
    return F.struct(
        balance.alias("balance"), interest.alias("interest"), months.alias("months")
    )


def _apply_step(state: Column, step: Column) -> Column:
    principal = state["balance"] + step["net"]
    accrued = F.greatest(principal, F.lit(0.0)) * step["rate"]
    balance = principal + accrued
    interest = state["interest"] + accrued
    month_summary = F.struct(
        step["ended_month"].alias("month"),
        interest.alias("interest"),
        balance.alias("closing_balance"),
    )
    next_month_state = _state(
        balance, F.lit(0.0), F.concat(state["months"], F.array(month_summary))
    )
    same_month_state = _state(balance, interest, state["months"])
    return F.when(step["ended_month"].isNull(), same_month_state).otherwise(
        next_month_state
    )
