"""Storage allocation per calendar month under each option, including inactive customers and days.

Option 1 allocates a month's storage from the previous month's closing balance, option 2 from the
mean balance of the 30 days before the month, and option 3 tracks the daily balance.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_label, month_index, month_start, txn_month
from tallyvault.functions.money import (
    ANNUAL_RATE,
    DAYS_PER_YEAR,
    daily_rate,
    floor_at_zero,
    rounded_ratio,
    rounded_interest,
    to_wide_decimal,
)
from tallyvault.functions.windows import (
    preceding_frame,
    customer_window,
    cumulative_frame,
)
from tallyvault.operators.accounts import Accounts, storage_change
from tallyvault.operators.calendar_balances import WINDOW_DAYS
from tallyvault.operators.series import accumulate_daily_deltas, forward_fill_months

_MIN_DAYS_IN_MONTH = 28


def _window_flow_adjustments(date_col: str, window_days: int) -> dict[str, Column]:
    """For each later month, return ``net`` times the days of its trailing window before the flow.

    A window's sum of daily balances is the opening balance times ``window_days``, minus these
    adjustments. They are additive over transactions, so the trailing mean can be computed without
    a row per customer and day.
    """
    month_offsets = range(1, (window_days - 2) // _MIN_DAYS_IN_MONTH + 2)
    return {
        f"missed_{offset}": F.col("net")
        * floor_at_zero(
            window_days - F.datediff(F.add_months("month", offset), date_col)
        )
        for offset in month_offsets
    }


def _with_grants(
    df: DataFrame, adjustments: dict[str, Column], window_days: int
) -> DataFrame:
    month_window = customer_window("month_no")

    def sum_over_months(name: str, start: int, end: int) -> Column:
        return F.zeroifnull(F.sum(name).over(month_window.rangeBetween(start, end)))

    opening_balance = sum_over_months("net", Window.unboundedPreceding, -1)
    total_adjustment = sum(
        sum_over_months(name, -lag, -lag)
        for lag, name in enumerate(adjustments, start=1)
    )
    return (
        df.withColumn("month_no", month_index("month"))
        .withColumns({"opening": opening_balance, "not_held": F.lit(total_adjustment)})
        .withColumns(
            {
                "closing_grant": floor_at_zero(F.col("opening")),
                "window_grant": floor_at_zero(
                    F.col("opening") * window_days - F.col("not_held")
                ),
            }
        )
    )


def monthly_grants(accounts: Accounts, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Return the allocations under options 1 and 2 per customer and calendar ``month``.

    ``closing_grant`` is option 1. ``window_grant`` is option 2 scaled by ``window_days`` so that it
    remains an integer.
    """
    adjustments = _window_flow_adjustments("day", window_days)
    grants = _with_grants(accounts.all_months(adjustments), adjustments, window_days)
    return grants.select("customer_id", "month", "closing_grant", "window_grant")


def get_month_runs_with_allocations(
    accounts: Accounts, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return ``Accounts.month_runs`` with both ``monthly_grants`` allocations for each month."""
    adjustments = _window_flow_adjustments("first_day", window_days)
    return _with_grants(
        accounts.month_runs().withColumns(adjustments), adjustments, window_days
    )


def _sum_allocations_by_month(accounts: Accounts, window_days: int) -> DataFrame:
    trailing_average = rounded_ratio(
        F.sum(to_wide_decimal(F.col("window_grant"))), window_days, 2
    )
    return (
        monthly_grants(accounts, window_days)
        .groupBy("month")
        .agg(
            F.sum("closing_grant").alias("allocation_month_end"),
            trailing_average.alias("allocation_trailing_average"),
        )
    )


def compute_bank_daily_storage(accounts: Accounts) -> DataFrame:
    """Compute bank-wide ``storage`` for every calendar ``day`` from per-customer deltas."""
    deltas = accounts.active_days().select("day", storage_change().alias("storage"))
    return accumulate_daily_deltas(
        deltas, [], ["storage"], last_day=_to_optional_literal(accounts.as_of)
    )


def _aggregate_daily_options_by_month(
    accounts: Accounts, annual_rate: float, days: int
) -> DataFrame:
    """Compute monthly peak and interest from bank-wide storage, which has one row per day.

    Compounding is linear in storage, so the bank's total follows the same recurrence as each
    customer: interest accrued before day n is ``r * sum(storage[j] * (1 + r)**(n - 1 - j))``.
    """
    rate = daily_rate(annual_rate, days)
    r, storage = float(rate), F.col("storage")
    preceding_days = preceding_frame(Window.orderBy("day"))
    growth_factor = F.exp(F.count("*").over(preceding_days) * F.log1p(F.lit(r)))
    discounted_sum = F.zeroifnull(F.sum(storage / F.col("growth")).over(preceding_days))
    return (
        compute_bank_daily_storage(accounts)
        .withColumn("growth", growth_factor)
        .withColumn("earned", discounted_sum * F.col("growth") * r / (1 + r))
        .groupBy(month_start("day").alias("month"))
        .agg(
            F.max(storage).alias("allocation_peak"),
            rounded_interest(F.sum(to_wide_decimal(storage)), rate).alias(
                "interest_simple"
            ),
            F.round(F.sum(storage + F.col("earned")) * r, 2).alias("interest_compound"),
        )
    )


def _to_optional_literal(as_of: date | None) -> Column | None:
    return None if as_of is None else F.lit(as_of)


def _select_policy(policies: DataFrame, policy: str) -> DataFrame:
    return policies.select(txn_month(), F.col(policy).alias("data_needed"))


def allocation_month_end(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return total customer storage on the last day of the previous month (option 1)."""
    deltas = (
        Accounts(ledger, as_of)
        .active_months()
        .groupBy("month")
        .agg(F.sum(storage_change()).alias("change"))
    )
    preceding_months = preceding_frame(Window.orderBy("month"))
    return forward_fill_months(
        deltas, [], ["change"], _to_optional_literal(as_of)
    ).select(
        txn_month(),
        F.zeroifnull(F.sum("change").over(preceding_months)).alias("data_needed"),
    )


def allocation_trailing_average(
    ledger: DataFrame, window_days: int = WINDOW_DAYS, as_of: date | None = None
) -> DataFrame:
    """Sum customers' trailing mean balances at month start, each floored at 0 (option 2)."""
    allocations = _sum_allocations_by_month(Accounts(ledger, as_of), window_days)
    return _select_policy(allocations, "allocation_trailing_average")


def allocation_peak(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the peak bank-wide daily storage in each month (option 3)."""
    options = _aggregate_daily_options_by_month(
        Accounts(ledger, as_of), ANNUAL_RATE, DAYS_PER_YEAR
    )
    return _select_policy(options, "allocation_peak")


def interest_simple(
    ledger: DataFrame,
    annual_rate: float = ANNUAL_RATE,
    days: int = DAYS_PER_YEAR,
    as_of: date | None = None,
) -> DataFrame:
    """Return the storage granted per month as simple daily interest on end-of-day balances."""
    options = _aggregate_daily_options_by_month(
        Accounts(ledger, as_of), annual_rate, days
    )
    return _select_policy(options, "interest_simple")


def interest_compound(
    ledger: DataFrame,
    annual_rate: float = ANNUAL_RATE,
    days: int = DAYS_PER_YEAR,
    as_of: date | None = None,
) -> DataFrame:
    """Like ``interest_simple``, but accrued interest compounds, even during an overdraft."""
    options = _aggregate_daily_options_by_month(
        Accounts(ledger, as_of), annual_rate, days
    )
    return _select_policy(options, "interest_compound")


def allocation_comparison(
    ledger: DataFrame,
    as_of: date | None = None,
    annual_rate: float = ANNUAL_RATE,
    window_days: int = WINDOW_DAYS,
    accounts: Accounts | None = None,
) -> DataFrame:
    """Return all five policies per month in long format, from one customer-day aggregation.

    Pass the ledger's ``accounts`` through ``as_of`` if they are already aggregated.
    """
    accounts = (accounts or Accounts(ledger, as_of)).summed_by_day()
    policies = _sum_allocations_by_month(accounts, window_days).join(
        _aggregate_daily_options_by_month(accounts, annual_rate, DAYS_PER_YEAR), "month"
    )
    policy_cols = [
        F.col(name).cast("double") for name in policies.columns if name != "month"
    ]
    wide_policies = policies.select(txn_month(), *policy_cols)
    return wide_policies.unpivot("txn_month", None, "policy", "data_needed")


def allocation_shortfall(
    ledger: DataFrame, window_days: int = WINDOW_DAYS, as_of: date | None = None
) -> DataFrame:
    """Sum customers' daily shortfall and unused storage per month under options 1 and 2."""
    required_storage = floor_at_zero(F.col("balance"))
    days = F.col("days")

    def evaluate_option(option_no: int, grant_col: str, scale: int) -> Column:
        shortfall = required_storage * scale - F.col(grant_col)
        return F.struct(
            F.lit(option_no).alias("option_no"),
            F.lit(scale).alias("scale"),
            F.sum(F.when(shortfall > 0, days).otherwise(0)).alias("short_days"),
            F.sum(floor_at_zero(shortfall) * days).alias("shortfall"),
            F.sum(floor_at_zero(-shortfall) * days).alias("unused"),
        )

    def sum_and_unscale(name: str) -> Column:
        return (
            F.sum(to_wide_decimal(F.col(name))).cast("double") / F.col("scale")
        ).alias(name)

    options = F.array(
        evaluate_option(1, "closing_grant", 1),
        evaluate_option(2, "window_grant", window_days),
    )
    return (
        get_month_runs_with_allocations(Accounts(ledger, as_of), window_days)
        .groupBy("customer_id", "month")
        .agg(options.alias("options"))
        .select("month", F.inline("options"))
        .groupBy("month", "option_no", "scale")
        .agg(
            F.sum("short_days").alias("short_days"),
            F.count_if(F.col("short_days") > 0).alias("short_customers"),
            sum_and_unscale("shortfall"),
            sum_and_unscale("unused"),
        )
        .select(
            txn_month(),
            "option_no",
            "short_days",
            "short_customers",
            "shortfall",
            "unused",
        )
    )


def allocation_restatement(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Return month-end storage per ledger month, as reported and with the feed's backdated rows.

    Each metric is accumulated from deltas in customers' active months, so inactive months add no
    work.
    """
    booked = Accounts(ledger)
    backdated = Accounts(feed.filter(F.col("txn_date") <= booked.last_day).distinct())
    month_window = customer_window("day")

    def build_metrics(booked_balance: Column, balance: Column) -> dict[str, Column]:
        reported = floor_at_zero(booked_balance)
        restated = floor_at_zero(balance)
        return {
            "reported": reported,
            "restated": restated,
            "customers_up": (restated > reported).cast("long"),
            "customers_down": (restated < reported).cast("long"),
        }

    closing = build_metrics(F.col("booked_balance"), F.col("balance"))
    opening = build_metrics(
        F.col("booked_balance") - F.col("booked"), F.col("balance") - F.col("net")
    )
    deltas = (
        booked.postings.withColumn("booked", F.col("net"))
        .unionByName(backdated.postings.withColumn("booked", F.lit(0)))
        .groupBy("customer_id", month_start("day").alias("day"))
        .agg(F.sum("booked").alias("booked"), F.sum("net").alias("net"))
        .withColumn(
            "booked_balance", F.sum("booked").over(cumulative_frame(month_window))
        )
        .withColumn("balance", F.sum("net").over(cumulative_frame(month_window)))
        .select(
            "day", *[(closing[name] - opening[name]).alias(name) for name in closing]
        )
    )
    return (
        accumulate_daily_deltas(
            deltas, [], list(closing), booked.first_day, booked.last_day
        )
        .filter(F.col("day") == F.last_day("day"))
        .select(month_label("day").alias("txn_month"), *closing)
    )
