"""Activity-based balances, computed only for days and months that have transactions.

These follow the rules of the bank's established reports so that results stay comparable:

* No rows are dropped. Null customer ids are grouped as one customer, and null dates as one day
  that sorts first.
* Monthly metrics treat only deposits as positive, and deduplicate equal amounts within a month.
* Running totals treat only purchases and withdrawals as negative, and include every row.

See ``calendar_balances`` for balances that cover every calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_start, txn_month
from tallyvault.functions.money import (
    to_fraction,
    rounded_ratio,
    signed_by_credit_list,
    signed_by_debit_list,
    to_wide_decimal,
)
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.spread import group_by_high_cardinality, spread
from tallyvault.functions.windows import (
    preceding_frame,
    customer_window,
    cumulative_frame,
)
from tallyvault.operators.skew import BUSY_ROWS, SkewedAccounts, find_skewed_accounts

GROWTH_THRESHOLD_PCT = 5


def _monthly_flows(ledger: DataFrame) -> DataFrame:
    """Count the occurrences of each amount per customer and month, then aggregate each month.

    The first aggregation scatters a month's amounts across tasks, where a partial aggregation would
    hold nearly one group per row. Repartitioning first leaves each task with one sum per month.
    """
    amount = F.col("amount")
    occurrences = F.col("copies")
    by_amount = group_by_high_cardinality(
        _monthly_amounts(ledger), "customer_id", "month", "amount"
    )
    distinct_amounts = by_amount.agg(F.count(amount).alias("copies"))
    return group_by_high_cardinality(distinct_amounts, "customer_id", "month").agg(
        F.sum(amount).alias("total_balance"),
        F.sum(amount * occurrences).alias("full_net_flow"),
        (F.sum(occurrences) - F.count(amount)).alias("collapsed_count"),
    )


def _monthly_amounts(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "customer_id",
        month_start("txn_date").alias("month"),
        signed_by_credit_list().alias("amount"),
    )


def monthly_net_flow(ledger: DataFrame) -> DataFrame:
    """Return the deduplicated net flow, full net flow and duplicate count per customer-month."""
    return _monthly_flows(ledger).select(
        "customer_id", txn_month(), "total_balance", "full_net_flow", "collapsed_count"
    )


def monthly_nets(ledger: DataFrame, collapse_equal: bool = True) -> DataFrame:
    """Return the ``net`` per customer and active ``month``, the basis of all monthly metrics."""
    if collapse_equal:
        nets = _monthly_flows(ledger).withColumnRenamed("total_balance", "net")
        return nets.select("customer_id", "month", "net")
    amounts = _monthly_amounts(ledger)
    return amounts.groupBy("customer_id", "month").agg(F.sum("amount").alias("net"))


def _with_closing_balance(nets: DataFrame) -> DataFrame:
    month_window = customer_window("month")
    return spread(nets, "customer_id").withColumns(
        {
            "closing_balance": F.sum("net").over(cumulative_frame(month_window)),
            "last_month_closing_balance": F.sum("net").over(
                preceding_frame(month_window)
            ),
        }
    )


def closing_balances(nets: DataFrame) -> DataFrame:
    """Compute each active month's closing balance as the cumulative sum of ``monthly_nets``."""
    return _with_closing_balance(nets).select(
        "customer_id", txn_month(), "closing_balance"
    )


def monthly_closing_balance(
    ledger: DataFrame, collapse_equal: bool = True
) -> DataFrame:
    """Return each customer's closing balance for every month in which they have a transaction."""
    return closing_balances(monthly_nets(ledger, collapse_equal))


def with_previous_net(nets: DataFrame) -> DataFrame:
    """Add the previous active month's net as ``previous_net``. The first month uses its own net."""
    month_window = customer_window("month")
    is_first = F.row_number().over(month_window) == 1
    previous = F.when(is_first, F.col("net")).otherwise(F.lag("net").over(month_window))
    return spread(nets, "customer_id").withColumn("previous_net", previous)


def period_pct_change(ledger: DataFrame, collapse_equal: bool = True) -> DataFrame:
    """Compute the percent change in closing balance from the last active month's signed balance."""
    current = F.col("closing_balance")
    previous = F.col("last_month_closing_balance")
    pct_change = F.try_divide((current - previous).cast("double") * 100, previous)
    return _with_closing_balance(monthly_nets(ledger, collapse_equal)).select(
        "customer_id",
        txn_month(),
        current,
        previous,
        pct_change.alias("percentage_increase"),
    )


def share_of_customers(df: DataFrame, condition: Column) -> DataFrame:
    """Return the percentage of customers with a row matching ``condition``, to 2 decimal places."""
    return (
        df.groupBy("customer_id")
        .agg(F.bool_or(condition).alias("qualifies"))
        .agg(
            rounded_ratio(F.count_if("qualifies") * 100, F.count("*"), 2).alias(
                "percentage_of_customers"
            )
        )
    )


def balance_growth_share(
    ledger: DataFrame,
    threshold_pct: float = GROWTH_THRESHOLD_PCT,
    collapse_equal: bool = True,
    nets: DataFrame | None = None,
) -> DataFrame:
    """Return the percentage of customers whose ``period_pct_change`` ever reaches the threshold.

    Pass the ledger's ``monthly_nets`` as ``nets`` if they are already computed.
    """
    nets = monthly_nets(ledger, collapse_equal) if nets is None else nets
    return growth_share(nets, threshold_pct)


def growth_share(
    nets: DataFrame, threshold_pct: float = GROWTH_THRESHOLD_PCT
) -> DataFrame:
    """Compute ``balance_growth_share`` from ``monthly_nets`` using integer arithmetic."""
    numerator, denominator = (to_fraction(threshold_pct) / 100).as_integer_ratio()
    previous = to_wide_decimal(F.col("last_month_closing_balance"))
    change = F.col("closing_balance") - previous
    sign_adjusted_change = F.when(previous > 0, change).when(previous < 0, -change)
    return share_of_customers(
        _with_closing_balance(nets.filter(all_not_null("customer_id"))),
        sign_adjusted_change * denominator >= F.abs(previous) * numerator,
    )


def daily_running_totals(
    ledger: DataFrame, beside: DataFrame | None = None
) -> DataFrame:
    """Return ``txn_count`` and the end-of-day ``running_total`` per customer and active day.

    Pass other customer-day metrics as ``beside`` to union them in and share the shuffle and sort.
    Those rows have a null ``txn_count``, and the daily rows keep ``net`` so both can be combined.
    """
    running_total = (
        F.sum("net")
        .over(cumulative_frame(customer_window("txn_date")))
        .alias("running_total")
    )
    signed_txns = ledger.select(
        "customer_id", "txn_date", signed_by_debit_list().alias("net")
    )
    daily_nets = group_by_high_cardinality(signed_txns, "customer_id", "txn_date").agg(
        F.sum("net").alias("net"), F.count("*").alias("txn_count")
    )
    if beside is not None:
        daily_nets = daily_nets.unionByName(beside, allowMissingColumns=True)
    totals = spread(daily_nets, "customer_id").select("*", running_total)
    return totals.drop("net") if beside is None else totals


def running_balance(
    ledger: DataFrame,
    busy_rows: int = BUSY_ROWS,
    accounts: SkewedAccounts | None = None,
) -> DataFrame:
    """Return each transaction with its signed amount and the customer's end-of-day running total.

    Non-skewed accounts need one shuffle and a window. Rows of skewed accounts are repartitioned
    evenly and joined to daily totals aggregated from that same shuffle. This scans the ledger
    twice, plus once more to detect the skewed ``accounts`` if they are not provided.
    """
    signed_txns = ledger.select(
        "customer_id", "txn_date", signed_by_debit_list().alias("signed_amount")
    )
    end_of_day_window = customer_window("txn_date").rangeBetween(
        Window.unboundedPreceding, 0
    )
    running_total = (
        F.sum("signed_amount").over(end_of_day_window).alias("running_total")
    )

    accounts = find_skewed_accounts(ledger, busy_rows) if accounts is None else accounts
    if not accounts:
        return spread(signed_txns, "customer_id").select("*", running_total)
    non_skewed, skewed = accounts.split(signed_txns)
    skewed = skewed.repartition(
        int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    join_key = F.struct("customer_id", "txn_date").alias("customer_day")
    totals = (
        skewed.groupBy("customer_id", "txn_date")
        .agg(F.sum("signed_amount").alias("signed_amount"))
        .select(join_key, running_total)
    )
    skewed_with_totals = (
        skewed.select("*", join_key)
        .join(accounts.as_lookup(totals), "customer_day", "left")
        .drop("customer_day")
    )
    return (
        spread(non_skewed, "customer_id")
        .select("*", running_total)
        .unionByName(skewed_with_totals)
    )


def running_balance_stats(ledger: DataFrame) -> DataFrame:
    """Return each customer's minimum, maximum and transaction-weighted mean running total."""
    return total_stats(daily_running_totals(ledger))


def total_stats(totals: DataFrame) -> DataFrame:
    """Compute ``running_balance_stats`` from running totals, each weighted by ``txn_count``."""
    total = F.col("running_total")
    txn_count = F.col("txn_count")
    weight_sum = F.sum(F.when(total.isNotNull(), txn_count))
    return totals.groupBy("customer_id").agg(
        F.min(total).alias("minimum_running_balance"),
        F.max(total).alias("maximum_running_balance"),
        rounded_ratio(F.sum(to_wide_decimal(total) * txn_count), weight_sum, 1).alias(
            "average_running_balance"
        ),
    )
