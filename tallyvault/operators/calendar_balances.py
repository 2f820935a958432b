"""Calendar-based balances, built from all complete transactions and forward-filled on inactive days.

``as_of`` is the reporting cutoff date. It defaults to the end of the ledger's last month.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.dates import days_inclusive, txn_month
from tallyvault.functions.money import (
    to_fraction,
    floor_at_zero,
    rounded_ratio,
    to_wide_decimal,
)
from tallyvault.functions.windows import (
    preceding_frame,
    customer_window,
    cumulative_frame,
)
from tallyvault.operators.accounts import Accounts, get_valid_transactions
from tallyvault.operators.activity_balances import (
    GROWTH_THRESHOLD_PCT,
    share_of_customers,
)
from tallyvault.operators.ranking import magnitude_bucket, with_running_sums
from tallyvault.operators.skew import BUSY_ROWS, find_skewed_accounts

# Length of the trailing mean balance window used by option 2.
WINDOW_DAYS = 30

# Identical transactions of a skewed account are numbered in independent chunks of this size.
COPIES_PER_CHUNK = 50_000


def daily_balance(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each customer's end-of-day balance for every day since their first transaction."""
    balance_date = F.explode(F.sequence("first_day", "last_day")).alias("balance_date")
    return Accounts(ledger, as_of).runs().select("customer_id", balance_date, "balance")


def calendar_month_balance(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each customer's closing balance for every month since their first transaction."""
    closing_balance = F.col("balance").alias("closing_balance")
    return (
        Accounts(ledger, as_of)
        .all_months()
        .select("customer_id", txn_month(), closing_balance)
    )


def true_growth_share(
    ledger: DataFrame,
    threshold_pct: float = GROWTH_THRESHOLD_PCT,
    as_of: date | None = None,
) -> DataFrame:
    """Return the percentage of customers whose balance growth exceeded the threshold in any month.

    Growth is relative to the absolute previous balance, so a shrinking overdraft counts.
    """
    if threshold_pct < 0:
        raise ValueError("threshold_pct must not be negative")
    numerator, denominator = (to_fraction(threshold_pct) / 100).as_integer_ratio()
    change = to_wide_decimal(F.col("net"))
    previous = F.col("balance") - change
    # The balance is unchanged in inactive months, so only active months need to be checked.
    return share_of_customers(
        Accounts(ledger, as_of).active_months(),
        (previous != 0) & (change * denominator > F.abs(previous) * numerator),
    )


def rolling_average_balance(
    ledger: DataFrame, window_days: int = WINDOW_DAYS, as_of: date | None = None
) -> DataFrame:
    """Return the mean balance over the preceding ``window_days`` days per customer and day.

    The rolling sum is piecewise linear: its slope changes only on the day a net flow is posted and
    ``window_days`` later. Sums are computed at those breakpoints, and the daily rows are
    interpolated from them without a further shuffle or sort.
    """
    accounts = Accounts(ledger, as_of)
    net, slope = F.col("net"), F.col("slope")
    breakpoints = F.inline(
        F.array(
            F.struct(F.col("day"), net.alias("bend")),
            F.struct(F.date_add("day", window_days).alias("day"), (-net).alias("bend")),
        )
    )
    day_window = customer_window("day")
    # Repartition before exploding each day into two breakpoints to halve the shuffle size.
    segments = (
        accounts.day_flows()
        .repartition("customer_id")
        .select("customer_id", breakpoints)
        .filter(F.col("day") <= accounts.last_day)
        .withColumn("slope", F.sum("bend").over(cumulative_frame(day_window)))
        .withColumn("next_day", F.lead("day").over(day_window))
        .withColumn("rise", slope * F.datediff("next_day", "day"))
        .withColumn(
            "base", F.zeroifnull(F.sum("rise").over(preceding_frame(day_window)))
        )
        .withColumn(
            "last_day", F.coalesce(F.date_sub("next_day", 1), accounts.last_day)
        )
        .filter(F.col("day") <= F.col("last_day"))
    )
    average_balance = rounded_ratio(
        F.col("base") + slope * F.col("step"), window_days, 2
    )
    return (
        segments.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.datediff("last_day", "day")))
        )
        .select(
            "customer_id",
            F.date_add("day", "step").alias("balance_date"),
            average_balance.alias("average_balance"),
        )
        .withColumn("data_needed", floor_at_zero(F.col("average_balance")))
    )


def monthly_statements(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build a statement per customer and calendar month, with min, max and mean daily balances."""
    closing_balance = F.max_by("balance", "first_day")
    average_balance = rounded_ratio(
        F.sum(F.col("balance") * F.col("days")), F.sum("days"), 2
    )
    metrics = {
        "txn_count": F.sum("txn_count"),
        "opening_balance": closing_balance - F.sum("net"),
        "deposits": F.sum("deposits"),
        "outgoings": F.sum("deposits") - F.sum("net"),
        "closing_balance": closing_balance,
        "min_balance": F.min("balance"),
        "max_balance": F.max("balance"),
        "average_balance": average_balance,
    }
    return (
        Accounts(ledger, as_of)
        .month_runs()
        .groupBy("customer_id", "month")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select("customer_id", txn_month(), *metrics)
    )


def overdraft_spells(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each period of consecutive days in which a customer's balance is negative."""
    was_non_negative = F.col("balance") - F.col("net") >= 0
    overdraft_start = F.max(F.when(was_non_negative, F.col("first_day")))
    return (
        Accounts(ledger, as_of)
        .runs()
        .filter(F.col("balance") < 0)
        .withColumn(
            "start_date",
            overdraft_start.over(cumulative_frame(customer_window("first_day"))),
        )
        .groupBy("customer_id", "start_date")
        .agg(
            F.max("last_day").alias("end_date"),
            days_inclusive("start_date", F.max("last_day")).alias("spell_days"),
            F.min("balance").alias("lowest_balance"),
            F.bool_or(F.col("next_day").isNull()).alias("ongoing"),
        )
    )


def sequenced_running_balance(
    ledger: DataFrame, busy_rows: int = BUSY_ROWS
) -> DataFrame:
    """Return the balance after each transaction, with a 1-based sequence number per customer.

    The ledger has no time of day, so same-day transactions are ordered by signed amount descending.
    """
    signed_amount = F.col("net").alias("signed_amount")
    postings = get_valid_transactions(ledger).select(
        "customer_id", "txn_date", signed_amount
    )
    skewed_accounts = find_skewed_accounts(postings, busy_rows)
    if not skewed_accounts:
        return _sequence_by_window(postings)
    non_skewed, skewed = skewed_accounts.split(postings)
    return _sequence_by_window(non_skewed).unionByName(_sequence_by_histogram(skewed))


def _sequence_by_window(postings: DataFrame) -> DataFrame:
    txn_window = customer_window("txn_date", F.desc("signed_amount"))
    return postings.select(
        "customer_id",
        F.count("*").over(cumulative_frame(txn_window)).alias("seq_no"),
        "txn_date",
        "signed_amount",
        F.sum("signed_amount").over(cumulative_frame(txn_window)).alias("balance"),
    )


def _sequence_by_histogram(postings: DataFrame) -> DataFrame:
    """Compute running offsets per group of identical transactions, then explode back into rows."""
    amount = F.col("signed_amount")
    occurrences = F.col("copies")
    chunk_start = F.col("first_copy")
    groups = with_running_sums(
        postings.groupBy("customer_id", "txn_date", "signed_amount")
        .agg(F.count("*").alias("copies"))
        .withColumn("money", amount * occurrences),
        keys=["customer_id"],
        order=["txn_date", amount.desc()],
        measures=["copies", "money"],
        bands=[F.col("txn_date"), magnitude_bucket(-amount)],
    )
    # Fix the partition count, as Spark would underestimate the work from the few aggregated rows.
    num_partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_starts = F.sequence(F.lit(1), occurrences, F.lit(COPIES_PER_CHUNK))
    chunk_end = F.least(chunk_start + (COPIES_PER_CHUNK - 1), occurrences)
    return (
        groups.withColumn("first_copy", F.explode(chunk_starts))
        .repartition(num_partitions, "customer_id", "copies_before", "first_copy")
        .withColumn("copy", F.explode(F.sequence(chunk_start, chunk_end)))
        .select(
            "customer_id",
            (F.col("copies_before") + F.col("copy")).alias("seq_no"),
            "txn_date",
            amount,
            (F.col("money_before") + F.col("copy") * amount).alias("balance"),
        )
    )
