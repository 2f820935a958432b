"""Simple exploratory queries, each using one or two Spark built-ins.

They need no dedicated operator and serve as starting points for ad-hoc analysis. Like the other
jobs, they aggregate before applying window functions, so they are safe to run on full tables.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_label, month_start, txn_month
from tallyvault.functions.money import (
    DEBIT_TYPES,
    DEPOSIT,
    IMPLAUSIBLE_AMOUNT,
    floor_at_zero,
    rounded_ratio,
    signed_by_credit_list,
    signed_by_debit_list,
)
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.stays import NODE_KEYS, is_open, stay_length
from tallyvault.functions.windows import customer_window
from tallyvault.operators.accounts import Accounts
from tallyvault.operators.activity_balances import closing_balances, monthly_nets
from tallyvault.operators.nodes import get_closed_stays
from tallyvault.operators.skew import broadcast_if_small
from tallyvault.plans import sql
from tallyvault.sources.tables import read_ledger, read_regions, read_stays

LARGE_AMOUNT = 1_000


# Full table reads


def region_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the regions table and validate its schema."""
    return read_regions(spark, data_dir)


REGION_LIST_SQL = "SELECT * FROM regions"


def stay_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stay history (customer-to-node assignments) and validate its schema."""
    return read_stays(spark, data_dir)


STAY_LIST_SQL = "SELECT * FROM customer_nodes"


def transaction_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and validate its schema."""
    return read_ledger(spark, data_dir)


TRANSACTION_LIST_SQL = "SELECT * FROM customer_transactions"


# Row-level transformations


def credit_signed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a signed amount: positive for deposits, negative otherwise."""
    return read_ledger(spark, data_dir).withColumn(
        "signed_amount", signed_by_credit_list()
    )


CREDIT_SIGNED_LEDGER_SQL = f"""
SELECT *, {sql.CREDIT_SIGNED} AS signed_amount FROM customer_transactions
"""


def debit_signed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a signed amount: negative for purchases and withdrawals, positive otherwise."""
    return read_ledger(spark, data_dir).withColumn(
        "signed_amount", signed_by_debit_list()
    )


DEBIT_SIGNED_LEDGER_SQL = f"""
SELECT *, {sql.DEBIT_SIGNED} AS signed_amount FROM customer_transactions
"""


def stay_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's customer, start date and a flag for whether it is still open."""
    return read_stays(spark, data_dir).select(
        "customer_id",
        F.col("start_date").alias("arrived_on"),
        is_open().alias("still_there"),
    )


STAY_STATES_SQL = f"""
SELECT customer_id, start_date AS arrived_on, {sql.IS_OPEN_STAY} AS still_there FROM customer_nodes
"""


def transactions_with_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ISO weekday (Monday = 1) to each transaction."""
    return read_ledger(spark, data_dir).withColumn("weekday", F.weekday("txn_date") + 1)


TRANSACTIONS_WITH_WEEKDAY_SQL = """
SELECT *, isodow(txn_date)::INT AS weekday FROM customer_transactions
"""


def stays_with_region_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stays to their region names, dropping stays with no matching region."""
    stays = read_stays(spark, data_dir)
    regions = read_regions(spark, data_dir)
    joined = stays.join(broadcast_if_small(regions), "region_id")
    return joined.select(*stays.columns, "region_name")


STAYS_WITH_REGION_NAME_SQL = (
    "SELECT * FROM customer_nodes JOIN regions USING (region_id)"
)


# Filters


def large_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits of at least ``LARGE_AMOUNT`` and below ``IMPLAUSIBLE_AMOUNT``."""
    amount = F.col("txn_amount")
    return read_ledger(spark, data_dir).filter(
        (F.col("txn_type") == DEPOSIT)
        & (amount >= LARGE_AMOUNT)
        & (amount < IMPLAUSIBLE_AMOUNT)
    )


LARGE_DEPOSITS_SQL = f"""
SELECT * FROM customer_transactions
WHERE txn_type = 'deposit' AND txn_amount >= {LARGE_AMOUNT} AND txn_amount < {IMPLAUSIBLE_AMOUNT}
"""


def suspect_outgoings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases and withdrawals with a non-positive or implausibly large amount."""
    amount = F.col("txn_amount")
    return read_ledger(spark, data_dir).filter(
        F.col("txn_type").isin(*DEBIT_TYPES)
        & ((amount <= 0) | (amount >= IMPLAUSIBLE_AMOUNT))
    )


SUSPECT_OUTGOINGS_SQL = f"""
SELECT * FROM customer_transactions
WHERE txn_type IN ('purchase', 'withdrawal')
    AND (txn_amount <= 0 OR txn_amount >= {IMPLAUSIBLE_AMOUNT})
"""


def stays_without_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays that have a start date but a null end date."""
    stays = read_stays(spark, data_dir)
    return stays.filter(F.col("start_date").isNotNull() & F.col("end_date").isNull())


STAYS_WITHOUT_END_SQL = """
SELECT * FROM customer_nodes WHERE start_date IS NOT NULL AND end_date IS NULL
"""


def ended_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays whose end date is set and is not the year-9999 sentinel."""
    return read_stays(spark, data_dir).filter(~is_open())


ENDED_STAYS_SQL = (
    "SELECT * FROM customer_nodes WHERE end_date::VARCHAR NOT LIKE '9999-%'"
)


# Aggregates


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ledger in one row: transaction count, turnover, and first and last date."""
    return read_ledger(spark, data_dir).agg(
        F.count("*").alias("txn_count"),
        F.sum("txn_amount").alias("turnover"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


LEDGER_TOTALS_SQL = """
SELECT count(*) AS txn_count, sum(txn_amount)::BIGINT AS turnover,
    min(txn_date) AS first_date, max(txn_date) AS last_date
FROM customer_transactions
"""


def ledger_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's rows and the non-null values in each column."""
    ledger = read_ledger(spark, data_dir)
    non_null_counts = [F.count(name).alias(f"with_{name}") for name in ledger.columns]
    return ledger.agg(F.count("*").alias("row_count"), *non_null_counts)


LEDGER_COMPLETENESS_SQL = """
SELECT count(*) AS row_count, count(customer_id) AS with_customer_id,
    count(txn_date) AS with_txn_date, count(txn_type) AS with_txn_type,
    count(txn_amount) AS with_txn_amount
FROM customer_transactions
"""


def node_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (region_id, node_id) pairs."""
    return read_stays(spark, data_dir).select(*NODE_KEYS).distinct()


NODE_LIST_SQL = "SELECT DISTINCT region_id, node_id FROM customer_nodes"


def stays_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays per node."""
    return (
        read_stays(spark, data_dir)
        .groupBy(*NODE_KEYS)
        .agg(F.count("*").alias("stay_count"))
    )


STAYS_PER_NODE_SQL = """
SELECT region_id, node_id, count(*) AS stay_count FROM customer_nodes GROUP BY ALL
"""


def stays_started_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays by start month."""
    return (
        read_stays(spark, data_dir)
        .groupBy(month_start("start_date").alias("month"))
        .agg(F.count("*").alias("stay_count"))
        .select(month_label("month").alias("start_month"), "stay_count")
    )


STAYS_STARTED_BY_MONTH_SQL = """
SELECT strftime(start_date, '%Y-%m') AS start_month, count(*) AS stay_count
FROM customer_nodes GROUP BY ALL
"""


def mean_stay_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean closed-stay length per region, in days (1 decimal) and weeks (2 decimals)."""
    total_days = F.sum("reallocation_days")
    stay_count = F.count("reallocation_days")
    return (
        get_closed_stays(read_stays(spark, data_dir))
        .groupBy("region_id")
        .agg(
            rounded_ratio(total_days, stay_count, 1).alias("mean_days"),
            rounded_ratio(total_days, stay_count * 7, 2).alias("mean_weeks"),
        )
    )


MEAN_STAY_BY_REGION_SQL = f"""
WITH {sql.CLOSED_STAYS}
SELECT region_id, {sql.round_quotient("sum(days)", "count(days)", 1)} AS mean_days,
    {sql.round_quotient("sum(days)", "7 * count(days)", 2)} AS mean_weeks
FROM closed GROUP BY ALL
"""


def busiest_node_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum per-node stay count in each region."""
    node_stay_counts = stays_per_node(spark, data_dir).filter(all_not_null("node_id"))
    return node_stay_counts.groupBy("region_id").agg(
        F.max("stay_count").alias("most_stays")
    )


BUSIEST_NODE_BY_REGION_SQL = f"""
SELECT region_id, max(stay_count) AS most_stays
FROM ({STAYS_PER_NODE_SQL}) WHERE node_id IS NOT NULL GROUP BY ALL
"""


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count and turnover per weekday."""
    return (
        read_ledger(spark, data_dir)
        .groupBy((F.weekday("txn_date") + 1).alias("weekday"))
        .agg(F.count("*").alias("txn_count"), F.sum("txn_amount").alias("turnover"))
    )


WEEKDAY_VOLUME_SQL = """
SELECT isodow(txn_date)::INT AS weekday, count(*) AS txn_count, sum(txn_amount)::BIGINT AS turnover
FROM customer_transactions GROUP BY ALL
"""


def distinct_monthly_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate signed amounts per customer and month, as activity-based balances do."""
    signed_amount = signed_by_credit_list().alias("signed_amount")
    return (
        read_ledger(spark, data_dir)
        .select("customer_id", month_start("txn_date").alias("month"), signed_amount)
        .dropDuplicates()
        .select("customer_id", txn_month(), "signed_amount")
    )


DISTINCT_MONTHLY_AMOUNTS_SQL = f"""
SELECT DISTINCT customer_id, {sql.MONTH} AS txn_month, {sql.CREDIT_SIGNED} AS signed_amount
FROM customer_transactions
"""


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of customers with a transaction in each month."""
    return (
        read_ledger(spark, data_dir)
        .groupBy(month_start("txn_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("customers"))
        .select(txn_month(), "customers")
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT {sql.MONTH} AS txn_month, count(DISTINCT customer_id) AS customers
FROM customer_transactions GROUP BY ALL
"""


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily deposits and debits (purchases and withdrawals). Useful for spotting paydays."""
    txn_type = F.col("txn_type")
    return (
        read_ledger(spark, data_dir)
        .groupBy("txn_date")
        .agg(
            F.count_if(txn_type == DEPOSIT).alias("deposit_count"),
            F.count_if(txn_type.isin(*DEBIT_TYPES)).alias("outgoing_count"),
        )
    )


DAILY_TYPE_COUNTS_SQL = """
SELECT txn_date, count(*) FILTER (txn_type = 'deposit') AS deposit_count,
    count(*) FILTER (txn_type IN ('purchase', 'withdrawal')) AS outgoing_count
FROM customer_transactions GROUP BY ALL
"""


def customer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum transaction amounts per customer, regardless of transaction type."""
    ledger = read_ledger(spark, data_dir)
    return ledger.groupBy("customer_id").agg(F.sum("txn_amount").alias("turnover"))


CUSTOMER_TURNOVER_SQL = """
SELECT customer_id, sum(txn_amount)::BIGINT AS turnover FROM customer_transactions GROUP BY ALL
"""


def customer_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's current balance and the resulting storage allocation."""
    balances = Accounts(read_ledger(spark, data_dir)).final_balances()
    return balances.withColumn("data_needed", floor_at_zero(F.col("balance")))


CUSTOMER_STORAGE_SQL = f"""
WITH {sql.POSTINGS}
SELECT customer_id, sum(net)::BIGINT AS balance, {sql.clamp_to_zero("balance")} AS data_needed
FROM postings GROUP BY customer_id
"""


def mean_amount_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount per transaction type."""
    ledger = read_ledger(spark, data_dir)
    return ledger.groupBy("txn_type").agg(F.avg("txn_amount").alias("mean_amount"))


MEAN_AMOUNT_BY_TYPE_SQL = """
SELECT txn_type, avg(txn_amount) AS mean_amount FROM customer_transactions GROUP BY ALL
"""


def amount_range_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum amount per transaction type."""
    return (
        read_ledger(spark, data_dir)
        .groupBy("txn_type")
        .agg(
            F.min("txn_amount").alias("smallest"), F.max("txn_amount").alias("largest")
        )
    )


AMOUNT_RANGE_BY_TYPE_SQL = """
SELECT txn_type, min(txn_amount) AS smallest, max(txn_amount) AS largest
FROM customer_transactions GROUP BY ALL
"""


def monthly_money_in_and_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total deposits, total debits and the mean deposit per month."""
    txn_type = F.col("txn_type")
    amount = F.col("txn_amount")
    return (
        read_ledger(spark, data_dir)
        .groupBy(month_start("txn_date").alias("month"))
        .agg(
            F.sum(F.when(txn_type == DEPOSIT, amount)).alias("money_in"),
            F.sum(F.when(txn_type.isin(*DEBIT_TYPES), amount)).alias("money_out"),
            F.avg(F.when(txn_type == DEPOSIT, amount)).alias("mean_deposit"),
        )
        .select(txn_month(), "money_in", "money_out", "mean_deposit")
    )


MONTHLY_MONEY_IN_AND_OUT_SQL = f"""
SELECT {sql.MONTH} AS txn_month,
    (sum(txn_amount) FILTER (txn_type = 'deposit'))::BIGINT AS money_in,
    (sum(txn_amount) FILTER (txn_type IN ('purchase', 'withdrawal')))::BIGINT AS money_out,
    avg(txn_amount) FILTER (txn_type = 'deposit') AS mean_deposit
FROM customer_transactions GROUP BY ALL
"""


def customer_savings_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net savings per customer, also as a percentage of deposits (null if those are 0)."""
    txn_type = F.col("txn_type")
    amount = F.col("txn_amount")
    total_deposits = F.zeroifnull(F.sum(F.when(txn_type == DEPOSIT, amount)))
    savings = total_deposits - F.zeroifnull(
        F.sum(F.when(txn_type.isin(*DEBIT_TYPES), amount))
    )
    return (
        read_ledger(spark, data_dir)
        .groupBy("customer_id")
        .agg(
            savings.alias("kept"),
            (F.try_divide(savings, total_deposits) * 100).alias("kept_pct"),
        )
    )


CUSTOMER_SAVINGS_RATE_SQL = """
SELECT customer_id, paid_in - paid_out AS kept, kept / nullif(paid_in, 0) * 100 AS kept_pct
FROM (
    SELECT customer_id,
        coalesce(sum(txn_amount) FILTER (txn_type = 'deposit'), 0)::BIGINT AS paid_in,
        coalesce(sum(txn_amount) FILTER (txn_type IN ('purchase', 'withdrawal')), 0)::BIGINT
            AS paid_out
    FROM customer_transactions GROUP BY ALL)
"""


def transaction_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by size class; null amounts get a null class."""
    amount = F.col("txn_amount")
    size_class = (
        F.when(amount >= IMPLAUSIBLE_AMOUNT, "implausible")
        .when(amount >= LARGE_AMOUNT, "large")
        .when(amount > 0, "ordinary")
        .when(amount <= 0, "not positive")
    )
    ledger = read_ledger(spark, data_dir)
    return ledger.groupBy(size_class.alias("size_class")).agg(
        F.count("*").alias("txn_count")
    )


TRANSACTION_SIZE_CLASSES_SQL = f"""
SELECT CASE WHEN txn_amount <= 0 THEN 'not positive'
        WHEN txn_amount < {LARGE_AMOUNT} THEN 'ordinary'
        WHEN txn_amount < {IMPLAUSIBLE_AMOUNT} THEN 'large'
        WHEN txn_amount IS NOT NULL THEN 'implausible' END AS size_class,
    count(*) AS txn_count
FROM customer_transactions GROUP BY ALL
"""


def account_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days between each customer's first and last transaction."""
    span_days = F.datediff(F.max("txn_date"), F.min("txn_date")).alias("span_days")
    return read_ledger(spark, data_dir).groupBy("customer_id").agg(span_days)


ACCOUNT_SPANS_SQL = """
SELECT customer_id, (max(txn_date) - min(txn_date))::INT AS span_days
FROM customer_transactions GROUP BY ALL
"""


def repeat_customer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of transaction counts for customers with more than one transaction."""
    return (
        read_ledger(spark, data_dir)
        .groupBy("customer_id")
        .agg(F.count("customer_id").alias("txn_count"))
        .filter(F.col("txn_count") > 1)
        .groupBy("txn_count")
        .agg(F.count("*").alias("customers"))
    )


REPEAT_CUSTOMER_HISTOGRAM_SQL = """
SELECT txn_count, count(*) AS customers
FROM (SELECT count(customer_id) AS txn_count FROM customer_transactions GROUP BY customer_id)
WHERE txn_count > 1 GROUP BY ALL
"""


def type_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of customers who have used each transaction type."""
    ledger = read_ledger(spark, data_dir)
    total_customers = ledger.agg(F.count_distinct("customer_id")).scalar()
    reach_pct = rounded_ratio(F.col("customers") * 100, F.col("everyone"), 2)
    return (
        ledger.groupBy("txn_type")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .withColumn("everyone", total_customers)
        .select("txn_type", reach_pct.alias("reach_pct"))
    )


TYPE_REACH_SQL = f"""
SELECT txn_type, {sql.round_quotient("100 * customers", "everyone", 2)} AS reach_pct
FROM (
    SELECT txn_type, count(DISTINCT customer_id) AS customers,
        (SELECT count(DISTINCT customer_id) FROM customer_transactions) AS everyone
    FROM customer_transactions GROUP BY txn_type)
"""


def overdrawn_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers overdrawn at each month end by chaining library transforms."""
    return (
        read_ledger(spark, data_dir)
        .transform(monthly_nets, collapse_equal=False)
        .transform(closing_balances)
        .filter(F.col("closing_balance") < 0)
        .groupBy("txn_month")
        .agg(F.count("customer_id").alias("customers"))
    )


OVERDRAWN_CUSTOMERS_BY_MONTH_SQL = f"""
WITH nets AS (
    SELECT customer_id, {sql.MONTH} AS txn_month, sum({sql.CREDIT_SIGNED}) AS net
    FROM customer_transactions GROUP BY ALL),
overdrawn AS (
    SELECT * FROM nets
    QUALIFY sum(net) OVER (PARTITION BY customer_id ORDER BY txn_month NULLS FIRST) < 0)
SELECT txn_month, count(customer_id) AS customers FROM overdrawn GROUP BY ALL
"""


# Sorting


def _count_daily_transactions(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("txn_date").agg(F.count("*").alias("txn_count"))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per day, sorted by date."""
    return _count_daily_transactions(read_ledger(spark, data_dir)).orderBy("txn_date")


DAILY_VOLUME_SQL = (
    "SELECT txn_date, count(*) AS txn_count FROM customer_transactions GROUP BY ALL"
)


def nodes_by_open_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort nodes by the fraction of their stays that are still open, ascending."""
    return (
        read_stays(spark, data_dir)
        .groupBy(*NODE_KEYS)
        .agg(
            F.count("*").alias("stay_count"), F.count_if(is_open()).alias("open_stays")
        )
        .orderBy(F.col("open_stays") / F.col("stay_count"), *NODE_KEYS)
    )


NODES_BY_OPEN_SHARE_SQL = f"""
SELECT region_id, node_id, count(*) AS stay_count, count(*) FILTER ({sql.IS_OPEN_STAY}) AS open_stays
FROM customer_nodes GROUP BY ALL
"""


# Window functions


def node_load_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's percent rank by stay count within its region."""
    window = Window.partitionBy("region_id").orderBy("stay_count")
    return stays_per_node(spark, data_dir).withColumn(
        "load_rank", F.percent_rank().over(window)
    )


NODE_LOAD_RANKS_SQL = f"""
SELECT *, percent_rank() OVER (PARTITION BY region_id ORDER BY stay_count) AS load_rank
FROM ({STAYS_PER_NODE_SQL})
"""


def node_longest_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's longest closed stay and its region's maximum over non-null node IDs."""
    known_node_max = F.when(F.col("node_id").isNotNull(), F.col("longest"))
    return (
        get_closed_stays(read_stays(spark, data_dir))
        .groupBy(*NODE_KEYS)
        .agg(F.max(stay_length()).alias("longest"))
        .withColumn(
            "region_longest",
            F.max(known_node_max).over(Window.partitionBy("region_id")),
        )
    )


NODE_LONGEST_STAYS_SQL = f"""
WITH {sql.CLOSED_STAYS}
SELECT region_id, node_id, max(days) AS longest,
    max(longest) FILTER (node_id IS NOT NULL) OVER (PARTITION BY region_id) AS region_longest
FROM closed GROUP BY region_id, node_id
"""


def busiest_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction counts with the date of each month's highest count."""
    month_window = Window.partitionBy(month_start("txn_date"))
    volume_window = month_window.orderBy(F.desc("txn_count"), "txn_date")
    daily_counts = _count_daily_transactions(read_ledger(spark, data_dir))
    return daily_counts.withColumn(
        "busiest_date", F.first_value("txn_date").over(volume_window)
    )


BUSIEST_DAY_OF_MONTH_SQL = f"""
SELECT *, first_value(txn_date) OVER (
    PARTITION BY {sql.MONTH} ORDER BY txn_count DESC, txn_date) AS busiest_date
FROM ({DAILY_VOLUME_SQL})
"""


def bank_funds_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily deposit and non-deposit flows, each with the bank's end-of-day balance."""
    is_deposit = F.col("txn_type").eqNullSafe(DEPOSIT).alias("is_deposit")
    cumulative_window = Window.orderBy("txn_date").rangeBetween(
        Window.unboundedPreceding, 0
    )
    return (
        read_ledger(spark, data_dir)
        .groupBy("txn_date", is_deposit)
        .agg(F.sum(signed_by_credit_list()).alias("flow"))
        .withColumn("funds", F.sum("flow").over(cumulative_window))
    )


BANK_FUNDS_BY_DAY_SQL = f"""
SELECT txn_date, txn_type IS NOT DISTINCT FROM 'deposit' AS is_deposit,
    sum({sql.CREDIT_SIGNED})::BIGINT AS flow,
    (sum(flow) OVER (ORDER BY txn_date NULLS FIRST))::BIGINT AS funds
FROM customer_transactions GROUP BY txn_date, is_deposit
"""


def days_between_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct transaction dates with the days since the previous one."""
    prev_date = F.lag("txn_date").over(customer_window("txn_date"))
    active_days = (
        read_ledger(spark, data_dir)
        .select("customer_id", "txn_date")
        .dropna()
        .distinct()
    )
    return active_days.withColumn("days_since", F.datediff("txn_date", prev_date))


DAYS_BETWEEN_VISITS_SQL = """
SELECT *,
    (txn_date - lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date))::INT AS days_since
FROM (SELECT DISTINCT customer_id, txn_date FROM customer_transactions)
WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
"""


def daily_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction counts with the change from the previous active day (0 if none)."""
    prev_count = F.expr("lag(txn_count, 1, txn_count)").over(Window.orderBy("txn_date"))
    daily_counts = _count_daily_transactions(
        read_ledger(spark, data_dir).filter(all_not_null("txn_date"))
    )
    return daily_counts.withColumn("change", F.col("txn_count") - prev_count)


DAILY_VOLUME_CHANGE_SQL = f"""
SELECT *, txn_count - lag(txn_count, 1, txn_count) OVER (ORDER BY txn_date) AS change
FROM ({DAILY_VOLUME_SQL}) WHERE txn_date IS NOT NULL
"""


def node_share_of_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays by node and start month, with the region's total for that month."""
    region_month_window = Window.partitionBy("region_id", "month")
    return (
        read_stays(spark, data_dir)
        .groupBy(*NODE_KEYS, month_start("start_date").alias("month"))
        .agg(F.count("*").alias("arrivals"))
        .withColumn("region_arrivals", F.sum("arrivals").over(region_month_window))
        .select(
            month_label("month").alias("start_month"),
            *NODE_KEYS,
            "arrivals",
            "region_arrivals",
        )
    )


NODE_SHARE_OF_ARRIVALS_SQL = """
SELECT strftime(start_date, '%Y-%m') AS start_month, region_id, node_id, count(*) AS arrivals,
    (sum(arrivals) OVER (PARTITION BY region_id, start_month))::BIGINT AS region_arrivals
FROM customer_nodes GROUP BY start_month, region_id, node_id
"""
