"""Customer summary table and the distribution of storage across customers."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import txn_month
from tallyvault.functions.money import (
    floor_at_zero,
    integer_divide,
    signed_by_credit_list,
)
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.pairs import unpack_node, pack_node
from tallyvault.functions.stays import is_open
from tallyvault.operators.accounts import REQUIRED_COLUMNS, Accounts
from tallyvault.operators.ranking import build_cumulative_histogram

TOP_CUSTOMERS = 10
DECILES = 10


def customer_summary(ledger: DataFrame, stays: DataFrame) -> DataFrame:
    """Summarize activity, balance, nodes used and current node for each customer in either table."""
    is_valid = all_not_null(*REQUIRED_COLUMNS)
    valid_txn_date = F.when(is_valid, F.col("txn_date"))
    txn_summary = (
        ledger.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count(valid_txn_date).alias("txn_count"),
            F.sum(F.when(is_valid, signed_by_credit_list())).alias("balance"),
            F.min(valid_txn_date).alias("first_txn_date"),
            F.max(valid_txn_date).alias("last_txn_date"),
        )
    )
    is_current = F.col("open_since").isNotNull() & F.col("node").isNotNull()
    stay_summary = (
        stays.filter(all_not_null("customer_id"))
        .groupBy("customer_id", pack_node().alias("node"))
        .agg(
            F.count("*").alias("stays"),
            F.max(F.when(is_open(), F.col("start_date"))).alias("open_since"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("stays").alias("stay_count"),
            F.count("node").alias("nodes_used"),
            F.max(F.when(is_current, F.struct("open_since", "node"))).alias("current"),
        )
    )
    zero_fill_cols = ("txn_count", "balance", "stay_count", "nodes_used")
    return (
        txn_summary.join(stay_summary, "customer_id", "full")
        .withColumns({name: F.zeroifnull(name) for name in zero_fill_cols})
        .select("*", *unpack_node(F.col("current.node")))
        .drop("current")
    )


def _compute_month_end_storage(ledger: DataFrame, as_of: date | None) -> DataFrame:
    storage = floor_at_zero(F.col("balance")).alias("storage")
    return Accounts(ledger, as_of).all_months().select("customer_id", "month", storage)


def top_storage_customers(
    ledger: DataFrame, top_n: int = TOP_CUSTOMERS, as_of: date | None = None
) -> DataFrame:
    """Return each month's top customers by month-end storage, with their share of the bank total.

    Spark optimizes the rank filter into a per-task top-k, so each month's ranking only processes
    those candidates.
    """
    positive_storage = _compute_month_end_storage(ledger, as_of).filter(
        F.col("storage") > 0
    )
    monthly_totals = positive_storage.groupBy("month").agg(
        F.sum("storage").alias("total")
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("storage"), "customer_id")
    return (
        positive_storage.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .join(monthly_totals, "month")
        .select(
            txn_month(),
            "rank_no",
            "customer_id",
            F.col("storage").alias("data_needed"),
            (F.col("storage") / F.col("total")).alias("storage_share"),
        )
    )


def storage_concentration(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Aggregate month-end storage by exact customer decile, numbered from the lowest storage.

    Customers with equal storage, such as all overdrawn customers, form one histogram row, which is
    split across the deciles that its rank range spans.
    """
    histogram = build_cumulative_histogram(
        _compute_month_end_storage(ledger, as_of), ["month"], "storage"
    )
    total_customers = F.col("copies_total")
    start_rank = F.col("copies_before")
    end_rank = start_rank + F.col("copies")
    decile = F.col("decile")

    def get_decile(rank: Column) -> Column:
        return (integer_divide(rank * DECILES, total_customers) + 1).cast("int")

    def get_decile_end_rank(decile_no: Column) -> Column:
        return integer_divide(decile_no * total_customers + (DECILES - 1), DECILES)

    customer_count = F.least(end_rank, get_decile_end_rank(decile)) - F.greatest(
        start_rank, get_decile_end_rank(decile - 1)
    )
    month_window = Window.partitionBy("month")
    cumulative_share = F.try_divide(
        F.sum("data_needed").over(month_window.orderBy(decile)),
        F.sum("data_needed").over(month_window),
    )
    return (
        histogram.withColumn(
            "decile",
            F.explode(F.sequence(get_decile(start_rank), get_decile(end_rank - 1))),
        )
        .withColumn("members", customer_count)
        .filter(F.col("members") > 0)
        .groupBy("month", decile)
        .agg(
            F.sum("members").alias("customers"),
            F.min("storage").alias("min_storage"),
            F.max("storage").alias("max_storage"),
            F.sum(F.col("storage") * F.col("members")).alias("data_needed"),
        )
        .withColumn("cumulative_share", cumulative_share)
        .select(txn_month(), "*")
        .drop("month")
    )
