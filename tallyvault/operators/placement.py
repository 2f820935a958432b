"""Attribute transactions and storage to nodes by combining the ledger with the stay history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_start, txn_month
from tallyvault.functions.money import floor_at_zero
from tallyvault.functions.pairs import unpack_node, pack_node
from tallyvault.functions.stays import NODE_KEYS
from tallyvault.functions.windows import customer_window, cumulative_frame
from tallyvault.operators.accounts import Accounts
from tallyvault.operators.history import (
    get_month_end_nodes,
    build_node_timeline,
    filter_valid_stays,
)
from tallyvault.operators.series import accumulate_daily_deltas, intervals_to_deltas
from tallyvault.operators.skew import BUSY_ROWS, SkewedAccounts, find_skewed_accounts


def _prevent_broadcast(monthly_stays: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark underestimates exploded stays and might broadcast them."""
    return monthly_stays.hint("merge")


def join_transactions_to_nodes(
    ledger: DataFrame,
    stays: DataFrame,
    busy_rows: int = BUSY_ROWS,
    accounts: SkewedAccounts | None = None,
) -> DataFrame:
    """Return each transaction exactly once, joined to its customer's active stay on that date.

    The range join runs as an equi-join on customer and month against non-overlapping intervals, so
    a transaction is compared with at most 31 of them. Rows of skewed accounts are not shuffled.
    The ledger is scanned twice, plus once to detect the skewed ``accounts`` if not provided.
    """
    accounts = find_skewed_accounts(ledger, busy_rows) if accounts is None else accounts
    months = accounts.months

    def join_timeline(transactions: DataFrame, timeline: DataFrame) -> DataFrame:
        txn = transactions.alias("txn")
        span = timeline.alias("span")
        join_condition = (
            (F.col("txn.customer_id") == F.col("span.customer_id"))
            & (month_start("txn_date") == F.col("span.month"))
            & F.col("txn_date").between(F.col("span.first_day"), F.col("span.last_day"))
        )
        stay_columns = [*unpack_node(F.col("span.node")), "span.start_date"]
        return txn.join(span, join_condition, "left").select("txn.*", *stay_columns)

    if not accounts:
        return join_timeline(
            ledger, _prevent_broadcast(build_node_timeline(stays, months))
        )
    regular_txns, skewed_txns = accounts.split(ledger)
    regular_timeline, skewed_timeline = (
        build_node_timeline(subset, months) for subset in accounts.split(stays)
    )
    return join_timeline(
        regular_txns, _prevent_broadcast(regular_timeline)
    ).unionByName(join_timeline(skewed_txns, accounts.as_lookup(skewed_timeline)))


def _compute_load_deltas(accounts: Accounts, stays: DataFrame) -> DataFrame:
    """Compute daily deltas of ``storage``, ``customers`` and ``residents`` per packed ``node``.

    ``residents`` includes customers with no transactions yet. Postings and node changes are
    processed in one window per customer. Unassigned days are attributed to a null node.
    """
    timeline = build_node_timeline(stays, accounts.months)
    if accounts.as_of is not None:
        timeline = timeline.filter(F.col("first_day") <= accounts.as_of)
    assignments = timeline.select(
        "customer_id",
        F.col("first_day").alias("day"),
        "node",
        F.col("last_day").alias("held_to"),
    )
    by_day = customer_window("day")
    customer_states = (
        accounts.day_flows()
        .select("customer_id", "day", "net")
        .unionByName(assignments, allowMissingColumns=True)
        .select(
            "day",
            F.sum("net").over(cumulative_frame(by_day)).alias("balance"),
            F.last("node", ignorenulls=True)
            .over(cumulative_frame(by_day))
            .alias("node"),
            F.max("held_to").over(cumulative_frame(by_day)).alias("held_to"),
            F.lead("day").over(by_day).alias("next_day"),
        )
        .withColumn("until", F.coalesce(F.date_sub("next_day", 1), accounts.last_day))
        .withColumn(
            "held_to", F.least("until", F.greatest("held_to", F.date_sub("day", 1)))
        )
    )

    def build_interval(node: Column, first_day: Column, last_day: Column) -> Column:
        return F.struct(
            node.alias("node"), first_day.alias("first_day"), last_day.alias("last_day")
        )

    assigned = build_interval(F.col("node"), F.col("day"), F.col("held_to"))
    unassigned = build_interval(
        F.lit(None).cast("long"), F.date_add("held_to", 1), F.col("until")
    )
    intervals = customer_states.select(
        F.zeroifnull(floor_at_zero(F.col("balance"))).alias("storage"),
        F.col("balance").isNotNull().cast("int").alias("customers"),
        F.lit(1).alias("residents"),
        F.inline(F.array(assigned, unassigned)),
    ).filter(F.col("first_day") <= F.col("last_day"))
    return intervals_to_deltas(
        intervals, ["node"], ["storage", "customers", "residents"]
    )


def compute_node_daily_storage(
    ledger: DataFrame, stays: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute ``storage`` and ``customers`` per packed ``node`` for each ``day`` it has customers.

    Unassigned days are attributed to a null node.
    """
    deltas = _compute_load_deltas(Accounts(ledger, as_of), stays)
    return accumulate_daily_deltas(deltas, ["node"], ["storage", "customers"]).filter(
        F.col("customers") > 0
    )


def node_failure_impact(
    ledger: DataFrame, stays: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute, per node and day, the load that would fail over to the region's other nodes.

    The load is split evenly, and ``fullest_node`` is the node with the most storage afterwards.
    Nodes are compared only after all customers are aggregated to one row per node and day.
    """
    accounts = Accounts(ledger, as_of)
    measures = ["storage", "residents"]
    first_day = accounts.first_posting_day
    all_nodes = (
        filter_valid_stays(stays)
        .select(pack_node().alias("node"))
        .distinct()
        .withColumns({"day": first_day} | dict.fromkeys(measures, F.lit(0)))
    )
    deltas = (
        _compute_load_deltas(accounts, stays)
        .filter(F.col("node").isNotNull())
        .drop("customers")
    )
    daily_loads = accumulate_daily_deltas(
        deltas.unionByName(all_nodes), ["node"], measures, first_day, accounts.last_day
    )
    region_window = (
        Window.partitionBy("failure_date", "region_id")
        .orderBy(F.desc("storage"), "node_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    load = F.struct("node_id", "storage")
    top_node, second_node = (
        F.nth_value(load, rank).over(region_window) for rank in (1, 2)
    )
    top_remaining_node = F.when(
        top_node["node_id"] == F.col("node_id"), second_node
    ).otherwise(top_node)
    return (
        daily_loads.select(
            F.col("day").alias("failure_date"),
            *unpack_node(F.col("node")),
            F.col("residents").alias("customers"),
            "storage",
        )
        .withColumns(
            {
                "other_nodes": F.count("*").over(region_window) - 1,
                "other": top_remaining_node,
            }
        )
        .withColumn("customers_per_node", F.try_divide("customers", "other_nodes"))
        .withColumn("storage_per_node", F.try_divide("storage", "other_nodes"))
        .withColumn("fullest_node", F.col("other.node_id"))
        .withColumn(
            "fullest_storage_after", F.col("other.storage") + F.col("storage_per_node")
        )
        .drop("other")
    )


def node_peak_storage(
    ledger: DataFrame, stays: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute each node's peak daily storage per month and the first day it is reached."""
    peak_sort_key = F.struct("storage", -F.unix_date("day"))
    return (
        compute_node_daily_storage(ledger, stays, as_of)
        .groupBy("node", month_start("day").alias("month"))
        .agg(
            F.max("storage").alias("peak_storage"),
            F.max_by("day", peak_sort_key).alias("peak_date"),
        )
        .select(txn_month(), *unpack_node(F.col("node")), "peak_storage", "peak_date")
    )


def month_end_storage_rollup(ledger: DataFrame, stays: DataFrame) -> DataFrame:
    """Roll up month-end customer counts and storage at node, region and bank level."""
    accounts = Accounts(ledger)
    month_end_nodes = _prevent_broadcast(get_month_end_nodes(stays, accounts.months))
    per_node = (
        accounts.all_months()
        .join(month_end_nodes, ["customer_id", "month"], "left")
        .groupBy("month", "node")
        .agg(
            F.count("*").alias("held"),
            F.sum(floor_at_zero(F.col("balance"))).alias("storage"),
        )
        .select("month", *unpack_node(F.col("node")), "held", "storage")
    )
    grain = (
        F.when(F.grouping("region_id") == 1, "bank")
        .when(F.grouping("node_id") == 1, "region")
        .otherwise("node")
    )
    return (
        per_node.groupingSets(
            [["month", *NODE_KEYS], ["month", "region_id"], ["month"]],
            "month",
            *NODE_KEYS,
        )
        .agg(
            grain.alias("grain"),
            F.sum("held").alias("customers"),
            F.sum("storage").alias("data_needed"),
        )
        .select(txn_month(), "grain", *NODE_KEYS, "customers", "data_needed")
    )
