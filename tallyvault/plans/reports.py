"""Jobs that compute a whole set of the standard results in one run and store each of them."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvault.loading.scripts import LOAD_NUMBER, load_scripts
from tallyvault.operators import activity, activity_allocation, activity_balances
from tallyvault.plans import allocation, balances, loads, nodes, transactions
from tallyvault.session import run_concurrently
from tallyvault.sources.folders import Scratch, make_unique_path
from tallyvault.sources.schemas import CORE_TABLES, DUMP_LINES, SCHEMAS
from tallyvault.sources.store import Store
from tallyvault.sources.tables import (
    read_ledger,
    read_table,
    replace_report,
    replace_reports,
)

NODE_RESULTS = (
    nodes.node_count,
    nodes.assignments_by_region,
    nodes.customers_by_region,
    nodes.avg_reallocation_days,
    nodes.reallocation_percentiles,
)
STANDARD_RESULTS = (
    *NODE_RESULTS,
    transactions.txn_type_summary,
    transactions.avg_customer_deposits,
    transactions.monthly_engaged_customers,
    balances.monthly_closing_balance,
    balances.balance_growth_share,
    balances.running_balance,
    balances.running_balance_stats,
    allocation.allocation_previous_month,
    allocation.allocation_average,
    allocation.allocation_realtime,
    allocation.allocation_interest,
)


def node_exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the five standard results on nodes, and return them as one row per region."""
    answers = {job.__name__: job(spark, data_dir) for job in NODE_RESULTS}
    stored = replace_reports(spark, answers, out_dir)
    region = ["region_id", "region_name"]
    # Stacking and grouping lines the answers up even where the region's name is null.
    stacked = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [rows for rows in stored.values() if "region_id" in rows.columns],
    )
    figures = [
        F.max(name).alias(name) for name in stacked.columns if name not in region
    ]
    bank_wide = {
        "bank_nodes": stored["node_count"].scalar(),
        "average_reallocation_days": stored["avg_reallocation_days"].scalar(),
    }
    return stacked.groupBy(region).agg(*figures).withColumns(bank_wide)


NODE_EXPLORATION_REPORT_SQL = f"""
SELECT DISTINCT stays.*, number_of_customers, median_days, p80_days, p95_days,
    ({nodes.NODE_COUNT_SQL}) AS bank_nodes,
    ({nodes.AVG_REALLOCATION_DAYS_SQL}) AS average_reallocation_days
FROM ({nodes.ASSIGNMENTS_BY_REGION_SQL}) stays
JOIN ({nodes.CUSTOMERS_BY_REGION_SQL}) USING (region_id)
LEFT JOIN ({nodes.REALLOCATION_PERCENTILES_SQL}) USING (region_id)
"""


def transaction_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the five standard results on transactions, and return them as one figure per row."""
    ledger = read_ledger(spark, data_dir)
    with Scratch(spark) as scratch:
        nets = scratch.stage(activity_balances.monthly_nets(ledger))
        answers = {
            "txn_type_summary": activity.txn_type_summary(ledger),
            "avg_customer_deposits": activity.avg_customer_deposits(ledger),
            "monthly_engaged_customers": activity.monthly_engaged_customers(ledger),
            "monthly_closing_balance": activity_balances.closing_balances(nets),
            "balance_growth_share": activity_balances.growth_share(nets),
        }
        stored = replace_reports(spark, answers, out_dir)
    return reduce(
        DataFrame.unionByName, [_to_long_format(*answer) for answer in stored.items()]
    )


def _to_long_format(name: str, result: DataFrame) -> DataFrame:
    labels = [
        column for column in ("txn_type", "txn_month") if column in result.columns
    ]
    measures = [
        column for column in result.columns if column not in ("customer_id", *labels)
    ]
    customer = F.col("customer_id") if "customer_id" in result.columns else F.lit(None)
    return result.select(
        F.lit(name).alias("result_name"),
        customer.cast("long").alias("customer_id"),
        (F.col(labels[0]) if labels else F.lit(None)).cast("string").alias("label"),
        *[F.col(measure).cast("double") for measure in measures],
    ).unpivot(["result_name", "customer_id", "label"], measures, "measure", "figure")


TRANSACTION_REPORT_SQL = "UNION ALL".join(
    f"""
SELECT '{name}' AS result_name, {customer}::BIGINT AS customer_id, {label}::VARCHAR AS label,
    '{measure}' AS measure, {measure}::DOUBLE AS figure
FROM ({result})
"""
    for name, result, customer, label, measures in (
        (
            "txn_type_summary",
            transactions.TXN_TYPE_SUMMARY_SQL,
            "NULL",
            "txn_type",
            ["number_of_customers", "total_amount"],
        ),
        (
            "avg_customer_deposits",
            transactions.AVG_CUSTOMER_DEPOSITS_SQL,
            "NULL",
            "txn_type",
            ["average_deposit_count", "average_deposit_amount"],
        ),
        (
            "monthly_engaged_customers",
            transactions.MONTHLY_ENGAGED_CUSTOMERS_SQL,
            "NULL",
            "txn_month",
            ["customers_meeting_criteria"],
        ),
        (
            "monthly_closing_balance",
            balances.MONTHLY_CLOSING_BALANCE_SQL,
            "customer_id",
            "txn_month",
            ["closing_balance"],
        ),
        (
            "balance_growth_share",
            balances.BALANCE_GROWTH_SHARE_SQL,
            "NULL",
            "NULL",
            ["percentage_of_customers"],
        ),
    )
    for measure in measures
)


def allocation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the three activity-based balance tables, and each option's storage per month.

    Monthly nets and running totals are computed once. Everything else is read off those two.
    """
    ledger, out_dir = read_ledger(spark, data_dir), out_dir or make_unique_path(
        spark, "results"
    )
    with Scratch(spark) as scratch:
        nets, running = run_concurrently(
            spark,
            [
                lambda: scratch.stage(activity_balances.monthly_nets(ledger)),
                lambda: replace_report(
                    activity_balances.running_balance(ledger),
                    out_dir,
                    "running_balance",
                ),
            ],
        )
        totals = running.withColumn("txn_count", F.lit(1))
        stacked = activity_allocation.storage_options_from_nets(nets).unionByName(
            activity_allocation.storage_options_from_totals(totals),
            allowMissingColumns=True,
        )
        options = [
            F.max(name).alias(name) for name in stacked.columns if name != "txn_month"
        ]
        results = {
            "monthly_closing_balance": activity_balances.closing_balances(nets),
            "running_balance_stats": activity_balances.total_stats(totals),
            "monthly_allocation": stacked.groupBy("txn_month")
            .agg(*options)
            .orderBy("txn_month"),
        }
        return replace_reports(spark, results, out_dir)["monthly_allocation"].orderBy(
            "txn_month"
        )


ALLOCATION_REPORT_SQL = f"""
SELECT one.txn_month, one.data_needed_per_month AS option_1, two.data_needed_per_month AS option_2,
    three.data_needed_per_month AS option_3, data_required_per_month AS interest
FROM ({allocation.ALLOCATION_PREVIOUS_MONTH_SQL}) one
JOIN ({allocation.ALLOCATION_AVERAGE_SQL}) two ON two.txn_month IS NOT DISTINCT FROM one.txn_month
JOIN ({allocation.ALLOCATION_REALTIME_SQL}) three
    ON three.txn_month IS NOT DISTINCT FROM one.txn_month
JOIN ({allocation.ALLOCATION_INTEREST_SQL}) four
    ON four.txn_month IS NOT DISTINCT FROM one.txn_month
"""


def run_all_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the export scripts, store all sixteen standard results, and return a checksum of each.

    Each result is committed on its own, with the number of the load that it was computed from. A
    restart on the same ``out_dir`` redoes only the results that are missing or from an older load.
    """
    store = Store(spark, out_dir)
    load_scripts(store, read_table(spark, data_dir, DUMP_LINES))
    load_number = store.progress(LOAD_NUMBER)

    def finish(name: str, result: Callable[[], DataFrame]) -> None:
        with store.commit() as change:
            change.replace(name, result())
            change.progress[name] = load_number

    unfinished = [
        job for job in STANDARD_RESULTS if store.progress(job.__name__) < load_number
    ]
    if unfinished:
        with Scratch(spark) as scratch:
            shared = _build_jobs_with_shared_staging(
                read_ledger(spark, store.path), scratch
            )
            results = {
                job: shared.get(job, partial(job, spark, store.path))
                for job in unfinished
            }
            run_concurrently(
                spark, [partial(finish, job.__name__, results[job]) for job in results]
            )
    checksums = [_compute_checksum(store, job.__name__) for job in STANDARD_RESULTS]
    return reduce(DataFrame.unionByName, checksums)


def _build_jobs_with_shared_staging(
    ledger: DataFrame, scratch: Scratch
) -> dict[Callable, Callable]:
    """For each job that builds on monthly nets or day totals, the same from one staged copy."""
    steps = (
        activity_balances.monthly_nets(ledger),
        activity_balances.daily_running_totals(ledger),
    )
    nets, totals = run_concurrently(
        ledger.sparkSession, [partial(scratch.stage, s) for s in steps]
    )
    by_nets = partial(
        activity_allocation.one_option,
        activity_allocation.storage_options_from_nets(nets),
    )
    by_totals = partial(
        activity_allocation.one_option,
        activity_allocation.storage_options_from_totals(totals),
    )
    return {
        balances.monthly_closing_balance: partial(
            activity_balances.closing_balances, nets
        ),
        balances.balance_growth_share: partial(activity_balances.growth_share, nets),
        balances.running_balance_stats: partial(activity_balances.total_stats, totals),
        allocation.allocation_previous_month: partial(by_nets, "option_1"),
        allocation.allocation_average: partial(by_nets, "option_2"),
        allocation.allocation_realtime: partial(by_totals, "option_3"),
        allocation.allocation_interest: partial(by_totals, "interest"),
    }


def _compute_checksum(store: Store, name: str) -> DataFrame:
    """A result's rows and the sum of its last column, in decimals so that order can't matter."""
    result = store.read(name)
    return result.agg(
        F.lit(name).alias("result_name"),
        F.count("*").alias("row_count"),
        F.sum(F.col(result.columns[-1]).cast("decimal(38,4)"))
        .cast("double")
        .alias("figure_total"),
    )


_LOADED_TABLES = ",\n".join(
    f"{table} AS (SELECT {', '.join(SCHEMAS[table].names)} FROM parsed "
    f"WHERE loaded AND table_name = '{table}')"
    for table in CORE_TABLES
)
_CHECKSUMS = "UNION ALL".join(
    f"""
SELECT '{name}' AS result_name, count(*) AS row_count, sum({figure})::DOUBLE AS figure_total
FROM ({getattr(topic, f"{name.upper()}_SQL")})
"""
    for topic, name, figure in (
        (nodes, "node_count", "number_of_nodes"),
        (nodes, "assignments_by_region", "number_of_nodes"),
        (nodes, "customers_by_region", "number_of_customers"),
        (nodes, "avg_reallocation_days", "average_reallocation_days"),
        (nodes, "reallocation_percentiles", "p95_days"),
        (transactions, "txn_type_summary", "total_amount"),
        (transactions, "avg_customer_deposits", "average_deposit_amount"),
        (transactions, "monthly_engaged_customers", "customers_meeting_criteria"),
        (balances, "monthly_closing_balance", "closing_balance"),
        (balances, "balance_growth_share", "percentage_of_customers"),
        (balances, "running_balance", "running_total"),
        (balances, "running_balance_stats", "average_running_balance"),
        (allocation, "allocation_previous_month", "data_needed_per_month"),
        (allocation, "allocation_average", "data_needed_per_month"),
        (allocation, "allocation_realtime", "data_needed_per_month"),
        (allocation, "allocation_interest", "data_required_per_month"),
    )
)
RUN_ALL_REPORTS_SQL = f"""
WITH parsed AS MATERIALIZED ({loads.LOAD_DUMP_SQL}), {_LOADED_TABLES} {_CHECKSUMS}
"""
