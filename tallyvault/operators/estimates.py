"""Distinct counts and quantiles from compact summaries, for when exact results aren't required."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import txn_month
from tallyvault.functions.nulls import all_not_null
from tallyvault.operators.accounts import Accounts
from tallyvault.operators.calendar_balances import WINDOW_DAYS
from tallyvault.operators.nodes import get_closed_stays
from tallyvault.operators.ranking import PERCENTILES, build_cumulative_histogram

# HyperLogLog with 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1_000


def _build_customer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")


def _estimate_distinct_count(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def estimate_customers_by_region(stays: DataFrame) -> DataFrame:
    """Count stays and estimate distinct customers per region and bank-wide (null region)."""
    per_region = (
        stays.filter(all_not_null("customer_id", "region_id"))
        .groupBy("region_id")
        .agg(F.count("*").alias("stay_count"), _build_customer_sketch())
    )
    bank_total = per_region.agg(
        F.zeroifnull(F.sum("stay_count")).alias("stay_count"),
        F.hll_union_agg("customers").alias("customers"),
    )
    return per_region.unionByName(bank_total, allowMissingColumns=True).select(
        "region_id",
        "stay_count",
        F.hll_sketch_estimate("customers").alias("approx_customers"),
    )


def build_daily_activity_sketches(ledger: DataFrame) -> DataFrame:
    """Return ``txn_count`` and a mergeable HLL sketch of ``customers`` for each ``txn_date``."""
    return (
        ledger.filter(all_not_null("customer_id", "txn_date"))
        .groupBy("txn_date")
        .agg(F.count("*").alias("txn_count"), _build_customer_sketch())
    )


def estimate_active_customers(
    sketches: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate daily and trailing-window active customers per calendar day from daily sketches."""
    last_day = sketches.agg(F.max("txn_date")).scalar()
    is_txn_date = F.col("activity_date") == F.col("txn_date")
    # Extend each sketch over inactive days past its window, only so that those days get a row.
    next_day = F.lead("txn_date").over(Window.orderBy("txn_date"))
    window_end = F.date_add("txn_date", window_days - 1)
    in_window = F.col("activity_date") <= window_end
    return (
        sketches.withColumn("next_day", next_day)
        .withColumn(
            "until",
            F.least(F.greatest(window_end, F.date_sub("next_day", 1)), last_day),
        )
        .withColumn("activity_date", F.explode(F.sequence("txn_date", "until")))
        .groupBy("activity_date")
        .agg(
            F.sum(F.when(is_txn_date, F.col("txn_count")).otherwise(0)).alias(
                "txn_count"
            ),
            _estimate_distinct_count(F.when(is_txn_date, F.col("customers"))).alias(
                "approx_daily"
            ),
            _estimate_distinct_count(F.when(in_window, F.col("customers"))).alias(
                f"approx_{window_days}_days"
            ),
        )
    )


def estimate_reallocation_percentiles(stays: DataFrame) -> DataFrame:
    """Estimate the median, 80th and 95th percentile of stay length per region."""
    quantiles = list(PERCENTILES.values())
    return (
        get_closed_stays(stays.filter(all_not_null("region_id", "start_date")))
        .groupBy("region_id")
        .agg(
            F.count("*").alias("stay_count"),
            F.percentile_approx(
                "reallocation_days", quantiles, QUANTILE_ACCURACY
            ).alias("found"),
        )
        .withColumns(
            {name: F.col("found")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("found")
    )


def estimate_balance_quantiles(
    ledger: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the median, 80th and 95th percentile of end-of-day balances per month.

    Spark's approximate quantiles don't support weights and would need a row per customer and day.
    A histogram of balances weighted by duration in days is both smaller and exact.
    """
    runs = Accounts(ledger, as_of).month_runs()
    histogram = build_cumulative_histogram(
        runs, ["month"], "balance", weight=F.col("days")
    )
    cumulative_share = (F.col("copies_before") + F.col("copies")) / F.col(
        "copies_total"
    )
    return (
        histogram.groupBy("month")
        .agg(
            F.sum("copies").alias("customer_days"),
            *[
                F.min(F.when(cumulative_share >= quantile, F.col("balance"))).alias(
                    name
                )
                for name, quantile in PERCENTILES.items()
            ],
        )
        .select(txn_month(), "customer_days", *PERCENTILES)
    )
