"""Customer activity metrics: transactions by type, deposits and monthly activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_start, txn_month
from tallyvault.functions.money import (
    DEBIT_TYPES,
    DEPOSIT,
    KNOWN_TYPES,
    rounded_ratio,
    signed_by_credit_list,
    signed_by_debit_list,
    to_wide_decimal,
)
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.spread import group_by_skewed
from tallyvault.functions.windows import customer_window
from tallyvault.operators.ranking import compute_rank_percentiles
from tallyvault.operators.series import forward_fill_months


def txn_type_summary(ledger: DataFrame) -> DataFrame:
    """Count rows with a non-null customer and sum all unsigned amounts, per transaction type."""
    return ledger.groupBy("txn_type").agg(
        F.count("customer_id").alias("number_of_customers"),
        F.sum("txn_amount").alias("total_amount"),
    )


def txn_type_unique_customers(ledger: DataFrame) -> DataFrame:
    """Return the transaction count, distinct customer count and unsigned total per type."""
    return ledger.groupBy("txn_type").agg(
        F.count("*").alias("txn_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("txn_amount").alias("total_amount"),
    )


def amount_percentiles(ledger: DataFrame) -> DataFrame:
    """Compute exact percent-rank percentiles of the amounts per transaction type."""
    amounts_df = ledger.filter(all_not_null("txn_amount"))
    percentiles_df = compute_rank_percentiles(amounts_df, ["txn_type"], "txn_amount")
    return percentiles_df.withColumnRenamed("row_count", "txn_count")


def avg_customer_deposits(ledger: DataFrame, txn_type: str = DEPOSIT) -> DataFrame:
    """Average the count and total of ``txn_type`` over customers who have it, to 4 decimals."""
    return (
        ledger.filter(F.col("txn_type") == txn_type)
        .groupBy("customer_id")
        .agg(F.count("*").alias("deposits"), F.sum("txn_amount").alias("total"))
        .groupBy(F.lit(txn_type).alias("txn_type"))
        .agg(
            rounded_ratio(F.sum("deposits"), F.count("*"), 4).alias(
                "average_deposit_count"
            ),
            rounded_ratio(
                F.sum(to_wide_decimal(F.col("total"))), F.count("total"), 4
            ).alias("average_deposit_amount"),
        )
    )


def signed_transactions(ledger: DataFrame) -> DataFrame:
    """Add signed amounts under both sign rules, which differ only for unknown and null types."""
    return ledger.withColumns(
        {
            "signed_by_credit_list": signed_by_credit_list(),
            "signed_by_debit_list": signed_by_debit_list(),
        }
    )


def _type_counts(ledger: DataFrame, txn_types: Sequence[str]) -> DataFrame:
    transactions_df = ledger.select(
        "customer_id", month_start("txn_date").alias("month"), "txn_type"
    )
    return group_by_skewed(transactions_df, "customer_id", "month").agg(
        *[
            F.count_if(F.col("txn_type") == name).alias(f"{name}_count")
            for name in txn_types
        ]
    )


def monthly_type_counts(
    ledger: DataFrame, txn_types: Sequence[str] = KNOWN_TYPES
) -> DataFrame:
    """Pivot transaction counts into ``<type>_count`` columns per customer and active month."""
    count_columns = [f"{name}_count" for name in txn_types]
    return _type_counts(ledger, txn_types).select(
        "customer_id", txn_month(), *count_columns
    )


def monthly_engaged_customers(ledger: DataFrame, min_deposits: int = 2) -> DataFrame:
    """Count customers per month with at least ``min_deposits`` deposits and at least one debit."""
    debit_count = sum(F.col(f"{name}_count") for name in DEBIT_TYPES)
    return (
        _type_counts(ledger, KNOWN_TYPES)
        .filter((F.col("deposit_count") >= min_deposits) & (debit_count > 0))
        .groupBy("month")
        .agg(F.count("customer_id").alias("customers_meeting_criteria"))
        .select(txn_month(), "customers_meeting_criteria")
        .orderBy("txn_month")
    )


def customer_base_growth(ledger: DataFrame) -> DataFrame:
    """Count active (new, retained or returning) and lapsed customers per calendar month."""
    last_active = F.col("last_active")
    counts_df = (
        ledger.filter(all_not_null("customer_id", "txn_date"))
        .select("customer_id", month_start("txn_date").alias("month"))
        .distinct()
        .withColumn("last_active", F.lag("month").over(customer_window("month")))
        .groupBy("month")
        .agg(
            F.count("*").alias("active"),
            F.count_if(last_active.isNull()).alias("new"),
            F.count_if(last_active == F.add_months("month", -1)).alias("retained"),
        )
    )
    active = F.col("active")
    new = F.col("new")
    retained = F.col("retained")
    month_window = Window.orderBy("month")
    return forward_fill_months(counts_df, [], ["active", "new", "retained"]).select(
        txn_month(),
        active.alias("active_customers"),
        new.alias("new_customers"),
        retained.alias("retained_customers"),
        (active - new - retained).alias("returning_customers"),
        (F.lag(active, 1, 0).over(month_window) - retained).alias("lapsed_customers"),
        F.sum(new).over(month_window).alias("total_customers"),
    )
