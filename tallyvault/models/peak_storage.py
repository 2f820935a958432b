"""Predict the storage to reserve per customer to cover next month's peak at a target quantile.

The model is a quantile regression by customer class. The balance increase within a month is
normalized by the customer's typical monthly inflow, which makes small and large accounts
comparable. Its quantile is estimated per class, binned by account age and missed transactions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_start
from tallyvault.functions.money import IMPLAUSIBLE_AMOUNT, floor_at_zero
from tallyvault.models.outlook import (
    missed_transactions,
    monthly_activity_aggregates,
    build_monthly_features,
)
from tallyvault.operators.accounts import Accounts, running_balance_by
from tallyvault.operators.ranking import compute_rank_percentiles
from tallyvault.sources.folders import stage

COVERAGE = 0.9

# Class bin edges: transactions missed at the usual rate since the latest one, and age in days.
_MISSED_TXN_BIN_EDGES = (1, 2, 4, 8)
_AGE_BIN_EDGES = (35, 95)
_NUM_CLASSES = (len(_MISSED_TXN_BIN_EDGES) + 1) * (len(_AGE_BIN_EDGES) + 1)

# Each class quantile is shrunk toward the global quantile, weighted as this many examples.
_PRIOR_EXAMPLES = 20
_ALL_CLASSES = -1

# Baseline added to every customer's monthly inflow, in currency units.
_BASE_INFLOW = 100

# Balance increases are quantized to hundredths of the monthly inflow.
_RESOLUTION = 100


def _smoothed_monthly_inflow() -> Column:
    return F.col("inflow") * 30.0 / (F.col("age") + 15) + _BASE_INFLOW


def _customer_class() -> Column:
    def bucketize(value: Column, edges: Sequence[int]) -> Column:
        return sum((value >= edge).cast("int") for edge in edges)

    missed_txn_bin = bucketize(missed_transactions(), _MISSED_TXN_BIN_EDGES)
    return missed_txn_bin * (len(_AGE_BIN_EDGES) + 1) + bucketize(
        F.col("age"), _AGE_BIN_EDGES
    )


def build_peak_features(ledger: DataFrame) -> DataFrame:
    """Build monthly features with the ``opening`` balance, prior ``inflow`` and ``peak`` balance.

    Inflow is the sum of positive daily net amounts. It excludes data entry errors, even those that
    were never reversed, because they have no predictive value.
    """
    accounts = Accounts(ledger)
    balance, net = F.col("balance"), F.col("net")
    plausible_net = F.sum(F.when(F.abs(net) < IMPLAUSIBLE_AMOUNT, net).otherwise(0))
    # The previous balance counts toward the month's peak, unless the posting is on the 1st.
    previous_balance = F.when(F.dayofmonth("day") > 1, balance - net)
    monthly_df = (
        accounts.postings.groupBy("customer_id", "day")
        .agg(
            F.count("*").alias("txn_count"),
            F.sum(net).alias("net"),
            floor_at_zero(plausible_net).alias("inflow"),
        )
        .withColumn("balance", running_balance_by("day"))
        .groupBy("customer_id", month_start("day").alias("month"))
        .agg(
            *monthly_activity_aggregates(),
            F.sum(net).alias("opening"),
            F.sum("inflow").alias("inflow"),
            F.max(F.greatest(balance, previous_balance)).alias("peak"),
        )
    )
    features_df = build_monthly_features(
        accounts, monthly_df, totals=("opening", "inflow"), outcomes=("peak",)
    )
    return features_df.withColumn("peak", F.coalesce("peak", "opening"))


def fit_reserve_model(training_df: DataFrame, coverage: float = COVERAGE) -> Column:
    """Fit on ``build_peak_features`` rows and return the storage to reserve as a column."""
    scaled_increase = F.ceil(
        (F.col("peak") - F.col("opening")) / _smoothed_monthly_inflow() * _RESOLUTION
    )
    examples_df = training_df.select(
        F.explode(F.array(_customer_class(), F.lit(_ALL_CLASSES))).alias("class_no"),
        scaled_increase.alias("climb"),
    )
    class_stats = compute_rank_percentiles(
        examples_df, ["class_no"], "climb", {"quantile": coverage}
    ).collect()
    global_quantile = next(
        (row.quantile for row in class_stats if row.class_no == _ALL_CLASSES),
        _RESOLUTION,
    )
    smoothed_quantiles = [float(global_quantile)] * _NUM_CLASSES
    for class_no, size, quantile in class_stats:
        if class_no != _ALL_CLASSES:
            smoothed_quantiles[class_no] += (
                (quantile - global_quantile) * size / (size + _PRIOR_EXAMPLES)
            )
    predicted_increase = F.lit(smoothed_quantiles)[_customer_class()]
    return floor_at_zero(
        F.col("opening") + predicted_increase / _RESOLUTION * _smoothed_monthly_inflow()
    )


def predict_customer_peak_storage(
    ledger: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Return the latest month's storage reserve, predicted at month start, and its actual peak."""
    features_df = stage(build_peak_features(ledger))
    reserved_storage = fit_reserve_model(
        features_df.filter(~F.col("is_latest")), coverage
    )
    return features_df.filter("is_latest").select(
        "customer_id",
        floor_at_zero(F.col("opening")).alias("last_storage"),
        floor_at_zero(F.col("peak")).alias("actual_peak"),
        reserved_storage.alias("reserved_storage"),
    )
