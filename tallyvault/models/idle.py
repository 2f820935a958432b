"""Predict which customers will have no transactions next month."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_start
from tallyvault.models.outlook import (
    missed_transactions,
    monthly_activity_aggregates,
    build_monthly_features,
)
from tallyvault.operators.accounts import Accounts
from tallyvault.sources.folders import stage

_INPUT_COLUMNS = ("age", "quiet", "pace")

# Inputs are binned in steps of 1/5 on a natural-log scale. This gives about 10,000 distinct
# combinations for a year of data, and fewer than a million for any dataset.
_BINS_PER_LOG_UNIT = 5

# The prior is one pseudo-observation per combination of these inputs, each with this weight.
_PRIOR_INPUTS = {"age": (40, 120, 360), "quiet": (1, 6, 36), "pace": (0.01, 0.05, 0.25)}
_PRIOR_WEIGHT = 0.2


def _features() -> list[Column]:
    return [
        *[F.log(name) for name in _INPUT_COLUMNS],
        F.log1p(missed_transactions()),
        F.least(missed_transactions(), F.lit(6.0)),
        _idle_month_probability(),
    ]


def _idle_month_probability() -> Column:
    return F.exp(-30 * F.col("pace"))


def _prior_examples(spark: SparkSession) -> DataFrame:
    """Build pseudo-observations labelled with the idle probability under a Poisson process."""
    grid_df = spark.range(1, numPartitions=1)
    for name, values in _PRIOR_INPUTS.items():
        grid_df = grid_df.withColumn(
            name, F.explode(F.lit([float(value) for value in values]))
        )
    weight = F.lit(_PRIOR_WEIGHT).alias("weight")
    return grid_df.select(
        *_INPUT_COLUMNS, weight, _idle_month_probability().alias("label")
    )


def fit_idle_model(training_df: DataFrame) -> Column:
    """Fit a logistic regression on ``build_monthly_features`` rows; return a probability column.

    Rows are aggregated by binned inputs in a single pass. The fit then iterates over the weighted
    counts in a fixed order, so its cost is independent of the number of customers and its result
    is independent of partitioning. A few pseudo-observations act as a prior: they dominate where
    there is no training data and lose influence as it grows.
    """
    binned_inputs = [
        F.exp(F.rint(F.log(name) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT).alias(name)
        for name in _INPUT_COLUMNS
    ]
    features = {
        f"feature_{index}": feature for index, feature in enumerate(_features())
    }
    counts_df = (
        training_df.groupBy(*binned_inputs)
        .agg(
            F.count("*").alias("weight"),
            (F.count_if("was_idle") / F.count("*")).alias("label"),
        )
        .unionByName(_prior_examples(training_df.sparkSession))
        .repartition(1)
        .sortWithinPartitions(*_INPUT_COLUMNS, "weight")
        .withColumns(features)
        .persist()
    )
    try:
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=1e-4, tol=1e-4
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = regression.fit(assembler.transform(counts_df))
    finally:
        counts_df.unpersist()
    terms = [
        float(coefficient) * feature
        for coefficient, feature in zip(model.coefficients, _features())
    ]
    return 1 / (1 + F.exp(-model.intercept - sum(terms)))


def predict_idle_customers(ledger: DataFrame) -> DataFrame:
    """Return the latest month's idle labels and the probabilities predicted from prior months."""
    accounts = Accounts(ledger)
    by_month = accounts.postings.groupBy(
        "customer_id", month_start("day").alias("month")
    )
    features_df = stage(
        build_monthly_features(accounts, by_month.agg(*monthly_activity_aggregates()))
    )
    probability = fit_idle_model(features_df.filter(~F.col("is_latest")))
    return features_df.filter("is_latest").select(
        "customer_id", "was_idle", probability.alias("idle_probability")
    )
