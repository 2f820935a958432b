"""Jobs for approximate aggregation, forecasting, prediction and customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tallyvault.models import idle, peak_storage, region_forecast, segments
from tallyvault.operators import estimates
from tallyvault.sources.store import Store
from tallyvault.sources.tables import read_ledger, read_stays


def approx_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per region and for the whole bank."""
    return estimates.estimate_customers_by_region(read_stays(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write compact daily sketches and use them to estimate daily and 30-day active customers."""
    sketches = estimates.build_daily_activity_sketches(read_ledger(spark, data_dir))
    with Store(spark, out_dir).commit() as commit:
        stored_sketches = commit.replace("daily_activity_sketches", sketches)
    return estimates.estimate_active_customers(stored_sketches)


def approx_reallocation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 80th and 95th percentile of stay length per region."""
    return estimates.estimate_reallocation_percentiles(read_stays(spark, data_dir))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of end-of-day balances for each month."""
    return estimates.estimate_balance_quantiles(read_ledger(spark, data_dir))


def forecast_region_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily storage per region 30 days ahead, backtested on the ledger's last 30 days."""
    ledger = read_ledger(spark, data_dir)
    return region_forecast.forecast_region_storage(ledger, read_stays(spark, data_dir))


def predict_customer_peak_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict the 90th percentile of a customer's peak storage next month."""
    return peak_storage.predict_customer_peak_storage(read_ledger(spark, data_dir))


def predict_idle_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict which customers will be inactive next month."""
    return idle.predict_idle_customers(read_ledger(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by activity, deposit behavior and balance."""
    return segments.customer_segments(read_ledger(spark, data_dir))
