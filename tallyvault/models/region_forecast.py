"""Daily storage forecast per region, from the recent trend and monthly payday seasonality."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyvault.functions.money import floor_at_zero
from tallyvault.operators.accounts import Accounts, storage_change
from tallyvault.operators.history import get_latest_regions
from tallyvault.operators.series import accumulate_daily_deltas

HORIZON_DAYS = 30

# The full history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 180

# Winsorize daily changes at these quantiles so that one data entry error cannot skew the trend.
_CHANGE_QUANTILE_BOUNDS = [0.02, 0.98]

# Each day-of-month mean change is shrunk toward the overall mean, weighted as this many days.
_TREND_WEIGHT = 4


def forecast_storage(
    daily_storage_df: DataFrame, origin: Column, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Forecast daily ``storage`` per ``region_id`` after ``origin``, using data up to that date."""
    region_window = Window.partitionBy("region_id")
    day = F.col("day")
    storage = F.col("storage")
    change = F.col("change")
    is_observed = day <= F.col("origin")
    day_of_month_window = Window.partitionBy("region_id", F.dayofmonth(day))
    bounds = F.col("usual")
    weight = F.when(
        change.isNotNull(), F.pow(0.5, F.datediff("origin", day) / half_life_days)
    )

    def weighted_mean_change(
        window: WindowSpec, prior: Column | int, prior_weight: int
    ) -> Column:
        weighted_sum = F.zeroifnull(F.sum(weight * change).over(window))
        total_weight = F.zeroifnull(F.sum(weight).over(window))
        return F.zeroifnull(
            F.try_divide(
                weighted_sum + prior_weight * prior, total_weight + prior_weight
            )
        )

    expected_change = weighted_mean_change(
        day_of_month_window, F.col("trend"), _TREND_WEIGHT
    )
    forecast = F.col("start") + F.sum("expected_change").over(
        region_window.orderBy(day)
    )
    return (
        daily_storage_df.withColumn("origin", origin)
        .withColumn(
            "change",
            F.when(
                is_observed, storage - F.lag(storage).over(region_window.orderBy(day))
            ),
        )
        .withColumn(
            "usual", F.percentile(change, _CHANGE_QUANTILE_BOUNDS).over(region_window)
        )
        .withColumn(
            "change",
            F.when(
                change.isNotNull(), F.least(F.greatest(change, bounds[0]), bounds[1])
            ),
        )
        .withColumns(
            {
                "trend": weighted_mean_change(region_window, 0, 0),
                "start": F.zeroifnull(
                    F.max(F.when(day == F.col("origin"), storage)).over(region_window)
                ),
            }
        )
        .withColumn("expected_change", expected_change)
        .filter(~is_observed)
        .select(
            "region_id",
            day.alias("forecast_date"),
            storage.alias("actual_storage"),
            floor_at_zero(F.round(forecast, 2)).alias("forecast_storage"),
        )
    )


def forecast_region_storage(
    ledger: DataFrame,
    stays: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return daily forecast and actual storage per home region for the last ``horizon_days``."""
    accounts = Accounts(ledger)
    deltas_df = (
        accounts.active_days()
        .join(get_latest_regions(stays), "customer_id", "left")
        .select("region_id", "day", storage_change().alias("storage"))
    )
    last_day = accounts.last_posting_day
    origin = F.date_sub(last_day, horizon_days)
    first_day = F.least(origin, accounts.first_day)
    daily_storage_df = accumulate_daily_deltas(
        deltas_df, ["region_id"], ["storage"], first_day, last_day
    )
    return forecast_storage(daily_storage_df, origin, half_life_days)
