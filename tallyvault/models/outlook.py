"""Point-in-time customer features as of the start of each month, with that month's outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_start
from tallyvault.functions.windows import customer_window, cumulative_frame
from tallyvault.operators.accounts import Accounts
from tallyvault.operators.series import explode_by_month

# Days added to the observation period to smooth the transaction rate of new accounts.
_PRIOR_DAYS = 30


def monthly_activity_aggregates() -> list[Column]:
    """Return the customer-month posting aggregates required by ``build_monthly_features``."""
    return [
        F.sum("txn_count").alias("txn_count"),
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
    ]


def missed_transactions() -> Column:
    """Estimate the transactions missed since the last one, on ``build_monthly_features`` rows."""
    return F.col("pace") * (F.col("quiet") - 1)


def build_monthly_features(
    accounts: Accounts,
    active_months: DataFrame,
    totals: tuple[str, ...] = (),
    outcomes: tuple[str, ...] = (),
) -> DataFrame:
    """Build one row per customer and ``month`` after their first, through the ledger's last month.

    Features use prior months only: ``age`` and ``quiet`` (days since the first and the latest
    transaction), ``pace`` (transactions per day while active, capped at 1) and ``totals``.
    ``was_idle`` and the ``outcomes`` (null in an idle month) come from the month itself.
    ``is_latest`` flags the ledger's last month, which is held out from training for prediction.
    """
    month_window = customer_window("month")
    history_df = active_months.select(
        "customer_id",
        F.add_months("month", 1).alias("month"),
        "last_seen",
        F.min("first_seen").over(cumulative_frame(month_window)).alias("first_seen"),
        *[
            F.sum(name).over(cumulative_frame(month_window)).alias(name)
            for name in ("txn_count", *totals)
        ],
        *[F.lead(name).over(month_window).alias(name) for name in outcomes],
        F.lead("month").over(month_window).alias("next_active"),
    ).withColumn("latest", month_start(accounts.last_day))
    month = F.col("month")
    latest_month = F.col("latest")
    observation_days = F.datediff("last_seen", "first_seen") + _PRIOR_DAYS
    end_month = F.coalesce("next_active", latest_month)
    return explode_by_month(
        history_df.filter(month <= latest_month), end_month, flows=[]
    ).select(
        "customer_id",
        month,
        (month == latest_month).alias("is_latest"),
        F.datediff(month, "first_seen").alias("age"),
        F.datediff(month, "last_seen").alias("quiet"),
        F.least(F.col("txn_count") / observation_days, F.lit(1.0)).alias("pace"),
        *totals,
        (~month.eqNullSafe(F.col("next_active"))).alias("was_idle"),
        *[
            F.when(month == F.col("next_active"), F.col(name)).alias(name)
            for name in outcomes
        ],
    )
