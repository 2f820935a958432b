"""Gap filling for sparse time series, without joining to a calendar table.

Every window here runs over one row per key and day or month, so the date range bounds its size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_index, month_start
from tallyvault.functions.windows import cumulative_frame


def explode_by_month(
    df: DataFrame, last_day: Column, flows: Sequence[str]
) -> DataFrame:
    """Repeat each row monthly from ``month`` to ``last_day``; ``flows`` are 0 in added rows."""
    remaining_months = month_index(last_day) - month_index("month")
    month_offset = F.col("_step")
    return (
        df.withColumn("_later_months", remaining_months)
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_later_months")))
        .withColumns(
            {"month": F.add_months("month", month_offset)}
            | {
                name: F.when(month_offset == 0, F.col(name)).otherwise(0)
                for name in flows
            }
        )
        .drop("_later_months", "_step")
    )


def forward_fill_months(
    df: DataFrame,
    keys: Sequence[str],
    flows: Sequence[str],
    last_day: Column | None = None,
) -> DataFrame:
    """Forward-fill missing months. Input rows must be unique on ``keys`` and ``month``.

    Added rows have 0 in ``flows`` and copy all other values from the previous month. Each series
    ends in the month of ``last_day`` if given, otherwise in its own last month.
    """
    next_month = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    fill_end = F.coalesce(
        F.date_sub("_next", 1), F.col("month") if last_day is None else last_day
    )
    return explode_by_month(df.withColumn("_next", next_month), fill_end, flows).drop(
        "_next"
    )


def intervals_to_deltas(
    intervals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Convert intervals to deltas: add on ``first_day``, subtract the day after ``last_day``."""
    is_start = F.col("_sign") == 1
    return intervals.withColumn("_sign", F.explode(F.lit([1, -1]))).select(
        *keys,
        F.when(is_start, F.col("first_day"))
        .otherwise(F.date_add("last_day", 1))
        .alias("day"),
        *[(F.col(name) * F.col("_sign")).alias(name) for name in measures],
    )


def accumulate_daily_deltas(
    deltas: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    first_day: Column | None = None,
    last_day: Column | None = None,
) -> DataFrame:
    """Accumulate deltas into each measure's running total per key and calendar ``day``.

    The cost scales with the number of deltas, not the number of days each one applies to. A series
    is 0 before its first delta. Without bounds it covers the full months spanned by its deltas.
    """
    day = F.col("day")
    if last_day is not None:
        deltas = deltas.filter(day <= last_day)
    if first_day is not None:
        deltas = deltas.withColumn("day", F.greatest(day, first_day))

    day_window = Window.partitionBy(*keys).orderBy("day")
    running_totals = (
        deltas.groupBy(*keys, "day")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *keys,
            "day",
            *[
                F.sum(name).over(cumulative_frame(day_window)).alias(name)
                for name in measures
            ],
            F.lag("day").over(day_window).isNull().alias("is_first"),
            F.lead("day").over(day_window).alias("next_day"),
        )
    )
    series_start = month_start(day) if first_day is None else first_day
    series_end = F.last_day(day) if last_day is None else last_day
    output_day = F.col("shown_day")
    return (
        running_totals.withColumns(
            {
                "since": F.when(F.col("is_first"), series_start).otherwise(day),
                "until": F.coalesce(F.date_sub("next_day", 1), series_end),
            }
        )
        .withColumn("shown_day", F.explode(F.sequence("since", "until")))
        .select(
            *keys,
            output_day.alias("day"),
            *[
                F.when(output_day >= day, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ],
        )
    )
