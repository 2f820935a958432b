"""Exact ranks, running sums and percentiles in groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyvault.functions.money import to_fraction, signed_log
from tallyvault.functions.windows import preceding_frame

PERCENTILES = {"p50": 0.5, "p80": 0.8, "p95": 0.95}

# Buckets per factor of e. Each spans 0.4%, and 64-bit amounts need fewer than 23,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def magnitude_bucket(amount: Column) -> Column:
    """Return a fine-grained, log-scale bucket index that is non-decreasing in ``amount``."""
    return F.floor(signed_log(amount) * _BUCKETS_PER_LOG_UNIT)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str],
    bands: Sequence[Column] = (),
) -> DataFrame:
    """Add each measure's sum over the group's preceding rows and over the whole group.

    The new columns are ``<measure>_before`` and ``<measure>_total``. Null keys form a group.

    ``bands``, coarsest first, split a group into buckets and must be non-decreasing in ``order``.
    Each bucket is summed in its own task, and bucket totals are summed recursively, one level up.
    Omit ``bands`` only when the group size is bounded, as it is for a histogram of days.
    """
    if not bands:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        full_frame = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {f"{name}_before": _sum_preceding(name, group_window) for name in measures}
            | {f"{name}_total": F.sum(name).over(full_frame) for name in measures}
        )

    bucket_columns = [f"_band_{level}_of_{len(bands)}" for level in range(len(bands))]
    bucketed = df.withColumns(dict(zip(bucket_columns, bands)))
    totals = bucketed.groupBy(*keys, *bucket_columns).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    # A struct join key is null-safe and lets the join and the window share one shuffle.
    bucket_key = F.struct(*keys, *bucket_columns).alias("_slice")
    offsets = with_running_sums(
        totals,
        keys,
        bucket_columns,
        measures,
        [F.col(name) for name in bucket_columns[:-1]],
    )
    bucket_window = Window.partitionBy("_slice").orderBy(*order)
    return (
        bucketed.select("*", bucket_key)
        .join(offsets.select("*", bucket_key).drop(*totals.columns), "_slice", "left")
        .withColumns(
            {
                f"{name}_before": F.col(f"{name}_before")
                + _sum_preceding(name, bucket_window)
                for name in measures
            }
        )
        .drop(*bucket_columns, "_slice")
    )


def _sum_preceding(measure: str, window: WindowSpec) -> Column:
    return F.zeroifnull(F.sum(measure).over(preceding_frame(window)))


def build_cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight: Column | None = None,
    few_values: bool = False,
) -> DataFrame:
    """Return ``copies``, ``copies_before`` and ``copies_total`` per group and distinct value.

    Nulls sort first. If given, ``weight`` is summed instead of counting rows. Set ``few_values``
    to skip bucketing for low-cardinality values, such as a number of days.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    histogram = df.groupBy(*keys, value_column).agg(frequency.alias("copies"))
    bands = [] if few_values else [magnitude_bucket(F.col(value_column))]
    return with_running_sums(histogram, keys, [value_column], ["copies"], bands)


def percent_rank() -> Column:
    """Return the percent rank of a ``build_cumulative_histogram`` row.

    This is the count of smaller values divided by (group size - 1), or 0 for a single-row group.
    """
    return F.col("copies_before") / F.greatest(F.col("copies_total") - 1, F.lit(1))


def compute_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, float] = PERCENTILES,
    few_values: bool = False,
) -> DataFrame:
    """Return each group's ``row_count`` and, for each p, its largest value with percent rank <= p.

    There is no interpolation: 1, 2, 3, 4 give 2, 3, 3 for 0.5, 0.8, 0.95. Null values rank
    lowest but are never selected.
    """

    def value_at_quantile(quantile: float) -> Column:
        numerator, denominator = to_fraction(quantile).as_integer_ratio()
        within_quantile = (
            F.col("copies_before") * denominator
            <= (F.col("copies_total") - 1) * numerator
        )
        return F.max(F.when(within_quantile, F.col(value_column)))

    return (
        build_cumulative_histogram(df, keys, value_column, few_values=few_values)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("row_count"),
            *[
                value_at_quantile(quantile).alias(name)
                for name, quantile in percentiles.items()
            ],
        )
    )
