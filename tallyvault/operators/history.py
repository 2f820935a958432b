"""Cleaned views of a stay history that may contain duplicates, overlaps, gaps and inverted ranges.

Each view first aggregates a customer's stays to one row per date or date range. Later window
partitions are therefore bounded by the calendar, regardless of a customer's row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_start
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.pairs import unpack_minor, pack_pair, pack_node
from tallyvault.functions.stays import (
    NODE_KEYS,
    OPEN_END,
    PLACEMENT_KEYS,
    end_or_open,
    is_open,
)
from tallyvault.functions.windows import preceding_frame, cumulative_frame
from tallyvault.operators.series import accumulate_daily_deltas, intervals_to_deltas

_MAX_MONTH_DAYS = 31


def filter_valid_stays(stays: DataFrame) -> DataFrame:
    """Keep stays of at least one day with non-null keys, filling null ends with ``OPEN_END``."""
    return (
        stays.filter(all_not_null(*PLACEMENT_KEYS))
        .select(*PLACEMENT_KEYS, end_or_open().alias("end_date"))
        .filter(F.col("end_date") >= F.col("start_date"))
    )


def merged_node_stays(stays: DataFrame) -> DataFrame:
    """Merge duplicate, overlapping or adjacent stays for each customer and node."""
    normalized_end = F.when(is_open(), OPEN_END).otherwise(F.col("end_date"))
    return _merge_intervals(
        filter_valid_stays(stays).withColumn("end_date", normalized_end)
    )


def _merge_intervals(valid_stays: DataFrame) -> DataFrame:
    by_start = Window.partitionBy("customer_id", *NODE_KEYS).orderBy("start_date")
    start = F.col("start_date")
    running_max_end = F.col("reach")

    def has_gap(end: Column, next_start: Column) -> Column:
        return F.coalesce(F.datediff(next_start, end) > 1, F.lit(True))

    interval_start = F.when(has_gap(F.col("earlier_reach"), start), start)
    return (
        valid_stays.groupBy(*PLACEMENT_KEYS)
        .agg(F.max("end_date").alias("end_date"))
        .withColumns(
            {
                "reach": F.max("end_date").over(cumulative_frame(by_start)),
                "earlier_reach": F.max("end_date").over(preceding_frame(by_start)),
                "next_start": F.lead(start).over(by_start),
            }
        )
        .withColumn("since", F.max(interval_start).over(cumulative_frame(by_start)))
        .filter(has_gap(running_max_end, F.col("next_start")))
        .select(
            "customer_id",
            *NODE_KEYS,
            F.col("since").alias("start_date"),
            running_max_end.alias("end_date"),
        )
    )


def node_daily_customers(stays: DataFrame) -> DataFrame:
    """Count distinct customers per node and day, from the earliest to the latest start date."""
    valid_stays = filter_valid_stays(stays)
    intervals = _merge_intervals(valid_stays).select(
        *NODE_KEYS,
        F.col("start_date").alias("first_day"),
        F.col("end_date").alias("last_day"),
        F.lit(1).alias("customers"),
    )
    return accumulate_daily_deltas(
        intervals_to_deltas(intervals, NODE_KEYS, ["customers"]),
        NODE_KEYS,
        ["customers"],
        first_day=valid_stays.agg(F.min("start_date")).scalar(),
        last_day=valid_stays.agg(F.max("start_date")).scalar(),
    ).withColumnRenamed("day", "stay_date")


def get_node_arrivals(stays: DataFrame) -> DataFrame:
    """Return the packed ``node`` per customer and start date, taking the maximum on ties."""
    return (
        stays.filter(all_not_null(*PLACEMENT_KEYS))
        .groupBy("customer_id", "start_date")
        .agg(F.max(pack_node()).alias("node"))
    )


def get_latest_regions(stays: DataFrame) -> DataFrame:
    """Return the region of each customer's latest stay, breaking ties by highest region id."""
    latest = F.max(pack_pair(F.unix_date("start_date"), F.col("region_id")))
    return (
        stays.filter(all_not_null("customer_id", "region_id", "start_date"))
        .groupBy("customer_id")
        .agg(unpack_minor(latest).alias("region_id"))
    )


def _explode_by_month(stays: DataFrame, months: Column) -> DataFrame:
    """Explode each stay into one row per ``month`` it overlaps in the ``months`` array."""
    overlapping_months = F.filter(
        "months", lambda month: month.between(F.col("since"), F.col("end_date"))
    )
    return (
        stays.withColumns({"months": months, "since": month_start("start_date")})
        .withColumn("month", F.explode(overlapping_months))
        .drop("months", "since")
    )


def get_month_end_nodes(stays: DataFrame, months: Column) -> DataFrame:
    """Return each customer's packed ``node`` on the last day of each month in ``months``."""
    end = F.col("end_date")
    month_end_stays = filter_valid_stays(stays).filter(end >= F.last_day("start_date"))
    return (
        _explode_by_month(month_end_stays.withColumn("node", pack_node()), months)
        .filter(end >= F.last_day("month"))
        .groupBy("customer_id", "month")
        .agg(F.max(F.struct("start_date", "node"))["node"].alias("node"))
    )


def build_node_timeline(stays: DataFrame, months: Column) -> DataFrame:
    """Build each customer's node assignments as non-overlapping intervals, split by ``month``.

    Where stays overlap, the greatest (start date, region, node) takes precedence, and an older
    stay resumes once a newer one ends. A stay's days in a month are encoded as a bitmask, so a
    cumulative OR finds the superseded days without comparing stays pairwise or exploding by day.
    """
    first_bit = F.datediff(F.greatest("start_date", "month"), "month")
    last_bit = F.datediff(F.least("end_date", F.last_day("month")), "month")
    newest_first = Window.partitionBy("customer_id", "month").orderBy(
        F.desc("start_date"), F.desc("node"), F.desc("end_date")
    )
    superseded_mask = F.zeroifnull(
        F.bit_or("covered").over(preceding_frame(newest_first))
    )
    active_mask = F.col("held")
    offset = F.col("offset")
    start_mask = active_mask.bitwiseAND(F.bitwise_not(F.shiftleft(active_mask, 1)))
    shifted_mask = F.call_function("shiftright", active_mask, offset)
    interval_days = F.bit_count(shifted_mask.bitwiseXOR(shifted_mask + 1)) - 1
    return (
        filter_valid_stays(stays)
        .groupBy("customer_id", "start_date", "end_date")
        .agg(F.max(pack_node()).alias("node"))
        .transform(_explode_by_month, months)
        .withColumn("covered", _bit_mask(last_bit + 1) - _bit_mask(first_bit))
        .withColumn("held", F.col("covered").bitwiseAND(F.bitwise_not(superseded_mask)))
        .filter(active_mask != 0)
        .withColumn("offset", F.explode(_get_set_bit_positions(start_mask)))
        .select(
            "customer_id",
            "month",
            F.date_add("month", offset).alias("first_day"),
            F.date_add("month", offset + interval_days - 1).alias("last_day"),
            "node",
            "start_date",
        )
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _get_set_bit_positions(mask: Column) -> Column:
    positions = F.sequence(F.lit(0), F.lit(_MAX_MONTH_DAYS - 1))
    set_positions = F.filter(positions, lambda position: F.bit_get(mask, position) == 1)
    return F.when(F.bit_count(mask) == 1, F.array(F.bit_count(mask - 1))).otherwise(
        set_positions
    )
