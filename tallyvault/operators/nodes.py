"""Node counts, customer counts and stay length statistics for the network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.money import rounded_ratio
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.stays import NODE_KEYS, is_open, stay_length
from tallyvault.operators.history import merged_node_stays
from tallyvault.operators.ranking import (
    PERCENTILES,
    percent_rank,
    compute_rank_percentiles,
    build_cumulative_histogram,
)
from tallyvault.operators.skew import broadcast_if_small
from tallyvault.sources.folders import stage

STAY_PERCENTILES = {"median_days": 0.5, "p80_days": 0.8, "p95_days": 0.95}


def with_region_names(per_region: DataFrame, regions: DataFrame) -> DataFrame:
    """Add region names to per-region metrics, dropping regions missing from ``regions``.

    Joining after the aggregation keeps the largest region from skewing the join.
    """
    metric_columns = [name for name in per_region.columns if name != "region_id"]
    joined = per_region.join(
        regions.select("region_id", "region_name").distinct(), "region_id"
    )
    return joined.select("region_id", "region_name", *metric_columns)


def node_count(stays: DataFrame) -> DataFrame:
    """Count distinct node ids; the same id in several regions counts once."""
    return stays.agg(F.count_distinct("node_id").alias("number_of_nodes"))


def assignments_by_region(stays: DataFrame, regions: DataFrame) -> DataFrame:
    """Count stays with a non-null node id per region, including duplicates from either table."""
    return (
        stays.groupBy("region_id")
        .agg(F.count("node_id").alias("assignments"))
        .join(regions, "region_id")
        .groupBy("region_id", "region_name")
        .agg(F.sum("assignments").alias("number_of_nodes"))
        .orderBy("region_id", "region_name")
    )


def customers_by_region(stays: DataFrame, regions: DataFrame) -> DataFrame:
    """Count the distinct customers who ever had a stay in each region."""
    customer_count = F.count_distinct("customer_id").alias("number_of_customers")
    per_region = stays.groupBy("region_id").agg(customer_count)
    return with_region_names(per_region, regions).orderBy("region_id", "region_name")


def count_distinct_nodes_by_region(stays: DataFrame, regions: DataFrame) -> DataFrame:
    """Count distinct nodes per region."""
    per_region = stays.groupBy("region_id").agg(
        F.count_distinct("node_id").alias("node_count")
    )
    return with_region_names(per_region, regions)


def get_closed_stays(stays: DataFrame) -> DataFrame:
    """Return the stays that have ended, with their length as ``reallocation_days``."""
    return stays.filter(~is_open()).withColumn("reallocation_days", stay_length())


def avg_reallocation_days(stays: DataFrame) -> DataFrame:
    """Compute the mean length of closed stays, rounded to 2 decimal places."""
    mean = rounded_ratio(F.sum("reallocation_days"), F.count("reallocation_days"), 2)
    return get_closed_stays(stays).agg(mean.alias("average_reallocation_days"))


def reallocation_percentiles(stays: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute the median, 80th and 95th percentile of stay length per region by percent rank."""
    per_region = compute_rank_percentiles(
        get_closed_stays(stays),
        ["region_id"],
        "reallocation_days",
        STAY_PERCENTILES,
        few_values=True,
    )
    return with_region_names(per_region.drop("row_count"), regions)


def rank_closed_stays(stays: DataFrame) -> DataFrame:
    """Return each closed stay with its length and that length's percent rank within the region.

    Ranks are computed on a histogram of lengths and joined back to avoid sorting a whole region.
    """
    closed_stays = get_closed_stays(stays)
    join_key = F.struct("region_id", "reallocation_days").alias("length_in_region")
    ranks = build_cumulative_histogram(
        closed_stays, ["region_id"], "reallocation_days", few_values=True
    ).select(join_key, percent_rank().alias("percentile_rank"))
    return (
        closed_stays.select("*", join_key)
        .join(broadcast_if_small(stage(ranks)), "length_in_region")
        .drop("length_in_region")
    )


def compute_node_tenure_stats(stays: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute the mean and interpolated percentiles of merged, closed stay lengths per region."""
    days = F.col("reallocation_days")
    frequency = F.col("copies")
    per_region = (
        get_closed_stays(merged_node_stays(stays))
        .groupBy("region_id", "reallocation_days")
        .agg(F.count("*").alias("copies"))
        .groupBy("region_id")
        .agg(
            rounded_ratio(F.sum(days * frequency), F.sum(frequency), 2).alias(
                "mean_days"
            ),
            *[
                F.round(F.percentile(days, quantile, frequency), 2).alias(name)
                for name, quantile in PERCENTILES.items()
            ],
        )
    )
    return with_region_names(per_region, regions)


def summarize_node_network(stays: DataFrame) -> DataFrame:
    """Return one row with region, node, customer and closed stay counts, and mean stay length."""
    closed_length = F.when(~is_open(), stay_length())
    per_node = stays.groupBy(*NODE_KEYS).agg(
        F.count_if(~is_open()).alias("closed"),
        F.count(closed_length).alias("measured"),
        F.sum(closed_length).alias("days"),
    )
    network_stats = per_node.agg(
        F.count_distinct("region_id").alias("regions"),
        F.count_if(all_not_null(*NODE_KEYS)).alias("nodes"),
        F.zeroifnull(F.sum("closed")).alias("closed_stays"),
        rounded_ratio(F.sum("days"), F.sum("measured"), 2).alias("mean_days"),
    )
    customer_count = (
        stays.agg(F.count_distinct("customer_id")).scalar().alias("customers")
    )
    return network_stats.select(
        "regions", "nodes", customer_count, "closed_stays", "mean_days"
    )
