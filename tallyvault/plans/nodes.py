"""Jobs that analyze the node network and the stay history."""

from pyspark.sql import DataFrame, SparkSession

from tallyvault.operators import history, nodes, reallocation
from tallyvault.plans import sql
from tallyvault.sources.tables import read_regions, read_stays


def node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct node ids in the system."""
    return nodes.node_count(read_stays(spark, data_dir))


NODE_COUNT_SQL = """
SELECT count(node_id) AS number_of_nodes FROM (SELECT DISTINCT node_id FROM customer_nodes)
"""


def assignments_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer-to-node assignments per region."""
    return nodes.assignments_by_region(
        read_stays(spark, data_dir), read_regions(spark, data_dir)
    )


ASSIGNMENTS_BY_REGION_SQL = """
SELECT region_id, region_name, count(node_id) AS number_of_nodes
FROM regions JOIN customer_nodes USING (region_id) GROUP BY ALL
"""


def customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customers ever assigned to each region."""
    return nodes.customers_by_region(
        read_stays(spark, data_dir), read_regions(spark, data_dir)
    )


CUSTOMERS_BY_REGION_SQL = """
SELECT region_id, region_name, count(DISTINCT customer_id) AS number_of_customers
FROM regions JOIN customer_nodes USING (region_id) GROUP BY ALL
"""


def distinct_nodes_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct nodes in each region."""
    stays_df = read_stays(spark, data_dir)
    return nodes.count_distinct_nodes_by_region(stays_df, read_regions(spark, data_dir))


DISTINCT_NODES_BY_REGION_SQL = """
SELECT region_id, region_name, count(DISTINCT node_id) AS node_count
FROM regions JOIN customer_nodes USING (region_id) GROUP BY ALL
"""


def avg_reallocation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of days before a customer is reallocated."""
    return nodes.avg_reallocation_days(read_stays(spark, data_dir))


AVG_REALLOCATION_DAYS_SQL = f"""
WITH {sql.CLOSED_STAYS}
SELECT {sql.round_quotient("sum(days)", "count(days)", 2)} AS average_reallocation_days FROM closed
"""


def reallocation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 80th and 95th percentile of stay duration per region, by percent rank."""
    stays_df = read_stays(spark, data_dir)
    return nodes.reallocation_percentiles(stays_df, read_regions(spark, data_dir))


REALLOCATION_PERCENTILES_SQL = f"""
WITH {sql.CLOSED_STAYS}
SELECT region_id, region_name,
    max(days) FILTER (place <= 0.5) AS median_days,
    max(days) FILTER (place <= 0.8) AS p80_days,
    max(days) FILTER (place <= 0.95) AS p95_days
FROM regions JOIN closed USING (region_id) GROUP BY ALL
"""


def closed_stay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed stay with its duration and its percent rank within the region."""
    return nodes.rank_closed_stays(read_stays(spark, data_dir))


CLOSED_STAY_DAYS_SQL = f"""
WITH {sql.CLOSED_STAYS}
SELECT * RENAME (days AS reallocation_days, place AS percentile_rank) FROM closed
"""


def merged_node_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge contiguous stays on the same node, so a stay ends only at a node change or a gap."""
    return history.merged_node_stays(read_stays(spark, data_dir))


MERGED_NODE_STAYS_SQL = f"""
WITH usable AS (
    SELECT DISTINCT * REPLACE (if({sql.IS_OPEN_STAY}, DATE '9999-12-31', end_date) AS end_date)
    FROM customer_nodes WHERE {sql.IS_COMPLETE_PLACEMENT} AND {sql.END_OR_OPEN} >= start_date),
flagged AS (
    SELECT *, coalesce(start_date - max(end_date) OVER (
        PARTITION BY customer_id, region_id, node_id ORDER BY start_date, end_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 1, true) AS begins
    FROM usable),
numbered AS (
    SELECT *, sum(begins::INT) OVER (
        PARTITION BY customer_id, region_id, node_id ORDER BY start_date, end_date) AS stay_no
    FROM flagged)
SELECT customer_id, region_id, node_id, min(start_date) AS start_date, max(end_date) AS end_date
FROM numbered GROUP BY customer_id, region_id, node_id, stay_no
"""


def node_tenure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and interpolated percentiles of node tenure in days, using merged stays."""
    return nodes.compute_node_tenure_stats(
        read_stays(spark, data_dir), read_regions(spark, data_dir)
    )


NODE_TENURE_STATS_SQL = f"""
WITH tenures AS (
    SELECT region_id, end_date - start_date AS days
    FROM ({MERGED_NODE_STAYS_SQL}) WHERE NOT {sql.IS_OPEN_STAY})
SELECT region_id, region_name, {sql.round_quotient("sum(days)", "count(*)", 2)} AS mean_days,
    round(quantile_cont(days, 0.5), 2) AS p50,
    round(quantile_cont(days, 0.8), 2) AS p80,
    round(quantile_cont(days, 0.95), 2) AS p95
FROM {sql.NAMED_REGIONS} JOIN tenures USING (region_id) GROUP BY ALL
"""


def node_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size of the node network and how often customers are reallocated."""
    return nodes.summarize_node_network(read_stays(spark, data_dir))


NODE_NETWORK_SUMMARY_SQL = f"""
SELECT count(DISTINCT region_id) AS regions,
    count(DISTINCT region_id || '/' || node_id) AS nodes,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (NOT {sql.IS_OPEN_STAY}) AS closed_stays,
    ({AVG_REALLOCATION_DAYS_SQL}) AS mean_days
FROM customer_nodes
"""


def node_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per node and day, showing how many a single node breach would expose."""
    return history.node_daily_customers(read_stays(spark, data_dir))


NODE_DAILY_CUSTOMERS_SQL = f"""
WITH usable AS (
    SELECT * FROM customer_nodes WHERE {sql.IS_COMPLETE_PLACEMENT} AND {sql.END_OR_OPEN} >= start_date),
grid AS (
    SELECT region_id, node_id, unnest(generate_series(
        (SELECT min(start_date) FROM usable), (SELECT max(start_date) FROM usable), INTERVAL 1 DAY
    ))::DATE AS stay_date
    FROM (SELECT DISTINCT region_id, node_id FROM usable)),
present AS (
    SELECT customer_id, region_id, node_id, unnest(generate_series(
        start_date, least({sql.END_OR_OPEN}, (SELECT max(start_date) FROM usable)), INTERVAL 1 DAY
    ))::DATE AS stay_date
    FROM usable)
SELECT region_id, node_id, stay_date, count(DISTINCT customer_id) AS customers
FROM grid LEFT JOIN present USING (region_id, node_id, stay_date) GROUP BY ALL
"""


def reallocation_randomness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the security claim that reallocation within a region is random, using chi-square."""
    return reallocation.reallocation_randomness(read_stays(spark, data_dir))


REALLOCATION_RANDOMNESS_SQL = f"""
WITH {sql.ARRIVALS},
landings AS (
    SELECT region_id, node_id, count(*) FILTER (from_region = region_id) AS observed,
        count(*) FILTER (from_region = region_id AND from_node = node_id) AS kept,
        avg(observed) OVER (PARTITION BY region_id) AS expected
    FROM arrivals GROUP BY region_id, node_id)
SELECT region_id, count(*) AS nodes, sum(observed)::BIGINT AS draws,
    sum(kept) / sum(observed) AS same_node_share,
    sum(pow(observed - expected, 2) / expected) AS chi_square
FROM landings WHERE expected > 0 GROUP BY ALL
"""


def node_load_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the expected customer count per node over the next twelve reallocation rounds."""
    return reallocation.project_node_load(read_stays(spark, data_dir))


NODE_LOAD_PROJECTION_SQL = f"""
WITH RECURSIVE {sql.ARRIVALS},
shares AS (
    SELECT from_region, from_node, region_id, node_id,
        count(*) / sum(count(*)) OVER (PARTITION BY from_region, from_node) AS share
    FROM arrivals WHERE from_region IS NOT NULL
    GROUP BY from_region, from_node, region_id, node_id),
links AS (
    SELECT * FROM shares
    UNION ALL
    SELECT region_id, node_id, region_id, node_id, (NOT EXISTS (
        SELECT 1 FROM shares WHERE (from_region, from_node) = (n.region_id, n.node_id)))::DOUBLE
    FROM (SELECT DISTINCT region_id, node_id FROM arrivals) n),
loads AS (
    SELECT region_id, node_id, 0 AS round_no, sum(is_latest::INT)::DOUBLE AS expected_customers
    FROM (
        SELECT *, start_date = max(start_date) OVER (PARTITION BY customer_id) AS is_latest
        FROM arrivals)
    GROUP BY region_id, node_id
    UNION ALL
    SELECT links.region_id, links.node_id, round_no + 1, sum(expected_customers * share)
    FROM loads JOIN links ON (from_region, from_node) = (loads.region_id, loads.node_id)
    WHERE round_no < 12 GROUP BY ALL)
SELECT * FROM loads
"""
