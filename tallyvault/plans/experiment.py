"""Jobs that run and analyze the experiment comparing the three storage allocation options."""

from pyspark.sql import DataFrame, SparkSession

from tallyvault.operators import experiment
from tallyvault.plans import sql
from tallyvault.sources.schemas import ENROLMENTS
from tallyvault.sources.store import Store
from tallyvault.sources.tables import read_ledger, read_stays, read_table

DRAWN = "new_experiment_groups"

_ENROLLED = """
enrolled AS (
    SELECT * FROM experiment_groups
    WHERE customer_id IS NOT NULL AND assigned_on IS NOT NULL AND option_no BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY assigned_on, option_no) = 1)"""


def assign_experiment_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Randomly assign unenrolled customers to three balanced groups, stratified by region.

    Assignments go to a separate table, leaving existing enrolments unchanged. They are provisional:
    a rerun on the same ``out_dir`` overwrites them with a balanced split of those still unenrolled.
    """
    store = Store(spark, out_dir)
    enrolments = read_table(spark, data_dir, ENROLMENTS)
    with store.commit() as commit:
        stays = read_stays(spark, data_dir)
        commit.replace(
            DRAWN, experiment.assign_experiment_groups(stays, enrolments, seed)
        )
    return store.read(DRAWN)


def experiment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly storage for each experiment group under its assigned allocation option."""
    enrolments = read_table(spark, data_dir, ENROLMENTS)
    return experiment.experiment_allocation(read_ledger(spark, data_dir), enrolments)


EXPERIMENT_ALLOCATION_SQL = f"""
WITH {sql.MONTHLY_ALLOCATIONS}, {_ENROLLED},
members AS (
    SELECT txn_month, option_no, customer_id
    FROM {sql.build_month_spine("postings")} JOIN enrolled ON assigned_on <= month),
peaks AS (
    SELECT txn_month, option_no, max(storage) AS peak
    FROM (
        SELECT txn_month, option_no, day, sum(storage) AS storage
        FROM members JOIN daily USING (customer_id, txn_month) GROUP BY ALL)
    GROUP BY ALL)
SELECT txn_month, option_no, count(*) AS customers,
    coalesce(CASE option_no
        WHEN 1 THEN sum(closing_grant) WHEN 2 THEN sum(window_grant) / 30 ELSE max(peak)
    END, 0) AS data_needed
FROM members LEFT JOIN grants USING (customer_id, txn_month)
LEFT JOIN peaks USING (txn_month, option_no)
GROUP BY txn_month, option_no
"""


def experiment_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean post-enrolment balance change per option, with t-statistics against option 1."""
    enrolments = read_table(spark, data_dir, ENROLMENTS)
    return experiment.compute_experiment_outcome(
        read_ledger(spark, data_dir), enrolments
    )


EXPERIMENT_OUTCOME_SQL = f"""
WITH {sql.POSTINGS}, {_ENROLLED},
changes AS (
    SELECT option_no, coalesce(sum(net) FILTER (txn_date >= assigned_on), 0) AS change
    FROM enrolled LEFT JOIN postings USING (customer_id) GROUP BY customer_id, option_no),
options AS (
    SELECT option_no, count(*) AS customers, avg(change) AS mean_change,
        stddev_samp(change) / sqrt(count(*)) AS standard_error
    FROM changes GROUP BY ALL)
SELECT own.*, (own.mean_change - control.mean_change)
    / nullif(sqrt(pow(own.standard_error, 2) + pow(control.standard_error, 2)), 0) AS t_vs_option_1
FROM options own LEFT JOIN options control ON control.option_no = 1 AND own.option_no <> 1
"""


def recommend_allocation_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the allocation options by capacity, shortfall and treatment effect on balances."""
    enrolments = read_table(spark, data_dir, ENROLMENTS)
    return experiment.recommend_allocation_option(
        read_ledger(spark, data_dir), enrolments
    )
