"""Tests that large ledgers use more partitions rather than larger ones, with identical results."""

import re

import pytest
from pyspark.sql import functions as F

from tallyvault.catalog import JOBS
from tallyvault.functions import spread
from tallyvault.operators import activity_balances
from tallyvault.plans import balances, transactions
from tallyvault.sources.folders import Location
from tallyvault.sources.schemas import LEDGER
from tallyvault.sources.tables import read_ledger, table_path
from tests.compare import assert_matches_sql, assert_same_rows
from tests.executed import executions, count_scanned_rows

# Keys that are nearly unique per transaction: (customer, day) or (customer, month, amount).
FINE_GRAINED_KEY_PATTERN = re.compile(
    r"customer_id#\w+, (day|txn_date|month#\w+, amount)#"
)


@pytest.fixture
def shrink_tasks(spark, awkward_dir, monkeypatch):
    """Return a callable that lowers ``TASK_BYTES`` so the ledger needs multiple partitions."""
    ledger_bytes = Location(spark, table_path(awkward_dir, LEDGER)).size()
    return lambda: monkeypatch.setattr(spread, "TASK_BYTES", ledger_bytes // 4)


def get_shuffle_descriptions(spark, queries: list) -> list[str]:
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    graphs = [
        as_java(status_store.planGraph(query.executionId()).allNodes())
        for query in queries
    ]
    return [
        node.desc() for nodes in graphs for node in nodes if node.name() == "Exchange"
    ]


def test_groups_per_partition_stay_bounded_as_table_grows(spark, tmp_path, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    small_path = str(tmp_path / "small")
    large_path = str(tmp_path / "large")
    for path, num_rows in (
        (small_path, 2_000 * parallelism),
        (large_path, 10_000 * parallelism),
    ):
        spark.range(0, num_rows, 1, 1).select(
            F.xxhash64("id").alias("key")
        ).write.parquet(path)
    monkeypatch.setattr(
        spread, "TASK_BYTES", Location(spark, small_path).size() // parallelism
    )

    for path in (small_path, large_path):
        groups = spread.group_by_high_cardinality(
            spark.read.parquet(path), "key"
        ).count()
        partition_sizes = [
            size for _, size in groups.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < 2_500


def test_skips_repartition_when_table_size_is_small_or_unknown(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id long"
    )
    for df in (spark.range(10), unknown_size_df):
        assert spread.spread(df, "id") is df


@pytest.mark.parametrize(
    "name",
    [
        "monthly_net_flow",
        "allocation_comparison",
        "what_if_report",
        "allocation_average",
        "allocation_previous_month",
        "allocation_report",
        "monthly_closing_balance",
        "period_pct_change",
        "previous_period_value",
        "balance_growth_share",
        "transaction_report",
        "recommend_allocation_option",
        "ledger_audit",
        "allocation_shortfall",
    ],
)
def test_large_ledger_is_repartitioned_before_grouping(
    spark, awkward_dir, shrink_tasks, name
):
    with executions(spark) as baseline_queries:
        expected = JOBS[name].run(spark, awkward_dir).collect()
    shrink_tasks()
    with executions(spark) as queries:
        assert_same_rows(JOBS[name].run(spark, awkward_dir), expected)

    fine_grained_shuffles = [
        shuffle
        for shuffle in get_shuffle_descriptions(spark, queries)
        if FINE_GRAINED_KEY_PATTERN.search(shuffle)
    ]
    assert fine_grained_shuffles
    assert all("REPARTITION_BY_NUM" in shuffle for shuffle in fine_grained_shuffles)
    assert count_scanned_rows(spark, queries, "txn_date") <= count_scanned_rows(
        spark, baseline_queries, "txn_date"
    )


@pytest.mark.parametrize(
    ("busy_rows", "of_busy_days"),
    [(40, ["ENSURE_REQUIREMENTS"]), (10**6, [])],
    ids=["one_busy", "none_busy"],
)
def test_running_balance_repartitions_large_ledger(
    spark, awkward_dir, shrink_tasks, busy_rows, of_busy_days
):
    shrink_tasks()
    with executions(spark) as queries:
        result = activity_balances.running_balance(
            read_ledger(spark, awkward_dir), busy_rows
        )
        assert_matches_sql(result, balances.RUNNING_BALANCE_SQL, awkward_dir)
    customer_shuffles = re.findall(
        r"\(customer_id#\w+, \d+\), (\w+)",
        " ".join(get_shuffle_descriptions(spark, queries)),
    )
    assert customer_shuffles == ["REPARTITION_BY_NUM", *of_busy_days]


def test_month_end_balances_skip_map_side_aggregation(
    spark, awkward_dir, shrink_tasks, capsys
):
    shrink_tasks()
    result = balances.monthly_closing_balance(spark, awkward_dir)
    result.explain()
    assert (
        "Aggregate"
        not in capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    )
    assert_matches_sql(result, balances.MONTHLY_CLOSING_BALANCE_SQL, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "monthly_closing_balance",
        "running_balance_stats",
        "daily_balance",
        "rolling_average_balance",
        "allocation_shortfall",
    ],
)
def test_large_ledger_is_aggregated_before_single_shuffle_by_customer(
    spark, awkward_dir, shrink_tasks, capsys, name
):
    shrink_tasks()
    JOBS[name].run(spark, awkward_dir).explain()
    _, upstream_plan = re.split(
        r"hashpartitioning\(customer_id#\w+, \d+\)", capsys.readouterr().out
    )
    assert "HashAggregate" in upstream_plan


@pytest.mark.parametrize(
    ("shares", "tasks"), [(201, 200), (1_600, 200), (1_601, 1_601)]
)
def test_partition_count_is_capped_for_bypass_shuffle_up_to_size_limit(
    spark, shares, tasks
):
    df = spark.range(shares * spread.TASK_BYTES // 8)
    assert spread._estimate_partition_count(df) == tasks


@pytest.mark.parametrize(
    "name",
    [
        "allocation_average",
        "monthly_closing_balance",
        "recommend_allocation_option",
        "allocation_shortfall",
    ],
)
def test_scan_tasks_do_not_buffer_input_splits(
    spark, awkward_dir, monkeypatch, capsys, name
):
    ledger_bytes = Location(spark, table_path(awkward_dir, LEDGER)).size()
    monkeypatch.setattr(spread, "TASK_BYTES", ledger_bytes / 600)
    JOBS[name].run(spark, awkward_dir).explain()
    assert set(re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)) == {
        "200"
    }


@pytest.mark.parametrize(
    "name",
    [
        "allocation_previous_month",
        "monthly_closing_balance",
        "period_pct_change",
        "previous_period_value",
        "balance_growth_share",
    ],
)
def test_monthly_sort_partitions_scale_with_ledger_size(
    spark, awkward_dir, monkeypatch, name
):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    ledger_bytes = Location(spark, table_path(awkward_dir, LEDGER)).size()
    expected = JOBS[name].run(spark, awkward_dir).collect()
    monkeypatch.setattr(spread, "TASK_BYTES", (ledger_bytes + 1) / num_partitions)
    with executions(spark) as queries:
        assert_same_rows(JOBS[name].run(spark, awkward_dir), expected)
    customer_shuffles = re.findall(
        r"\(customer_id#\w+, (\d+)\), (\w+)",
        " ".join(get_shuffle_descriptions(spark, queries)),
    )
    assert customer_shuffles == [(str(num_partitions), "REPARTITION_BY_NUM")]


def test_monthly_counts_skip_map_side_aggregation(
    spark, awkward_dir, shrink_tasks, capsys
):
    shrink_tasks()
    result = transactions.monthly_engaged_customers(spark, awkward_dir)
    result.explain()
    assert (
        "Aggregate"
        not in capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    )
    assert_matches_sql(result, transactions.MONTHLY_ENGAGED_CUSTOMERS_SQL, awkward_dir)


def test_skewed_group_is_counted_across_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_BYTES", 8_000)
    df = spark.range(0, 16_000, numPartitions=16).select(
        (F.col("id") >= 0).alias("key")
    )
    groups = spread.group_by_skewed(df, "key")
    partition_sizes = [
        size for _, size in groups._df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 5_000
    assert groups.count().collect() == [(True, 16_000)]


@pytest.mark.parametrize(
    "name",
    [
        "monthly_closing_balance",
        "period_pct_change",
        "previous_period_value",
    ],
)
def test_monthly_sum_partitions_scale_with_ledger_size(
    spark, awkward_dir, monkeypatch, name
):
    parallelism = spark.sparkContext.defaultParallelism
    ledger_bytes = Location(spark, table_path(awkward_dir, LEDGER)).size()
    expected = JOBS[name].run(spark, awkward_dir).collect()
    for num_partitions in (2 * parallelism, 3 * parallelism):
        monkeypatch.setattr(spread, "TASK_BYTES", (ledger_bytes + 1) / num_partitions)
        with executions(spark) as queries:
            assert_same_rows(JOBS[name].run(spark, awkward_dir), expected)
        shuffle_text = " ".join(get_shuffle_descriptions(spark, queries))
        month_shuffles = re.findall(
            r"\(customer_id#\w+, month#\w+, (\d+)\), (\w+)", shuffle_text
        )
        assert month_shuffles == [(str(num_partitions), "REPARTITION_BY_NUM")]
