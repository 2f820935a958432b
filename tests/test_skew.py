"""Tests that skew handling preserves results and distributes hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from tallyvault.operators import (
    activity_balances,
    calendar_balances,
    dumps,
    placement,
    skew,
)
from tallyvault.operators.ranking import (
    magnitude_bucket,
    compute_rank_percentiles,
    with_running_sums,
)
from tallyvault.plans import balances, capacity, loads, nodes
from tallyvault.sources.schemas import DUMP_LINES
from tallyvault.sources.tables import read_ledger, read_stays, read_table
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(
    params=[skew.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "too_large_to_broadcast"]
)
def broadcast_limit(request, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", request.param)


@pytest.mark.usefixtures("broadcast_limit")
@pytest.mark.parametrize("busy_rows", [1, 40], ids=["everyone_busy", "one_busy"])
class TestSkewedAccounts:
    def test_running_balance(self, spark, awkward_dir, busy_rows):
        result = activity_balances.running_balance(
            read_ledger(spark, awkward_dir), busy_rows
        )
        assert_matches_sql(result, balances.RUNNING_BALANCE_SQL, awkward_dir)

    def test_transactions_with_node(self, spark, awkward_dir, busy_rows):
        ledger = read_ledger(spark, awkward_dir)
        stays = read_stays(spark, awkward_dir)
        result = placement.join_transactions_to_nodes(ledger, stays, busy_rows)
        assert_matches_sql(result, capacity.TRANSACTIONS_WITH_NODE_SQL, awkward_dir)


@pytest.mark.parametrize("busy_rows", [1, 40])
def test_sequenced_running_balance_with_skewed_accounts(
    spark, awkward_dir, monkeypatch, busy_rows
):
    monkeypatch.setattr(calendar_balances, "COPIES_PER_CHUNK", 2)
    ledger = read_ledger(spark, awkward_dir)
    result = calendar_balances.sequenced_running_balance(ledger, busy_rows)
    assert_matches_sql(result, balances.SEQUENCED_RUNNING_BALANCE_SQL, awkward_dir)


@pytest.mark.usefixtures("broadcast_limit")
def test_stay_ranks_with_and_without_broadcast(spark, awkward_dir):
    result = nodes.closed_stay_days(spark, awkward_dir)
    assert_matches_sql(result, nodes.CLOSED_STAY_DAYS_SQL, awkward_dir)


def test_detects_skewed_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 4
    ledger = spark.range(200_000).select(
        F.when(bucket == 0, -1).when(bucket > 1, F.col("id")).alias("customer_id"),
        F.date_from_unix_date((F.col("id") % 10).cast("int")).alias("txn_date"),
    )
    accounts = skew.find_skewed_accounts(ledger)
    assert set(accounts.customer_ids) == {-1, None}
    assert accounts.day_bound == 2 * 11
    assert [df.count() for df in accounts.split(ledger)] == [100_000, 100_000]


@pytest.mark.parametrize(
    "operator",
    [activity_balances.running_balance, calendar_balances.sequenced_running_balance],
)
def test_duplicate_rows_are_distributed_across_partitions(spark, monkeypatch, operator):
    monkeypatch.setattr(calendar_balances, "COPIES_PER_CHUNK", 1_000)
    ledger = spark.range(0, 100_000, numPartitions=8).select(
        F.lit(1).cast("long").alias("customer_id"),
        F.to_date(F.lit("2024-01-01")).alias("txn_date"),
        F.lit("deposit").alias("txn_type"),
        F.lit(3).cast("long").alias("txn_amount"),
    )
    result = operator(ledger)
    partition_stats = result.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(result.columns[-1])
    )
    _, row_counts, max_balances = zip(*partition_stats.collect())
    assert (sum(row_counts), max(max_balances)) == (100_000, 300_000)
    assert max(row_counts) < 25_000


@pytest.mark.parametrize("levels", [0, 1, 2])
def test_bucketed_running_sums_match_python_reference(spark, levels):
    rng = random.Random(0)
    rows = sorted(
        {(rng.randint(0, 3), rng.randint(-(10**6), 10**6)) for _ in range(300)}
    )
    expected, prefix_sum = [], 0
    for day, value in rows:
        expected += [
            (key, day, value, prefix_sum, sum(row[1] for row in rows))
            for key in ("a", None)
        ]
        prefix_sum += value
    df = spark.createDataFrame(
        [row[:3] for row in expected], "key string, day int, value long"
    )
    buckets = [F.col("day"), magnitude_bucket(F.col("value"))][:levels]
    assert_same_rows(
        with_running_sums(df, ["key"], ["day", "value"], ["value"], buckets), expected
    )


def test_rank_percentiles_of_extreme_and_null_values(spark):
    values = [None, -(2**63), 0, 2**63 - 2, 2**63 - 1]
    df = spark.createDataFrame([(1, value) for value in values], "key int, value long")
    percentiles = {"lowest": 0, "low": 0.25, "high": 0.99, "highest": 1}
    actual = compute_rank_percentiles(df, ["key"], "value", percentiles).first()
    assert actual == (1, 5, None, -(2**63), 2**63 - 2, 2**63 - 1)


@pytest.mark.parametrize("block_lines", [1, 7, 10**6])
def test_headers_propagate_across_blocks_of_any_size(spark, awkward_dir, block_lines):
    lines = read_table(spark, awkward_dir, DUMP_LINES)
    tuples = dumps.parse_dump_tuples(
        lines, sorted(row.line_id for row in lines.collect())[::block_lines]
    )
    result = tuples.drop("dump_name", "tuple_text", "reason")
    assert_matches_sql(result, loads.LOAD_DUMP_SQL, awkward_dir)


def test_block_sizes_are_bounded_for_any_line_id_distribution(spark, medium_dir):
    dense_df = read_table(spark, medium_dir, DUMP_LINES)
    sparse_df = dense_df.withColumn("line_id", F.col("line_id") * 10**6)
    skewed_df = spark.range(5_000).selectExpr("id * id * id AS line_id")
    for lines in (dense_df, sparse_df, skewed_df):
        blocks = dumps.assign_blocks(lines, dumps.sample_block_boundaries(lines))
        sizes = [size for _, size in blocks.groupBy("block").count().collect()]
        assert max(len(sizes), *sizes) < 10 * sum(sizes) ** 0.5

    tuples = dumps.parse_dump_tuples(
        sparse_df, dumps.sample_block_boundaries(sparse_df)
    )
    result = tuples.withColumn("line_id", F.expr("line_id div 1000000"))
    assert_matches_sql(
        result.drop("dump_name", "tuple_text", "reason"),
        loads.LOAD_DUMP_SQL,
        medium_dir,
    )
