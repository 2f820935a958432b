"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from tallyvault.catalog import JOBS
from tallyvault.operators.activity_balances import running_balance
from tallyvault.operators.calendar_allocation import allocation_comparison
from tallyvault.operators.dumps import parse_dump_tuples
from tallyvault.operators.experiment import recommend_allocation_option
from tallyvault.operators.placement import join_transactions_to_nodes
from tallyvault.operators.skew import find_skewed_accounts
from tallyvault.sources.schemas import DUMP_LINES, ENROLMENTS
from tallyvault.sources.tables import read_ledger, read_stays, read_table
from tests.executed import executions, count_scanned_rows


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(name: str) -> str:
        JOBS[name].run(spark, small_dir).explain()
        return capsys.readouterr().out

    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not job.stores_tables]
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_closing_balance",
        "running_balance_stats",
        "daily_balance",
        "rolling_average_balance",
        "allocation_shortfall",
        "reallocation_percentiles",
        "merged_node_stays",
    ],
)
def test_partial_aggregation_precedes_first_shuffle(plan_of, name):
    pre_shuffle_plan = plan_of(name).rpartition("Exchange hashpartitioning")[2]
    assert "HashAggregate" in pre_shuffle_plan


@pytest.mark.parametrize(
    "name",
    [
        "running_balance_stats",
        "calendar_month_balance",
        "daily_balance",
        "rolling_average_balance",
        "overdraft_spells",
        "savings_compound_balance",
        "merged_node_stays",
    ],
)
def test_per_customer_steps_share_one_shuffle_after_aggregation(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning") == 2


def test_predicate_pushdown_and_column_pruning(plan_of):
    stays_plan = plan_of("avg_reallocation_days")
    assert "LessThan(end_date,9999-01-01)" in stays_plan
    assert "ReadSchema: struct<start_date:date,end_date:date>" in stays_plan
    assert "EqualTo(txn_type,deposit)" in plan_of("avg_customer_deposits")


def test_script_parsing_codegen_is_below_jit_method_size_limit(
    spark, small_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    parse_dump_tuples(
        read_table(session, small_dir, DUMP_LINES), block_starts=[8]
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_top_customers_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("top_storage_customers"))


def test_ledger_scan_counts(spark, small_dir):
    ledger = read_ledger(spark, small_dir)
    stays = read_stays(spark, small_dir)
    skewed_accounts = find_skewed_accounts(ledger, busy_rows=300)
    enrolments = read_table(spark, small_dir, ENROLMENTS)

    def count_scans(build_df) -> float:
        with executions(spark) as queries:
            build_df().write.format("noop").mode("append").save()
        return count_scanned_rows(spark, queries, "txn_date") / ledger.count()

    assert skewed_accounts
    assert count_scans(lambda: running_balance(ledger, busy_rows=300)) == 3
    assert count_scans(lambda: running_balance(ledger, accounts=skewed_accounts)) == 2
    assert (
        count_scans(lambda: join_transactions_to_nodes(ledger, stays, busy_rows=300))
        == 3
    )
    assert (
        count_scans(
            lambda: join_transactions_to_nodes(ledger, stays, accounts=skewed_accounts)
        )
        == 2
    )
    assert count_scans(lambda: allocation_comparison(ledger)) == 2
    assert count_scans(lambda: recommend_allocation_option(ledger, enrolments)) == 2
