"""Tests that scenarios share ledger aggregates. All transactions are synthetic."""

from datetime import date

import pytest

from tallyvault.functions import spread
from tallyvault.operators.scenarios import (
    Scenario,
    stage_ledger_aggregates,
    evaluate_scenario,
)
from tallyvault.plans.scenarios import (
    WHAT_IF_REPORT_SQL,
    _build_scenario_sql,
    what_if_report,
)
from tallyvault.sources.folders import Location, Scratch
from tallyvault.sources.schemas import LEDGER
from tallyvault.sources.tables import read_ledger, table_path
from tests.compare import assert_matches_sql
from tests.executed import executions, count_shuffled_rows
from tests.made_up import write_tables

IRREGULAR_LEDGER = [
    (1, None, "deposit", 400),
    (1, "2024-01-10", "deposit", 9_000),
    *[(1, "2024-02-03", "deposit", 300)] * 2,
    (1, "2024-02-20", "deposit", 300),
    (1, "2024-02-21", "deposit", 7_000),
    (2, "2024-01-31", "fee", 2_000),
    (2, "2024-02-01", None, 1_000),
    (2, "2024-02-15", "deposit", 8_000),
    (2, "2024-03-02", "purchase", None),
    (3, "2023-12-05", "deposit", None),
    (4, "2024-02-16", "deposit", 500),
    (None, "2024-01-10", "deposit", 6_000),
    (None, "2024-04-01", "withdrawal", 100),
]


def test_shuffle_volume_is_bounded_for_two_scenarios(spark, tmp_path, monkeypatch):
    rows = [
        (n, f"2024-05-{day:02}", "deposit", day)
        for n in range(40)
        for day in range(1, 32)
    ]
    data_dir = write_tables(tmp_path, **{LEDGER: rows})
    ledger_bytes = Location(spark, table_path(data_dir, LEDGER)).size()
    monkeypatch.setattr(spread, "TASK_BYTES", ledger_bytes // 4)
    with executions(spark) as queries:
        report_df = what_if_report(spark, data_dir)
    assert 0 < count_shuffled_rows(spark, queries) < 6 * len(rows)
    assert_matches_sql(report_df, WHAT_IF_REPORT_SQL, data_dir)


@pytest.mark.parametrize("shared", [True, False], ids=["shared_sums", "own_sums"])
def test_mid_month_cutoff_handles_duplicates_and_nulls(spark, tmp_path, shared):
    data_dir = write_tables(tmp_path, **{LEDGER: IRREGULAR_LEDGER})
    ledger = read_ledger(spark, data_dir)
    scenario = Scenario("cut", as_of=date(2024, 2, 15))
    expected_sql = (
        f"WITH whole_ledger AS (FROM {LEDGER}) FROM {_build_scenario_sql(scenario)}"
    )
    with Scratch(spark) as scratch:
        aggregates = (
            stage_ledger_aggregates(ledger, [Scenario(), scenario], scratch)
            if shared
            else None
        )
        result = evaluate_scenario(ledger, scenario, aggregates)
        metrics_df = result.select("scenario", "result_name", "txn_month", "figure")
        assert_matches_sql(metrics_df, expected_sql, data_dir)
