"""Tests for user settings: cutoff dates, scenarios, seeds, and their CLI options."""

from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest

from tallyvault import cli
from tallyvault.catalog import JOBS
from tallyvault.operators.calendar_balances import monthly_statements
from tallyvault.operators.estimates import estimate_balance_quantiles
from tallyvault.operators.reallocation import plan_reallocation
from tallyvault.operators.scenarios import SettingError
from tallyvault.plans import sql
from tallyvault.plans.scenarios import what_if_report
from tallyvault.sources.schemas import LEDGER
from tallyvault.sources.tables import read_ledger, read_stays, table_path
from tests.compare import assert_matches_sql, assert_same_rows, sort_rows
from tests.made_up import make_edge_case_tables, write_tables

MID_MONTH = date(2023, 2, 14)


@pytest.fixture(scope="module")
def cut_dir(tmp_path_factory) -> str:
    """Write the edge-case tables, keeping only ledger rows dated on or before ``MID_MONTH``."""
    tables = make_edge_case_tables(seed=1)
    tables[LEDGER] = [row for row in tables[LEDGER] if row[1] and row[1] <= MID_MONTH]
    return write_tables(tmp_path_factory.mktemp("cut"), **tables)


def apply_mid_month_cutoff(statement: str) -> str:
    cutoff = f"DATE '{MID_MONTH}'"
    statement = statement.replace(sql.LAST_MONTH_END, cutoff)
    return statement.replace("last_day(day)", f"least(last_day(day), {cutoff})")


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if job.sql and "as_of" in job.settings and "scenario" not in job.settings
    ],
)
def test_job_respects_mid_month_as_of(spark, awkward_dir, cut_dir, name):
    result = JOBS[name].run(spark, awkward_dir, as_of=MID_MONTH)
    assert_matches_sql(result, apply_mid_month_cutoff(JOBS[name].sql), cut_dir)


def test_statements_quantiles_and_savings_respect_as_of(
    spark, awkward_dir, cut_dir, tmp_path
):
    statements = monthly_statements(read_ledger(spark, awkward_dir), MID_MONTH)
    assert_matches_sql(
        statements, apply_mid_month_cutoff(JOBS["monthly_statements"].sql), cut_dir
    )

    rows = [(1, "2023-02-05", "deposit", 100), (1, "2023-02-15", "deposit", 900)]
    data_dir = write_tables(tmp_path, **{LEDGER: rows})
    quantiles = estimate_balance_quantiles(read_ledger(spark, data_dir), MID_MONTH)
    assert_same_rows(quantiles, [("2023-02", 10, 100, 100, 100)])
    (savings_row,) = (
        JOBS["savings_compound_balance"].run(spark, data_dir, as_of=MID_MONTH).collect()
    )
    assert savings_row.closing_balance == pytest.approx(100 * (1 + 0.06 / 365) ** 10)


def test_scenario_overwrites_only_its_own_results(spark, tmp_path):
    rows = [(1, "2023-01-22", "deposit", 3_650), (1, "2023-02-03", "deposit", 365)]
    data_dir = write_tables(tmp_path, **{LEDGER: rows})
    out_dir = str(tmp_path / "out")
    command = ["run", "what_if_report", "--input", data_dir, "--output", out_dir]
    cli.main([*command, "--scenario", "007", "--rate", "0.5"])
    cli.main([*command, "--scenario", "007", "--window", "20", "--as-of", "2023-02-02"])
    results = what_if_report(
        spark, data_dir, out_dir, scenario="strict", threshold=10
    ).collect()
    metrics = {row[:3]: row.figure for row in results}
    assert len(results) == len(metrics) == 13 + 14
    assert metrics["007", "interest_simple", "2023-02"] == 1.2
    assert metrics["007", "allocation_trailing_average", "2023-02"] == 1_825
    assert metrics["strict", "balance_growth_share", None] == 100
    assert metrics["strict", "true_growth_share", None] == 0

    stored_df = spark.read.parquet(table_path(out_dir, "what_if_report"))
    assert_same_rows(
        stored_df.select("rate", "threshold", "window", "as_of").distinct(),
        [(0.06, 5.0, 20, date(2023, 2, 2)), (0.06, 10.0, 30, None)],
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"rate": 6},
        {"rate": float("nan")},
        {"threshold": -1},
        {"window": 0},
        {"window": 1.5},
        {"as_of": "yesterday"},
        {"scenario": "../up"},
        {"scenario": None, "rate": 0.05},
    ],
    ids=str,
)
def test_invalid_setting_writes_no_output(spark, awkward_dir, tmp_path, settings):
    with pytest.raises(SettingError, match=next(iter(settings))):
        what_if_report(spark, awkward_dir, tmp_path, **{"scenario": "trial"} | settings)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("job", "message"),
    [
        ("node_count", "does not take --window"),
        ("allocation_comparison", "window must be"),
    ],
)
def test_cli_reports_invalid_setting(awkward_dir, capsys, job, message):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", job, "--input", awkward_dir, "--window", "0"])
    assert message in capsys.readouterr().err


def test_reallocation_plan_is_balanced_random_and_reproducible(spark, medium_dir):
    ledger = read_ledger(spark, medium_dir)
    stays = read_stays(spark, medium_dir)
    plan = sort_rows(JOBS["plan_reallocation"].run(spark, medium_dir))
    assigned = (
        JOBS["customer_summary"]
        .run(spark, medium_dir)
        .dropna(subset="node_id")
        .collect()
    )
    expected = [
        (row[0], row.region_id, row.node_id, max(row.balance, 0)) for row in assigned
    ]
    assert_same_rows([(*row[:3], row[4]) for row in plan], expected)

    nodes = set(stays.select("region_id", "node_id").dropna().collect())
    moves_by_origin = defaultdict(list)
    for _, region, origin, destination, storage in plan:
        moves_by_origin[region, origin].append((destination, storage))
    adjacent_matches = expected_matches = 0
    for (region, origin), moves in moves_by_origin.items():
        targets = {node for node_region, node in nodes if node_region == region} - {
            origin
        } or {origin}
        allocations = [
            [storage for node, storage in moves if node == target] for target in targets
        ]
        counts, sums = list(map(len, allocations)), list(map(sum, allocations))
        assert sum(counts) == len(moves) and max(counts) - min(counts) <= 1
        assert max(sums) - min(sums) <= max(storage for _, storage in moves)
        adjacent_matches += sum(prev[0] == curr[0] for prev, curr in pairwise(moves))
        expected_matches += sum(count * (count - 1) for count in counts) / len(moves)
    assert abs(adjacent_matches - expected_matches) < 0.05 * (
        len(plan) - len(moves_by_origin)
    )

    assert (
        sort_rows(plan_reallocation(ledger.repartition(3), stays.repartition(5)))
        == plan
    )
    reseeded_plan = sort_rows(plan_reallocation(ledger, stays, seed=1))
    assert len(set(reseeded_plan) & set(plan)) < 0.3 * len(plan)
