"""Tests for persisted reports: output tables, overwrites on rerun and the CLI."""

import pytest
from pyspark.sql import functions as F

from tallyvault import cli
from tallyvault.catalog import JOBS
from tallyvault.plans import balances, reports
from tallyvault.sources.schemas import DUMP_LINES, LEDGER
from tallyvault.sources.store import Store
from tallyvault.sources.tables import table_path
from tests.compare import assert_matches_sql, sort_rows
from tests.made_up import write_tables
from tests.stops import stopped_at

STORED_RESULTS = {
    "node_exploration_report": [job.__name__ for job in reports.NODE_RESULTS],
    "transaction_report": [
        "txn_type_summary",
        "avg_customer_deposits",
        "monthly_engaged_customers",
        "monthly_closing_balance",
        "balance_growth_share",
    ],
    "allocation_report": [
        "running_balance",
        "monthly_closing_balance",
        "running_balance_stats",
    ],
    "allocation_comparison": ["allocation_comparison"],
    "customer_summary": ["customer_summary"],
}


@pytest.mark.parametrize(("name", "results"), STORED_RESULTS.items())
def test_rerun_overwrites_only_its_own_tables(
    spark, small_dir, awkward_dir, tmp_path, name, results
):
    (tmp_path / "notes.txt").write_text("keep")
    for data_dir in (small_dir, awkward_dir):
        JOBS[name].run(spark, data_dir, tmp_path)
    for table_name in results:
        stored = spark.read.parquet(table_path(tmp_path, table_name))
        assert_matches_sql(stored, JOBS[table_name].sql, awkward_dir)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_monthly_statements_overwrite_only_target_partition(spark, tmp_path):
    def run_and_get_closing_balances(amount, month):
        rows = [(1, "2024-01-05", "deposit", amount), (1, "2024-03-05", "deposit", 1)]
        data_dir = write_tables(tmp_path / str(amount), **{LEDGER: rows})
        stored = balances.monthly_statements(spark, data_dir, tmp_path / "out", month)
        return sort_rows(stored.select("txn_month", "closing_balance"))

    assert run_and_get_closing_balances(10, None) == [
        ("2024-01", 10),
        ("2024-02", 10),
        ("2024-03", 11),
    ]
    assert run_and_get_closing_balances(20, "2024-02") == [
        ("2024-01", 10),
        ("2024-02", 20),
        ("2024-03", 11),
    ]
    assert len(list(tmp_path.glob("out/monthly_statements.parquet/txn_month=*"))) == 3


def test_restart_recomputes_only_incomplete_results(spark, awkward_dir, tmp_path):
    with stopped_at('"number": 7,', published=False):
        reports.run_all_reports(spark, awkward_dir, tmp_path)
    interrupted_store = Store(spark, tmp_path)
    completed = [
        job.__name__
        for job in reports.STANDARD_RESULTS
        if interrupted_store.has(job.__name__)
    ]
    assert len(completed) == 5

    result = reports.run_all_reports(spark, awkward_dir, tmp_path)
    assert_matches_sql(result, reports.RUN_ALL_REPORTS_SQL, awkward_dir)
    resumed_store = Store(spark, tmp_path)
    assert all(
        resumed_store.folders(name) == interrupted_store.folders(name)
        for name in [LEDGER, *completed]
    )


def test_cli_imports_scripts_and_runs_reports_end_to_end(spark, tmp_path, capsys):
    export_dir = tmp_path / "exports"
    output_dir = tmp_path / "out"
    export_dir.mkdir()

    def ingest_and_get_total(filename: str, amount: int) -> int:
        # Synthetic SQL script.
        (export_dir / filename).write_text(
            f"INSERT INTO customer_transactions\n('1', '2024-01-01', 'deposit', '{amount}');\n"
        )
        data_dir = tmp_path / f"tables-{amount}"
        cli.main(
            ["import-scripts", "--input", str(export_dir), "--output", str(data_dir)]
        )
        cli.main(
            [
                "run",
                "run_all_reports",
                "--input",
                str(data_dir),
                "--output",
                str(output_dir),
            ]
        )
        return Store(spark, output_dir).read("txn_type_summary").first().total_amount

    assert ingest_and_get_total("monday.sql", 5) == 5
    assert ingest_and_get_total("tuesday.sql", 7) == 12
    assert "allocation_interest" in capsys.readouterr().out

    cli.main(
        ["run", "daily_balance", "--input", str(output_dir), "--output", str(tmp_path)]
    )
    daily_balances = spark.read.parquet(table_path(tmp_path, "daily_balance"))
    assert daily_balances.agg(F.count("*"), F.min("balance")).first() == (31, 12)
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "run",
                "daily_balance",
                "--input",
                str(output_dir),
                "--output",
                str(tmp_path),
            ]
        )


def test_cli_lists_jobs_and_reports_missing_table(spark, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", "load_dump", "--input", str(tmp_path)])
    assert f"table {DUMP_LINES} is not in" in capsys.readouterr().err
