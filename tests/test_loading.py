"""Loads store or quarantine every input row exactly once, even after crashes and reruns."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyvault.catalog import JOBS
from tallyvault.loading import batches, month_balances, scripts, stay_history
from tallyvault.plans import loads
from tallyvault.sources.schemas import (
    DUMP_LINES,
    FEED,
    LEDGER,
    MOVES,
    STAGED_TRANSACTIONS,
    STAYS,
)
from tallyvault.sources.store import Store, get_quarantine_name
from tallyvault.sources.tables import read_ledger, read_regions, read_stays, read_table
from tests.compare import assert_matches_sql, sort_rows
from tests.made_up import frame
from tests.stops import stopped_at


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("load_transactions", LEDGER),
        ("load_customer_nodes", STAYS),
        ("append_feed_to_ledger", LEDGER),
        ("load_dump", scripts.TUPLES),
        ("merge_node_moves", STAYS),
        ("refresh_month_balances", month_balances.APPLIED),
    ],
)
def test_load_is_idempotent_across_crashes_and_reruns(
    spark, awkward_dir, tmp_path, name, last_table
):
    job = JOBS[name]
    with stopped_at(last_table, published=False):
        job.run(spark, awkward_dir, tmp_path)
    assert not Store(spark, tmp_path).has(last_table)
    with stopped_at(last_table, published=True):
        job.run(spark, awkward_dir, tmp_path)
    assert_matches_sql(job.run(spark, awkward_dir, tmp_path), job.sql, awkward_dir)

    files_before = set(tmp_path.rglob("*"))
    assert_matches_sql(job.run(spark, awkward_dir, tmp_path), job.sql, awkward_dir)
    assert set(tmp_path.rglob("*")) == files_before


def test_incremental_load_appends_only_new_batches(spark, awkward_dir, tmp_path):
    store = Store(spark, tmp_path)
    ledger = read_ledger(spark, awkward_dir)
    staged = read_table(spark, awkward_dir, STAGED_TRANSACTIONS)
    batches.append_batches(store, LEDGER, staged.filter("batch_name = 'a'"), ledger)
    batches.append_batches(store, LEDGER, staged, ledger)
    assert_matches_sql(
        read_ledger(spark, tmp_path), loads.LOAD_TRANSACTIONS_SQL, awkward_dir
    )
    stored_count = (
        store.read(LEDGER).count() + store.read(get_quarantine_name(LEDGER)).count()
    )
    assert stored_count == ledger.count() + staged.count()


def test_rejected_rows_preserve_raw_values_and_list_all_invalid_fields(
    spark, ledger_of, tmp_path
):
    # Deliberately malformed test row.
    invalid_row = (1, "b", "9" * 20, "2024-02-30", "standing order", " n/a")
    store = Store(spark, tmp_path)
    batches.append_batches(
        store, LEDGER, frame(spark, STAGED_TRANSACTIONS, [invalid_row]), ledger_of([])
    )
    reason = "customer_id: out_of_range; txn_date: not_date; txn_type: too_long; txn_amount: not_integer"
    assert store.read(get_quarantine_name(LEDGER)).collect() == [(*invalid_row, reason)]


def test_script_tuples_are_routed_to_target_table_or_quarantine(spark, tmp_path):
    # Synthetic SQL script with deliberate errors.
    script = [
        "('0', 'Early'),",
        "INSERT INTO regions (region_id, region_name) VALUES",
        "('1', 'North'),(' 2 ',NULL),('3', 'Far too long');",
        "-- ('4', 'Skipped')",
        "INSERT INTO customer_transactions",
        "(customer_id, txn_date, txn_type, txn_amount)",
        "('7', '2024-01-01', 'NULL', '5'),('7', '2024-01-01', deposit, '5'),('7', '1,000');",
        "INSERT INTO audit_log VALUES",
        "('1', 'x');",
    ]
    store = Store(spark, tmp_path)
    lines = [(line_id, "a.sql", text) for line_id, text in enumerate(script)]
    scripts.load_scripts(store, frame(spark, DUMP_LINES, lines))
    assert sort_rows(read_regions(spark, tmp_path)) == [(1, "North"), (2, None)]
    assert sort_rows(read_ledger(spark, tmp_path)) == [(7, date(2024, 1, 1), "NULL", 5)]
    assert read_stays(spark, tmp_path).isEmpty()
    assert sort_rows(
        store.read(get_quarantine_name(DUMP_LINES)).select("line_id", "reason")
    ) == [
        (0, "no_table"),
        (2, "region_name: too_long"),
        (6, "unquoted_value"),
        (6, "wrong_value_count"),
        (8, "unknown_table"),
    ]


def test_script_files_preserve_line_order_across_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"('{name}', '{number}')," for number in range(300)] for name in "ab"
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.sql").write_text("\r\n\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        actual = sort_rows(scripts.read_script_files(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [text for _, _, text in actual] == lines_by_file["a"] + lines_by_file["b"]
    assert len({line_id for line_id, _, _ in actual}) == 600


def test_moves_merge_incrementally(spark, stays_of, tmp_path):
    store = Store(spark, tmp_path)
    stays = stays_of(
        [(1, 1, 1, "2024-01-01", "2024-01-09"), (1, 1, 2, "2024-01-10", None)]
    )
    moves = [
        (1, "2024-02-01", 1, 1, 3, "2024-02-01"),
        (2, "2024-02-01", 1, 1, 9, "2024-01-10"),
        (3, "2024-02-01", 1, None, 9, "2024-02-05"),
        (4, "2024-03-01", 1, 1, 4, "2024-03-01"),
    ]
    for batch in (moves[:3] * 2, moves):
        stay_history.merge_moves(store, frame(spark, MOVES, batch), stays)
    assert sort_rows(read_stays(spark, tmp_path).select("node_id", "end_date")) == [
        (1, date(2024, 1, 9)),
        (2, date(2024, 1, 31)),
        (3, date(2024, 2, 29)),
        (4, date(9999, 12, 31)),
    ]
    rejected = store.read(get_quarantine_name(MOVES)).select("move_id", "reason")
    assert sort_rows(rejected) == [(2, "outdated"), (3, "incomplete")]


def test_month_balances_are_independent_of_feed_batching(spark, awkward_dir, tmp_path):
    store = Store(spark, tmp_path)
    feed = read_table(spark, awkward_dir, FEED)
    month_balances.initialize_balances(store, read_ledger(spark, awkward_dir))
    txn_date = F.col("txn_date")
    for predicate in (
        txn_date < "2023-03-01",
        txn_date < "2023-08-01",
        F.col("txn_id") > 90,
        F.lit(True),
    ):
        month_balances.apply_increment(store, feed.filter(predicate))
    stored = month_balances.read_month_balances(store)
    assert_matches_sql(stored, loads.REFRESH_MONTH_BALANCES_SQL, awkward_dir)
