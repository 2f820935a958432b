"""Tests that streaming jobs converge to the batch result regardless of arrival order or restarts."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from tallyvault.catalog import JOBS
from tallyvault.session import run_concurrently
from tallyvault.sources.schemas import FEED, LEDGER, MOVES, STAYS, SourceChangedError
from tallyvault.sources.store import Store, get_quarantine_name
from tallyvault.sources.tables import create_table, read_table, table_path
from tallyvault.streaming import customers, interest, overdrafts, trailing_average
from tallyvault.streaming.feed import LANDED, start_landing
from tallyvault.streaming.replay import replay_table
from tallyvault.streaming.runner import (
    STATE_SETTINGS,
    start_transactional_query,
    read_file_stream,
)
from tests.compare import assert_matches_sql, assert_same_rows, sort_rows
from tests.executed import executions, count_scanned_rows
from tests.made_up import to_arrow_table, make_edge_case_tables, frame, write_tables
from tests.stops import stopped_at

STREAMING_JOBS = [name for name, job in JOBS.items() if job.topic == "live"]

STREAM_SOURCES_BY_JOB = dict.fromkeys(STREAMING_JOBS, [FEED]) | {
    "allocation_stream": [LEDGER],
    "stream_trailing_average": [LEDGER],
    "stream_current_node": [MOVES],
    "stream_node_storage": [FEED, MOVES],
}


def write_input_batch(folder, table: str, rows) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, name
):
    job = JOBS[name]
    with stopped_at('_batch": 1', published=False):
        job.run(spark, awkward_dir, tmp_path)
    with stopped_at('_batch": 1', published=True):
        job.run(spark, awkward_dir, tmp_path)
    assert_matches_sql(job.run(spark, awkward_dir, tmp_path), job.sql, awkward_dir)


def test_each_rejected_transaction_is_quarantined_once(spark, awkward_dir, tmp_path):
    landed_df = JOBS["stream_feed_to_ledger"].run(spark, awkward_dir, tmp_path)
    rejected = Store(spark, tmp_path).read(get_quarantine_name(FEED)).collect()
    txn_ids = read_table(spark, awkward_dir, FEED).select("txn_id").distinct()
    assert sort_rows([row[:1] for row in landed_df.collect() + rejected]) == sort_rows(
        txn_ids
    )
    for row in rejected:
        null_cols = [
            name
            for name in ("customer_id", "txn_date", "txn_amount")
            if row[name] is None
        ]
        assert row.reason == "; ".join(f"{name}: null" for name in null_cols)


def test_feed_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    duplicate_row, unique_row = (
        (n, "2024-02-01", 1, "2024-02-01", "deposit", 5) for n in (1, 2)
    )
    write_input_batch(tmp_path / "inbox", FEED, [duplicate_row] * 30_000 + [unique_row])
    store = Store(spark, tmp_path / "out")
    query = start_landing(read_file_stream(spark, str(tmp_path / "inbox"), FEED), store)
    query.awaitTermination()
    assert sort_rows(store.read(LANDED).select("txn_id")) == [(1,), (2,)]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_lost_checkpoint_fails_job_instead_of_skipping_rows(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.progress["landing_batch"] = 2
    with pytest.raises(Exception, match="checkpoint of landing is older"):
        start_landing(replay_table(store, awkward_dir, FEED), store).awaitTermination()


def test_single_file_replay_preserves_row_order(spark, awkward_dir, tmp_path):
    store = Store(spark, tmp_path / "with space")
    batches = []
    feed = replay_table(store, awkward_dir, FEED, batches=4)
    query = start_transactional_query(
        feed, store, "listing", lambda batch, _: batches.append(batch.collect())
    )
    query.awaitTermination()
    assert len(batches) == 4
    assert sum(batches, []) == read_table(spark, awkward_dir, FEED).collect()


def test_multi_file_table_is_streamed_with_rocksdb_state_store(spark, tmp_path):
    rows = make_edge_case_tables(seed=3)[LEDGER]
    data_dir = tmp_path / "tables"
    for part in range(6):
        write_input_batch(data_dir / f"{LEDGER}.parquet", LEDGER, rows[part::6])
    store = Store(spark, tmp_path / "out")
    query = customers.start_allocation(replay_table(store, data_dir, LEDGER), store)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
    assert_matches_sql(
        store.read(customers.ALLOCATIONS), JOBS["allocation_stream"].sql, data_dir
    )


def test_running_job_output_is_visible_to_other_readers_after_each_batch(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    store = Store(spark, tmp_path / "out")
    inbox.mkdir()
    ledger = read_file_stream(spark, str(inbox), LEDGER)
    query = customers.start_allocation(
        ledger, store, trigger={"processingTime": "1 second"}
    )
    try:
        for txn_type, amount, expected in (
            ("deposit", 30, (1, 30, 30)),
            ("fee", 50, (1, -20, 0)),
        ):
            write_input_batch(
                tmp_path / txn_type, LEDGER, [(1, "2024-01-01", txn_type, amount)]
            )
            (inbox / f"{txn_type}.parquet").hardlink_to(
                tmp_path / txn_type / "0.parquet"
            )
            query.processAllAvailable()
            query.processAllAvailable()  # The first call may return based on a stale file listing.
            assert Store(spark, store.path).read(customers.ALLOCATIONS).collect() == [
                expected
            ]
    finally:
        query.stop()


def test_late_rows_retract_and_restore_overdraft_alerts(spark, ledger_of, tmp_path):
    store = Store(spark, tmp_path / "out")
    inbox = tmp_path / "inbox"
    ledger = ledger_of([(1, "2024-01-01", "deposit", 10)])

    def ingest_and_read_alerts(*postings):
        rows = [
            (n, f"2024-02-0{n}", 1, "2024-02-01", txn_type, amount)
            for n, txn_type, amount in postings
        ]
        write_input_batch(inbox, FEED, rows)
        feed = read_file_stream(spark, str(inbox), FEED)
        overdrafts.start_overdraft_alerts(feed, ledger, store).awaitTermination()
        return sort_rows(
            overdrafts.read_alerts(store).select("txn_id", "alert", "balance")
        )

    assert ingest_and_read_alerts((5, "purchase", 30), (7, "deposit", 20)) == [
        (5, "overdrawn", -20),
        (7, "recovered", 0),
    ]
    assert ingest_and_read_alerts((3, "deposit", 25), (5, "purchase", 30)) == []
    assert ingest_and_read_alerts((4, "fee", 6)) == [
        (5, "overdrawn", -1),
        (7, "recovered", 19),
    ]


def test_trailing_averages_update_for_late_rows_and_new_days(spark, tmp_path):
    store = Store(spark, tmp_path / "out")
    inbox = tmp_path / "inbox"

    def ingest_and_read_averages(*rows):
        write_input_batch(inbox, LEDGER, rows)
        ledger = read_file_stream(spark, str(inbox), LEDGER)
        trailing_average.start_trailing_average(
            ledger, store, window_days=4
        ).awaitTermination()
        stored_df = store.read(trailing_average.AVERAGES)
        return dict(stored_df.select("customer_id", "average_balance").collect())

    assert ingest_and_read_averages((None, "2024-01-10", "deposit", 1)) == {}
    assert ingest_and_read_averages(
        (1, "2024-01-10", "deposit", 40), (2, "2024-01-09", "fee", 8)
    ) == {
        1: 10.0,
        2: -4.0,
    }
    assert ingest_and_read_averages((1, "2023-06-01", "deposit", 5)) == {
        1: 15.0,
        2: -4.0,
    }
    assert ingest_and_read_averages((3, "2024-01-12", "deposit", 4)) == {
        1: 35.0,
        2: -8.0,
        3: 1.0,
    }


def rerun_ledger_stream(spark, data_dir, out_dir, **limits) -> list[list]:
    """Start or resume the ledger stream and return the rows of each micro-batch in this run."""
    store, batches = Store(spark, out_dir), []
    ledger = replay_table(store, str(data_dir), LEDGER, **limits)
    query = start_transactional_query(
        ledger, store, "listing", lambda batch, _: batches.append(batch.collect())
    )
    query.awaitTermination()
    return batches


def make_deposit_rows(*amounts: int) -> list[tuple]:
    return [(1, "2024-01-01", "deposit", amount) for amount in amounts]


def test_resumed_jobs_ingest_rows_added_between_runs(spark, tmp_path):
    def append_and_resume(name: str) -> None:
        job = JOBS[name]
        tables = make_edge_case_tables(seed=2)
        stream_sources = {
            table: tables.pop(table) for table in STREAM_SOURCES_BY_JOB[name]
        }
        data_dir = write_tables(tmp_path / name, **tables)
        for half in (0, 1):
            for table, rows in stream_sources.items():
                write_input_batch(
                    tmp_path / table_path(name, table), table, rows[half::2]
                )
            result = job.run(spark, data_dir, tmp_path / f"{name}-out")
        try:
            assert_matches_sql(result, job.sql, data_dir)
        except AssertionError as error:
            error.add_note(f"in {name}")
            raise

    run_concurrently(
        spark, [partial(append_and_resume, name) for name in STREAMING_JOBS]
    )


def test_all_source_types_support_incremental_reads(spark, tmp_path):
    def add_files(num_files, folder, new_amounts, _):
        for part in range(num_files):
            write_input_batch(
                folder / f"{LEDGER}.parquet",
                LEDGER,
                make_deposit_rows(*new_amounts[part::num_files]),
            )

    def overwrite_file(folder, _, all_amounts):
        write_tables(folder, **{LEDGER: make_deposit_rows(*all_amounts)})

    def append_to_store(folder, new_amounts, _):
        with Store(spark, folder).commit() as commit:
            commit.append(LEDGER, frame(spark, LEDGER, make_deposit_rows(*new_amounts)))

    def check_incremental_reads(name, add_rows):
        all_amounts = []
        for new_amounts in ([10, 10, 20], [10, 30, 30], []):
            all_amounts += new_amounts
            add_rows(tmp_path / name, new_amounts, all_amounts)
            batches = rerun_ledger_stream(
                spark, tmp_path / name, tmp_path / f"{name}-out"
            )
            assert (
                sorted(row.txn_amount for batch in batches for row in batch)
                == new_amounts
            ), name

    sources = {
        f"{num_files}-files": partial(add_files, num_files) for num_files in (1, 2, 3)
    }
    sources |= {"rewritten": overwrite_file, "store": append_to_store}
    run_concurrently(
        spark, [partial(check_incremental_reads, *source) for source in sources.items()]
    )


def test_modified_source_row_fails_job(spark, tmp_path):
    rerun_ledger_stream(
        spark,
        write_tables(tmp_path, **{LEDGER: make_deposit_rows(1, 2)}),
        tmp_path / "out",
    )
    assert rerun_ledger_stream(spark, tmp_path, tmp_path / "out") == []
    with pytest.raises(SourceChangedError, match=f"{LEDGER} has lost or changed rows"):
        rerun_ledger_stream(
            spark,
            write_tables(tmp_path, **{LEDGER: make_deposit_rows(1, 3, 4)}),
            tmp_path / "out",
        )


def test_batches_respect_byte_limit_and_exclude_uncommitted_copy(spark, tmp_path):
    for amount in range(6):
        write_input_batch(
            tmp_path / f"{LEDGER}.parquet", LEDGER, make_deposit_rows(amount)
        )
    with stopped_at("_inbox", published=False):
        rerun_ledger_stream(spark, tmp_path, tmp_path / "out")
    batches = list(
        filter(
            None, rerun_ledger_stream(spark, tmp_path, tmp_path / "out", batch_bytes=1)
        )
    )
    assert len(batches) == len(
        Store(spark, tmp_path / "out").read(f"{LEDGER}_inbox").inputFiles()
    )
    assert sorted(row.txn_amount for batch in batches for row in batch) == list(
        range(6)
    )


@pytest.mark.parametrize("name", [*STREAMING_JOBS, "refresh_month_balances"])
def test_single_new_row_does_not_trigger_full_scan(spark, tmp_path, name):
    num_customers, day = 40_000, "DATE '2024-01-20'"
    ledger = spark.range(num_customers).selectExpr(
        "id AS customer_id",
        f"{day} AS txn_date",
        "'deposit' AS txn_type",
        "5L AS txn_amount",
    )
    stays = ledger.selectExpr(
        "customer_id",
        "1 region_id",
        "1 node_id",
        "txn_date start_date",
        "txn_date end_date",
    )
    create_table(ledger, tmp_path, LEDGER)
    create_table(stays, tmp_path, STAYS)

    def append_events(event_id: int) -> None:
        withdrawal = (777, "2024-01-15", "withdrawal", 9)
        move = (7, 1, 2, "2024-01-21")
        write_input_batch(tmp_path / f"{LEDGER}.parquet", LEDGER, [withdrawal])
        write_input_batch(
            tmp_path / f"{FEED}.parquet", FEED, [(event_id, "2024-01-21", *withdrawal)]
        )
        write_input_batch(
            tmp_path / f"{MOVES}.parquet", MOVES, [(event_id, "2024-01-21", *move)]
        )

    append_events(1)
    JOBS[name].run(spark, str(tmp_path), tmp_path / "out")
    append_events(2)
    with executions(spark) as queries:
        JOBS[name].run(spark, str(tmp_path), tmp_path / "out")
    assert 0 < count_scanned_rows(spark, queries, "customer_id") < num_customers / 10


def test_backdated_postings_recompute_interest_from_transaction_date(
    spark, ledger_of, tmp_path
):
    store = Store(spark, tmp_path / "out")
    inbox = tmp_path / "inbox"
    ledger = ledger_of(
        [(1, "2023-01-22", "deposit", 100), (2, "2023-01-27", "deposit", 10)]
    )

    def ingest_and_read_accruals(*postings):
        write_input_batch(
            inbox, FEED, [(txn_id, "2023-03-01", *rest) for txn_id, *rest in postings]
        )
        feed = read_file_stream(spark, str(inbox), FEED)
        interest.start_interest_accrual(feed, ledger, store).awaitTermination()
        return interest.read_accruals(store, annual_rate=365)

    initial_accruals = ingest_and_read_accruals()
    assert_same_rows(
        initial_accruals, [(1, "2023-01", 1000, 0, 600), (2, "2023-01", 50, 0, 10)]
    )
    overdraft = (1, 1, "2023-01-25", "purchase", 130)
    assert_same_rows(
        ingest_and_read_accruals(
            overdraft, overdraft, (2, 1, "2023-02-09", "deposit", 50)
        ),
        [
            (1, "2023-01", 300, -700, 300),
            (1, "2023-02", 400, -2400, 320),
            (2, "2023-01", 50, 0, 50),
            (2, "2023-02", 280, 0, 140),
        ],
    )
