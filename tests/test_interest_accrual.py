"""Streaming interest accrual resumes from stored month-end state. All transactions are synthetic."""

import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from tallyvault.functions import spread
from tallyvault.functions.money import floor_at_zero
from tallyvault.plans.live import STREAM_INTEREST_ACCRUAL_SQL
from tallyvault.sources.schemas import FEED, LEDGER
from tallyvault.sources.store import Store
from tallyvault.sources.tables import read_ledger
from tallyvault.streaming.interest import (
    ACCRUALS,
    DAILY_NET_FLOWS,
    read_accruals,
    start_interest_accrual,
)
from tallyvault.streaming.runner import read_file_stream
from tests.compare import assert_matches_sql
from tests.executed import executions, count_shuffled_rows
from tests.made_up import write_tables
from tests.test_spread import get_shuffle_descriptions
from tests.test_streaming import write_input_batch


def ingest_postings(store: Store, data_dir, *postings) -> None:
    """Ingest the postings as a single micro-batch."""
    spark = store.spark
    feed_dir = data_dir / f"{FEED}.parquet"
    write_input_batch(
        feed_dir, FEED, [(txn_id, "2024-01-01", *rest) for txn_id, *rest in postings]
    )
    feed = read_file_stream(spark, str(feed_dir), FEED)
    ledger = read_ledger(spark, str(data_dir))
    start_interest_accrual(feed, ledger, store).awaitTermination()


def assert_accruals_match_sql(store: Store, data_dir) -> None:
    assert_matches_sql(read_accruals(store), STREAM_INTEREST_ACCRUAL_SQL, str(data_dir))


def test_batch_shuffles_only_affected_months_once(spark, tmp_path, monkeypatch):
    days = [str(date(2021, 1, 1) + timedelta(n)) for n in range(1_000)]
    write_tables(tmp_path, **{LEDGER: [(1, day, "deposit", 5) for day in days]})
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, tmp_path / "out")
    num_tasks = 3 * spark.sparkContext.defaultParallelism + 9
    ingest_postings(store, tmp_path)
    size_bytes = store.size(DAILY_NET_FLOWS) + store.size(ACCRUALS)
    monkeypatch.setattr(spread, "TASK_BYTES", size_bytes / num_tasks)
    with executions(spark) as queries:
        ingest_postings(store, tmp_path, (1, 1, days[-40], "purchase", 9_000))
    assert 0 < count_shuffled_rows(spark, queries) < len(days) / 10
    partition_counts = re.findall(
        r"\(customer_id#\w+, (\d+)\), ENSURE",
        " ".join(get_shuffle_descriptions(spark, queries)),
    )
    assert max(map(int, partition_counts)) >= num_tasks
    assert_accruals_match_sql(store, tmp_path)


def test_handles_overdrafts_duplicates_and_incomplete_rows_across_months(
    spark, tmp_path
):
    incomplete_rows = [
        (None, "2022-01-01", "fee", 7),
        (1, None, "fee", 7),
        (1, "2022-01-01", "", None),
    ]
    ledger_rows = [
        *[(1, "2023-01-05", "purchase", 5_000)] * 2,
        (1, "2023-03-01", "deposit", 4_000),
        (2, "2023-01-31", "deposit", 8_000),
        (3, "2023-03-09", "deposit", 6_000),
    ]
    write_tables(tmp_path, **{LEDGER: ledger_rows + incomplete_rows})
    store = Store(spark, tmp_path / "out")
    repayment = (1, 1, "2023-03-01", "deposit", 9_000)
    for batch in (
        [repayment, repayment, (2, 4, "2023-03-31", "deposit", 3_000)],
        [(10 + n, *row) for n, row in enumerate(incomplete_rows)],
        [(3, 2, "2023-07-01", None, 1_000)],
        [
            repayment,
            (4, 1, "2023-03-01", "fee", 500),
            (5, 3, "2022-12-31", "deposit", 2_000),
        ],
        [(6, 3, "2023-07-01", "fee", 100), (7, 4, "2023-06-30", "deposit", 100)],
    ):
        ingest_postings(store, tmp_path, *batch)
        assert_accruals_match_sql(store, tmp_path)


def test_reads_and_resumes_legacy_store_without_closing_balances(spark, tmp_path):
    ledger_rows = [
        (1, "2023-01-05", "purchase", 5_000),
        (2, "2023-03-09", "deposit", 6_000),
    ]
    write_tables(tmp_path, **{LEDGER: ledger_rows})
    store = Store(spark, tmp_path / "out")
    ingest_postings(store, tmp_path)
    storage_cols = {
        f"{prefix}storage": floor_at_zero(F.col(f"{prefix}balance"))
        for prefix in ("", "ledger_")
    }
    legacy_accruals = (
        store.read(ACCRUALS).withColumns(storage_cols).drop("balance", "ledger_balance")
    )
    with store.commit() as transaction:
        transaction.replace(ACCRUALS, legacy_accruals, lookup="customer_id")
    assert_accruals_match_sql(store, tmp_path)
    ingest_postings(store, tmp_path, (1, 1, "2023-03-02", "deposit", 9_000))
    assert_accruals_match_sql(store, tmp_path)
