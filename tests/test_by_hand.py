"""Tests for the complex operators on small tables with hand-computed expected results."""

from datetime import date

import pytest

from tallyvault.catalog import JOBS
from tallyvault.operators.activity_allocation import allocation_interest
from tallyvault.sources.schemas import ENROLMENTS, FEED, LEDGER, REGIONS, STAYS
from tests.compare import assert_same_rows
from tests.made_up import write_tables

# Customer 1 has a balance of 100, then 150 from 10 January, and is overdrawn from 5 February.
# Customer 2 has 30 from 20 January. Customer 3 has 7 from 27 February and no assigned node.
TRANSACTIONS = [
    (1, "2023-01-02", "deposit", 100),
    (1, "2023-01-10", "deposit", 50),
    (1, "2023-02-05", "purchase", 200),
    (2, "2023-01-20", "deposit", 30),
    (3, "2023-02-27", "deposit", 7),
]
# Customer 1 is on node 1, except for a temporary move to node 2. Customer 4 has no transactions.
STAY_HISTORY = [
    (1, 1, 1, "2023-01-01", None),
    (1, 1, 2, "2023-01-15", "2023-01-24"),
    (2, 1, 2, "2023-01-01", "2023-01-31"),
    (2, 1, 1, "2023-02-01", None),
    (4, 1, 3, "2023-01-01", "2023-01-21"),
    (4, 1, 3, "2023-01-20", "2023-01-22"),
    (4, 2, 1, "2023-01-30", None),
]
JAN, FEB = "2023-01", "2023-02"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, tables: dict | None = None, **settings):
        tables = {LEDGER: TRANSACTIONS, STAYS: STAY_HISTORY} | (tables or {})
        return JOBS[name].run(spark, write_tables(tmp_path, **tables), **settings)

    return run_job


def test_node_peak_storage(run):
    assert_same_rows(
        run("node_peak_storage"),
        [
            (JAN, 1, 1, 150, date(2023, 1, 10)),
            (JAN, 1, 2, 180, date(2023, 1, 20)),
            (FEB, 1, 1, 180, date(2023, 2, 1)),
            (FEB, None, None, 7, date(2023, 2, 27)),
        ],
    )


def test_node_peak_storage_respects_as_of_cutoff(run):
    peaks_df = run("node_peak_storage", as_of=date(2023, 1, 9))
    assert_same_rows(peaks_df, [(JAN, 1, 1, 100, date(2023, 1, 2))])


def test_node_failure_impact(run):
    impact = run("node_failure_impact").collect()
    assert len(impact) == 4 * (30 + 28)
    assert_same_rows(
        [row[1:] for row in impact if row.failure_date == date(2023, 1, 21)],
        [
            (1, 1, 0, 0, 2, 0.0, 0.0, 2, 180.0),
            (1, 2, 2, 180, 2, 1.0, 90.0, 1, 90.0),
            (1, 3, 1, 0, 2, 0.5, 0.0, 2, 180.0),
            (2, 1, 0, 0, 0, None, None, None, None),
        ],
    )


def test_month_end_storage_rollup(run):
    assert_same_rows(
        run("month_end_storage_rollup"),
        [
            (JAN, "node", 1, 1, 1, 150),
            (JAN, "node", 1, 2, 1, 30),
            (JAN, "region", 1, None, 2, 180),
            (JAN, "bank", None, None, 2, 180),
            (FEB, "node", 1, 1, 2, 30),
            (FEB, "node", None, None, 1, 7),
            (FEB, "region", 1, None, 2, 30),
            (FEB, "region", None, None, 1, 7),
            (FEB, "bank", None, None, 3, 37),
        ],
    )


def test_storage_concentration_splits_ties_across_deciles(run):
    amounts = [-5, 0, 0, 0, 0, 0, 10, 10, 10, 20, 20, 30]
    ledger = [(n, "2023-01-02", "deposit", amount) for n, amount in enumerate(amounts)]
    assert_same_rows(
        run("storage_concentration", {LEDGER: ledger}).drop("txn_month"),
        [
            (1, 2, 0, 0, 0, 0.0),
            *[(decile, 1, 0, 0, 0, 0.0) for decile in (2, 3, 4, 5)],
            (6, 2, 10, 10, 20, 0.2),
            (7, 1, 10, 10, 10, 0.3),
            (8, 1, 20, 20, 20, 0.5),
            (9, 1, 20, 20, 20, 0.7),
            (10, 1, 30, 30, 30, 1.0),
        ],
    )


def test_top_storage_customers_break_ties_by_id(run):
    ledger = [
        (n, "2023-01-02", "deposit", {0: -9, 12: 45}.get(n, 5)) for n in range(13)
    ]
    tied_rows = [(JAN, n + 1, n, 5, 0.05) for n in range(1, 10)]
    top_customers_df = run("top_storage_customers", {LEDGER: ledger})
    assert_same_rows(top_customers_df, [(JAN, 1, 12, 45, 0.45), *tied_rows])


def test_experiment_allocation(run):
    enrolments = [(1, 3, "2023-01-01"), (1, 1, "2023-01-02"), (2, 2, "2023-01-02")]
    enrolments += [(4, 1, "2023-02-01"), (3, 3, "2023-01-15"), (5, 1, "2022-06-01")]
    ledger = [*TRANSACTIONS, (5, "2023-01-31", "deposit", 9)]
    assert_same_rows(
        run("experiment_allocation", {ENROLMENTS: enrolments, LEDGER: ledger}),
        [
            (JAN, 1, 1, 0.0),
            (JAN, 3, 1, 150.0),
            (FEB, 1, 2, 9.0),
            (FEB, 2, 1, 12 * 30 / 30),
            (FEB, 3, 2, 150.0),
        ],
    )


def test_allocation_restatement(run):
    feed = [
        *[(1, "2023-03-02", 1, "2023-01-31", "deposit", 40)] * 2,
        (2, "2023-03-02", 2, "2023-02-01", "fee", 35),
        (3, "2023-03-02", 9, "2023-02-28", "deposit", 1),
        (4, "2023-03-02", 3, "2023-03-01", "deposit", 500),
    ]
    restated_df = run("allocation_restatement", {FEED: feed})
    assert_same_rows(restated_df, [(JAN, 180, 220, 1, 0), (FEB, 37, 8, 1, 1)])


def test_reallocation_volume(run):
    assert_same_rows(
        run(
            "reallocation_data_moved",
            {LEDGER: [*TRANSACTIONS, (1, "2023-01-15", "deposit", 1)]},
        ),
        [(JAN, 1, 1, 1, 2, 1, 150), (JAN, 1, 3, 2, 1, 1, 0), (FEB, 1, 2, 1, 1, 1, 30)],
    )


def test_reallocation_chi_square(run):
    stays = [*STAY_HISTORY, (2, 1, 2, "2023-03-01", None)]
    chi_square = ((1 - 4 / 3) ** 2 + (2 - 4 / 3) ** 2 + (1 - 4 / 3) ** 2) / (4 / 3)
    assert_same_rows(
        run("reallocation_randomness", {STAYS: stays}), [(1, 3, 4, 0.25, chi_square)]
    )


def test_node_daily_customers(run):
    rows = sorted(run("node_daily_customers").collect())
    assert [row.customers for row in rows] == [
        *[1] * 31 + [2],
        *[1] * 14 + [2] * 10 + [1] * 7 + [0],
        *[1] * 22 + [0] * 10,
        *[0] * 29 + [1] * 3,
    ]
    assert (rows[0].stay_date, rows[-1].stay_date) == (
        date(2023, 1, 1),
        date(2023, 2, 1),
    )


def test_customer_base_growth(run):
    assert_same_rows(
        run(
            "customer_base_growth",
            {LEDGER: [*TRANSACTIONS, (2, "2023-04-01", None, None)]},
        ),
        [
            (JAN, 2, 2, 0, 0, 0, 2),
            (FEB, 2, 1, 1, 0, 1, 3),
            ("2023-03", 0, 0, 0, 0, 2, 3),
            ("2023-04", 1, 0, 0, 1, 0, 3),
        ],
    )


def test_ledger_audit(run):
    invalid = [
        *[(None, None, None, None)] * 3,
        (1, "2022-12-31", "Deposit", 0),
        (2, None, "fee", -1),
    ]
    assert dict(run("ledger_audit", {LEDGER: TRANSACTIONS + invalid}).collect()) == {
        "all_rows": 10,
        "null_customer": 3,
        "null_date": 4,
        "null_type": 3,
        "null_amount": 3,
        "zero_amount": 1,
        "negative_amount": 1,
        "unknown_type": 2,
        "repeated": 2,
        "no_stays": 1,
        "before_first_stay": 1,
    }


def test_stay_history_audit(run):
    invalid = [
        *[(2, 1, 1, "2023-05-02", "2023-05-01")] * 2,
        (None, 1, 1, "2023-01-01", None),
    ]
    assert_same_rows(
        run(
            "stay_history_audit",
            {STAYS: STAY_HISTORY + invalid, REGIONS: [(1, "North")]},
        ),
        [
            (None, "null_field", 1),
            (1, "overlap", 1),
            (2, "reversed", 2),
            (2, "repeated", 1),
            (4, "overlap", 1),
            (4, "gap", 1),
            (4, "unknown_region", 1),
        ],
    )


def test_allocation_interest_avoids_int64_overflow(spark):
    ledger_df = spark.range(200_000).selectExpr(
        "1L AS customer_id",
        "DATE '2023-01-02' AS txn_date",
        "'deposit' AS txn_type",
        "1000000000L AS txn_amount",
    )
    assert_same_rows(
        allocation_interest(ledger_df), [(JAN, 200_000**2 * 10**9 * 6 / 36_500)]
    )
