"""Approximate results are within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyvault.operators.estimates import SKETCH_BITS, build_daily_activity_sketches
from tallyvault.plans import estimates
from tallyvault.sources.tables import read_ledger, read_stays
from tests.day_by_day import date_range, compute_daily_balances


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimate_close(estimate: int, customer_ids) -> None:
    exact_count = len(set(customer_ids))
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_quantiles(rows, values_by_key) -> None:
    assert len(rows) == len(values_by_key)
    for key, size, *quantiles in rows:
        values = sorted(values_by_key[key])
        assert size == len(values)
        for probability, value in zip((0.5, 0.8, 0.95), quantiles, strict=True):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / size <= probability + 0.01
                and upper_rank / size >= probability - 0.01
            )


def test_approx_customers_by_region(spark, data_dir):
    ids_by_region = defaultdict(list)
    for stay in (
        read_stays(spark, data_dir)
        .dropna(subset=["customer_id", "region_id"])
        .collect()
    ):
        for region in (stay.region_id, None):
            ids_by_region[region].append(stay.customer_id)
    rows = estimates.approx_customers_by_region(spark, data_dir).collect()
    assert len(rows) == len(ids_by_region)
    for region, stay_count, estimated_customers in rows:
        assert stay_count == len(ids_by_region[region])
        assert_estimate_close(estimated_customers, ids_by_region[region])


def test_returns_grand_total_row_for_empty_stays(spark, empty_dir):
    assert estimates.approx_customers_by_region(spark, empty_dir).collect() == [
        (None, 0, 0)
    ]


def test_approx_active_customers(spark, data_dir):
    ids_by_date = defaultdict(list)
    for row in (
        read_ledger(spark, data_dir)
        .dropna(subset=["customer_id", "txn_date"])
        .collect()
    ):
        ids_by_date[row.txn_date].append(row.customer_id)
    rows = sorted(estimates.approx_active_customers(spark, data_dir).collect())
    assert [row.activity_date for row in rows] == date_range(
        min(ids_by_date), max(ids_by_date)
    )
    for day, txn_count, daily_active, trailing_active in rows:
        assert txn_count == len(ids_by_date[day])
        assert_estimate_close(daily_active, ids_by_date[day])
        assert_estimate_close(
            trailing_active,
            [
                customer
                for lag in range(30)
                for customer in ids_by_date[day - timedelta(lag)]
            ],
        )


def test_hll_sketch_of_million_customers_is_compact_and_accurate(spark):
    txn_date = F.to_date(F.lit("2024-01-01")).alias("txn_date")
    ledger = spark.range(10**6).select(txn_date, F.col("id").alias("customer_id"))
    metrics = [F.length("customers"), F.hll_sketch_estimate("customers")]
    size_bytes, estimate = build_daily_activity_sketches(ledger).select(metrics).first()
    assert size_bytes < 2**SKETCH_BITS + 100
    assert estimate == pytest.approx(10**6, rel=0.05)


def test_approx_reallocation_percentiles(spark, data_dir):
    durations_by_region = defaultdict(list)
    for _, region, _, start, end in read_stays(spark, data_dir).collect():
        if None not in (region, start, end) and end.year != 9999:
            durations_by_region[region].append((end - start).days)
    assert_quantiles(
        estimates.approx_reallocation_percentiles(spark, data_dir).collect(),
        durations_by_region,
    )


def test_approx_balance_quantiles(spark, data_dir):
    balances_by_month = defaultdict(list)
    for balances in compute_daily_balances(
        read_ledger(spark, data_dir).collect()
    ).values():
        for day, balance in balances.items():
            balances_by_month[day.isoformat()[:7]].append(balance)
    assert_quantiles(
        estimates.approx_balance_quantiles(spark, data_dir).collect(), balances_by_month
    )
