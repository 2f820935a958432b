"""Models outperform their baselines on the holdout period, without data leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyvault.models.idle import predict_idle_customers
from tallyvault.models.peak_storage import (
    fit_reserve_model,
    predict_customer_peak_storage,
)
from tallyvault.models.region_forecast import forecast_region_storage
from tallyvault.models.segments import customer_segments
from tallyvault.sources.tables import read_ledger, read_stays
from tests.compare import sort_rows
from tests.day_by_day import date_range, compute_daily_balances


@pytest.fixture
def ledger(spark, medium_dir):
    return read_ledger(spark, medium_dir)


def perturb_ledger(ledger, holdout_start):
    """Return the ledger with amounts perturbed from `holdout_start` onward, and a drop condition.

    The condition matches the holdout rows of roughly half the customers.
    """
    is_holdout = F.coalesce(F.col("txn_date") >= holdout_start, F.lit(False))
    amount = F.when(is_holdout, F.col("txn_amount") * 3 + 1).otherwise(
        F.col("txn_amount")
    )
    should_drop = is_holdout & (F.hash("customer_id") > 0)
    return ledger.withColumn("txn_amount", amount), should_drop


def last_day(ledger):
    return (
        ledger.dropna(subset=["customer_id", "txn_amount"])
        .agg(F.max("txn_date"))
        .first()[0]
    )


def test_idle_model_meets_auc_and_brier_score_thresholds(ledger):
    result = predict_idle_customers(ledger).toPandas()
    is_idle = result.was_idle.to_numpy()
    score = result.idle_probability.to_numpy()
    assert ((score >= 0) & (score <= 1)).all()
    auc = (np.sign(score[is_idle][:, None] - score[~is_idle]).mean() + 1) / 2
    assert auc >= 0.85
    assert np.mean((score - is_idle) ** 2) <= 0.65 * is_idle.var()


def test_reserves_achieve_p90_coverage_and_beat_baseline_loss(ledger):
    result = predict_customer_peak_storage(ledger).toPandas()

    def pinball_loss(reserve):
        residual = result.actual_peak - reserve
        return np.maximum(0.9 * residual, -0.1 * residual).sum()

    assert 0.82 <= (result.reserved_storage >= result.actual_peak).mean() <= 0.97
    assert pinball_loss(result.reserved_storage) <= 0.6 * pinball_loss(
        result.last_storage
    )


def test_high_volume_account_is_not_misclassified_as_overdue(ledger, ledger_of):
    days = date_range(last_day(ledger) - timedelta(200), last_day(ledger))
    skewed_ledger = ledger.unionByName(
        ledger_of([(-1, day, "deposit", 100) for day in days] * 50)
    )
    prediction = (
        predict_customer_peak_storage(skewed_ledger).filter("customer_id = -1").first()
    )
    growth = prediction.actual_peak - prediction.last_storage
    assert (
        0.7 * growth
        < prediction.reserved_storage - prediction.last_storage
        < 2 * growth
    )


@pytest.mark.parametrize(
    "predict", [predict_idle_customers, predict_customer_peak_storage]
)
def test_holdout_month_does_not_leak_into_predictions(ledger, predict):
    perturbed, should_drop = perturb_ledger(ledger, last_day(ledger).replace(day=1))
    before = predict(ledger)
    after = predict(perturbed.filter(~should_drop).repartition(5))
    prediction_cols = ["customer_id", before.columns[-1]]
    assert sort_rows(before) != sort_rows(after)
    assert sort_rows(before.select(prediction_cols)) == sort_rows(
        after.select(prediction_cols)
    )


def test_forecast_beats_naive_baseline_without_leakage(spark, medium_dir, ledger):
    stays = read_stays(spark, medium_dir)
    result = forecast_region_storage(ledger, stays).collect()
    origin = last_day(ledger) - timedelta(30)
    extended_result = forecast_region_storage(ledger, stays, horizon_days=31).collect()
    baseline = {
        row.region_id: row.actual_storage
        for row in extended_result
        if row.forecast_date == origin
    }
    error = sum(abs(row.forecast_storage - row.actual_storage) for row in result)
    assert error < 0.6 * sum(
        abs(baseline[row.region_id] - row.actual_storage) for row in result
    )

    perturbed, _ = perturb_ledger(ledger, origin + timedelta(1))
    perturbed_result = forecast_region_storage(perturbed, stays).drop("actual_storage")
    assert sort_rows(perturbed_result) == sort_rows(
        [(*row[:2], row[3]) for row in result]
    )


def test_predictions_are_robust_to_historical_outlier(ledger_of, stays_of):
    days = date_range(date(2024, 1, 1), date(2024, 6, 30))
    outlier = (1, "2024-03-10", "deposit", 2_000_000_000)
    ledger = ledger_of([(1, day, "deposit", 10) for day in days] + [outlier])
    reserve = predict_customer_peak_storage(ledger).first()
    assert abs(reserve.reserved_storage - reserve.actual_peak) < 100
    forecasts = forecast_region_storage(ledger, stays_of([])).collect()
    assert all(abs(row.forecast_storage - row.actual_storage) < 1 for row in forecasts)


def test_observed_columns_are_exact(spark, awkward_dir):
    ledger = read_ledger(spark, awkward_dir)
    stays = read_stays(spark, awkward_dir)
    rows = ledger.dropna(subset=["customer_id", "txn_date", "txn_amount"]).collect()
    balances = compute_daily_balances(rows)
    end_date = last_day(ledger)
    holdout_start = end_date.replace(day=1)
    eligible_balances = {
        customer: by_day
        for customer, by_day in balances.items()
        if min(by_day) < holdout_start
    }

    active_ids = {row.customer_id for row in rows if row.txn_date >= holdout_start}
    idle_labels = predict_idle_customers(ledger).drop("idle_probability")
    assert sort_rows(idle_labels) == sort_rows(
        (customer, customer not in active_ids) for customer in eligible_balances
    )

    peaks = predict_customer_peak_storage(ledger).drop("reserved_storage")
    assert sort_rows(peaks) == sort_rows(
        (
            customer,
            max(by_day[holdout_start - timedelta(1)], 0),
            max(
                0, *[balance for day, balance in by_day.items() if day >= holdout_start]
            ),
        )
        for customer, by_day in eligible_balances.items()
    )

    stay_rows = (
        stays.select("start_date", "region_id", "customer_id").dropna().collect()
    )
    latest_regions = {customer: region for _, region, customer in sorted(stay_rows)}
    storage = Counter()
    for customer, by_day in balances.items():
        for day in date_range(end_date - timedelta(29), end_date):
            storage[latest_regions.get(customer), day] += max(by_day[day], 0)
    actual = forecast_region_storage(ledger, stays).drop("forecast_storage")
    assert sort_rows(actual) == sort_rows(
        (*key, total) for key, total in storage.items()
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_segments_are_compact_and_non_empty(spark, request, tables):
    result = customer_segments(
        read_ledger(spark, request.getfixturevalue(tables))
    ).toPandas()
    log_balance = np.sign(result.balance) * np.log1p(result.balance.abs())
    features = np.column_stack(
        [np.log(result.txn_count), result.deposit_share, log_balance]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


@pytest.mark.parametrize(
    "days",
    [
        ["2024-01-31"],
        ["2024-01-31", "2024-02-01"],
        [f"2024-{n:02}-05" for n in range(1, 13)],
    ],
    ids=["one_day", "nothing_to_learn_from", "never_idle"],
)
def test_models_handle_sparse_history(ledger_of, stays_of, days):
    ledger = ledger_of(
        [(customer, day, "deposit", 7) for customer in (1, 2) for day in days]
    )
    assert all(
        0 <= row.idle_probability <= 1
        for row in predict_idle_customers(ledger).collect()
    )
    reserves = predict_customer_peak_storage(ledger).collect()
    assert all(0 <= row.reserved_storage < np.inf for row in reserves)
    forecasts = forecast_region_storage(ledger, stays_of([])).collect()
    assert len(forecasts) == 30 and all(
        0 <= row.forecast_storage < np.inf for row in forecasts
    )
    assert sort_rows(customer_segments(ledger)) == [
        (customer, len(days), 1.0, 7 * len(days), 0) for customer in (1, 2)
    ]


def test_forecast_trains_on_full_history(ledger_of, stays_of):
    def compute_max_overshoot(early_amount: int) -> float:
        days = date_range(date(2023, 1, 1), date(2024, 6, 30))
        rows = [
            (1, day, "deposit", early_amount if day < date(2023, 5, 1) else 10)
            for day in days
        ]
        forecasts = forecast_region_storage(ledger_of(rows), stays_of([])).collect()
        return max(row.forecast_storage - row.actual_storage for row in forecasts)

    assert compute_max_overshoot(50) > compute_max_overshoot(10) + 30


def test_idle_model_learns_from_small_training_set(ledger_of):
    def predict_idle_probability(retained_ids) -> float:
        rows = [(customer, "2024-01-15", "deposit", 7) for customer in range(20)]
        rows += [
            (customer, "2024-02-15", "deposit", 7) for customer in (*retained_ids, 99)
        ]
        rows += [(0, "2024-03-15", "deposit", 7)]
        return (
            predict_idle_customers(ledger_of(rows))
            .filter("customer_id = 99")
            .first()[2]
        )

    assert predict_idle_probability(
        retained_ids=range(20)
    ) + 0.3 < predict_idle_probability(retained_ids=())


def test_class_reserve_shrinks_toward_global_reserve_for_small_samples(spark):
    def make_customers(count: int, age: int, peak: int):
        values = {
            "opening": 0,
            "inflow": 0,
            "pace": 0.1,
            "quiet": 1,
            "age": age,
            "peak": peak,
        }
        return spark.range(count).withColumns(
            {name: F.lit(value) for name, value in values.items()}
        )

    def predict_reserve(num_samples: int) -> float:
        new_customers = make_customers(num_samples, age=10, peak=1_100)
        return new_customers.select(
            fit_reserve_model(make_customers(900, 200, 100).union(new_customers))
        ).first()[0]

    assert [
        predict_reserve(num_samples) for num_samples in (5, 20, 60)
    ] == pytest.approx([300, 600, 850])
