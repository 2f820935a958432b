"""Property-based tests of operators against day-by-day reference implementations and invariants."""

import math
from collections import Counter
from datetime import date
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyvault.operators import (
    calendar_allocation,
    calendar_balances,
    history,
    savings,
)
from tallyvault.sources.schemas import LEDGER, STAYS
from tests.compare import assert_same_rows
from tests.day_by_day import (
    date_range,
    compute_daily_balances,
    compute_daily_net_flows,
    window_sum,
)
from tests.made_up import make_edge_case_tables, frame

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)

days = st.dates(date(2023, 1, 20), date(2023, 5, 10))
cutoff_dates = st.none() | st.dates(date(2023, 2, 1), date(2023, 7, 15))
ledgers = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, None]),
        days,
        st.sampled_from(["deposit", "purchase", "fee", None]),
        st.integers(-50, 5000),
    ),
    min_size=8,
    max_size=30,
)
node_history_strategy = st.lists(
    st.tuples(st.integers(1, 2), st.just(1), st.integers(1, 2), days, days),
    min_size=8,
    max_size=30,
)
EDGE_CASE_LEDGER = make_edge_case_tables(seed=2)[LEDGER]


def round_to_cents(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


@few_examples
@given(rows=ledgers, window_days=st.integers(1, 70), as_of=cutoff_dates)
@example(rows=EDGE_CASE_LEDGER, window_days=7, as_of=date(2023, 2, 10))
def test_rolling_average(spark, rows, window_days, as_of):
    expected = []
    for customer, balances in compute_daily_balances(rows, as_of).items():
        for day in balances:
            mean = round_to_cents(
                Fraction(window_sum(balances, day, window_days), window_days)
            )
            expected.append((customer, day, mean, max(mean, 0.0)))
    ledger = frame(spark, LEDGER, rows)
    actual = calendar_balances.rolling_average_balance(ledger, window_days, as_of)
    assert_same_rows(actual, expected)


@few_examples
@given(rows=ledgers, window_days=st.integers(1, 100), as_of=cutoff_dates)
@example(rows=EDGE_CASE_LEDGER, window_days=90, as_of=date(2023, 8, 10))
def test_trailing_average_allocation_and_shortfall(spark, rows, window_days, as_of):
    monthly_allocation = Counter()
    monthly_shortfall = Counter()
    for balances in compute_daily_balances(rows, as_of).values():
        for month in {day.replace(day=1) for day in balances}:
            allocation = Fraction(
                max(window_sum(balances, month, window_days), 0), window_days
            )
            daily_demand = [
                balance
                for day, balance in balances.items()
                if day.replace(day=1) == month
            ]
            monthly_allocation[f"{month:%Y-%m}"] += allocation
            monthly_shortfall[f"{month:%Y-%m}"] += sum(
                max(demand - allocation, 0) for demand in daily_demand
            )
    ledger = frame(spark, LEDGER, rows)
    assert_same_rows(
        calendar_allocation.allocation_trailing_average(ledger, window_days, as_of),
        [(month, round_to_cents(total)) for month, total in monthly_allocation.items()],
    )
    shortfall = calendar_allocation.allocation_shortfall(ledger, window_days, as_of)
    assert_same_rows(
        shortfall.filter("option_no = 2").select("txn_month", "shortfall"),
        [(month, float(total)) for month, total in monthly_shortfall.items()],
    )


@few_examples
@given(rows=ledgers, annual_rate=st.sampled_from([0.06, 0.5, 0.0]), as_of=cutoff_dates)
@example(rows=EDGE_CASE_LEDGER, annual_rate=0.06, as_of=None)
def test_compound_interest_storage_allocation(spark, rows, annual_rate, as_of):
    monthly_interest = Counter()
    for balances in compute_daily_balances(rows, as_of).values():
        accrued = 0.0
        for day, balance in balances.items():
            interest = (max(balance, 0) + accrued) * annual_rate / 365
            accrued += interest
            monthly_interest[f"{day:%Y-%m}"] += interest
    ledger = frame(spark, LEDGER, rows)
    assert_same_rows(
        calendar_allocation.interest_compound(ledger, annual_rate, as_of=as_of),
        [(month, round(total, 2)) for month, total in monthly_interest.items()],
    )


@few_examples
@given(rows=ledgers, annual_rate=st.sampled_from([0.06, 3.65]), as_of=cutoff_dates)
@example(rows=EDGE_CASE_LEDGER, annual_rate=0.06, as_of=None)
def test_compound_interest_savings_balances(spark, rows, annual_rate, as_of):
    expected = []
    for customer, net_flows in compute_daily_net_flows(rows, as_of).items():
        balance, monthly_interest, closing_balances = 0.0, Counter(), {}
        for day, net_flow in net_flows.items():
            interest = max(balance + net_flow, 0.0) * annual_rate / 365
            balance += net_flow + interest
            monthly_interest[f"{day:%Y-%m}"] += interest
            closing_balances[f"{day:%Y-%m}"] = balance
        expected += [
            (customer, month, monthly_interest[month], closing_balances[month])
            for month in closing_balances
        ]
    ledger = frame(spark, LEDGER, rows)
    assert_same_rows(
        savings.savings_compound_balance(ledger, annual_rate, as_of=as_of), expected
    )


@few_examples
@given(rows=ledgers, as_of=cutoff_dates)
def test_comparison_is_consistent_with_individual_policies(spark, rows, as_of):
    ledger = frame(spark, LEDGER, rows)
    comparison = calendar_allocation.allocation_comparison(ledger, as_of).collect()
    allocations = {(row.txn_month, row.policy): row.data_needed for row in comparison}
    month_end_rows = calendar_allocation.allocation_month_end(ledger, as_of).collect()
    assert len(allocations) == 5 * len(month_end_rows)
    for month, data_needed in month_end_rows:
        assert allocations[month, "allocation_month_end"] == data_needed
        assert (
            allocations[month, "interest_compound"]
            >= allocations[month, "interest_simple"]
        )


@few_examples
@given(rows=node_history_strategy)
def test_merge_node_stays_preserves_coverage_and_is_idempotent(spark, rows):
    def expand_to_days(stays):
        return {
            (*stay[:3], day) for stay in stays for day in date_range(stay[3], stay[4])
        }

    merged = history.merged_node_stays(frame(spark, STAYS, rows))
    assert expand_to_days(merged.collect()) == expand_to_days(rows)
    assert_same_rows(history.merged_node_stays(merged), merged)
