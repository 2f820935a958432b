"""Small inputs with known results that can be checked by hand."""

from datetime import date

import pytest

from tallyvault.operators import (
    activity_allocation,
    activity_balances,
    calendar_allocation,
    calendar_balances,
    history,
    nodes,
    placement,
    reallocation,
)
from tallyvault.sources.schemas import REGIONS
from tests.compare import assert_same_rows, sort_rows
from tests.made_up import frame


def get_last_column(df) -> list:
    return [row[-1] for row in sort_rows(df)]


class TestActivityBalances:
    @pytest.fixture
    def ledger(self, ledger_of):
        return ledger_of(
            [
                (1, "2020-01-02", "deposit", 312),
                (1, "2020-03-05", "purchase", 612),
                (1, "2020-03-17", "deposit", 324),
                (1, "2020-03-19", "purchase", 664),
                (2, "2020-01-03", "deposit", 549),
                (2, "2020-03-24", "deposit", 61),
                (3, "2020-01-27", "deposit", 144),
                (3, "2020-02-22", "purchase", 965),
                (3, "2020-03-05", "withdrawal", 213),
                (3, "2020-03-19", "withdrawal", 188),
                (3, "2020-04-12", "deposit", 493),
            ]
        )

    def test_closing_balances(self, ledger):
        closing_df = activity_balances.monthly_closing_balance(ledger)
        assert get_last_column(closing_df) == [
            312,
            -640,
            549,
            610,
            144,
            -821,
            -1222,
            -729,
        ]

    def test_running_balances(self, ledger):
        balances = get_last_column(activity_balances.running_balance(ledger))
        assert balances == [
            312,
            -300,
            24,
            -640,
            549,
            610,
            144,
            -821,
            -1034,
            -1222,
            -729,
        ]

    def test_running_balance_stats(self, ledger):
        expected = [
            (1, -640, 312, -151.0),
            (2, 549, 610, 579.5),
            (3, -1222, 144, -732.4),
        ]
        assert sort_rows(activity_balances.running_balance_stats(ledger)) == expected

    def test_stats_use_end_of_day_balance_for_each_same_day_transaction(
        self, ledger_of
    ):
        ledger = ledger_of(
            [
                (5, "2020-01-15", "deposit", 974),
                (5, "2020-01-25", "deposit", 806),
                (5, "2020-01-31", "withdrawal", 826),
                (5, "2020-03-02", "purchase", 886),
                (5, "2020-03-19", "deposit", 718),
                (5, "2020-03-26", "withdrawal", 786),
                (5, "2020-03-27", "deposit", 412),
                (5, "2020-03-27", "withdrawal", 700),
                (5, "2020-03-29", "purchase", 852),
                (5, "2020-03-31", "purchase", 783),
                (5, "2020-04-02", "withdrawal", 490),
            ]
        )
        assert activity_balances.running_balance_stats(ledger).first() == (
            5,
            -2413,
            1780,
            -135.5,
        )


class TestActivityVsCalendarRules:
    @pytest.fixture
    def ledger(self, ledger_of):
        return ledger_of(
            [
                (1, "2024-01-05", "deposit", 100),
                (1, "2024-01-20", "deposit", 100),  # duplicate amount in the same month
                (1, "2024-03-10", "purchase", 50),  # no transactions in February
                (2, "2024-01-10", "deposit", 200),
                (2, "2024-01-10", "withdrawal", 300),  # same day as the deposit
                (2, "2024-02-29", "purchase", 100),  # doubles an overdraft
                (3, "2024-01-31", "deposit", 1000),
                (3, "2024-02-01", "deposit", 50),  # exactly 5% growth
                (3, "2024-03-01", "fee", 10),  # unknown transaction type
                (4, "2024-01-02", "deposit", 0),
                (4, "2024-02-02", "deposit", 40),  # growth from zero
                (4, "2024-03-15", "deposit", 20),
            ]
        )

    @pytest.mark.parametrize(
        ("operator", "expected"),
        [
            (activity_allocation.allocation_previous_month, [1100, 1000, 190]),
            (activity_allocation.allocation_average, [275.0, 333.33, 63.33]),
            (activity_allocation.allocation_realtime, [1300, 1090, 1270]),
            (activity_allocation.allocation_interest, [0.21, 0.18, 0.21]),
            (activity_balances.balance_growth_share, [75.0]),
            (activity_balances.running_balance_stats, [150.0, -133.3, 1036.7, 33.3]),
            (
                activity_balances.monthly_closing_balance,
                [100, 50, -100, -200, 1000, 1050, 1040, 0, 40, 60],
            ),
            (calendar_allocation.allocation_month_end, [0, 1200, 1290]),
            (calendar_allocation.allocation_trailing_average, [0.0, 163.33, 1285.67]),
            (calendar_allocation.allocation_peak, [1200, 1290, 1280]),
            (calendar_allocation.interest_simple, [0.81, 6.14, 6.40]),
            (calendar_allocation.interest_compound, [0.81, 6.16, 6.45]),
            (calendar_balances.true_growth_share, [25.0]),
            (
                calendar_balances.calendar_month_balance,
                [200, 200, 150, -100, -200, -200, 1000, 1050, 1040, 0, 40, 60],
            ),
            (
                calendar_balances.sequenced_running_balance,
                [100, 200, 150, 200, -100, -200, 1000, 1050, 1040, 0, 40, 60],
            ),
        ],
    )
    def test_operator_returns_expected_values(self, ledger, operator, expected):
        assert get_last_column(operator(ledger)) == expected

    def test_amount_deduplication_can_be_disabled(self, ledger):
        closing_df = activity_balances.monthly_closing_balance(
            ledger, collapse_equal=False
        )
        assert get_last_column(closing_df)[:2] == [200, 150]

    def test_thresholds_and_rates_are_configurable(self, ledger):
        assert get_last_column(activity_balances.balance_growth_share(ledger, 5.1)) == [
            50.0
        ]
        assert get_last_column(calendar_balances.true_growth_share(ledger, 4.9)) == [
            50.0
        ]
        interest_df = activity_allocation.allocation_interest(
            ledger, annual_rate=0.36, days=360
        )
        assert get_last_column(interest_df) == [1.3, 1.09, 1.27]

    def test_allocations_are_sorted_by_month_nulls_first(self, ledger, ledger_of):
        ledger_with_null_date = ledger.unionByName(ledger_of([(1, None, "deposit", 1)]))
        rows = activity_allocation.allocation_realtime(ledger_with_null_date).collect()
        assert [row.txn_month for row in rows] == [
            None,
            "2024-01",
            "2024-02",
            "2024-03",
        ]

    def test_open_overdraft_period_extends_to_final_month_end(self, ledger):
        expected_period = (2, date(2024, 1, 10), date(2024, 3, 31), 82, -200, True)
        assert sort_rows(calendar_balances.overdraft_spells(ledger)) == [
            expected_period
        ]


class TestNodeAssignments:
    @pytest.fixture
    def regions(self, spark):
        return frame(spark, REGIONS, [(1, "North"), (2, "South"), (3, "West")])

    @pytest.fixture
    def stays(self, stays_of):
        return stays_of(
            [
                (1, 1, 1, "2024-01-01", "2024-01-02"),
                (
                    1,
                    1,
                    1,
                    "2024-01-03",
                    "2024-01-05",
                ),  # consecutive assignment to the same node
                (1, 1, 2, "2024-01-06", "2024-01-09"),
                (1, 1, 3, "2024-01-10", "2024-01-14"),
                (1, 1, 3, "2024-01-15", "9999-12-31"),
                (
                    2,
                    2,
                    1,
                    "2024-01-01",
                    "2024-01-01",
                ),  # single-day assignment, duration 0
                (2, 2, 2, "2024-01-02", None),
                (
                    3,
                    9,
                    4,
                    "2024-01-01",
                    "2024-01-11",
                ),  # region missing from the lookup table
            ]
        )

    def test_node_assignment_and_customer_counts(self, stays, regions):
        assert get_last_column(nodes.node_count(stays)) == [4]
        assert nodes.assignments_by_region(stays, regions).collect() == [
            (1, "North", 5),
            (2, "South", 2),
        ]
        assert get_last_column(nodes.customers_by_region(stays, regions)) == [1, 1]
        assert get_last_column(
            nodes.count_distinct_nodes_by_region(stays, regions)
        ) == [3, 2]

    def test_assignment_duration_stats(self, stays, regions):
        assert get_last_column(nodes.avg_reallocation_days(stays)) == [3.33]
        percentiles = sort_rows(nodes.reallocation_percentiles(stays, regions))
        assert percentiles == [(1, "North", 2, 3, 3), (2, "South", 0, 0, 0)]

    def test_merges_consecutive_assignments_to_same_node(self, stays, regions):
        assert history.merged_node_stays(stays).count() == 6
        north_stats = sort_rows(nodes.compute_node_tenure_stats(stays, regions))[0]
        assert north_stats == (1, "North", 3.5, 3.5, 3.8, 3.95)

    def test_projected_load_converges_to_absorbing_nodes(self, stays_of):
        assignments_df = stays_of(
            [
                (1, 1, 1, "2024-01-01", None),
                (1, 1, 2, "2024-01-02", None),
                (2, 1, 1, "2024-01-01", None),
                (2, 1, 1, "2024-01-02", None),
            ]
        )
        expected = [(1, 1, step, 0.5**step) for step in range(19)]
        expected += [(1, 2, step, 2 - 0.5**step) for step in range(19)]
        assert_same_rows(
            reallocation.project_node_load(assignments_df, steps=18), expected
        )

    def test_join_falls_back_to_older_assignment_after_newer_one_ends(
        self, stays_of, ledger_of
    ):
        assignments_df = stays_of(
            [
                (1, 1, 1, "2023-12-30", "2024-01-30"),
                (1, 1, 2, "2024-01-05", "2024-01-06"),
                (1, 1, 3, "2024-01-10", "2024-01-10"),
                (1, 1, 4, "2024-01-20", "2024-01-15"),
                (1, 1, 5, "2024-03-01", None),
            ]
        )
        days = [f"2024-01-{day:02}" for day in (4, 5, 6, 7, 10, 11, 17, 30, 31)] + [
            "9999-12-31"
        ]
        ledger = ledger_of([(1, day, "deposit", 1) for day in days])
        joined_df = placement.join_transactions_to_nodes(ledger, assignments_df).drop(
            "start_date"
        )
        assert get_last_column(joined_df) == [1, 2, 2, 1, 3, 1, 1, 1, None, 5]
