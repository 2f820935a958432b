"""Group assignment is balanced, random and reproducible; recommendations reflect the metrics."""

from collections import Counter
from itertools import pairwise

import pytest

from tallyvault.operators.experiment import (
    ScoringWeights,
    assign_experiment_groups,
    recommend_allocation_option,
)
from tallyvault.plans import experiment
from tallyvault.sources.schemas import ENROLMENTS, STAYS
from tallyvault.sources.tables import read_stays, read_table
from tests.compare import sort_rows
from tests.made_up import frame, write_tables


def test_assignment_is_stratified_random_and_reproducible(spark, medium_dir):
    stays = read_stays(spark, medium_dir)
    enrolments = read_table(spark, medium_dir, ENROLMENTS)
    assignments = sort_rows(assign_experiment_groups(stays, enrolments))

    enrolled_ids = {row.customer_id for row in enrolments.collect()}
    sorted_stays = sorted(
        stays.select("start_date", "region_id", "customer_id").dropna().collect()
    )
    unenrolled = {
        customer: region
        for _, region, customer in sorted_stays
        if customer not in enrolled_ids
    }
    assert [row[:2] for row in assignments] == sorted(unenrolled.items())

    group_sizes = Counter(row[1:] for row in assignments)
    for region in set(unenrolled.values()):
        counts = [group_sizes[region, option] for option in (1, 2, 3)]
        assert max(counts) - min(counts) <= 1
        assert sum(counts) == list(unenrolled.values()).count(region)

    by_region = sorted(assignments, key=lambda row: (row[1], row[0]))
    same_group = [
        prev[2] == curr[2] for prev, curr in pairwise(by_region) if prev[1] == curr[1]
    ]
    assert 0.15 < sum(same_group) / len(same_group) < 0.5

    assert (
        sort_rows(
            assign_experiment_groups(stays.union(stays).repartition(7), enrolments)
        )
        == assignments
    )
    assert sort_rows(assign_experiment_groups(stays, enrolments, seed=1)) != assignments


def test_later_assignment_is_balanced_and_excludes_enrolled_customers(spark, tmp_path):
    for num_customers, num_enrolled in ((31, 0), (32, 0), (33, 5)):
        tables = {
            STAYS: [
                (customer, 1, 1, "2024-01-01", None)
                for customer in range(num_customers)
            ],
            ENROLMENTS: [
                (customer, 1, "2024-02-01") for customer in range(num_enrolled)
            ],
        }
        data_dir = write_tables(tmp_path / str(num_customers), **tables)
        assignments = sort_rows(
            experiment.assign_experiment_groups(spark, data_dir, tmp_path / "out")
        )
        group_sizes = Counter(option for _, _, option in assignments).values()
        assert [row[0] for row in assignments] == list(
            range(num_enrolled, num_customers)
        )
        assert len(group_sizes) == 3 and max(group_sizes) - min(group_sizes) <= 1


class TestRecommendation:
    @pytest.fixture
    def groups(self, spark):
        return frame(
            spark, ENROLMENTS, [(n, n % 3 + 1, "2024-02-01") for n in range(30)]
        )

    def test_cost_metrics_for_single_account(self, spark, ledger_of):
        ledger = ledger_of(
            [(1, "2023-01-17", "deposit", 60), (1, "2023-02-15", "purchase", 60)]
        )
        ranking = recommend_allocation_option(ledger, frame(spark, ENROLMENTS, []))
        options = {row.option_no: row for row in ranking.collect()}
        demand = 60 * (15 + 14)
        assert [options[n].peak_capacity for n in (1, 2, 3)] == [60, 30, 60]
        assert [options[n].capacity_ratio * demand for n in (1, 2, 3)] == pytest.approx(
            [60 * 28, 30 * 28, 60 * 59]
        )
        assert [options[n].unmet_share * demand for n in (1, 2, 3)] == pytest.approx(
            [60 * 15, 60 * 15 + 30 * 14, 0]
        )
        jan_interest = 60 * 15 * 0.06 / 365
        feb_interest = 60 * 14 * 0.06 / 365
        assert (
            options[4].peak_capacity,
            options[4].unmet_share * demand,
        ) == pytest.approx(
            (jan_interest, demand - 15 * jan_interest - 14 * feb_interest)
        )
        assert sorted(row.rank_no for row in options.values()) == [1, 2, 3, 4]

    @pytest.mark.parametrize(
        ("weights", "best"),
        [
            (ScoringWeights(1, 0, 0), 4),
            (ScoringWeights(0, 1, 0), 3),
            (ScoringWeights(0, 0, 1), 2),
        ],
    )
    def test_weights_determine_top_ranked_option(
        self, ledger_of, groups, weights, best
    ):
        opening_deposits = [(n, "2024-01-20", "deposit", 100) for n in range(30)]
        later_deposits = [
            (n, "2024-02-10", "deposit", n // 3 + 50 * (n % 3 == 1)) for n in range(30)
        ]
        ranking = recommend_allocation_option(
            ledger_of(opening_deposits + later_deposits), groups, weights
        ).collect()
        assert (ranking[0].rank_no, ranking[0].option_no) == (1, best)
        assert {row.option_no for row in ranking if row.balance_lift} == {2}
