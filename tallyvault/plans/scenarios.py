"""What-if job that compares reports across scenario settings."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyvault.functions.money import daily_rate, to_fraction
from tallyvault.operators.scenarios import (
    Scenario,
    SettingError,
    stage_ledger_aggregates,
    evaluate_scenario,
)
from tallyvault.plans import sql
from tallyvault.sources.folders import Scratch
from tallyvault.sources.tables import read_ledger, replace_report

STANDARD_SCENARIOS = (
    Scenario("default"),
    Scenario("custom", rate=0.045, threshold=20, window=45, as_of=date(2024, 6, 15)),
)


def what_if_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scenario: str | None = None,
    rate: float | None = None,
    threshold: float | None = None,
    window: int | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the storage and growth reports for custom settings, alongside earlier scenarios.

    Omitted settings use their defaults. With no scenario or settings, ``STANDARD_SCENARIOS`` are
    run. Output is partitioned by scenario, with the settings on every row; a rerun overwrites only
    that scenario's partition. Returns the results of all scenarios in ``out_dir``.
    """
    overrides = {"rate": rate, "threshold": threshold, "window": window, "as_of": as_of}
    overrides = {name: value for name, value in overrides.items() if value is not None}
    if overrides and scenario is None:
        raise SettingError("settings need a scenario name to be stored under")
    scenarios = (
        STANDARD_SCENARIOS if scenario is None else [Scenario(scenario, **overrides)]
    )
    ledger_df = read_ledger(spark, data_dir)
    with Scratch(spark) as scratch:
        aggregates = stage_ledger_aggregates(ledger_df, scenarios, scratch)
        results_df = reduce(
            DataFrame.unionByName,
            [evaluate_scenario(ledger_df, terms, aggregates) for terms in scenarios],
        )
        partitioned_df = results_df.repartition("scenario")
        report_df = replace_report(
            partitioned_df, out_dir, "what_if_report", "scenario"
        )
    return report_df.select("scenario", "result_name", "txn_month", "figure")


def _build_scenario_sql(terms: Scenario) -> str:
    rate = daily_rate(terms.rate)
    threshold = to_fraction(terms.threshold) / 100
    end_date = f"DATE '{terms.as_of}'" if terms.as_of else sql.LAST_MONTH_END
    growth_share_sql = sql.round_quotient(
        "100 * count(DISTINCT customer_id) FILTER (grew)",
        "count(DISTINCT customer_id)",
        2,
    )

    def build_interest_sql(storage_expr: str) -> str:
        return sql.round_quotient(
            f"{rate.numerator} * sum({storage_expr})", str(rate.denominator), 2
        )

    return f"""(
WITH customer_transactions AS (
    FROM whole_ledger WHERE coalesce(txn_date <= DATE '{terms.as_of or date.max}', true)),
{sql.build_daily_balance_ctes(end_date)}, {sql.ACTIVE_MONTHS}, {sql.RUNNING},
grants AS (
    SELECT txn_month, lag(storage, 1, 0) OVER by_day AS closing_grant,
        greatest(0, sum(balance) OVER (
            by_day ROWS BETWEEN {terms.window} PRECEDING AND 1 PRECEDING)) AS window_grant
    FROM daily WINDOW by_day AS (PARTITION BY customer_id ORDER BY day)
    QUALIFY day = min(day) OVER (PARTITION BY customer_id, txn_month)),
bank_days AS (
    SELECT txn_month, day, sum(storage) AS held, list_reduce(
        list(sum(storage)::DOUBLE) OVER (ORDER BY day),
        lambda earned, kept: earned + (earned + kept) * {terms.rate} / 365, 0::DOUBLE) AS accrued
    FROM daily GROUP BY txn_month, day),
answers(result_name, txn_month, figure) AS (
    SELECT 'allocation_month_end', txn_month, sum(closing_grant)::DOUBLE FROM grants GROUP BY 2
    UNION ALL SELECT 'allocation_trailing_average', txn_month,
        {sql.round_quotient("sum(window_grant)", str(terms.window), 2)} FROM grants GROUP BY 2
    UNION ALL SELECT 'allocation_peak', txn_month, max(held) FROM bank_days GROUP BY 2
    UNION ALL SELECT 'interest_simple', txn_month, {build_interest_sql("held")} FROM bank_days GROUP BY 2
    UNION ALL SELECT 'interest_compound', txn_month,
        round(max(accrued) - lag(max(accrued), 1, 0) OVER (ORDER BY txn_month), 2)
        FROM bank_days GROUP BY 2
    UNION ALL SELECT 'allocation_interest', {sql.MONTH}, {build_interest_sql(sql.clamp_to_zero("running_total"))}
        FROM running GROUP BY 2
    UNION ALL SELECT 'balance_growth_share', NULL, {growth_share_sql} FROM (
        SELECT customer_id, previous_closing <> 0
            AND (closing - previous_closing) * sign(previous_closing) * {threshold.denominator}
                >= abs(previous_closing) * {threshold.numerator} AS grew
        FROM active_months)
    UNION ALL SELECT 'true_growth_share', NULL, {growth_share_sql} FROM (
        SELECT customer_id, lag(balance) OVER (PARTITION BY customer_id ORDER BY day) AS previous,
            previous <> 0 AND (balance - previous) * {threshold.denominator}
                > abs(previous) * {threshold.numerator} AS grew
        FROM daily WHERE day IN (last_day(day), {end_date})))
SELECT '{terms.scenario}' AS scenario, * FROM answers)"""


WHAT_IF_REPORT_SQL = (
    "WITH whole_ledger AS (FROM customer_transactions)"
    + " UNION ALL ".join(map(_build_scenario_sql, STANDARD_SCENARIOS))
)
