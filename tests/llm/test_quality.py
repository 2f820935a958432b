"""Tests for document quality rules and host blocking, using hand-computed cases."""

from statistics import mean, variance

import pytest

from tallyvault.llm.quality import (
    METRIC_COLUMNS,
    PRIOR_STRENGTHS,
    host_failure_rates,
    evaluate_quality,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    create_df,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


def test_quality_metrics_rules_and_edge_cases(spark):
    clean, noisy = generate_text(1, 60), "a b c a b c d\n\n#é> X\n\n#é> X\n #é> X"
    cases = {
        noisy: ["too_short", "repetitive", "symbols", "word_length"],
        clean: [],
        generate_text(1, 49): ["too_short"],
        f"{clean} {clean}": ["repetitive"],
        clean.replace(" ", " | "): ["symbols"],
        clean + "\nx\ny\nx\nx\ny\nx\ny\ny": ["duplicate_lines"],
        clean.upper(): ["capitals"],
        clean.replace(" ", "averyveryverylongword "): ["word_length"],
    }
    docs = [
        (n, text, None) for n, text in [*enumerate(cases), *make_edge_case_documents()]
    ]
    rows = evaluate_quality(
        with_clashing_columns(create_df(spark, docs, SCHEMA))
    ).collect()
    by_id = {row.doc_id: row for row in rows}
    assert [by_id[0][name] for name in METRIC_COLUMNS] == [13, 19, 6, 1, 12, 4, 3]
    assert [by_id[n].failed_rules for n in range(len(cases))] == list(cases.values())
    assert [by_id[n].failed_rules for n in (9001, 9002, 9003, 9004)] == [
        ["too_short"]
    ] * 3 + [[]]
    assert all(
        row.host_failure_rate is None and row.kept == (not row.failed_rules)
        for row in rows
    )
    assert len(rows) == len(docs)


@pytest.mark.parametrize(("sites", "is_floored"), [(5, True), (80, False)])
def test_blocks_host_only_with_sufficient_evidence(spark, sites, is_floored):
    hosts = {"spam": (40, 50), "unlucky": (2, 3)}
    hosts |= {f"site{n}": (1 + n % 3, 20) for n in range(sites)}
    docs = [
        (n, "bad" if n < failures else generate_text(n, 60), host)
        for host, (failures, n_docs) in hosts.items()
        for n in range(n_docs)
    ]
    quality_df = evaluate_quality(create_df(spark, docs, SCHEMA))
    rows = quality_df.collect()

    rates = [failures / n_docs for failures, n_docs in hosts.values()]
    prior_mean = mean(rates)
    noise = mean(1 / n_docs for _, n_docs in hosts.values())
    fitted = (1 - noise) / (
        variance(rates) / (prior_mean * (1 - prior_mean)) - noise
    ) - 1
    strength = PRIOR_STRENGTHS[0] if is_floored else fitted
    smoothed = {
        host: (k + prior_mean * strength) / (n + strength)
        for host, (k, n) in hosts.items()
    }
    assert {row.host: row.host_failure_rate for row in rows} == pytest.approx(smoothed)
    assert {row.host for row in rows if row.host_blocked} == {"spam"}
    assert {row.host for row in rows if row.kept} == set(hosts) - {"spam"}

    spam_rates_df = host_failure_rates(quality_df).filter("host = 'spam'")
    by_rule = {row.rule: row.rate for row in spam_rates_df.collect()}
    assert (by_rule["too_short"], by_rule["symbols"]) == (
        pytest.approx(smoothed["spam"]),
        0,
    )


def test_handles_single_host_and_empty_input(spark):
    row = evaluate_quality(
        create_df(spark, [(1, generate_text(1, 60), "only")], SCHEMA)
    ).first()
    assert (row.host_failure_rate, row.kept) == (0, True)
    assert evaluate_quality(create_df(spark, [], SCHEMA)).count() == 0
