"""Tests for joining findings: equivalence of join strategies and prefilter selectivity."""

import pytest

from tallyvault.llm import findings
from tallyvault.llm.decontamination import find_contamination
from tallyvault.llm.licenses import scan_licenses
from tallyvault.llm.rows import doc_key, keyed_texts
from tallyvault.llm.simhash import drop_near_duplicates
from tallyvault.operators import skew
from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, generate_text, create_df


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_rows", "sieve_words"), [(100, 100), (0, 2), (0, 1)]
)
def test_join_strategies_match_plain_join(
    spark, monkeypatch, how, broadcast_rows, sieve_words
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(findings, "SIEVE_WORDS", sieve_words)
    docs = [(n, generate_text(n, 3)) for n in range(200)] + make_edge_case_documents(
        long_words=10
    )
    flagged_docs = [
        *docs[:40],
        (None, None),
        (9006, generate_text(9006, 70)),
        (9007, generate_text(9007, 70)),
    ]
    docs_df = keyed_texts(create_df(spark, docs))
    findings_df = create_df(spark, flagged_docs).select(doc_key(), "doc_id")
    actual = findings.join_findings(docs_df, findings_df, 43, how)
    expected = docs_df.join(findings_df, "doc", how)
    flat_cols = ["doc.*", *expected.columns[1:]]
    assert actual.columns == expected.columns
    assert_same_rows(
        actual.select(flat_cols).collect(), expected.select(flat_cols).collect()
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(findings, "SIEVE_WORDS", 100)
    docs_df = keyed_texts(spark.range(50_000).selectExpr("id AS doc_id", "'' AS text"))
    candidates_df, excluded_df = findings.prefilter_by_findings(
        docs_df, docs_df.filter("doc.doc_id < 1000")
    )
    assert excluded_df.filter("doc.doc_id < 1000").isEmpty()
    assert 50_000 - excluded_df.count() == candidates_df.count() < 5_000


def test_operators_with_findings_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    item = generate_text(1, 12)
    contaminated_text = f"{generate_text(2, 20)} {item}"
    docs_df = create_df(
        spark,
        [
            (1, contaminated_text),
            (2, contaminated_text),
            (3, "The MIT License"),
            (4, None),
        ],
    )
    benchmark = create_df(spark, [(7, item)], "item_id long, text string")
    leaks = find_contamination(docs_df, benchmark).selectExpr("doc_id", "size(leaks)")
    assert_same_rows(leaks, [(1, 1), (2, 1), (3, 0), (4, 0)])
    license_flags = scan_licenses(docs_df).selectExpr("doc_id", "size(licenses) > 0")
    assert_same_rows(license_flags, [(1, False), (2, False), (3, True), (4, False)])
    assert_same_rows(drop_near_duplicates(docs_df).select("doc_id"), [(1,), (3,), (4,)])
