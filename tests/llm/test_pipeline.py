"""Tests for each corpus pipeline stage. All documents and insults are synthetic test data."""

import pytest

import corpus_pipeline
from tallyvault.sources.folders import stage
from tests.llm.corpus import (
    preserves_clashing_columns,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    create_df,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(800, 15)
FOOTER = generate_text(801, 60)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(n, int(n % 5 == 0)) for n in range(100)]
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = create_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    texts = [
        (n, generate_text(n, 40) + (" stupid idiot" if n % 5 == 0 else ""))
        for n in range(100)
    ]
    texts += [
        (200, f"{generate_text(200, 40)} $tup1d 1d10t"),
        (210, f"{generate_text(210, 40)}\n{FOOTER}"),
        (211, f"{generate_text(211, 40)}\n{FOOTER}"),
        (212, generate_text(1, 40)),
        (220, generate_text(220, 2_000)),
        (221, f"{generate_text(220, 2_000)} more"),
        (230, f"{generate_text(230, 40)} {ITEM} {generate_text(231, 40)}"),
        *make_edge_case_documents(),
    ]
    sources = {n: "src12" if n in range(100) else "src1" for n, _ in texts}
    rows = [
        (n, text, "en", sources[n], len(text)) if text else (n, text)
        for n, text in texts
    ]
    docs_df = with_clashing_columns(create_df(spark, rows, SCHEMA))
    dtypes = docs_df.dtypes
    ids = {n for n, _ in texts}
    removed_by_stage = []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        result = run_stage(spark, docs_df, folder)
        assert (
            result.dtypes == dtypes
            and get_physical_plan(result).count("ArrowEvalPython") <= 1
        )
        docs_df = stage(result)
        retained_rows = docs_df.collect()
        removed_by_stage.append(ids - (ids := {row.doc_id for row in retained_rows}))

    assert removed_by_stage == [
        {*range(0, 100, 5), 200},
        {212},
        {221, 9002, 9003},
        {230},
    ]
    by_id = {row.doc_id: row for row in retained_rows}
    assert (by_id[211].text, by_id[211].n_chars) == (
        generate_text(211, 40),
        len(generate_text(211, 40)),
    )
    assert by_id[210].text.endswith(FOOTER) and by_id[9001].text is None
    mixture = corpus_pipeline.mix(spark, docs_df, folder).collect()
    assert {row.doc_id for row in mixture} <= ids and max(
        row.epoch for row in mixture
    ) > 0
    assert preserves_clashing_columns(retained_rows + mixture)


def test_handles_empty_corpus(spark, folder):
    create_df(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    mixture_df = corpus_pipeline.run(spark, folder)
    assert mixture_df.columns[-2:] == ["domain", "epoch"] and mixture_df.count() == 0
