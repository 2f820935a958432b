"""End-to-end tests that run the jobs on sample tables and check against reference results."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyvault.llm import jobs
from tallyvault.llm.__main__ import main
from tallyvault.llm.recipe import MIXTURE, is_held_out
from tallyvault.llm.tables import read_text_table
from tallyvault.sources.tables import create_table
from tests.compare import assert_same_rows
from tests.llm.test_simhash import reference_groups
from tests.llm.test_substring_dedup import reference_removal


def read_stored_rows(data_dir, name, *columns) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def documents(small_dir):
    return read_stored_rows(small_dir, "documents", "doc_id", "text")


def test_line_dedup_keeps_distinct_lines_and_removes_long_duplicates(
    spark, small_dir, documents
):
    rows = jobs.deduplicated_lines(spark, small_dir).collect()
    line_counts = Counter(
        line.strip() for row in rows for line in row.text.split("\n") if line.strip()
    )
    assert set(line_counts) == {
        line.strip() for _, text in documents for line in text.split("\n")
    } - {""}
    assert all(count == 1 for line, count in line_counts.items() if len(line) >= 50)


def test_license_base_metrics_match_reference(spark, small_dir, documents):
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    expected = []
    for doc_id, text in documents:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            pos: label
            for phrase, label in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *match_bounds, labels))
    rows = jobs.license_findings(spark, small_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert any(row.n_base for row in rows) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")} for row in rows
    )


def test_quality_verdicts_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.sql(jobs.QUALITY_VERDICTS_SQL)
        result = jobs.quality_verdicts(spark, medium_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_toxicity_f1_on_held_out_labels(spark, medium_dir):
    labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion = Counter((labels[row.doc_id], row.predicted) for row in held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, small_dir, tmp_path):
    docs, labels = (
        read_text_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    docs_without_metadata = docs.withColumns(
        dict.fromkeys(("lang", "source"), F.lit(""))
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    create_table(docs_without_metadata.repartition(3), tmp_path, "documents")
    create_table(labels.withColumn("toxic", flipped_label), tmp_path, "labels")
    assert_same_rows(
        *(jobs.toxicity_scores(spark, folder) for folder in (tmp_path, small_dir))
    )


def test_substring_dedup_digest_matches_reference(spark, small_dir, documents):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, spans, deduped), (_, text) in zip(
            reference_removal(documents, 200), documents
        )
        for size in [len(text.encode())]
    ]
    assert_same_rows(jobs.deduplicated_substrings(spark, small_dir), expected)


def test_mixture_matches_domain_weights(spark, medium_dir):
    mixture = jobs.source_mixture(spark, medium_dir)
    token_counts = dict(mixture.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(MIXTURE[0].weights, abs=0.02)


def test_conversations_without_quotes_preserve_turn_order(spark, small_dir):
    expected = {}
    turns = sorted(
        read_stored_rows(small_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    for conv_id, _, role, text in turns:
        expected[conv_id] = expected.get(conv_id, "") + f"<|{role}|>\n{text}\n<|end|>\n"
    transcripts = jobs.chat_transcripts(spark, small_dir)
    assert_same_rows(transcripts.select("conv_id", "text"), expected.items())


def test_near_duplicates_with_hexadecimal_fingerprints(spark, small_dir, documents):
    expected = [
        (doc_id, f"{simhash:016x}", group_id)
        for doc_id, simhash, group_id in reference_groups(documents)
    ]
    assert_same_rows(jobs.near_duplicates(spark, small_dir), expected)


def test_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        text.lower() for (text,) in read_stored_rows(medium_dir, "benchmark", "text")
    ]
    texts = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(map(text.lower().__contains__, items))) for doc_id, text in texts
    ]
    result = jobs.benchmark_leaks(spark, medium_dir)
    assert_same_rows(result.select("doc_id", "contaminated"), expected)
    assert any(is_contaminated for _, is_contaminated in expected)


def test_cli_writes_output_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    argv = ["url_verdicts", "--input", small_dir, "--output", str(tmp_path)]
    main(argv)
    output_rows = read_stored_rows(tmp_path, "url_verdicts", "page_id")
    assert_same_rows(output_rows, read_stored_rows(small_dir, "pages", "page_id"))
    with pytest.raises(SystemExit):
        main(argv)
