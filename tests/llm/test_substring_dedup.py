"""Tests for bucket-pointer refinement and substring dedup against brute-force window counts."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyvault.llm.bucket_pointers import bucket_pointers
from tallyvault.llm.substring_dedup import MAX_BUCKET_BYTES, dedup_substrings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    create_df,
    with_clashing_columns,
)


def reference_removal(docs, size):
    """Yield the ID, removed spans and retained bytes of each document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        data[i : i + size] for data in texts for i in range(len(data) - size + 1)
    )
    for (doc_id, _), data in zip(docs, texts):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if counts[data[i : i + size]] > 1:
                duplicate_mask[i : i + size] = b"x" * size
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )


def assert_matches_reference(rows, docs, size):
    actual = [
        (row.doc_id, [*map(tuple, row.removed_spans)], bytes(row.kept_bytes))
        for row in rows
    ]
    assert_same_rows(actual, reference_removal(docs, size))


@settings(deadline=None)
@given(st.text("ab\x00", max_size=120), st.integers(1, 40))
def test_buckets_group_equal_prefixes_in_sorted_order(text, depth):
    data = (text * 2).encode()
    pointers = bucket_pointers(data, depth)
    ranked = sorted(
        (data[i : i + depth], pointers[i]) for i in range(len(data) - depth + 1)
    )
    for (prefix, bucket), (next_prefix, next_bucket) in zip(ranked, ranked[1:]):
        assert bucket == next_bucket if prefix == next_prefix else bucket < next_bucket


@pytest.mark.parametrize("max_bucket_bytes", [MAX_BUCKET_BYTES, 700])
def test_handles_duplicates_shared_passages_overlaps_and_edge_cases(
    spark, max_bucket_bytes
):
    passage = generate_text(1, 90)
    ascii_text = generate_text(2, 60).replace("é", "e")
    docs = [
        (n, f"{generate_text(100 + n, 40)} {passage} {generate_text(200 + n, n)}")
        for n in range(25)
    ]
    docs += [
        (30, f"<{ascii_text[:200]}>"),
        (31, f"[{ascii_text[:200]}]"),
        (32, f"({ascii_text[:199]})"),
        (33, ascii_text[:100]),
        (34, ascii_text[100:200]),
        (35, "a" * 200),
        (36, "b" * 201),
        (37, "é€" * 20_000),
        (38, f"{generate_text(3, 50)} and again {generate_text(3, 50)}"),
        (39, generate_text(9004, 30_000)[30_000:36_000]),
        *make_edge_case_documents(),
    ]
    docs_df = with_clashing_columns(create_df(spark, docs))
    rows = dedup_substrings(docs_df, 200, max_bucket_bytes).collect()
    assert_matches_reference(rows, docs, 200)
    text_by_id = {row.doc_id: row.kept_text for row in rows}
    assert [text_by_id[n] for n in (30, 32, 35, 36, 9006)] == [
        "<>",
        docs[27][1],
        "a" * 200,
        "",
        "",
    ]
    assert preserves_clashing_columns(rows)


@pytest.mark.parametrize("size", [5, 17])
def test_short_windows_over_a_small_alphabet(spark, size):
    rng = random.Random(size)
    alphabet = "abcdefgh" if size == 5 else "aé"
    docs = [(n, "".join(rng.choices(alphabet, k=rng.randrange(80)))) for n in range(40)]
    assert_matches_reference(
        dedup_substrings(create_df(spark, docs), size).collect(), docs, size
    )


def test_handles_empty_input(spark):
    assert dedup_substrings(create_df(spark, [])).count() == 0
