"""Tests for benchmark decontamination: fingerprints, index recall and leak detection."""

import math
import random
from itertools import product

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyvault.llm import decontamination
from tallyvault.llm.decontamination import (
    find_contamination,
    find_simhash_candidates,
    window_fingerprints,
)
from tallyvault.llm.workspace import Workspace
from tallyvault.operators import skew
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    WORDS,
    preserves_clashing_columns,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    create_df,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_windows(words, size, stride) -> list[tuple[int, int]]:
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    for pos, (word, next_word) in enumerate(zip(words, words[1:])):
        if len(word.encode()) <= 3:
            hashes[pos] = xxhash.xxh64_intdigest(next_word.encode(), hashes[pos])

    def compute_simhash(window) -> int:
        return sum(
            (2 * sum(h >> bit & 1 for h in window) > size) << bit for bit in range(64)
        )

    starts = range(0, len(words) - size + 1, stride)
    return [(start, compute_simhash(hashes[start : start + size])) for start in starts]


def test_window_fingerprints_match_reference_simhash(spark):
    texts = [
        generate_text(1, 90).split(),
        ["same"] * 70,
        "to be or not to be".split(),
        [],
    ]
    df = create_df(spark, enumerate(texts), "n long, words array<string>")
    actual = window_fingerprints(df, [1, 4, 64], stride=3).collect()
    assert_same_rows(
        [(row.n, row["size"], row.start, row.fingerprint % 2**64) for row in actual],
        [
            (n, size, *window)
            for n, words in enumerate(texts)
            for size in (1, 4, 64)
            for window in reference_windows(words, size, 3)
        ],
    )


@pytest.mark.parametrize(
    ("radius", "broadcast_rows"), [(3, 0), (7, 10**6), (10, 10**6)]
)
def test_index_finds_all_windows_within_hamming_radius(
    spark, monkeypatch, radius, broadcast_rows
):
    monkeypatch.setattr(decontamination, "INDEX_ROWS_PER_PASS", 1_000)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(radius)
    items = [generate_text(n, 20).split() for n in range(4)]
    edited = [
        [w if rng.random() > 0.1 else rng.choice(WORDS) for w in ws]
        for ws in items * 40
    ]
    texts = [["x"] * (n % 5) + words for n, words in enumerate(edited)]
    item_windows = [
        (n, *window)
        for n, words in enumerate(items)
        for window in reference_windows(words, 15, 1)
    ]
    distances = [
        ((doc, item, 20, start - offset), (doc_hash ^ item_hash).bit_count())
        for doc, words in enumerate(texts)
        for start, doc_hash in reference_windows(words, 15, 4)
        for item, offset, item_hash in item_windows
    ]
    with Workspace(spark) as workspace:
        candidates = find_simhash_candidates(
            create_df(spark, enumerate(map(" ".join, texts)), "doc long, text string"),
            create_df(spark, enumerate(items), "item long, words array<string>"),
            radius,
            workspace,
        ).collect()
    assert_same_rows(
        candidates, {pair for pair, distance in distances if distance <= radius}
    )
    assert {radius, radius + 1} <= {distance for _, distance in distances}


def test_detects_injected_items_without_false_positives(spark, staged_plans):
    short_item = generate_text(1, 15)
    long_item = generate_text(2, 68)
    huge_item = generate_text(3, 300)
    question = generate_text(4, 12)
    instruction = generate_text(5, 12)
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (None, huge_item),
        (4, "too few words"),
        (5, None),
    ]
    items += [
        (6, ""),
        (7, f"{instruction}\n{question}\nyes"),
        (8, f"{instruction}\n{generate_text(6, 9)}"),
    ]
    edited = long_item.split()
    edited[30] = "changed"
    docs = [
        *[
            (
                n,
                f"{generate_text(50 + n, n)} {short_item} {generate_text(60 + n, 3 * n)}",
            )
            for n in range(5)
        ],
        (10, f"{generate_text(70, 33)}\n{long_item.upper().replace(' ', ', ')}!"),
        (11, f"{generate_text(71, 20)} {' '.join(edited)} {generate_text(72, 20)}"),
        (12, f"{generate_text(73, 20_000)} {huge_item} {short_item}"),
        (13, f"Quiz: {question}?"),
        (14, f"{instruction} {question} yes"),
        (19, f"{instruction} {generate_text(76, 30)} {generate_text(6, 9)}"),
        (
            20,
            f"{generate_text(74, 20)} {' '.join(long_item.split()[:40])} {generate_text(75, 40)}",
        ),
        (21, " ".join(sorted(long_item.split()))),
        (22, "too few words"),
        *make_edge_case_documents(),
    ]
    benchmark = create_df(spark, items, ITEM_SCHEMA)
    result = find_contamination(
        with_clashing_columns(create_df(spark, docs)), benchmark
    )
    rows = result.collect()
    assert len(rows) == len(docs) and preserves_clashing_columns(rows)
    assert_same_rows(
        [(row.doc_id, *leak) for row in rows for leak in row.leaks],
        [
            *[(n, 1, n, 15, 1.0) for n in range(5)],
            (10, 2, 33, 68, 1.0),
            (11, 2, 20, 68, 59 / 64),
            (12, None, 20_000, 300, 1.0),
            (12, 1, 20_300, 15, 1.0),
            (13, 7, 1, 12, 1.0),
            (14, 7, 0, 25, 1.0),
        ],
    )
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*staged_plans, get_physical_plan(result)]
    )


def test_detects_all_edited_copies_meeting_similarity_threshold(spark):
    # The edits are synthetic. A single-word edit preserves at least 20 of an item's 25 shingles.
    items = [generate_text(n, 29).split() for n in range(12)]
    edits = [(["changed"], 1), (["two", "more"], 0), ([], 1), (["both", "changed"], 2)]
    docs, expected = [], []
    for (n, words), pos, (inserted, n_deleted) in product(
        enumerate(items), range(29), edits
    ):
        text = ["x"] * (pos % 7) + words[:pos] + inserted + words[pos + n_deleted :]
        shingles = [text[start : start + 5] for start in range(len(text))]
        n_shared = sum(words[start : start + 5] in shingles for start in range(25))
        if n_shared >= 20:
            expected.append((len(docs), n, n_shared / 25))
        docs.append((len(docs), " ".join(text)))
    benchmark = create_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    leaks = find_contamination(create_df(spark, docs), benchmark).select(
        "doc_id", F.inline("leaks")
    )
    assert_same_rows(leaks.drop("start", "length").collect(), expected)
    assert (
        len(expected) < len(docs)
        and min(similarity for *_, similarity in expected) == 0.8
    )


def test_downweights_shingles_shared_by_many_items(spark):
    preamble = generate_text(1, 13)
    items = [(n, f"{preamble} question{n} answer{n}") for n in range(30)] + [
        (30, generate_text(2, 5))
    ]
    docs = [
        (1, f"{preamble} and so on"),
        (2, items[7][1]),
        (3, f"so {generate_text(2, 5)}"),
    ]
    result = find_contamination(
        create_df(spark, docs), create_df(spark, items, ITEM_SCHEMA), min_similarity=0.4
    )
    leaks = result.select("doc_id", F.inline("leaks")).drop("start", "length").collect()
    shared_weight = 9 * math.log1p(31 / 30)
    unique_weight = 2 * math.log1p(31)
    similarity = round(shared_weight / (shared_weight + unique_weight), 9)
    expected = [
        (doc, n, 1.0 if (doc, n) == (2, 7) else similarity)
        for doc in (1, 2)
        for n in range(30)
    ]
    assert_same_rows(leaks, [*expected, (3, 30, 1.0)])
    assert similarity < 0.5


def test_handles_empty_inputs(spark):
    one_row = [(1, generate_text(1, 9))]
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, one_row, ITEM_SCHEMA)
        ).count()
        == 0
    )
    result = find_contamination(
        create_df(spark, one_row), create_df(spark, [], ITEM_SCHEMA)
    )
    assert [row.leaks for row in result.collect()] == [[]]
