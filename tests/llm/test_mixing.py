"""Tests for hierarchical token budgets (hand-computed) and the sampling that fills them."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyvault.llm.mixing import Level, allocate_leaf_budgets, mix_sources
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    preserves_clashing_columns,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    create_df,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"
TREE = [
    Level("domain", {"web": 3, "books": 1}, default=0),
    Level("lang", {"en": 2}),
    Level("source"),
]
LEAVES = {
    ("web", "en", "a"): 1_000,
    ("web", "en", "b"): 25,
    ("web", None, "c"): 100,
    ("books", "en", "d"): 2_000,
    ("junk", "en", "e"): 500,
}


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        pytest.param(120, [30, 30, 30, 30, 0], id="by weight alone"),
        pytest.param(
            400, [150, 50, 100, 100, 0], id="a source's shortage stays in its language"
        ),
        pytest.param(
            1_200, [650, 50, 200, 300, 0], id="a language's stays in its domain"
        ),
        pytest.param(
            4_000, [2_000, 50, 200, 1_750, 0], id="a spent domain's goes to the others"
        ),
        pytest.param(9_000, [2_000, 50, 200, 4_000, 0], id="everything is spent"),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(spark, total, budgets):
    leaves_df = create_df(spark, LEAVES.items(), "path array<string>, tokens long")
    rows = allocate_leaf_budgets(leaves_df, TREE, total, max_epochs=2).collect()
    assert {tuple(row.path): row.budget for row in rows} == dict(zip(LEAVES, budgets))


def reference_prefix(
    sizes: dict[int, int], budget: int, seed: int
) -> list[tuple[int, int]]:
    def hash_int(value, n_bytes, hash_seed=42):
        return xxhash.xxh64_intdigest(value.to_bytes(n_bytes, "little"), hash_seed)

    def sort_key(epoch, doc_id):
        return (
            hash_int(hash_int(doc_id, 8), 8, hash_int(epoch, 8, hash_int(seed, 4)))
            ^ 2**63
        )

    selected, used_tokens = [], 0
    for epoch, _, doc_id in sorted(
        (e, sort_key(e, n), n) for e in range(3) for n in sizes
    ):
        if used_tokens + sizes[doc_id] / 2 > budget:
            break
        selected.append((doc_id, epoch))
        used_tokens += sizes[doc_id]
    return selected


@pytest.mark.parametrize("seed", [1, 2])
def test_selects_prefix_of_seeded_epoch_order_per_leaf(spark, staged_plans, seed):
    rng = random.Random(0)
    large = {n: rng.randint(1, 40) for n in range(900)}
    small = {n: rng.randint(1, 40) for n in range(1_000, 1_080)}
    rows = [(n, generate_text(n, size), "large") for n, size in large.items()]
    rows += [(n, generate_text(n, size), "small") for n, size in small.items()]
    docs_df = create_df(spark, rows, SCHEMA).repartition(seed + 2)
    levels = [Level("source", {"large": 3, "small": 2})]
    mixture_df = mix_sources(docs_df, levels, 10_000, seed=seed)
    expected = reference_prefix(large, 6_000, seed) + reference_prefix(
        small, 4_000, seed
    )
    assert_same_rows(mixture_df.select("doc_id", "epoch"), expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    plans = [*staged_plans, get_physical_plan(mixture_df)]
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_samples_edge_case_rows_once_per_epoch(spark):
    docs = [(doc_id, text, None) for doc_id, text in make_edge_case_documents()]
    n_words = sum(len((text or "").encode().split()) for _, text, _ in docs)
    df = with_clashing_columns(create_df(spark, docs, SCHEMA)).withColumn(
        "epoch", F.lit("old")
    )
    rows = mix_sources(df, [Level("source")], 2 * n_words).collect()
    expected = [(*doc, epoch) for doc in docs for epoch in (0, 1)]
    assert Counter((r.doc_id, r.text, r.source, r.epoch) for r in rows) == Counter(
        expected
    )
    assert preserves_clashing_columns(rows)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(create_df(spark, [], SCHEMA), [Level("source")]).count() == 0
    with pytest.raises(ValueError, match="not negative"):
        Level("source", {"a": -1})
