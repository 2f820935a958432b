"""Tests for SimHash grouping against bit-by-bit fingerprints and an all-pairs comparison."""

import random

import pytest
import xxhash

from tallyvault.llm.components import find_connected_components
from tallyvault.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tallyvault.llm.workspace import Workspace
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    create_df,
    with_clashing_columns,
)


def reference_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 4]), seed=42).intdigest() for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(fingerprints, radius) -> dict[int, set[int]]:
    groups = {fp: {fp} for fp in fingerprints}
    for a in groups:
        for b in groups:
            if ((a ^ b) % 2**64).bit_count() <= radius and b not in groups[a]:
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_groups(docs) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    groups = reference_components([fp for _, fp in fingerprints], 4)

    def min_doc_id(group):
        return min(
            (n for n, fp in fingerprints if fp in group and n is not None), default=None
        )

    return [(doc_id, fp, min_doc_id(groups[fp])) for doc_id, fp in fingerprints]


def make_near_duplicates() -> list[tuple]:
    base_text = generate_text(1, 1_500)
    return [
        *[(20 - n, f"{base_text} {generate_text(n, n)}") for n in range(8)],
        (30, generate_text(2, 80)),
        (31, generate_text(2, 80).replace("ba", "BA").replace(" ", "\n\t")),
        (32, "two words"),
        (33, generate_text(3, 80)),
        *make_edge_case_documents(long_words=40_000),
    ]


def test_fingerprints_and_groups_match_reference(spark):
    rows = near_duplicate_groups(
        with_clashing_columns(create_df(spark, make_near_duplicates()))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert_same_rows(actual, reference_groups(make_near_duplicates()))
    assert len({row.fingerprint for row in rows if row.component_id == 13}) > 1


def test_keeps_one_row_per_group(spark):
    rows = drop_near_duplicates(
        with_clashing_columns(create_df(spark, make_near_duplicates()))
    ).collect()
    expected_ids = [-(2**63), None, 13, 30, 32, 33, 9001, 9004, 9006, 9007, 9007]
    assert_same_rows(
        [(row.doc_id,) for row in rows], [(doc_id,) for doc_id in expected_ids]
    )
    assert preserves_clashing_columns(rows)


@pytest.mark.parametrize(
    ("radius", "tile_size", "shard_size"), [(4, 7, 10_000), (3, 4, 40)]
)
def test_tiling_and_sharding_preserve_connectivity(
    spark, radius, tile_size, shard_size
):
    rng = random.Random(radius)
    fingerprints = {0, 2**radius - 1, -1, -(2 ** (radius + 1))}
    for _ in range(120):
        fp = rng.getrandbits(64)
        for _ in range(rng.randint(1, 9)):
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(fp - 2**63)
    with Workspace(spark) as workspace:
        fingerprints_df = create_df(spark, zip(fingerprints), "fingerprint long")
        edges = build_fingerprint_edges(
            fingerprints_df, workspace, radius, tile_size, shard_size
        )
        roots = find_connected_components(edges, workspace).collect()
    groups = reference_components(fingerprints, radius).items()
    assert_same_rows(
        roots, [(node, min(group)) for node, group in groups if node != min(group)]
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(5_000, n) for n in range(1_000, 3_000)],
        (7_000, 7_000),
    ]
    with Workspace(spark) as workspace:
        roots = find_connected_components(
            create_df(spark, edges, "a long, b long"), workspace
        ).collect()
    star_roots = [(n, 1_000) for n in (*range(1_001, 3_000), 5_000)]
    assert_same_rows(roots, [(n, 0) for n in range(1, 200)] + star_roots)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_df(spark, [])).count() == 0
