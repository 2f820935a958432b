"""Tests for the suffix array and line deduplication against brute-force references."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from tallyvault.llm.line_dedup import dedup_lines
from tallyvault.llm.rows import DOC_KEY_DDL
from tallyvault.llm.suffix_array import (
    find_longest_previous_matches,
    build_suffix_array,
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


def reference_dedup(docs, min_lines, min_chars, min_occurrences=3):
    def line_ngrams(lines):
        return list(zip(*[lines[offset:] for offset in range(min_lines)]))

    seen, result, counts = [], {}, Counter()
    for _, text in set(docs):
        trimmed = [line.strip(" \t\r") for line in (text or "").split("\n")]
        counts.update(line_ngrams([line for line in trimmed if line]))
    for doc in sorted(
        set(docs), key=lambda doc: (doc[0] is not None, doc[0], doc[1] or "")
    ):
        lines = (doc[1] or "").split("\n")
        nonblank = [index for index, line in enumerate(lines) if line.strip(" \t\r")]
        contents, removed = [lines[index].strip(" \t\r") for index in nonblank], set()
        for start in range(len(contents)):
            matches = [commonprefix([contents[start:], suffix]) for suffix in seen]
            run = max(matches, key=len, default=[])
            if sum(map(len, run)) < min_chars:
                while any(
                    counts[ngram] < min_occurrences for ngram in line_ngrams(run)
                ):
                    run = run[:-1]
            if run and len(run) >= min_lines:
                removed.update(
                    range(nonblank[start], nonblank[start + len(run) - 1] + 1)
                )
            seen.append(contents[start:])
        text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        result[doc] = (doc[0], doc[1] and text, len(removed))
    return [result[doc] for doc in docs]


def test_suffix_array_lcp_and_longest_previous_matches(spark):
    rng = random.Random(1)
    base = rng.choices(range(4), k=150)
    sequences = [
        base,
        base[:100] + [9] + base[101:],
        base[37:],
        [5] * 90,
        [1, 2] * 40,
        [7],
        [7],
    ]
    sequences += [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(30)]
    rows = [
        ((doc, 0), pos, s)
        for doc, seq in enumerate(sequences)
        for pos, s in enumerate(seq)
    ]
    suffixes = sorted((sequences[doc][pos:], doc, pos) for (doc, _), pos, _ in rows)

    with Workspace(spark) as workspace:
        symbols_df = create_df(spark, rows, f"{DOC_KEY_DDL}, pos int, symbol long")
        suffix_df = workspace.stage(build_suffix_array(symbols_df, workspace))
        slots = suffix_df.select("slot", "doc.doc_id", "pos", "lcp").collect()
        matches = find_longest_previous_matches(
            suffix_df, workspace, block_slots=6
        ).collect()

    prev_suffixes = [[], *[suffix for suffix, _, _ in suffixes]]
    assert_same_rows(
        slots,
        [
            (slot, doc, pos, len(commonprefix([suffix, prev_suffixes[slot]])))
            for slot, (suffix, doc, pos) in enumerate(suffixes)
        ],
    )

    def max_lcp(doc, pos, source_id=None):
        earlier = [
            s for s, d, p in suffixes if (d, p) < (doc, pos) and source_id in (None, d)
        ]
        return max(
            (len(commonprefix([sequences[doc][pos:], s])) for s in earlier), default=0
        )

    expected = [
        (doc, pos, length) for _, doc, pos in suffixes if (length := max_lcp(doc, pos))
    ]
    assert_same_rows(
        [(row.doc.doc_id, row.pos, row.matched) for row in matches], expected
    )
    assert all(
        max_lcp(row.doc.doc_id, row.pos, row.source_id) == row.matched
        for row in matches
    )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 50), (3, 0)])
def test_matches_reference_on_random_and_edge_case_documents(
    spark, min_lines, min_chars
):
    rng = random.Random(min_lines)
    pool = [
        "",
        "  ",
        "}",
        " } ",
        "ok\r",
        *[generate_text(seed, seed) for seed in (2, 3, 4, 12)],
    ]
    docs = [(n, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for n in range(80)]
    docs += make_edge_case_documents()
    rows = dedup_lines(
        with_clashing_columns(create_df(spark, docs)), min_lines, min_chars
    ).collect()
    actual = [(row.doc_id, row.text, row.n_removed_lines) for row in rows]
    assert_same_rows(actual, reference_dedup(docs, min_lines, min_chars))
    assert sum(row.n_removed_lines for row in rows) > 50 and preserves_clashing_columns(
        rows
    )


@pytest.mark.parametrize(("min_lines", "min_occurrences"), [(1, 50), (2, 5)])
def test_applies_min_occurrences_to_short_runs(spark, min_lines, min_occurrences):
    rng = random.Random(min_lines)
    pool = ["", "}", *[generate_text(seed, 1 + seed % 4) for seed in range(10)]]
    docs = [(n, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for n in range(80)]
    rows = dedup_lines(create_df(spark, docs), min_lines, 50, min_occurrences).collect()
    expected = reference_dedup(docs, min_lines, 50, min_occurrences)
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed_lines) for row in rows], expected
    )
    assert all(
        expected != reference_dedup(docs, min_lines, 50, cutoff)
        for cutoff in (2, 10**6)
    )


def test_keeps_only_first_occurrence_of_frequent_short_footer(spark):
    docs = [(n, f"Story {n}\nHome\nContact\nPage {n}") for n in range(300)]
    docs += [(300, "Thanks!\nHome\nContact"), *[(301, "Thanks!\nHome\nContact")] * 3]
    rows = dedup_lines(create_df(spark, docs)).collect()
    without_footer = [(n, f"Story {n}\nPage {n}") for n in range(1, 300)]
    assert_same_rows(
        [(row.doc_id, row.text) for row in rows],
        [docs[0], *without_footer, (300, "Thanks!"), *[(301, "Thanks!")] * 3],
    )
    assert all(
        [run[:2] for run in row.removed_runs] == [(1, 2)] for row in rows if row.doc_id
    )


def test_reports_removed_run_once_with_source_document(spark):
    footer = "Home and contact page\nTerms of using this site\nAll about the cookies"
    docs = [
        (2, f"Second story\n{footer}\nThe end"),
        (1, f"First story\n{footer}"),
        (3, "The end"),
    ]
    rows = {row.doc_id: row for row in dedup_lines(create_df(spark, docs)).collect()}
    assert [rows[n].text for n in (1, 2, 3)] == [
        docs[1][1],
        "Second story\nThe end",
        "The end",
    ]
    assert (rows[2].n_lines, rows[2].removed_runs) == (5, [(1, 3, 1)])


def test_handles_empty_input(spark):
    assert dedup_lines(create_df(spark, [])).count() == 0
