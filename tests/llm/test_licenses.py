"""Tests for license scanning on synthetic documents."""

import pytest

from tallyvault.llm.license_templates import Template
from tallyvault.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpus import (
    preserves_clashing_columns,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    create_df,
    with_clashing_columns,
)

MIT_LICENSE_HEADER = (
    "// Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    '// of this software and associated documentation files (the "Software"), to deal\n'
    "// in the Software without restriction, including"
)


def test_detects_license_names_and_notices_with_edge_cases(spark, staged_plans):
    docs = [
        (1, "MIT  license; mit-License, SUBMIT license"),
        (2, f"{generate_text(1, 10)}\nLicensed under the Apache License, Version 2.0."),
        (3, MIT_LICENSE_HEADER),
        (4, MIT_LICENSE_HEADER.replace("any person", "any human")),
        (5, MIT_LICENSE_HEADER.replace("without restriction", "with restriction")),
        (6, "cc cc by-NC"),
        (7, "the license of Apache, by CC, general gnu public license, mit licenseé"),
        (8, f"{generate_text(2, 30_000)} GNU General Public\nLicense"),
        (None, "cc by"),
        (9, "cc by"),
        (9, "cc by"),
        *make_edge_case_documents(),
    ]
    result = scan_licenses(with_clashing_columns(create_df(spark, docs)))
    rows = result.collect()
    licenses = {row.doc_id: row.licenses for row in rows if row.licenses}
    assert {
        doc_id: [(m.start, m.label) for m in matches]
        for doc_id, matches in licenses.items()
    } == {
        1: [(0, "mit"), (2, "mit")],
        2: [(11, "apache-2.0"), (13, "apache")],
        3: [(0, "mit")],
        4: [(0, "mit")],
        6: [(1, "cc-by"), (1, "cc-by-nc")],
        8: [(30_000, "gpl")],
        None: [(0, "cc-by")],
        9: [(0, "cc-by")],
    }
    assert licenses[1][0].score < licenses[4][0].score < licenses[3][0].score == 1
    assert [row.n_words for row in rows if row.doc_id in (9001, 9002, 9003)] == [
        0,
        0,
        0,
    ]
    assert len(rows) == len(docs) and preserves_clashing_columns(rows)
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*staged_plans, get_physical_plan(result)]
    )


def test_template_match_requires_only_rare_corpus_words(spark):
    templates = [Template("house terms", "house", "the {quill} of zebra and yonder")]
    docs = [(n, "the rest of this and that") for n in range(10)]
    docs += [(20, "a quill with zebra or yonder"), (21, "the quill of this and that")]
    rows = scan_licenses(create_df(spark, docs), templates).collect()
    assert [(row.doc_id, row.licenses[0].score) for row in rows if row.licenses] == [
        (20, 1.0)
    ]


def test_word_pattern_splits_on_non_alphanumeric_ascii_and_has_no_ranges(spark):
    chars = [*map(chr, range(256)), *"\N{KELVIN SIGN}İ\N{EM SPACE}\N{GRINNING FACE}"]
    result = scan_licenses(
        create_df(spark, [(ord(char), f"MIT{char}license") for char in chars])
    )
    assert {
        chr(row.doc_id): (row.n_words, len(row.licenses)) for row in result.collect()
    } == {
        char: (2, 1) if char.isascii() and not char.isalnum() else (1, 0)
        for char in chars
    }
    assert "-" not in WORD_PATTERN


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            create_df(spark, []), [Template("loose", "loose", "anything goes")]
        )


def test_handles_empty_input(spark):
    assert scan_licenses(create_df(spark, [])).count() == 0
