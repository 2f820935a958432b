"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyvault.llm.char_model import BOUNDARY, ORDER, SYMBOLS, symbol_of
from tallyvault.llm.deobfuscation import (
    build_lattice,
    make_deobfuscator,
    viterbi_decode,
)
from tallyvault.llm.toxicity import restore_texts, score_toxicity, train_toxicity
from tests.llm.corpus import (
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    create_df,
    with_clashing_columns,
)

INSULTS = ["idiot", "stupid", "moron", "loser"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [
        (
            n,
            f"{generate_text(n, 30)} {' '.join(rng.sample(INSULTS, 2)) if n % 5 == 0 else 'a good mood'}",
        )
        for n in range(400)
    ]
    # Include obfuscated spellings in the training corpus so the model can't assume they are unseen.
    docs += [(n, f"{generate_text(n, 30)} 1d10t m0r0n") for n in range(400, 440)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (777, 1), (9001, 0), (9006, 0), (9007, 0)]
    return train_toxicity(
        create_df(spark, docs + make_edge_case_documents()),
        create_df(spark, labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1D10T", "idiot"),
        ("$tup!d!!", "stupid!!"),
        ("st*pid", "stupid"),
        ("bade m o r o n fimi", "bade moron fimi"),
        ("l.o.s.e.r.", "loser."),
        ("stuuuuupid", "stupid"),
        ("iiddiioott", "idiot"),
        ("bade\nm 0 r 0 n", "bade\nmoron"),
        ("id\u200biot", "idiot"),
        ("id iot", "idiot"),
        ("bade stu pid fimi", "bade stupid fimi"),
        ("st up  id!", "stupid!"),
        ("1d 10t", "idiot"),
        ("i   d   i   o   t", "idiot"),
        ("(i d i o t)", "(idiot)"),
        ('bade "m o r o n"', 'bade "moron"'),
        ("'l o s e r'", "'loser'"),
        ("a moron  a loser! idiot ", "a moron  a loser! idiot "),
        ("a good mood, 1 2 3 and 2024", "a good mood, 1 2 3 and 2024"),
        (generate_text(999, 200), generate_text(999, 200)),
        ("", ""),
    ],
    ids=lambda text: text[:12],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, written, meant):
    assert make_deobfuscator(model.characters)(written) == meant


@settings(deadline=None, max_examples=60)
@given(st.text("id10t. *", max_size=7))
def test_viterbi_finds_minimum_cost_path(model, raw_text):
    def language_cost(text):
        context, total = BOUNDARY, 0.0
        for symbol in map(symbol_of, f"{text} "):
            ngram = context * SYMBOLS + symbol
            total += float(model.characters[ngram])
            context = symbol and ngram % SYMBOLS ** (ORDER - 1)
        return total

    paths = [
        (
            language_cost(text := "".join(s for s, _ in path))
            + sum(c for _, c in path),
            text,
        )
        for path in product(*build_lattice(raw_text))
    ]
    decoded = viterbi_decode(raw_text, memoryview(model.characters))
    assert min(cost for cost, text in paths if text == decoded) == pytest.approx(
        min(paths)[0]
    )


def test_character_model_probabilities_sum_to_one(model):
    assert np.allclose(
        np.exp(-model.characters).reshape(-1, SYMBOLS).sum(axis=1), 1, atol=1e-4
    )


def test_obfuscated_and_plain_insults_score_equally(spark, model):
    docs = [
        (1, "bade stupid idiot"),
        (2, "bade 5tuuup1d i d i 0 t"),
        (3, f"{generate_text(500, 30_000)} m0r0n, l0ser"),
        (4, "bade oxymoron closer"),
        *make_edge_case_documents(),
    ]
    rows = score_toxicity(
        with_clashing_columns(create_df(spark, docs)), model
    ).collect()
    by_id = {row.doc_id: row for row in rows}
    assert {row.doc_id for row in rows if row.score >= 0.5} == {1, 2, 3}
    assert (by_id[2].score, by_id[2].toxic_words) == (
        by_id[1].score,
        ["idiot", "stupid"],
    )
    assert 0 < by_id[9001].score == by_id[9002].score == by_id[4].score < 0.1
    assert len(rows) == len(docs) and preserves_clashing_columns(rows)
    restored = restore_texts(
        create_df(spark, [docs[1], (5, None)]), model.characters
    ).collect()
    assert [row.restored_text for row in restored] == [docs[0][1], ""]


def test_benign_words_in_duplicated_documents_are_not_learned_as_toxic(spark):
    def make_short_words(seed: int) -> str:
        return " ".join(word[:4] for word in generate_text(seed, 20).split())

    docs = [(n, make_short_words(n) + " disgusting" * (n % 5 == 0)) for n in range(100)]
    docs += [
        (n, f"{make_short_words(100)} harmless disgusting") for n in range(100, 400, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in docs]
    stems = train_toxicity(
        create_df(spark, docs), create_df(spark, labels, LABEL_SCHEMA)
    ).stems
    assert stems and all("disgusting".startswith(stem) for stem in stems)


def test_model_trained_on_empty_input_flags_nothing_as_toxic(spark):
    untrained = train_toxicity(create_df(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert (
        score_toxicity(create_df(spark, [(1, "1d10t")]), untrained).first().score < 0.5
    )
    assert score_toxicity(create_df(spark, []), untrained).count() == 0
