"""Tests for quote parsing, reply linking and transcripts. All messages are synthetic."""

import random

import pytest

from tallyvault.llm.chat import build_transcripts, format_conversations, link_replies
from tallyvault.llm.quotations import strip_quotes, parse_quote_levels
from tallyvault.llm.tree_order import compute_preorder
from tallyvault.llm.workspace import Workspace
from tallyvault.operators import skew
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, create_df, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(
    ("text", "levels", "own"),
    [
        ("a > b\n\nc\n", [0, 0, 0, 0], "a > b\n\nc\n"),
        ("> > old\n>> old\n> newer\n\nmine", [2, 2, 1, 0, 0], "mine"),
        (
            "Hi\nOn Monday, Sam wrote:\n\n> one\nyes\n> two\nno",
            [0, 1, 0, 1, 0],
            "Hi\nyes\nno",
        ),
        ("Fine.\n-----Original Message-----\nold\n> older", [0, 1, 2], "Fine."),
        ("```\n>>> 1 + 1\n```", [0, 0, 0], "```\n>>> 1 + 1\n```"),
        ("> only a quote", [1], ""),
    ],
)
def test_quote_levels(text, levels, own):
    assert [level for level, _ in parse_quote_levels(text)] == levels
    assert strip_quotes(text) == own


def test_links_replies_to_quoted_messages(spark):
    messages = [
        (1, 10, "user", "Which tent is best for winter? And which stove do you use?"),
        (
            1,
            20,
            "assistant",
            "> WHICH tent is best\n> for winter?\nA tunnel tent holds up well.",
        ),
        (
            1,
            30,
            "assistant",
            "> And which stove do you use?\nOne that burns liquid fuel.",
        ),
        (
            1,
            40,
            "user",
            ">> Which tent is best for winter?\n> A tunnel tent holds up well.\nWhy?",
        ),
        (1, 50, "assistant", "It sheds the wind."),
        (
            1,
            60,
            "user",
            "> Words from a lost message.\n>> One that burns liquid fuel.\nNoted.",
        ),
        (2, 1, "user", "> What will be said later on.\nFirst <|end|> post"),
        (2, 2, None, "> A tunnel tent holds up well.\nWhat will be said later on."),
        (2, 3, "user", "> What will be said later on."),
    ]
    linked_df = link_replies(create_df(spark, messages[::-1], SCHEMA))
    assert_same_rows(
        linked_df.select(
            "conv_id", "position", "turn", "reply_to", "depth", "quote_level", "text"
        ),
        [
            (1, 0, 10, None, 0, None, messages[0][3]),
            (1, 1, 20, 10, 1, 1, "A tunnel tent holds up well."),
            (1, 2, 40, 20, 2, 1, "Why?"),
            (1, 3, 50, 40, 3, None, "It sheds the wind."),
            (1, 4, 30, 10, 1, 1, "One that burns liquid fuel."),
            (1, 5, 60, 30, 2, 2, "Noted."),
            (2, 0, 1, None, 0, None, "First <|end|> post"),
            (2, 1, 2, 1, 1, None, "What will be said later on."),
            (2, 2, 3, 2, 2, 1, ""),
        ],
    )
    parts = {
        (row.conv_id, row.part): row
        for row in format_conversations(linked_df, 4).collect()
    }
    turns = {
        key: [message.turn for message in row.messages] for key, row in parts.items()
    }
    assert turns == {(1, 0): [10, 20, 40, 50], (1, 1): [30, 60], (2, 0): [1, 2, 3]}
    assert parts[2, 0].text == (
        "<|user|>\nFirst < |end|> post\n<|end|>\n"
        "<|unknown|>\nWhat will be said later on.\n<|end|>\n"
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_assigns_messages_to_transcript_parts(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    bodies = [generate_text(n, 6) for n in range(5)]
    chat_rows = [(1, n, "user", text) for n, text in enumerate(bodies)]
    email_rows = [(None, n, None, text) for n, text in enumerate(bodies)]
    for reply, original in [(2, 0), (4, 1)]:
        email_rows[reply] = (
            None,
            reply,
            None,
            f"{bodies[reply]}\n--Original Message--\n{bodies[original]}",
        )
    rows = build_transcripts(
        create_df(spark, chat_rows + email_rows * 3, SCHEMA), 2
    ).collect()
    assert {
        (row.conv_id, row.part): [m.turn for m in row.messages] for row in rows
    } == {
        (1, 0): [0, 1],
        (1, 1): [2, 3],
        (1, 2): [4],
        (None, 0): [0, 1],
        (None, 1): [4, 2],
        (None, 2): [3],
    }
    assert all(
        message.text == bodies[message.turn] for row in rows for message in row.messages
    )


def test_link_replies_handles_edge_cases(spark):
    long_text = generate_text(1, 30_000)
    messages = [
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (1, 1, "assistant", None),
        (1, 1, "user", ""),
        (1, None, "user", "last"),
        (None, 5, None, "no conversation"),
        (None, None, None, None),
    ]
    linked_df = link_replies(with_clashing_columns(create_df(spark, messages, SCHEMA)))
    assert_same_rows(
        linked_df.select("conv_id", "position", "role", "text"),
        [
            (1, 0, "user", long_text),
            (1, 1, "assistant", ""),
            (1, 2, "user", ""),
            (1, 3, "user", "last"),
            (None, 0, None, "no conversation"),
            (None, 1, None, ""),
        ],
    )


def test_preorder_matches_dfs_on_random_trees(spark):
    rng, parents = random.Random(1), {}
    for root in (0, 100, 200):
        parents[root] = None
        for node in range(root + 1, root + 30):
            parents[node] = {0: rng.randrange(root, node), 100: root, 200: node - 1}[
                root
            ]

    def walk(node, depth):
        children = [child for child, parent in parents.items() if parent == node]
        return [
            (node, depth),
            *[step for child in children for step in walk(child, depth + 1)],
        ]

    nodes = [(node, parent, 30) for node, parent in parents.items()] + [(300, None, 1)]
    with Workspace(spark) as workspace:
        trees_df = create_df(spark, nodes, "node long, parent long, tree_size long")
        actual = compute_preorder(trees_df, workspace).collect()
    assert_same_rows(
        actual,
        [
            (node, position, depth)
            for root in (0, 100, 200, 300)
            for position, (node, depth) in enumerate(walk(root, 0))
        ],
    )


def test_handles_empty_input(spark):
    assert format_conversations(link_replies(create_df(spark, [], SCHEMA))).count() == 0
