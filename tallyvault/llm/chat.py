"""Convert message threads with quoted replies into chat transcripts with the quotes removed."""

from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.llm.quotations import QUOTE_MARKERS, strip_quotes, extract_passages
from tallyvault.llm.rows import text_or_empty
from tallyvault.llm.tree_order import compute_preorder
from tallyvault.llm.workspace import Workspace
from tallyvault.operators import skew
from tallyvault.sources.folders import stage

# Maximum messages per part. Longer conversations are split into parts to bound the row size.
PART_MESSAGES = 256

_MESSAGE_FIELDS = (
    "position",
    "turn",
    "role",
    "text",
    "reply_to",
    "depth",
    "quote_level",
)
_TURN_FORMAT = "<|%s|>\n%s\n<|end|>\n"


def link_replies(messages: DataFrame) -> DataFrame:
    """Return each message's ``conv_id``, ``turn``, ``role``, unquoted ``text`` and reply metadata.

    A quoted passage is attributed to the message that first wrote it in the conversation. A
    message's parent is the earlier message that contributes the most text to its shallowest
    traceable quote level (``quote_level``), with ties going to the latest. Without a traceable
    quote, the parent is the previous message and ``quote_level`` is null. ``reply_to`` is the
    parent's turn, ``depth`` the number of ancestors, and ``position`` the preorder index in the
    reply tree: each message is followed by its replies, earliest first.

    Duplicate rows are deduplicated. Messages with the same turn are ordered by role and text hash,
    and null turns sort last. Null text is treated as empty, null roles are preserved, and null ids
    form one conversation. Extra columns are ignored, and empty input produces empty output. No
    task holds an entire conversation.
    """
    parts = _group_into_parts(messages, PART_MESSAGES)
    return parts.select("conv_id", F.inline("messages")).select(
        "conv_id",
        "turn",
        "role",
        "text",
        "position",
        "depth",
        "reply_to",
        "quote_level",
    )


def format_conversations(
    linked_df: DataFrame, part_messages: int = PART_MESSAGES
) -> DataFrame:
    """Group ``link_replies`` output into ``messages`` and ``text`` per ``conv_id`` and ``part``.

    Both are in reply order. In the text, each message is wrapped in ``<|role|>`` and ``<|end|>``,
    with null roles rendered as "unknown". Any "<|" is escaped as "< |" to prevent turn delimiter
    injection. Messages with no unquoted text appear in ``messages`` but are omitted from ``text``.
    """
    return (
        linked_df.groupBy("conv_id", _part_index(part_messages))
        .agg(F.sort_array(F.collect_list(F.struct(*_MESSAGE_FIELDS))).alias("messages"))
        .withColumn("text", _render_transcript())
    )


def build_transcripts(
    messages: DataFrame, part_messages: int = PART_MESSAGES
) -> DataFrame:
    """Combine ``link_replies`` and ``format_conversations`` without a shuffle between them."""
    return _group_into_parts(messages, part_messages).withColumn(
        "text", _render_transcript()
    )


def _part_index(part_messages: int) -> Column:
    if part_messages < 1:
        raise ValueError("part_messages must be positive")
    return F.expr(f"position div {int(part_messages)}").alias("part")


def _render_transcript() -> Column:
    def render_message(message: Column) -> Column:
        role, text = (
            F.replace(value, F.lit("<|"), F.lit("< |"))
            for value in (
                F.coalesce(message["role"], F.lit("unknown")),
                message["text"],
            )
        )
        return F.when(text.rlike(r"\S"), F.format_string(_TURN_FORMAT, role, text))

    return F.array_join(F.transform("messages", render_message), "")


def _group_into_parts(messages: DataFrame, part_messages: int) -> DataFrame:
    """Collect ``messages`` per ``conv_id`` and ``part``, in reply order and with quotes removed.

    Texts are shuffled directly to their part and paired with their metadata there. Only messages
    past the first part need a part lookup: a broadcast join if few enough, else an extra shuffle.
    """
    texts = _with_message_key(messages)
    key = F.struct(F.xxhash64("message").alias("whole"), "message.digest").alias("key")
    metadata = F.struct(
        key,
        "position",
        "message.turn",
        "message.role",
        "reply_to",
        "depth",
        "quote_level",
    )
    metadata_df = _compute_message_positions(texts).select(
        "message.conv_id", _part_index(part_messages), metadata.alias("place")
    )
    part_lookup_df = metadata_df.filter(F.col("part") > 0).select("place.key", "part")
    unquoted_df = (
        texts.select(
            "message.conv_id",
            key,
            F.arrow_udf(_strip_quotes_batch, "string")("text").alias("own"),
        )
        .join(skew.broadcast_if_small(part_lookup_df), "key", "left")
        .select(
            "conv_id",
            F.zeroifnull("part").alias("part"),
            F.struct("key", "own").alias("body"),
        )
    )

    def build_message(metadata: Column, body: Column) -> Column:
        merged = metadata.withField("text", body["own"])
        return F.struct(*[merged[name].alias(name) for name in _MESSAGE_FIELDS])

    sorted_arrays = [
        F.sort_array(F.collect_set(col_name)) for col_name in ("place", "body")
    ]
    return (
        metadata_df.unionByName(unquoted_df, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.zip_with(*sorted_arrays, build_message)).alias("messages"))
    )


def _with_message_key(messages: DataFrame) -> DataFrame:
    """Return each ``text`` with a composite ``message`` key that sorts in turn order."""
    text = F.make_valid_utf8(text_or_empty())
    message_key = F.struct(
        "conv_id",
        F.col("turn").isNull().alias("lacks_turn"),
        "turn",
        "role",
        F.xxhash64(text).alias("digest"),
    )
    return messages.select(message_key.alias("message"), text.alias("text"))


def _compute_message_positions(texts: DataFrame) -> DataFrame:
    """Compute the reply tree position of each distinct ``message`` without shuffling any text."""
    passages_udf = F.arrow_udf(
        _extract_passages_batch, "array<struct<level: int, hash: bigint, chars: int>>"
    )
    with Workspace(texts.sparkSession) as workspace:
        nodes = workspace.numbered(
            texts.select("message").distinct(), ["message"], "node"
        )
        nodes = nodes.withColumn("thread", F.struct("message.conv_id"))
        parsed = workspace.stage(
            _prefilter_threads_with_quotes(texts, workspace)
            .select("message", passages_udf("text").alias("passages"))
            .dropDuplicates(["message"])
            .join(nodes, "message")
            .drop("message")
        )
        replies = workspace.stage(
            _build_reply_tree(nodes, _find_quoted_parents(parsed, workspace), workspace)
        )
        return stage(_assign_reply_order(replies, workspace))


def _prefilter_threads_with_quotes(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep at least the conversations that contain a quote; passages in others can never match.

    If those conversations are too many to broadcast, parsing every text is cheaper than a join.
    """
    thread_hash = F.xxhash64("message.conv_id")
    has_marker = reduce(
        or_, [F.col("text").contains(marker) for marker in QUOTE_MARKERS]
    )
    candidates = workspace.stage(
        texts.filter(has_marker).select(thread_hash.alias("quoting")).distinct()
    )
    if candidates.count() > skew.MAX_BROADCAST_ROWS:
        return texts
    return texts.join(
        F.broadcast(candidates), thread_hash == F.col("quoting"), "left_semi"
    )


def _extract_passages_batch(texts: pa.Array) -> pa.Array:
    passage_type = pa.struct(
        [("level", pa.int32()), ("hash", pa.int64()), ("chars", pa.int32())]
    )
    return pa.array(
        [extract_passages(text.as_py()) for text in texts], pa.list_(passage_type)
    )


def _strip_quotes_batch(texts: pa.Array) -> pa.Array:
    return pa.array([strip_quotes(text.as_py()) for text in texts], pa.string())


def _find_quoted_parents(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Find the parent (``quotes``) and ``quote_level`` of each ``node`` with a traceable quote.

    Each passage has one author, so the join is many-to-one even for very common passages.
    """
    passages = nodes.select("thread", "node", F.inline("passages"))
    authors = workspace.stage(
        passages.filter(F.col("level") == 0)
        .groupBy("thread", "hash")
        .agg(F.min("node").alias("author"))
    )
    priority = F.struct(-F.col("level"), "chars", "author")
    return (
        passages.filter(F.col("level") > 0)
        .join(authors, ["thread", "hash"])
        .filter(F.col("author") < F.col("node"))
        .groupBy("node", "level", "author")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg(
            F.max_by("author", priority).alias("quotes"),
            F.min("level").alias("quote_level"),
        )
    )


def _build_reply_tree(
    nodes: DataFrame, quote_links: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add each node's ``parent`` and its conversation's ``root`` and ``tree_size``."""
    threads = workspace.stage(
        nodes.groupBy("thread").agg(
            F.min("node").alias("root"), F.count("*").alias("tree_size")
        )
    )
    previous_node = F.when(F.col("node") > F.col("root"), F.col("node") - 1)
    return (
        nodes.join(threads, "thread")
        .join(quote_links, "node", "left")
        .withColumn("parent", F.coalesce("quotes", previous_node))
        .drop("thread", "quotes")
    )


def _assign_reply_order(replies: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign each ``message`` its tree position. Only branching conversations need a traversal."""
    branching = workspace.stage(
        replies.filter(F.col("parent") != F.col("node") - 1).select("root").distinct()
    )
    trees = replies.join(branching, "root", "left_semi").select(
        "node", "parent", "tree_size"
    )
    turns = replies.select(
        F.col("node").alias("parent"), F.col("message.turn").alias("reply_to")
    )
    offset_from_root = F.col("node") - F.col("root")
    return (
        replies.join(
            compute_preorder(workspace.stage(trees), workspace), "node", "left"
        )
        # Give each root a unique negative parent to avoid skew from null join keys.
        .withColumn("parent", F.coalesce("parent", -1 - F.col("node")))
        .join(turns, "parent", "left")
        .select(
            "message",
            F.coalesce("position", offset_from_root).alias("position"),
            F.coalesce("depth", offset_from_root).alias("depth"),
            "reply_to",
            "quote_level",
        )
    )
