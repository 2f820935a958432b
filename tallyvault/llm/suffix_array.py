"""Distributed suffix array, LCP array and LCP intervals over sequences of integer symbols.

The input has one row per symbol: ``doc``, ``pos`` and ``symbol``. A gap in ``pos`` ends a sequence,
so callers can omit symbols that occur only once.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.llm.rows import DOC_KEY_DDL
from tallyvault.llm.workspace import Workspace

# Number of prefix doublings before a sort reduces the prefix to a single rank. Sorting needs an
# extra shuffle and doubling does not, so this trades wider rows for fewer passes.
DOUBLINGS_PER_SORT = 3
_FAN_OUT = 2**DOUBLINGS_PER_SORT

# Number of adjacent suffixes a task processes at a time.
BLOCK_SLOTS = 1_024

_SWEEP_SCHEMA = f"slot bigint, {DOC_KEY_DDL}, pos int, lcp int, matched int, source_id bigint, settled boolean"


def build_suffix_array(symbols: DataFrame, workspace: Workspace) -> DataFrame:
    """Build a suffix array (``slot``, ``doc``, ``pos``, ``lcp``) by prefix doubling.

    ``slot`` is the suffix's index in sorted order, and ``lcp`` is the length of its longest common
    prefix with the previous slot. Ties are broken by ``doc`` and ``pos``, which also lets the sort
    spread any number of equal suffixes across tasks. A sequence is excluded from later passes once
    the prefixes cover its full length.

    A suffix's ``path`` concatenates its prefixes from all passes and serves as its sort key.
    """
    df, span = _with_sequence_lengths(symbols), 1
    levels, finished = {}, []
    while True:
        levels[span] = level = workspace.stage(_extend_prefixes(df, span))
        span *= _FAN_OUT
        finished.append(level.filter(F.col("length") <= span).drop("prefix", "length"))
        pending = level.filter(F.col("length") > span)
        if pending.isEmpty():
            break
        ranks = workspace.numbered(
            pending.select("prefix").distinct(), ["prefix"], "rank"
        )
        df = pending.join(ranks, "prefix")
    suffixes = reduce(DataFrame.unionByName, finished)
    slots = workspace.numbered(suffixes, ["path", "doc", "pos"], "slot")
    return _with_lcp(workspace.stage(_pair_adjacent_suffixes(slots)), levels)


def _with_sequence_lengths(symbols: DataFrame) -> DataFrame:
    """Deduplicate symbol rows and add the sequence ``length`` and ``remaining`` symbol count."""
    doc_window = Window.partitionBy("doc").orderBy("pos")
    sequence_window = Window.partitionBy("doc", "sequence")
    return (
        symbols.repartition("doc")
        .distinct()
        .withColumn("sequence", F.col("pos") - F.row_number().over(doc_window))
        .select(
            "doc",
            "pos",
            F.count("*").over(sequence_window).alias("length"),
            (F.max("pos").over(sequence_window) - F.col("pos") + 1).alias("remaining"),
            F.col("symbol").cast("long").alias("rank"),
            F.array().cast("array<bigint>").alias("path"),
        )
    )


def _extend_prefixes(df: DataFrame, span: int) -> DataFrame:
    """Extend the ``rank`` of each suffix's first ``span`` symbols into a ``prefix`` of ranks."""
    doc_window = Window.partitionBy("doc").orderBy("pos")
    prefix = F.col("prefix")
    path = F.col("path")
    remaining = F.col("remaining")
    df = df.withColumn("prefix", F.array("rank")).drop("rank")
    for offset in (span << step for step in range(DOUBLINGS_PER_SORT)):
        doubled_prefix = F.concat(prefix, F.lead(prefix, offset).over(doc_window))
        df = df.withColumn(
            "prefix", F.when(remaining > offset, doubled_prefix).otherwise(prefix)
        )
    adds_symbols = F.lit(True) if span == 1 else remaining > span
    return df.withColumn(
        "path", F.when(adds_symbols, F.concat(path, prefix)).otherwise(path)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length of two arrays, or 0 if either is null."""
    equal_flags = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.zeroifnull(F.array_position(F.array_append(equal_flags, False), False) - 1)


def _pair_adjacent_suffixes(slots: DataFrame) -> DataFrame:
    """Pair each suffix with its predecessor and bound their common prefix length.

    ``lcp`` is the lower bound derived from their paths, and ``limit`` is the upper bound.
    """
    current_block, next_slot_block = (
        F.expr(f"(slot + {step}) div {BLOCK_SLOTS}") for step in (0, 1)
    )
    block_window = Window.partitionBy("block").orderBy("slot")
    last_shared = F.col("shared") - 1
    min_lcp = (last_shared % _FAN_OUT + 1) * F.pow(
        F.lit(_FAN_OUT), F.floor(last_shared / _FAN_OUT)
    )
    return (
        slots.withColumn("block", F.explode(F.sequence(current_block, next_slot_block)))
        .withColumn(
            "other",
            F.lag(F.struct("doc", "pos", "remaining", "path")).over(block_window),
        )
        .filter(F.col("block") == current_block)
        .withColumn("shared", _common_prefix_length(F.col("path"), F.col("other.path")))
        .select(
            "slot",
            "doc",
            "pos",
            F.col("other.doc").alias("other_doc"),
            F.col("other.pos").alias("other_pos"),
            F.when(F.col("shared") > 0, min_lcp).otherwise(0).cast("int").alias("lcp"),
            F.least("remaining", "other.remaining").alias("limit"),
        )
    )


def _with_lcp(pairs: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Compute exact LCPs, comparing finer levels where paths diverge at a multi-symbol rank."""

    def join_next_prefix(df: DataFrame, level: DataFrame, side: str) -> DataFrame:
        prefixes = level.select(F.struct("doc", "pos"), "prefix").toDF(
            "at", f"{side}next"
        )
        join_key = F.struct(
            F.col(f"{side}doc").alias("doc"),
            (F.col(f"{side}pos") + F.col("lcp")).alias("pos"),
        )
        return df.withColumn("at", join_key).join(prefixes, "at", "left").drop("at")

    needs_refinement = (F.col("lcp") >= _FAN_OUT) & (F.col("lcp") < F.col("limit"))
    coarse = pairs.filter(needs_refinement)
    for span in sorted(levels, reverse=True)[1:]:
        lcp_increment = span * _common_prefix_length(F.col("next"), F.col("other_next"))
        coarse = (
            join_next_prefix(
                join_next_prefix(coarse, levels[span], ""), levels[span], "other_"
            )
            .withColumn("lcp", (F.col("lcp") + lcp_increment).cast("int"))
            .drop("next", "other_next")
        )
    exact = pairs.filter(~needs_refinement).unionByName(coarse)
    return exact.select("slot", "doc", "pos", F.least("lcp", "limit").alias("lcp"))


def find_longest_previous_matches(
    suffixes: DataFrame, workspace: Workspace, block_slots: int = BLOCK_SLOTS
) -> DataFrame:
    """Use a suffix array to find each suffix's longest prefix that also occurs earlier.

    Returns ``doc``, ``pos``, the match length ``matched`` (only if above 0), and the ``source_id``
    of a document with an earlier occurrence. The match length is the depth of the deepest LCP
    interval in which the suffix is not the earliest. Each block of slots resolves the intervals it
    fully contains. Only the earliest suffixes of intervals that reach a block boundary are carried
    into the next pass, where blocks are ``block_slots`` times as wide.
    """
    resolved, width, last_slot = [], block_slots, None
    while True:
        is_final_pass = last_slot is not None and last_slot < width
        block_matches = workspace.stage(_sweep_blocks(suffixes, width, is_final_pass))
        resolved.append(block_matches.filter(F.col("settled") & (F.col("matched") > 0)))
        if is_final_pass:
            matches = reduce(DataFrame.unionByName, resolved)
            return matches.select("doc", "pos", "matched", "source_id")
        suffixes = block_matches.filter(~F.col("settled")).select(
            "slot", "doc", "pos", "lcp"
        )
        last_slot = last_slot or suffixes.agg(F.max("slot")).first()[0] or 0
        width *= block_slots


def _sweep_blocks(suffixes: DataFrame, width: int, is_final_pass: bool) -> DataFrame:
    def match_block(block: pa.Table) -> pa.Table:
        return _match_within_block(block, is_final_pass)

    return suffixes.groupBy(F.expr(f"slot div {width}")).applyInArrow(
        match_block, _SWEEP_SCHEMA
    )


def _match_within_block(block: pa.Table, is_final_pass: bool) -> pa.Table:
    """Match suffixes within a block and flag those that cannot have a longer match outside it."""
    block = block.sort_by("slot")
    flattened = block.flatten()
    sort_keys = [(name, "ascending") for name in ("doc.doc_id", "doc.digest", "pos")]
    corpus_ranks = np.argsort(
        pc.sort_indices(flattened, sort_keys, null_placement="at_start").to_numpy()
    )
    lcp = block["lcp"].to_numpy().copy()
    match_lengths, sources = _traverse_lcp_intervals(
        lcp.tolist(), corpus_ranks.tolist()
    )

    is_resolved = np.ones(len(lcp), bool)
    if not is_final_pass:
        left_lcp = np.minimum.accumulate(lcp)
        right_lcp = np.minimum.accumulate(
            np.append(lcp[1:], np.iinfo(np.int32).max)[::-1]
        )[::-1]
        is_resolved = np.array(match_lengths) >= np.maximum(left_lcp, right_lcp)
        unresolved = np.flatnonzero(~is_resolved)
        lcp[unresolved] = np.minimum.reduceat(lcp, np.append(0, unresolved[:-1] + 1))
    return pa.table(
        {name: block[name] for name in ("slot", "doc", "pos")}
        | {
            "lcp": lcp,
            "matched": pa.array(match_lengths, pa.int32()),
            "source_id": flattened["doc.doc_id"].take(sources),
            "settled": is_resolved,
        }
    )


def _traverse_lcp_intervals(
    lcp: list[int], corpus_ranks: list[int]
) -> tuple[list[int], list[int]]:
    """Traverse LCP intervals bottom-up, returning each suffix's match length and source index.

    When two intervals merge, their earliest suffixes are compared and the later one is recorded as
    a duplicate of the other.
    """
    match_lengths = [0] * len(lcp)
    sources = [0] * len(lcp)
    open_intervals: list[tuple[int, int]] = []
    for index, next_lcp in enumerate([*lcp[1:], 0]):
        earliest = index
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            depth, candidate = open_intervals.pop()
            earliest, duplicate = sorted(
                (earliest, candidate), key=corpus_ranks.__getitem__
            )
            match_lengths[duplicate], sources[duplicate] = depth, earliest
        open_intervals.append((next_lcp, earliest))
    return match_lengths, sources
