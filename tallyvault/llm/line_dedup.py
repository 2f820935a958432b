"""Deduplicate repeated runs of lines using a suffix array over line ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.llm.rows import (
    doc_key,
    keyed_texts,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyvault.llm.suffix_array import (
    find_longest_previous_matches,
    build_suffix_array,
)
from tallyvault.llm.workspace import Workspace
from tallyvault.operators.skew import broadcast_if_small
from tallyvault.sources.folders import stage

# A repeated run is treated as coincidental only if it is below both thresholds.
MIN_CHARS = 50
MIN_OCCURRENCES = 3

_PADDING = " \t\v\f\r"


def dedup_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = MIN_CHARS,
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Remove runs of lines that have an earlier occurrence, ordered by ``doc_id`` and line number.

    A run qualifies if it has at least ``min_lines`` lines and either has at least ``min_chars``
    characters or occurs at least ``min_occurrences`` times in the corpus. Runs may repeat within a
    document but never cross document boundaries. Lines are trimmed before comparison. Blank lines
    don't break a run and are removed only when inside one. The first occurrence of every line is
    kept.

    Returns all rows with the deduplicated ``text``, the original ``n_lines``, ``n_removed_lines``
    and ``removed_runs``. The latter lists the maximal runs, which may overlap, each with its
    zero-based ``first_line`` and ``last_line`` and the ``source_id`` of a document containing an
    earlier occurrence.

    Null and empty texts are unchanged and have 0 lines. Rows with the same id and text count as one
    document and are not deduplicated against each other. Empty input produces empty output. See
    ``tallyvault.llm.rows`` for other edge cases. Texts are shuffled once, to join with their runs.
    """
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.stage(_find_repeated_lines(docs, workspace))
        matches = find_longest_previous_matches(
            build_suffix_array(lines.drop("chars"), workspace), workspace
        )
        positions = workspace.stage(
            _with_run_lookahead(lines, max(min_lines, 1), max(min_chars, 1))
        )
        duplicates = _filter_short_matches(
            matches, positions, min_occurrences, workspace
        )
        runs = stage(_maximal_runs(duplicates.filter(F.col("matched") >= min_lines)))

    def to_line_range(run: Column) -> Column:
        return F.struct(
            F.col("filled")[run["pos"]]["line"].alias("first_line"),
            F.col("filled")[run["pos"] + run["matched"] - 1]["line"].alias("last_line"),
            run["source_id"].alias("source_id"),
        )

    retained_slices = F.zip_with(
        F.array_prepend("removed.last_line", -1),
        F.array_append("removed.first_line", F.size("lines")),
        lambda last, first: F.slice(
            "lines", last + 2, F.greatest(first - last - 1, F.lit(0))
        ),
    )
    deduplicated = (
        pack_rows(docs, doc_key())
        .join(runs.hint("shuffle_hash"), "doc", "left")
        .withColumn("lines", F.split(text_or_empty("row.text"), "\n"))
        .withColumn(
            "filled",
            F.when(F.col("runs").isNotNull(), _non_blank_lines(F.col("lines"))),
        )
        .withColumn(
            "removed", F.coalesce(F.transform("runs", to_line_range), F.array())
        )
        .withColumn("kept", F.flatten(retained_slices))
    )
    return unpack_rows(
        deduplicated,
        text=F.when(F.col("row.text").isNotNull(), F.array_join("kept", "\n")),
        n_lines=F.when(F.col("row.text") != "", F.size("lines"))
        .otherwise(0)
        .cast("long"),
        n_removed_lines=(F.size("lines") - F.size("kept")).cast("long"),
        removed_runs=F.col("removed"),
    )


def _non_blank_lines(lines: Column) -> Column:
    """Return the non-blank lines as structs of ``line`` number and trimmed ``content``."""
    numbered_lines = F.transform(
        lines,
        lambda text, index: F.struct(
            index.alias("line"), F.btrim(text, F.lit(_PADDING)).alias("content")
        ),
    )
    return F.filter(numbered_lines, lambda line: line["content"] != "")


def _find_repeated_lines(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return every position of a repeated line, with its length (``chars``) and id (``symbol``)."""
    lines = workspace.stage(
        keyed_texts(docs)
        .select(
            "doc",
            F.posexplode(_non_blank_lines(F.split("text", "\n"))).alias("pos", "line"),
        )
        .select(
            "doc",
            "pos",
            F.length("line.content").alias("chars"),
            F.unhex(F.md5("line.content")).alias("checksum"),
        )
    )
    repeated_checksums = (
        lines.groupBy("checksum").count().filter(F.col("count") > 1).drop("count")
    )
    line_ids = workspace.numbered(repeated_checksums, ["checksum"], "symbol")
    return lines.join(line_ids, "checksum").drop("checksum")


def _with_run_lookahead(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return one row per distinct position, with lookahead columns for the run starting there.

    ``shortest`` holds the ids of the run's first ``min_lines`` lines, and ``needed`` is the number
    of lines required to reach ``min_chars``. Each is null if too few repeated lines follow.
    """
    doc_window = Window.partitionBy("doc").orderBy("pos")
    is_contiguous = (
        F.lead("pos", min_lines - 1).over(doc_window) == F.col("pos") + min_lines - 1
    )
    symbols = F.collect_list("symbol").over(doc_window.rowsBetween(0, min_lines - 1))
    char_window = (
        Window.partitionBy("doc").orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    return (
        lines.repartition("doc")
        .distinct()
        .withColumn("shortest", F.when(is_contiguous, symbols))
        .withColumn("offset", F.sum("chars").over(doc_window) - F.col("chars"))
        .withColumn("reach", F.sum("chars").over(char_window))
        .withColumn(
            "needed",
            F.when(F.col("reach") >= min_chars, F.count("*").over(char_window)),
        )
        .select("doc", "pos", "shortest", "needed")
    )


def _filter_short_matches(
    matches: DataFrame, positions: DataFrame, min_occurrences: int, workspace: Workspace
) -> DataFrame:
    """Keep long matches; truncate short ones to their prefix of frequent runs, or drop them."""
    run_counts = positions.groupBy("shortest").count()
    frequent_runs = workspace.stage(
        run_counts.filter(F.col("count") >= min_occurrences)
    )
    is_frequent = F.col("count").isNotNull()
    is_long = F.col("matched") >= F.col("needed")
    reverse_window = Window.partitionBy("doc").orderBy(F.desc("pos"))
    next_rare_pos = F.min(F.when(~is_frequent, F.col("pos"))).over(reverse_window)
    prefix_length = F.least(
        "matched", F.col("next_rare") - F.col("pos") + F.size("shortest") - 1
    )
    return (
        positions.join(broadcast_if_small(frequent_runs), "shortest", "left")
        .withColumn("next_rare", next_rare_pos)
        .join(matches, ["doc", "pos"])
        .filter(is_long | is_frequent)
        .withColumn(
            "matched", F.when(is_long, F.col("matched")).otherwise(prefix_length)
        )
        .select(matches.columns)
    )


def _maximal_runs(matches: DataFrame) -> DataFrame:
    """Collect each document's matches in order, excluding those contained in an earlier match."""
    end = F.col("pos") + F.col("matched")
    preceding = (
        Window.partitionBy("doc")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_end = F.zeroifnull(F.max(end).over(preceding))
    return (
        matches.withColumn("reaches_further", end > previous_end)
        .filter("reaches_further")
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "matched", "source_id"))).alias(
                "runs"
            )
        )
    )
