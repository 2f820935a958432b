"""Incremental merge of reallocation moves into the stay history table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.stays import is_open
from tallyvault.operators.moves import (
    apply_moves,
    validate_moves,
    build_stays_from_moves,
)
from tallyvault.session import run_concurrently
from tallyvault.sources.folders import Scratch
from tallyvault.sources.schemas import MOVES, STAYS
from tallyvault.sources.store import Store, get_archive_name, get_quarantine_name

CHECKED_MOVES = "checked_moves"


def merge_moves(store: Store, moves: DataFrame, initial_df: DataFrame) -> None:
    """Apply new moves and quarantine those that are incomplete or stale.

    If the history does not exist, it is seeded from ``initial_df``. Closed stays are immutable and
    move to the archive table, so a merge rewrites only about one row per customer. The commit is
    atomic: readers see the old history before it and the new history after it.
    """
    table_exists = store.has(STAYS)
    unarchived_df = store.read_unarchived(STAYS) if table_exists else initial_df
    history_df = store.read(STAYS) if table_exists else initial_df
    new_df = store.unseen(moves, CHECKED_MOVES, "move_id")
    if table_exists and new_df.isEmpty():
        return
    with Scratch(store.spark) as scratch, store.commit() as commit:
        checked_df = commit.append(CHECKED_MOVES, validate_moves(new_df, history_df))
        is_rejected = F.col("reason").isNotNull()

        def rewrite_open_stays() -> None:
            new_stays_df = scratch.stage(
                build_stays_from_moves(checked_df.filter(~is_rejected))
            )
            commit.replace(
                STAYS, apply_moves(unarchived_df.filter(is_open()), new_stays_df)
            )

        run_concurrently(
            store.spark,
            [
                rewrite_open_stays,
                partial(
                    commit.append,
                    get_archive_name(STAYS),
                    unarchived_df.filter(~is_open()),
                ),
                partial(
                    commit.append,
                    get_quarantine_name(MOVES),
                    checked_df.filter(is_rejected),
                ),
            ],
        )
