"""Streaming storage totals per node, computed from the transaction and reallocation feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyvault.functions.money import floor_at_zero
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.stays import NODE_KEYS, PLACEMENT_KEYS
from tallyvault.operators.accounts import Accounts
from tallyvault.operators.moves import move_precedence
from tallyvault.sources.folders import Scratch
from tallyvault.sources.store import Change, Store
from tallyvault.streaming.feed import counted_feed
from tallyvault.streaming.runner import start_transactional_query

NODE_TOTALS = "node_storage"
POSITIONS = "customer_positions"


def start_node_storage(
    feed: DataFrame,
    moves: DataFrame,
    ledger: DataFrame,
    stays: DataFrame,
    store: Store,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain each node's customer count and total storage in ``NODE_TOTALS``.

    ``POSITIONS`` holds each customer's balance and placement, initialized from ``ledger`` and
    ``stays``. A batch subtracts affected customers from their old node and adds them to their
    new one, so reads, shuffles and writes scale with the batch rather than the full dataset.
    """
    if not store.has(POSITIONS):
        # Treat stays as moves with a null issued_at. Nulls sort first, so real moves take precedence.
        initial_moves = stays.withColumns(
            {
                "issued_at": F.lit(None).cast("timestamp_ntz"),
                "move_id": F.lit(None).cast("long"),
            }
        )
        initial_positions = _aggregate_positions(
            _build_events(Accounts(ledger).final_balances(), initial_moves)
        )
        with store.commit() as change:
            positions = change.replace(
                POSITIONS, initial_positions, lookup="customer_id"
            )
            change.replace(NODE_TOTALS, _sum_node_loads(_to_load_deltas(positions, 1)))
    amounts = counted_feed(feed).select("customer_id", F.col("net").alias("balance"))
    return start_transactional_query(
        _build_events(amounts, moves), store, NODE_TOTALS, _apply_batch, trigger=trigger
    )


def _build_events(amounts: DataFrame, moves: DataFrame) -> DataFrame:
    placements = moves.filter(all_not_null(*PLACEMENT_KEYS)).select(
        "customer_id", move_precedence().alias("placement")
    )
    return amounts.unionByName(placements, allowMissingColumns=True)


def _aggregate_positions(events: DataFrame) -> DataFrame:
    """Return one position per customer. The balance is null until their first transaction."""
    return events.groupBy("customer_id").agg(
        F.sum("balance").alias("balance"), F.max("placement").alias("placement")
    )


def _to_load_deltas(positions: DataFrame, sign: int) -> DataFrame:
    return positions.filter(all_not_null("balance")).select(
        *[F.col("placement")[name].alias(name) for name in NODE_KEYS],
        F.lit(sign).alias("customers"),
        (floor_at_zero(F.col("balance")) * sign).alias("data_needed"),
    )


def _sum_node_loads(loads: DataFrame) -> DataFrame:
    return (
        loads.groupBy(*NODE_KEYS)
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("data_needed").alias("data_needed"),
        )
        .filter(F.col("customers") > 0)
    )


def _apply_batch(batch: DataFrame, change: Change) -> None:
    store = change.store
    with Scratch(store.spark) as scratch:
        updates = scratch.stage(_aggregate_positions(batch))
        old_positions = scratch.stage(
            store.read(POSITIONS, matching=updates.select("customer_id"))
        )
        new_positions = change.upsert(
            POSITIONS,
            _aggregate_positions(old_positions.unionByName(updates)),
            ["customer_id"],
        )
        deltas = _to_load_deltas(old_positions, -1).unionByName(
            _to_load_deltas(new_positions, 1)
        )
        change.replace(
            NODE_TOTALS, _sum_node_loads(store.read(NODE_TOTALS).unionByName(deltas))
        )
