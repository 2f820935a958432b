"""Per-customer tables maintained with Spark's built-in stateful streaming aggregation.

Sums and maxima are order-independent, so there is no watermark and late rows are never dropped.
Each batch is partially aggregated by customer before the shuffle and writes only changed customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyvault.functions.money import floor_at_zero
from tallyvault.operators.accounts import Accounts
from tallyvault.operators.moves import get_current_nodes
from tallyvault.sources.store import Change, Store
from tallyvault.streaming.runner import start_transactional_query

ALLOCATIONS = "live_allocations"
NODE_DIRECTORY = "node_directory"


def start_allocation(
    ledger: DataFrame, store: Store, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain each customer's balance and Option 3 storage allocation in ``ALLOCATIONS``."""
    balances = Accounts(ledger).final_balances()
    allocations = balances.withColumn("data_needed", floor_at_zero(F.col("balance")))
    return _start_upsert_stream(allocations, store, ALLOCATIONS, trigger)


def start_node_directory(
    moves: DataFrame, store: Store, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain each customer's current node assignment in ``NODE_DIRECTORY``."""
    return _start_upsert_stream(
        get_current_nodes(moves), store, NODE_DIRECTORY, trigger
    )


def _start_upsert_stream(
    customer_aggregates: DataFrame, store: Store, table: str, trigger: dict | None
) -> StreamingQuery:
    def upsert_batch(batch: DataFrame, change: Change) -> None:
        change.upsert(table, batch, ["customer_id"])

    return start_transactional_query(
        customer_aggregates, store, table, upsert_batch, "update", trigger
    )
