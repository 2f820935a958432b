"""Customer reallocation between nodes: data volume, uniformity, load projection and planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_label, month_start
from tallyvault.functions.money import floor_at_zero, integer_divide, to_wide_decimal
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.pairs import unpack_major, unpack_node, pack_node
from tallyvault.functions.stays import NODE_KEYS, PLACEMENT_KEYS
from tallyvault.functions.windows import preceding_frame, customer_window
from tallyvault.operators.accounts import Accounts
from tallyvault.operators.customers import customer_summary
from tallyvault.operators.history import get_node_arrivals
from tallyvault.operators.ranking import magnitude_bucket, with_running_sums
from tallyvault.operators.skew import broadcast_if_small
from tallyvault.sources.folders import stage

PROJECTED_STEPS = 12

# Materialize a long projection after this many steps to truncate its query plan.
_STEPS_PER_STAGE = 16


def reallocation_data_moved(stays: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count moves and sum the storage moved per month, origin and destination.

    A move transfers the customer's storage as of the end of the previous day. Stays and postings
    are aggregated together to one row per customer and day, so a single window yields both the
    origin and that storage.
    """
    placements = stays.filter(all_not_null(*PLACEMENT_KEYS)).select(
        "customer_id", F.col("start_date").alias("day"), pack_node().alias("node")
    )
    prior_days_window = preceding_frame(customer_window("day"))
    origin = F.col("origin")
    destination = F.col("destination")
    return (
        Accounts(ledger)
        .postings.select("customer_id", "day", "net")
        .unionByName(placements, allowMissingColumns=True)
        .groupBy("customer_id", "day")
        .agg(F.sum("net").alias("net"), F.max("node").alias("destination"))
        .withColumns(
            {
                "origin": F.last(destination, ignorenulls=True).over(prior_days_window),
                "balance": F.zeroifnull(F.sum("net").over(prior_days_window)),
            }
        )
        .filter(origin != destination)
        .groupBy(month_start("day").alias("month"), origin, destination)
        .agg(
            F.count("*").alias("moves"),
            F.sum(floor_at_zero(F.col("balance"))).alias("data_moved"),
        )
        .select(
            month_label("month").alias("move_month"),
            *unpack_node(origin, ("from_region", "from_node")),
            *unpack_node(destination, ("to_region", "to_node")),
            "moves",
            "data_moved",
        )
    )


def reallocation_randomness(stays: DataFrame) -> DataFrame:
    """Compute each region's chi-square statistic for uniform reallocation among its own nodes.

    Under random placement it is near ``nodes - 1``, and ``same_node_share`` is near ``1 / nodes``.
    """
    node = F.col("node")
    previous_node = F.col("previous")
    node_counts = (
        get_node_arrivals(stays)
        .withColumn("previous", F.lag(node).over(customer_window("start_date")))
        .groupBy(node)
        .agg(
            F.count_if(unpack_major(previous_node) == unpack_major(node)).alias(
                "landed"
            ),
            F.count_if(previous_node == node).alias("kept"),
        )
    )
    nodes = F.count("*")
    draws = F.sum("landed")
    observed = to_wide_decimal(F.col("landed"))
    # The sum of (observed - expected)**2 / expected, rearranged to subtract exact integers.
    numerator = (
        F.sum(observed * observed) * nodes - to_wide_decimal(draws) * draws
    ).cast("double")
    return (
        node_counts.groupBy(unpack_major(node).alias("region_id"))
        .agg(
            nodes.alias("nodes"),
            draws.alias("draws"),
            F.try_divide(F.sum("kept"), draws).alias("same_node_share"),
            F.try_divide(numerator, draws).alias("chi_square"),
        )
        .filter(F.col("draws") > 0)
    )


def compute_transition_probabilities(stays: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each packed ``node`` to each ``target``.

    Every node has a self-transition row, where ``customers`` counts those whose latest stay is on
    that node. A node with no outgoing transitions is absorbing: its self-transition share is 1.
    """
    node = F.col("node")
    next_node = F.col("following")
    targets = F.array_distinct(F.array(node, F.coalesce(next_node, node)))
    total_outgoing = F.sum("transitions").over(Window.partitionBy(node))

    def count_stays_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("stays")).otherwise(0))

    return (
        get_node_arrivals(stays)
        .withColumn("following", F.lead(node).over(customer_window("start_date")))
        .groupBy(node, next_node)
        .agg(F.count("*").alias("stays"))
        .withColumn("target", F.explode(targets))
        .groupBy(node, "target")
        .agg(
            count_stays_if(next_node == F.col("target")).alias("transitions"),
            count_stays_if(next_node.isNull()).alias("customers"),
        )
        .withColumn(
            "share", F.coalesce(F.try_divide("transitions", total_outgoing), F.lit(1.0))
        )
    )


def project_node_load(stays: DataFrame, steps: int = PROJECTED_STEPS) -> DataFrame:
    """Project the expected customers per node after 0 to ``steps`` further reallocations.

    The history is read once. Each horizon starts from the current load and applies the observed
    transition probabilities once per step, so each step is one join on node-level tables.
    """
    transitions = stage(compute_transition_probabilities(stays))
    is_self_loop = F.col("node") == F.col("target")
    transition_matrix = broadcast_if_small(
        transitions.select("node", "target", "share")
    )
    loads = (
        transitions.filter(is_self_loop)
        .withColumn("round_no", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .select(
            "node",
            "round_no",
            F.col("round_no").alias("steps_left"),
            F.col("customers").cast("double").alias("expected_customers"),
        )
    )
    weight = F.when(F.col("steps_left") > 0, F.col("share")).otherwise(
        is_self_loop.cast("double")
    )
    for step in range(1, steps + 1):
        loads = (
            loads.join(transition_matrix, "node")
            .groupBy(
                F.col("target").alias("node"),
                "round_no",
                (F.col("steps_left") - 1).alias("steps_left"),
            )
            .agg(
                F.sum(F.col("expected_customers") * weight).alias("expected_customers")
            )
        )
        if step % _STEPS_PER_STAGE == 0:
            loads = stage(loads)
    return loads.select(*unpack_node(F.col("node")), "round_no", "expected_customers")


def plan_reallocation(ledger: DataFrame, stays: DataFrame, seed: int = 0) -> DataFrame:
    """Reassign each customer on a node to another random node in their region, if one exists.

    Each node's customers are ranked by descending storage and assigned round-robin, with the
    destination order randomized every round. Per source node, destination counts therefore differ
    by at most one, and storage totals by at most the largest customer's storage. All randomness
    comes from seeded hashes, so results are deterministic across runs and task retries.
    """
    node_ids = F.collect_set("node_id").alias("node_ids")
    region_nodes = stage(stays.groupBy("region_id").agg(node_ids))
    storage = F.col("storage")
    tiebreaker = F.xxhash64(F.lit(seed), "customer_id")
    placements = stage(
        customer_summary(ledger, stays)
        .filter(all_not_null(*NODE_KEYS))
        .select(
            "customer_id", *NODE_KEYS, floor_at_zero(F.col("balance")).alias("storage")
        )
    )
    ranked = with_running_sums(
        placements.withColumn("seat", F.lit(1)),
        keys=NODE_KEYS,
        order=[-storage, tiebreaker, "customer_id"],
        measures=["seat"],
        bands=[
            -magnitude_bucket(storage),
            F.array(-storage, F.shiftright(tiebreaker, 56)),
        ],
    )
    num_targets = F.size("destinations")
    round_index = integer_divide(F.col("seat_before"), num_targets)
    permutation = F.array_sort(
        F.transform(
            "destinations",
            lambda node: F.struct(
                F.xxhash64(F.lit(seed), *NODE_KEYS, round_index, node),
                node.alias("node"),
            ),
        )
    )
    target_node = F.when(
        num_targets > 0, permutation[F.col("seat_before") % num_targets]["node"]
    )
    return (
        ranked.join(broadcast_if_small(region_nodes), "region_id")
        .withColumn("destinations", F.array_remove("node_ids", F.col("node_id")))
        .select(
            "customer_id",
            "region_id",
            F.col("node_id").alias("from_node"),
            F.coalesce(target_node, "node_id").alias("to_node"),
            storage,
        )
    )
