"""Depth-first ordering of trees of any size and shape, using Euler tours and list ranking."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvault.llm.workspace import Workspace


def compute_preorder(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``node`` with its zero-based preorder ``position`` and ``depth`` in its tree.

    The input has a unique numeric ``node`` id, its ``parent`` (null for roots) and ``tree_size``.
    Children are visited in id order. An Euler tour has one entry step and one exit step per node.
    Prefix sums over the steps are computed by pointer jumping, which doubles the jump distance on
    each pass, so no task has to hold a whole tree. A tree is excluded from later passes once the
    jump distance covers its tour.
    """
    steps = workspace.stage(_build_euler_tours(nodes, workspace))
    jump_distance = 1
    finished = []
    while True:
        is_covered = 2 * F.col("tree_size") <= jump_distance
        finished.append(steps.filter(is_covered & (F.col("step") % 2 == 0)))
        if (steps := steps.filter(~is_covered)).isEmpty():
            break
        predecessors = steps.select(
            F.col("step").alias("before"),
            F.struct("before", "entered", "left").alias("behind"),
        )
        steps = workspace.stage(
            steps.withColumn("before", F.coalesce("before", -1 - F.col("step")))
            .join(predecessors, "before", "left")
            .select(
                "step",
                "behind.before",
                *[
                    (F.col(n) + F.zeroifnull(f"behind.{n}")).alias(n)
                    for n in ("entered", "left")
                ],
                "tree_size",
            )
        )
        jump_distance *= 2
    return reduce(DataFrame.unionByName, finished).select(
        F.expr("step div 2").alias("node"),
        (F.col("entered") - 1).alias("position"),
        (F.col("entered") - F.col("left") - 1).alias("depth"),
    )


def _build_euler_tours(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Build Euler tours as linked lists in which ``before`` points to the previous step.

    Step ``2n`` enters node n and step ``2n + 1`` exits it.
    """
    children = nodes.filter(F.col("parent").isNotNull()).select("parent", "node")
    ranked = workspace.numbered(children, ["parent", "node"], "rank")
    shifted = ranked.withColumn("rank", F.col("rank") + 1).withColumnRenamed(
        "node", "elder"
    )
    previous_siblings = ranked.join(shifted, ["parent", "rank"]).select("node", "elder")
    last_children = (
        children.groupBy("parent").agg(F.max("node")).toDF("node", "youngest")
    )

    node = F.col("node")
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    entry_step = [
        2 * node,
        F.coalesce(2 * F.col("elder") + 1, 2 * F.col("parent")),
        one,
        zero,
    ]
    exit_step = [
        2 * node + 1,
        F.coalesce(2 * F.col("youngest") + 1, 2 * node),
        zero,
        one,
    ]
    tour_steps = F.stack(F.lit(2), *entry_step, *exit_step).alias(
        "step", "before", "entered", "left"
    )
    linked_nodes = nodes.join(previous_siblings, "node", "left").join(
        last_children, "node", "left"
    )
    return linked_nodes.select(tour_steps, "tree_size")
