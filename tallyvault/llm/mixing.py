"""Mix sources to target weights under a token budget, using only built-in Spark functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.windows import preceding_frame
from tallyvault.llm.rows import (
    WHITESPACE_TOKEN_PATTERN,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyvault.llm.workspace import Workspace
from tallyvault.operators.ranking import with_running_sums
from tallyvault.operators.skew import broadcast_if_small
from tallyvault.sources.folders import stage

MAX_EPOCHS = 3
SEED = 7


@dataclass(frozen=True)
class Level:
    """A level of the mixture tree: a column and each value's weight relative to its siblings.

    Unlisted values, including null, get the ``default`` weight. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, value: Column) -> Column:
        """Look up the weight of a column value, falling back to ``default``."""
        weight_map = F.map_from_arrays(
            F.lit([str(name) for name in self.weights]).cast("array<string>"),
            F.lit([float(weight) for weight in self.weights.values()]).cast(
                "array<double>"
            ),
        )
        return F.coalesce(
            F.try_element_at(weight_map, value), F.lit(float(self.default))
        )


def word_count() -> Column:
    """Count the whitespace-separated words in ``text``. This is the default token count."""
    return F.regexp_count(text_or_empty(), F.lit(WHITESPACE_TOKEN_PATTERN)).cast("long")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample a weighted mixture, returning each row once per zero-based ``epoch`` that includes it.

    ``allocate_leaf_budgets`` splits ``total_tokens``, which defaults to the input's token count.
    Each leaf is read as consecutive epochs, each with its own seeded ordering of ids, and
    contributes the prefix of whole documents closest to its budget. ``tokens`` is a row's token
    count and defaults to ``word_count``. The result doesn't depend on row order or partitioning.

    Null is treated as a regular value at each level. Null and empty texts count as zero tokens.
    Rows in a leaf that share an id, including null, are sampled together. Empty input produces
    empty output, and an existing ``epoch`` column is overwritten. Only each leaf's cutoff is joined
    to the rows, which avoids sorting the texts.
    """
    path = F.array(*[F.col(level.column).cast("string") for level in levels]).alias(
        "path"
    )
    n_tokens = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    id_hash = F.xxhash64("doc_id").alias("identity")
    sort_key = F.xxhash64(F.lit(seed), "full_epochs", "identity")
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = workspace.stage(
            docs.groupBy(path, id_hash).agg(F.sum(n_tokens).alias("tokens"))
        )
        leaves = workspace.stage(
            doc_sizes.groupBy("path").agg(F.sum("tokens").alias("tokens"))
        )
        epochs = workspace.stage(
            allocate_leaf_budgets(leaves, levels, total_tokens, max_epochs)
            .filter(F.col("budget") > 0)
            .select(
                "path",
                F.expr("budget div tokens").alias("full_epochs"),
                (F.col("budget") % F.col("tokens")).alias("rest"),
            )
        )
        candidates = doc_sizes.join(broadcast_if_small(epochs), "path").withColumn(
            "draw", sort_key
        )
        buckets = [F.shiftright("draw", 56), F.shiftright("draw", 48)]
        cutoffs = (
            with_running_sums(
                candidates.filter(F.col("rest") > 0),
                ["path"],
                ["draw"],
                ["tokens"],
                buckets,
            )
            .filter(2 * F.col("tokens_before") + F.col("tokens") <= 2 * F.col("rest"))
            .groupBy("path")
            .agg(F.max("draw").alias("last_draw"))
        )
        sampling_plan = stage(epochs.join(cutoffs, "path", "left"))

    n_epochs = F.col("full_epochs") + F.when(
        sort_key <= F.col("last_draw"), 1
    ).otherwise(0)
    sampled = (
        pack_rows(docs, path, id_hash)
        .join(broadcast_if_small(sampling_plan), "path")
        .filter(n_epochs > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs.cast("int") - 1)))
    )
    return unpack_rows(sampled, epoch=F.col("epoch"))


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Add a ``budget`` to each leaf, given its ``path`` array (one value per level) and ``tokens``.

    A leaf's capacity is its tokens times ``max_epochs``; a branch's is the sum over its leaves.
    Budgets are split top-down by weight, and any excess over a child's capacity is redistributed to
    its siblings, also by weight. A shortfall therefore reaches an ancestor's siblings only when the
    whole branch is at capacity. If the whole tree lacks capacity, the budgets sum to less than
    requested. Siblings are processed in a single task, as one row each.
    """
    if not levels or max_epochs < 1 or (total_tokens or 0) < 0:
        raise ValueError(
            "needs at least one level, max_epochs >= 1 and total_tokens >= 0"
        )
    weights = [
        level.weight_of(F.col("path")[depth]) for depth, level in enumerate(levels)
    ]
    is_included = F.array_min(F.array(*weights)) > 0
    capacity = F.sum(F.when(is_included, F.col("tokens") * max_epochs)).alias(
        "capacity"
    )
    root_budget = F.sum("tokens") if total_tokens is None else F.lit(total_tokens)
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        root_budget.alias("budget")
    )

    siblings = Window.partitionBy("parent")
    rate_cap = F.col("capacity") / F.col("weight")
    # Water-filling: each candidate rate (tokens per unit of weight) assumes that only siblings
    # with a lower rate cap are at capacity. The maximum candidate is the actual rate.
    allocated = F.zeroifnull(
        F.sum("capacity").over(preceding_frame(siblings.orderBy(rate_cap, "path")))
    )
    remaining_weight = F.sum("weight").over(
        siblings.orderBy(rate_cap.desc(), F.desc("path"))
    )
    for depth, weight in enumerate(weights):
        budgets = (
            leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(capacity)
            .filter(F.col("capacity") > 0)
            .withColumns({"weight": weight, "parent": F.slice("path", 1, depth)})
            .join(budgets.withColumnRenamed("path", "parent"), "parent")
            .withColumn("rate", (F.col("budget") - allocated) / remaining_weight)
            .select(
                "path",
                F.least(
                    "capacity", F.col("weight") * F.max("rate").over(siblings)
                ).alias("budget"),
            )
        )
    rounded_budget = F.zeroifnull(F.round("budget")).cast("long")
    return leaves.join(budgets, "path", "left").withColumn("budget", rounded_budget)
