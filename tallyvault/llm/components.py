"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvault.sources.folders import Scratch


def find_connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``root``, the component's smallest node.

    Roots are omitted from the output. No iteration increases the edge count, and the number of
    iterations is logarithmic in component size. A node's neighbours are only brought together in
    a ``min``, which is partially aggregated map-side, and in joins, whose skewed partitions Spark
    splits.
    """
    ordered = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = scratch.stage(ordered.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = scratch.stage(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.select(source_node.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_leaf", "node")
    )
    is_inner = (F.max("is_leaf") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )
