"""Customer segmentation by activity, deposit share and balance, for planning storage offers."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.money import DEPOSIT, signed_log
from tallyvault.operators.accounts import get_valid_transactions
from tallyvault.sources.folders import stage

NUM_SEGMENTS = 5


def customer_profiles(ledger: DataFrame) -> DataFrame:
    """Return each customer's ``txn_count``, ``deposit_share`` (by count) and ``balance``."""
    return (
        get_valid_transactions(ledger)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("txn_count"),
            (F.count_if(F.col("txn_type") == DEPOSIT) / F.count("*")).alias(
                "deposit_share"
            ),
            F.sum("net").alias("balance"),
        )
    )


def customer_segments(
    ledger: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return customer profiles with a k-means ``segment``, numbered by ascending balance."""
    profiles_df = stage(customer_profiles(ledger))
    features = {
        "wealth": signed_log(F.col("balance")),
        "activity": F.log("txn_count"),
        "habit": F.col("deposit_share"),
    }
    feature_stats = profiles_df.agg(
        *[
            F.array(F.avg(feature), F.stddev_pop(feature))
            for feature in features.values()
        ]
    ).first()
    if feature_stats[0][0] is None:
        return profiles_df.withColumn("segment", F.lit(0))
    scaled_features = {
        name: (feature - mean) / stddev if stddev else F.lit(0.0)
        for (name, feature), (mean, stddev) in zip(features.items(), feature_stats)
    }
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    features_df = assembler.transform(profiles_df.withColumns(scaled_features)).select(
        "features"
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005, solver="row").fit(
        features_df
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return profiles_df.withColumn(
        "segment", _nearest_centroid(list(scaled_features.values()), centroids)
    )


def _nearest_centroid(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (value - coordinate) ** 2 for value, coordinate in zip(point, centroid)
        )

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"), F.lit(index).alias("segment")
        )
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))["segment"]
