"""Segment accounts by clustering their profile counters."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.plans.workspace import ScratchTable, materialize

COUNTERS = [
    "followers_count",
    "friends_count",
    "listed_count",
    "favourites_count",
    "statuses_count",
]


@dataclass(frozen=True)
class Segmentation:
    """``accounts`` holds each account's ``segment`` and centroid ``distance``; ``segments``, each centroid and ``size``."""

    accounts: DataFrame
    segments: DataFrame


def account_features(users: DataFrame) -> DataFrame:
    """Return ``log1p`` of each counter's maximum per ``user_id``, standardized to zero mean and unit variance."""
    log_counts = (
        F.log1p(F.greatest(F.max(name), F.lit(0))).alias(name) for name in COUNTERS
    )
    stat_exprs = {
        name: F.struct(
            F.avg(name).alias("mean"),
            F.stddev_pop(name).alias("deviation"),
            F.min(name),
            F.max(name),
        )
        for name in COUNTERS
    }
    features = materialize(users.groupBy(F.col("id").alias("user_id")).agg(*log_counts))
    stats = features.agg(
        *(expr.alias(name) for name, expr in stat_exprs.items())
    ).first()

    def standardize(name: str) -> Column:
        mean, stddev, min_value, max_value = stats[name]
        return F.lit(0.0) if min_value == max_value else (F.col(name) - mean) / stddev

    return features.select(
        "user_id", *(standardize(name).alias(name) for name in COUNTERS)
    )


def segment_accounts(
    users: DataFrame, num_segments: int = 6, max_iterations: int = 20, seed: int = 0
) -> Segmentation:
    """Cluster accounts with k-means on :func:`account_features`."""
    features = ScratchTable(account_features(users), accounts=F.count("*"))
    if features.measured["accounts"]:
        vectors = VectorAssembler(inputCols=COUNTERS, outputCol="features").transform(
            features.rows
        )
        model = KMeans(
            k=num_segments, maxIter=max_iterations, seed=seed, predictionCol="segment"
        ).fit(vectors)
        assignments = materialize(model.transform(vectors).drop("features"))
    else:
        assignments = features.rows.withColumn("segment", F.lit(0))

    # Recompute the centroids, because the model's cluster centres predate the final assignment.
    centroids = materialize(
        assignments.groupBy("segment").agg(
            F.count("*").alias("size"),
            *(F.avg(name).alias(f"mean_{name}") for name in COUNTERS),
        )
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in COUNTERS)
    )
    # Safe to broadcast: there is only one row per segment.
    accounts = assignments.join(F.broadcast(centroids), "segment").select(
        "user_id", "segment", distance.alias("distance")
    )
    return Segmentation(accounts, centroids)
