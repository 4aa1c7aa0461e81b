"""Groups of pickup zones with a similar daily rhythm, such as morning commuting or night life."""

import functools
import itertools

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.operators.earnings import MIN_GROUP_TRIPS
from flagfall.session import run_concurrently
from flagfall.workspace import checkpoint

# k-means draws its first centres partition by partition, so a fixed layout makes it repeat on any cluster.
_PARTITIONS = 4

_NUM_STARTS = 3
_MAX_STARTS = 30
_MAX_ITERATIONS = 1000


def cluster_zones(
    clean: DataFrame, clusters: int = 4, min_trips: int = MIN_GROUP_TRIPS
) -> DataFrame:
    """Cluster zones by the share of their pickups in each hour. A cluster is named by its least zone id."""
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0)) / F.col("trips"),
    )
    profiles = checkpoint(
        clean.groupBy("pulocationid", "pickup_hour")
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("trips"),
            F.map_from_entries(F.collect_list(F.struct("pickup_hour", "count"))).alias(
                "by_hour"
            ),
        )
        .filter(F.col("trips") >= min_trips)
        .select(
            "pulocationid",
            "trips",
            shares.alias("profile"),
            array_to_vector(shares).alias("features"),
        )
        .repartitionById(_PARTITIONS, F.pmod("pulocationid", F.lit(_PARTITIONS)))
        .sortWithinPartitions("pulocationid")
    )
    clusters = min(clusters, profiles.select("profile").distinct().count())
    if clusters < 2:
        assigned = profiles.withColumns(
            {"prediction": F.lit(0), "centre": F.col("profile")}
        )
    else:
        model = _fit_best_kmeans(profiles, clusters)
        centres = F.lit([centre.tolist() for centre in model.clusterCenters()])
        assigned = model.transform(profiles).withColumn(
            "centre", centres[F.col("prediction")]
        )

    squares = F.zip_with("profile", "centre", lambda share, mean: (share - mean) ** 2)
    return assigned.select(
        "pulocationid",
        "trips",
        F.min("pulocationid")
        .over(Window.partitionBy("prediction"))
        .alias("cluster_id"),
        F.sqrt(
            F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
        ).alias("centre_distance"),
    )


def _fit_best_kmeans(profiles: DataFrame, clusters: int) -> KMeansModel:
    """The tightest of a few converged runs that leave no cluster empty."""
    settings = {
        "k": clusters,
        "initSteps": clusters,
        "maxIter": _MAX_ITERATIONS,
        "tol": 1e-9,
    }
    for seeds in itertools.batched(range(_MAX_STARTS), _NUM_STARTS):
        fits = (
            functools.partial(KMeans(seed=seed, **settings).fit, profiles)
            for seed in seeds
        )
        models = run_concurrently(profiles.sparkSession, fits)
        filled = [
            model
            for model in models
            if sum(size > 0 for size in model.summary.clusterSizes) == clusters
        ]
        if filled:
            return min(filled, key=lambda model: round(model.summary.trainingCost, 9))
    raise RuntimeError(
        f"k-means left a cluster empty from each of {_MAX_STARTS} starts"
    )
