"""Cluster stations by seasonal temperature profile, using k-means over twelve monthly means."""

import math
import statistics
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators import series
from skyledger.sources.storage import checkpoint

MONTHS_PER_YEAR = 12
DEFAULT_NUM_CLUSTERS = 5
# Clustering has converged when no centroid moves further than this, in degrees Fahrenheit.
TOLERANCE = 1e-3

Centroid = list[float]


class ClusteringResult(NamedTuple):
    """Cluster assignments (`members`, one row per station) and centroids (`centres`)."""

    members: DataFrame
    centres: DataFrame


def seasonal_profiles(daily_df: DataFrame) -> DataFrame:
    """Compute mean temperature per calendar month, for stations with data in all twelve months."""
    temperatures_df = series.select_temperatures(daily_df).withColumn(
        "month", F.month("date")
    )
    monthly_means = [
        F.avg(F.when(F.col("month") == month, F.col("temperature")))
        for month in range(1, MONTHS_PER_YEAR + 1)
    ]
    profiles_df = temperatures_df.groupBy("station").agg(
        F.array(*monthly_means).alias("profile")
    )
    return profiles_df.where(F.forall("profile", F.isnotnull))


def _distance(centroid: Centroid) -> Column:
    squared_diffs = F.zip_with("profile", F.lit(centroid), lambda x, y: (x - y) ** 2)
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _assign_clusters(profiles_df: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest `cluster` and its `distance`. Tie-breaking is independent of cluster IDs."""
    candidates = [
        F.struct(
            _distance(centroid),
            F.lit(sorted(centroids).index(centroid)),
            F.lit(cluster_id),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    candidate_array = F.array(*candidates).cast(
        "array<struct<distance: double, tie: int, cluster: int>>"
    )
    return profiles_df.select("*", F.inline(F.array(F.array_min(candidate_array))))


def _compute_centroids(assigned_df: DataFrame) -> DataFrame:
    monthly_means = [F.avg(F.col("profile")[month]) for month in range(MONTHS_PER_YEAR)]
    return assigned_df.groupBy("cluster").agg(
        F.array(*monthly_means).alias("profile"), F.count("*").alias("n_stations")
    )


def _init_centroids(profiles_df: DataFrame, k: int, seed: int) -> list[Centroid]:
    """Return `k` centroids from k-means, or the distinct profiles if there are at most `k`."""
    distinct_rows = profiles_df.select("profile").distinct().take(k + 1)
    if len(distinct_rows) <= k or k == 1:
        return [row.profile for row in distinct_rows[:k]]
    features_df = profiles_df.select(array_to_vector("profile").alias("features"))
    model = KMeans(k=k, seed=seed, tol=TOLERANCE, maxIter=300).fit(features_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return centroids + [row.profile for row in distinct_rows[: k - len(centroids)]]


def _refine_centroids(
    profiles_df: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Iterate until every cluster is non-empty and each centroid is the mean of its members.

    Spark's k-means may stop early or leave a cluster empty. An empty cluster is reinitialized
    with the profile furthest from its assigned centroid.
    """
    while True:
        assigned_df = _assign_clusters(profiles_df, centroids)
        means = {
            row.cluster: row.profile
            for row in _compute_centroids(assigned_df).collect()
        }
        if len(means) < len(centroids):
            furthest_profile = (
                assigned_df.orderBy(F.desc("distance"), "profile").first().profile
            )
            centroids = [
                means.get(cluster_id, furthest_profile)
                for cluster_id in range(len(centroids))
            ]
        elif all(
            math.dist(centroids[cluster_id], mean) <= TOLERANCE
            for cluster_id, mean in means.items()
        ):
            ids_by_temperature = sorted(
                means, key=lambda cluster_id: statistics.fmean(means[cluster_id])
            )
            return [centroids[cluster_id] for cluster_id in ids_by_temperature]
        else:
            centroids = [means[cluster_id] for cluster_id in range(len(centroids))]


def cluster_stations(
    daily_df: DataFrame, k: int = DEFAULT_NUM_CLUSTERS, seed: int = 0
) -> ClusteringResult:
    """Group the stations into `k` non-empty clusters, numbered from coldest to warmest."""
    profiles_df = checkpoint(seasonal_profiles(daily_df))
    assigned_df = _assign_clusters(
        profiles_df,
        _refine_centroids(profiles_df, _init_centroids(profiles_df, k, seed)),
    )
    profile_sum = F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x)
    members_df = assigned_df.select(
        "station",
        (profile_sum / MONTHS_PER_YEAR).alias("annual_mean"),
        "cluster",
        "distance",
    )
    return ClusteringResult(members_df, _compute_centroids(assigned_df))
