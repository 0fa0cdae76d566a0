"""Cluster stations by climate."""

from pyspark.sql import DataFrame

from skyledger.operators import clusters
from skyledger.sources import outputs


def cluster_climates(
    daily: DataFrame, target: str, k: int = clusters.DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Cluster stations by climate, write the centroids to `target`, and return the assignments."""
    clustering = clusters.cluster_stations(daily, k)
    outputs.overwrite_parquet(clustering.centres, target)
    return clustering.members
