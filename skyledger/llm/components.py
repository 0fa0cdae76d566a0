"""Connected components of an edge list, for graphs of any size and shape.

Large-star and small-star steps alternate until every component is a star rooted at its smallest
node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of rounds is
polylogarithmic, the edge count never grows, and no adjacency list is collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.llm.tables import Materializer


def _with_min_parent(edges: DataFrame, df: DataFrame, how: str) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return frames.join_lookup(df, min_parents, ["node"], how)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    children = edges.select(F.col("parent").alias("node"), F.col("node").alias("child"))
    joined = _with_min_parent(edges, children, "left")
    return joined.select("child", F.coalesce("least", "node")).toDF("node", "parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        _with_min_parent(edges, edges, "inner")
        .select(node, "least")
        .toDF("node", "parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select("node", F.lit(True)).union(
        edges.select("parent", F.lit(False))
    )
    by_node = endpoints.toDF("node", "is_child").groupBy("node")
    node_status = by_node.agg(
        (F.bool_or("is_child") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has two id columns. Edges are undirected and may contain duplicates.
    """
    oriented = edges.select(F.greatest(*edges.columns), F.least(*edges.columns))
    edges = store(oriented.toDF("node", "parent").where("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")
