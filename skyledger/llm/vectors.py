"""Shared vector search helpers: input filtering, matrix conversion and top-k merging."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.ragged import Ragged
from skyledger.llm.tables import deduplicate_by_key

VALUES_PER_BLOCK = 2**22
MERGE_FAN_IN = 16


def filter_finite(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and only finite components.

    Valid rows that share an id are deduplicated by keeping the greatest vector.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    df = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return deduplicate_by_key(
        df.where(F.col("vec_id").isNotNull() & is_finite), "vec_id", "embedding"
    )


def shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension, which is at least 1."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, width or 1


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `width` components."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return Ragged.from_lists(column).padded(width)


def top_k_per_query(
    queries: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple:
    """Select each query's top `k` hits from parallel arrays.

    Results are sorted by query, then by descending score, with ties going to the smaller id.
    """
    order = np.lexsort((vec_ids, -scores, queries))
    ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
    return tuple(column[order[ranks < k]] for column in (queries, vec_ids, scores))


def hit_lists_schema(score_type: str) -> str:
    """Return the `build_hit_lists` schema. `cost` is the negated score, so top hits sort first."""
    return f"query_id long, part long, hits array<struct<cost: {score_type}, vec_id: long>>"


def build_hit_lists(
    part: int, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Group the hits from candidate partition `part`, already sorted by query, into query lists."""
    unique_ids, offsets = np.unique(query_ids, return_index=True)
    hits = pa.StructArray.from_arrays([-scores, vec_ids], ["cost", "vec_id"])
    hit_lists = pa.ListArray.from_arrays(
        pa.array([*offsets, len(hits)], pa.int32()), hits
    )
    return pa.table(
        {
            "query_id": unique_ids,
            "part": np.full(len(unique_ids), part),
            "hits": hit_lists,
        }
    )


def tree_merge(hit_lists: DataFrame, n_parts: int, k: int) -> DataFrame:
    """Merge each query's lists from parts 0 to `n_parts - 1` into one, `MERGE_FAN_IN` at a time."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
    while n_parts > 1:
        n_parts = -(-n_parts // MERGE_FAN_IN)
        hit_lists = hit_lists.groupBy(
            "query_id", (F.col("part") % n_parts).alias("part")
        ).agg(top_k)
    return hit_lists


def explode_ranked_hits(hit_lists: DataFrame) -> DataFrame:
    """Explode merged hit lists into rows of `query_id`, 1-based `rank`, `vec_id` and `score`."""
    hits = hit_lists.select("query_id", F.posexplode("hits").alias("position", "hit"))
    score = 0 - F.col("hit.cost")
    return hits.select(
        "query_id",
        (F.col("position") + 1).alias("rank"),
        "hit.vec_id",
        score.alias("score"),
    )
