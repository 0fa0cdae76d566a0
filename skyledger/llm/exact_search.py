"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Each (block, shard) pair is handled
by one task, which multiplies the two matrices and keeps k hits per query. A tree merge combines the
hit lists. Neither side is collected or broadcast, and partitioning is by id, so duplicate vectors
do not cause skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger.llm import vectors
from skyledger.llm.tables import replicate_to_tile_column, replicate_to_tile_row

MAX_SCORES_PER_BATCH = 2**21
_LONG_MAX = 2**63 - 1


def quantize(df: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `embedding`, with each component x quantized to `floor(scale * x)`.

    Non-finite components become null, and out-of-range values are clamped to the long range.
    """
    doubles = F.col("embedding").cast("array<double>")
    quantized = F.transform(
        doubles, lambda x: F.when(F.abs(x) < math.inf, F.floor(scale * x))
    )
    return df.select("vec_id", quantized.alias("embedding"))


def _choose_exact_dtype(queries: np.ndarray, shard: np.ndarray) -> type:
    """Return the fastest dtype that computes the inner products without rounding or overflow."""
    max_abs = [
        np.abs(matrix.astype(np.float64)).max(initial=0) for matrix in (queries, shard)
    ]
    bound = max_abs[0] * max_abs[1] * shard.shape[1]
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object


def _select_top_k(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's `k` highest scores where `mask` is true, without sorting.

    Ties are broken by the lower column index.
    """
    if scores.shape[1] <= k:
        return np.nonzero(mask)
    fill_value = -np.inf if scores.dtype == np.float64 else -_LONG_MAX - 1
    scores = np.where(mask, scores, fill_value)
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = (scores == kth_score) & mask
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= remaining_slots)
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, dim: int, k: int, is_integral: bool
) -> tuple:
    block, shard = block.sort_by("vec_id"), shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries, candidates = (
        vectors.to_matrix(table["embedding"], dim) for table in (block, shard)
    )
    dtype = _choose_exact_dtype(queries, candidates) if is_integral else np.float64
    queries = queries.astype(dtype)
    candidates = candidates.astype(dtype).T

    score_type = np.int64 if is_integral else np.float64
    hits = [(query_ids[:0], vec_ids[:0], np.zeros(0, score_type))]
    batch_size = MAX_SCORES_PER_BATCH // max(len(vec_ids), 1) + 1
    for start in range(0, len(query_ids), batch_size):
        scores = queries[start : start + batch_size] @ candidates
        ids = query_ids[start : start + batch_size]
        if dtype is object:
            scores = scores.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)
        rows, columns = _select_top_k(scores, ids[:, None] != vec_ids, k)
        hits.append(
            (ids[rows], vec_ids[columns], scores[rows, columns].astype(score_type))
        )
    return vectors.top_k_per_query(*map(np.concatenate, zip(*hits)), k)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_values: int = vectors.VALUES_PER_BLOCK,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's `k` largest inner products.

    Self-matches are excluded, and ties are broken by the smaller id. If both sides hold integers,
    scores are exact longs, clamped to the long range; otherwise they are doubles.
    Each task holds about `block_values` components from each side.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Duplicate ids are
    resolved by keeping the greatest vector. Short vectors are zero-padded. A query with fewer than
    `k` candidates returns all of them, and a query with none produces no rows.
    """
    queries, candidates = vectors.filter_finite(queries), vectors.filter_finite(
        candidates
    )
    (n_queries, query_dim), (n_candidates, dim) = map(
        vectors.shape, (queries, candidates)
    )
    block_rows = max(block_values // max(dim, query_dim), 1)
    n_blocks = n_queries // block_rows + 1
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_shards = max(n_candidates // block_rows + 1, parallelism // n_blocks)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )

    def search(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = _search_tile(block, shard, dim, k, is_integral)
        return vectors.build_hit_lists(key[0].as_py() % n_shards, *hits)

    grid = "vec_id", F.lit(n_blocks), F.lit(n_shards)
    blocks, shards = (
        df.select(F.explode(tile_ids).alias("tile"), "*").toDF(
            "tile", "vec_id", "embedding"
        )
        for df, tile_ids in (
            (queries, replicate_to_tile_row(*grid)),
            (candidates, replicate_to_tile_column(*grid)),
        )
    )
    schema = vectors.hit_lists_schema("long" if is_integral else "double")
    hit_lists = (
        blocks.groupBy("tile")
        .cogroup(shards.groupBy("tile"))
        .applyInArrow(search, schema)
    )
    return vectors.explode_ranked_hits(vectors.tree_merge(hit_lists, n_shards, k))
