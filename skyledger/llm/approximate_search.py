"""Approximate top-k inner product search using an inverted file (IVF) index with adaptive scans.

Vectors are normalized, randomly rotated and assigned to their nearest centroid. After the rotation,
the first d of D dimensions account for about d / D of any squared distance. A scan therefore reads
an inverted list one column block at a time and prunes a candidate once a hypothesis test indicates
that it cannot enter the query's top k (Gao and Long, "High-Dimensional Approximate Nearest Neighbor
Search: with Reliable and Efficient Distance Comparison Operations", 2023). The few remaining
candidates are scored on their original vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.llm import vectors
from skyledger.llm.ragged import Ragged
from skyledger.llm.tables import (
    replicate_to_tile_column,
    replicate_to_tile_row,
    stored,
    workspace,
)

KMEANS_ROUNDS = 10
SAMPLE_ROWS_PER_LIST = 16
CALIBRATION_QUERIES = 256
QUERY_BATCH_SIZE = 128
CANDIDATE_BATCH_SIZE = 1024
# Allow for rounding error in single-precision squared distances so that ties are never pruned.
_SCORE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index whose `entries` hold each vector with its `list`, `norm` and rotated `direction`.

    `list_ranks` holds, for each calibration query's true neighbours in the sample (nearest first),
    the zero-based position of the neighbour's list in that query's probe order.
    """

    entries: DataFrame
    rotation: np.ndarray
    centroids: np.ndarray
    list_ranks: np.ndarray

    def probes_for(self, k: int, recall: float) -> int:
        """Return the number of lists to probe to reach the target recall@k on the sample.

        Neighbours are closer in the full table than in a sample, so this tends to overestimate.
        """
        ranks = self.list_ranks[:, :k]
        if k > ranks.shape[1]:
            return len(self.centroids)
        return int(np.quantile(ranks, recall, method="higher")) + 1


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return vectors.filter_finite(df.where(F.exists("embedding", lambda x: x != 0)))


def _normalize_and_rotate(
    embeddings: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    norms = np.maximum(np.linalg.norm(embeddings.astype(np.float64), axis=1), 1e-150)
    return norms, (embeddings / norms[:, None] @ rotation).astype(np.float32)


def _nearest_lists(
    directions: np.ndarray, centroids: np.ndarray, n_nearest: int
) -> np.ndarray:
    def find_nearest(batch: np.ndarray) -> np.ndarray:
        costs = -batch @ centroids.T
        return (
            costs.argmin(axis=1)[:, None]
            if n_nearest == 1
            else costs.argsort(axis=1)[:, :n_nearest]
        )

    batches = np.array_split(directions, len(directions) // CANDIDATE_BATCH_SIZE + 1)
    return np.concatenate([find_nearest(batch) for batch in batches])


def _fit_centroids(directions: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from distinct directions."""
    unique_indices = np.sort(np.unique(directions, axis=0, return_index=True)[1])
    centroids = directions[unique_indices[:n_lists]]
    for _ in range(KMEANS_ROUNDS):
        sums = centroids * np.float32(1e-3)
        np.add.at(sums, _nearest_lists(directions, centroids, 1)[:, 0], directions)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-20
        )
    return centroids


def _calibrate(
    sample: np.ndarray, directions: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Compute `list_ranks` for up to 100 brute-force neighbours of each calibration query."""
    assignments = _nearest_lists(directions, centroids, 1)[:, 0]
    probe_orders = _nearest_lists(
        directions[:CALIBRATION_QUERIES], centroids, len(centroids)
    )
    ranks = []
    for query_idx, probe_order in enumerate(probe_orders):
        nearest = np.argsort(-(sample @ sample[query_idx]))[:101]
        ranks.append(
            np.argsort(probe_order)[assignments[nearest[nearest != query_idx][:100]]]
        )
    return np.array(ranks)


def _assign_lists(
    df: DataFrame, rotation: np.ndarray, centroids: np.ndarray, n_nearest: int
) -> DataFrame:
    """Add each vector's `norm`, rotated `direction` and `n_nearest` closest `lists`."""

    def to_list_array(matrix: np.ndarray) -> pa.ListArray:
        return Ragged.of_sizes(
            matrix.ravel(), np.full(len(matrix), matrix.shape[1])
        ).to_lists()

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = vectors.to_matrix(batch["embedding"], len(rotation))
            norms, directions = _normalize_and_rotate(embeddings, rotation)
            list_ids = _nearest_lists(directions, centroids, n_nearest)
            columns = [
                *batch.columns,
                norms,
                to_list_array(directions),
                to_list_array(list_ids),
            ]
            yield pa.record_batch(
                columns, [*batch.column_names, "norm", "direction", "lists"]
            )

    added_fields = "norm double, direction array<float>, lists array<long>"
    return df.mapInArrow(assign_batches, f"{df.schema.toDDL()}, {added_fields}")


def build_index(
    df: DataFrame, n_lists: int | None = None, sample_values: int = 2**22, seed: int = 0
) -> IvfIndex:
    """Build an IVF index, fitting centroids on a sample of at most `sample_values` components.

    Rows are dropped if the id is null, or if the vector is null, all zeros or has a null or
    non-finite component. Duplicate ids are resolved by keeping the greatest vector. Short vectors
    are zero-padded.
    """
    df = _filter_valid_vectors(df)
    n_vectors, dim = vectors.shape(df)
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))[0]
    centroids = np.zeros((1, dim), np.float32)
    list_ranks = np.zeros((0, 0))
    if n_vectors:
        sample_size = max(sample_values // dim, 64)
        id_hash = F.xxhash64("vec_id", F.lit(seed))
        sampled_df = df.where(
            F.pmod(id_hash, F.lit(max(n_vectors // sample_size, 1))) == 0
        )
        sample = sampled_df.orderBy(id_hash).limit(sample_size).toArrow()["embedding"]
        sample = vectors.to_matrix(sample, dim).astype(np.float64)
        directions = _normalize_and_rotate(sample, rotation)[1]
        target_n_lists = n_lists or math.isqrt(n_vectors) // 4
        centroids = _fit_centroids(
            directions, max(min(target_n_lists, len(sample) // SAMPLE_ROWS_PER_LIST), 1)
        )
        list_ranks = _calibrate(sample, directions, centroids)
    entries = _assign_lists(df, rotation, centroids, 1).withColumn(
        "list", F.col("lists")[0]
    )
    return IvfIndex(stored(entries.drop("lists")), rotation, centroids, list_ranks)


@dataclass(frozen=True)
class ScanConfig:
    """Pruning test applied every `block_columns` dimensions. A larger `epsilon` prunes later."""

    block_columns: int = 16
    epsilon: float = 1.5

    def column_blocks(self, directions: np.ndarray) -> list[np.ndarray]:
        """Split the matrix into column blocks, each contiguous in memory."""
        starts = range(0, directions.shape[1], self.block_columns)
        return [
            directions[:, start : start + self.block_columns].copy() for start in starts
        ]

    def survivors(
        self,
        queries: list[np.ndarray],
        candidates: list[np.ndarray],
        limits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs not pruned by their squared distance `limits`."""
        dims_read = np.cumsum([block.shape[1] for block in queries])
        ratios = np.minimum(
            dims_read / dims_read[-1] * (1 + self.epsilon / np.sqrt(dims_read)) ** 2, 1
        ).tolist()

        left, right = queries[0], candidates[0]
        partial_dist = (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )
        keep = partial_dist <= ratios[0] * limits + _SCORE_TOLERANCE
        (rows, columns), partial_dist, limits = (
            np.nonzero(keep),
            partial_dist[keep],
            limits[keep],
        )
        for left, right, ratio in zip(queries[1:], candidates[1:], ratios[1:]):
            diffs = left.take(rows, axis=0) - right.take(columns, axis=0)
            partial_dist += np.einsum("ij,ij->i", diffs, diffs)
            keep = np.flatnonzero(partial_dist <= ratio * limits + _SCORE_TOLERANCE)
            rows, columns, partial_dist, limits = (
                x[keep] for x in (rows, columns, partial_dist, limits)
            )
        return rows, columns


def _inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing in component order so equal vectors always score equally."""
    scores = np.zeros(len(rows))
    for left_component, right_component in zip(left.T, right.T):
        scores += left_component[rows].astype(np.float64) * right_component[columns]
    return scores


def _scan_list(
    queries: pa.Table, entries: pa.Table, dim: int, k: int, scan: ScanConfig
) -> tuple:
    """Return each query's top k entries, pruning by a `threshold` that rises during the scan."""

    def unpack(table: pa.Table) -> tuple:
        blocks = scan.column_blocks(vectors.to_matrix(table["direction"], dim))
        embeddings = vectors.to_matrix(table["embedding"], dim)
        return table["vec_id"].to_numpy(), table["norm"].to_numpy(), blocks, embeddings

    vec_ids, norms, blocks, embeddings = unpack(entries.sort_by("vec_id"))
    queries = queries.sort_by("vec_id")
    hits = [(vec_ids[:0], vec_ids[:0], np.zeros(0))]
    for offset in range(0, len(queries), QUERY_BATCH_SIZE):
        query_batch = queries.slice(offset, QUERY_BATCH_SIZE)
        query_ids, query_norms, query_blocks, query_embeddings = unpack(query_batch)
        thresholds = query_batch["threshold"].to_numpy().copy()
        top_hits = hits[0]
        start = 0
        while start < len(vec_ids):
            # Start with small chunks so that little is read before the threshold is tight.
            chunk = slice(start, start + min(max(start, 4 * k), CANDIDATE_BATCH_SIZE))
            cosines = (thresholds / query_norms)[:, None] / norms[chunk]
            limits = (2 - 2 * cosines.clip(-1e6, 2)).astype(np.float32)
            rows, columns = scan.survivors(
                query_blocks, [x[chunk] for x in blocks], limits
            )
            not_self = query_ids[rows] != vec_ids[chunk][columns]
            rows = rows[not_self]
            columns = columns[not_self] + start
            scores = _inner_products(query_embeddings, rows, embeddings, columns)
            top_hits = vectors.top_k_per_query(
                *map(np.append, top_hits, (rows, vec_ids[columns], scores)), k
            )
            is_kth = (
                top_hits[0][k - 1 :] == top_hits[0][: max(len(top_hits[0]) - k + 1, 0)]
            )
            np.maximum.at(
                thresholds, top_hits[0][k - 1 :][is_kth], top_hits[2][k - 1 :][is_kth]
            )
            start = chunk.stop
        hits.append((query_ids[top_hits[0]], *top_hits[1:]))
    return tuple(map(np.concatenate, zip(*hits)))


def _blocks_by_list(df: DataFrame, n_lists: int, block_rows: int) -> np.ndarray:
    counts = df.groupBy("list").count().toArrow()
    n_blocks = np.ones(n_lists, np.int64)
    n_blocks[counts["list"].to_numpy()] += counts["count"].to_numpy() // block_rows
    return n_blocks


def _probe_lists(
    probes: DataFrame, index: IvfIndex, k: int, scan: ScanConfig, block_rows: int
) -> DataFrame:
    """Return each query's top k hits over its `probes`, tiling large or heavily probed lists."""
    n_lists, dim = index.centroids.shape
    n_rows, n_columns = (
        _blocks_by_list(df, n_lists, block_rows) for df in (probes, index.entries)
    )
    shard_offsets = np.cumsum(n_columns) - n_columns

    def search_tile(key: tuple, queries: pa.Table, entries: pa.Table) -> pa.Table:
        list_id, tile = (value.as_py() for value in key)
        shard_id = shard_offsets[list_id] + tile % n_columns[list_id]
        return vectors.build_hit_lists(
            shard_id, *_scan_list(queries, entries, dim, k, scan)
        )

    grid_sizes = pa.table(
        {"list": np.arange(n_lists), "n_rows": n_rows, "n_columns": n_columns}
    )
    grid_sizes = F.broadcast(probes.sparkSession.createDataFrame(grid_sizes))
    grid = "vec_id", F.col("n_rows"), F.col("n_columns")
    tiled_probes, tiled_entries = (
        df.join(grid_sizes, "list").select(
            *df.columns, F.explode(tile_ids).alias("tile")
        )
        for df, tile_ids in (
            (probes, replicate_to_tile_row(*grid)),
            (index.entries, replicate_to_tile_column(*grid)),
        )
    )
    cogrouped = tiled_probes.groupBy("list", "tile").cogroup(
        tiled_entries.groupBy("list", "tile")
    )
    hit_lists = cogrouped.applyInArrow(search_tile, vectors.hit_lists_schema("double"))
    return vectors.tree_merge(hit_lists, int(n_columns.sum()), k)


def search(
    index: IvfIndex,
    queries: DataFrame,
    k: int,
    list_recall: float = 0.97,
    scan: ScanConfig = ScanConfig(),
    block_values: int = vectors.VALUES_PER_BLOCK,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's approximate top `k`.

    Scores are double-precision inner products of the original vectors. Each query probes enough
    lists to reach `list_recall`. Its nearest list is probed first and sets the score threshold
    for the remaining lists. Each task holds about `block_values` components from each side.

    Self-matches are excluded, and ties are broken by the smaller id. Queries are filtered,
    deduplicated and padded as in `build_index`. Queries with no hits produce no rows.
    """
    block_rows = max(block_values // len(index.rotation), 1)
    n_probes = index.probes_for(k, list_recall)
    with workspace(queries.sparkSession) as store:
        assigned = store(
            _assign_lists(
                _filter_valid_vectors(queries),
                index.rotation,
                index.centroids,
                n_probes,
            )
        )
        query_columns = assigned.drop("lists").columns
        first_probes = assigned.select(
            *query_columns,
            F.lit(-math.inf).alias("threshold"),
            F.col("lists")[0].alias("list"),
        )
        first_hits = store(_probe_lists(first_probes, index, k, scan, block_rows))

        kth_scores = first_hits.select(
            F.col("query_id").alias("vec_id"),
            (-F.get("hits", k - 1)["cost"]).alias("reached"),
        )
        remaining_probes = assigned.join(kth_scores, "vec_id", "left").select(
            *query_columns,
            F.coalesce("reached", F.lit(-math.inf)).alias("threshold"),
            F.explode(F.slice("lists", 2, n_probes)).alias("list"),
        )
        remaining_hits = _probe_lists(
            frames.without_size_estimate(remaining_probes), index, k, scan, block_rows
        )
        return vectors.explode_ranked_hits(
            stored(vectors.tree_merge(first_hits.union(remaining_hits), 2, k))
        )


def recall(approx_hits: DataFrame, exact_hits: DataFrame) -> float:
    """Return the fraction of `exact_hits` present in `approx_hits`, or 1 if `exact_hits` is empty."""
    flagged = approx_hits.select("query_id", "vec_id", F.lit(1.0).alias("found"))
    joined = exact_hits.join(flagged, ["query_id", "vec_id"], "left")
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("found", F.lit(0.0))), F.lit(1.0))
    ).first()[0]
