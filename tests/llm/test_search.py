"""Test exact and approximate vector search against a brute-force reference."""

import math
import os

import duckdb
import numpy as np
import pytest

from skyledger.llm import approximate_search, exact_search, queries
from skyledger.llm.approximate_search import ScanConfig, build_index, search
from tests.llm.corpus import to_multiset, with_clashing_columns

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None, 1.0]),
    (902, [math.nan, 1.0]),
    (903, [math.inf, 1.0]),
    (904, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]


def make_embeddings_df(spark, rows, element_type="double"):
    schema = f"vec_id long, embedding array<{element_type}>"
    return with_clashing_columns(spark.createDataFrame(rows, schema).repartition(3))


def brute_force_top_k(rows, query_ids, k):
    vectors, hits = dict(rows), []
    for query_id in query_ids:
        scores = {n: 0 for n in vectors if n != query_id}
        for n in scores:
            for x, y in zip(vectors[query_id], vectors[n]):
                scores[n] += x * y
        nearest_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        hits += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(nearest_ids, 1)
        ]
    return hits


def test_exact_search_over_many_tiles_with_ties(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (240, 4)).tolist()))
    rows += [
        (300, [0, 0, 0, 0]),
        (303, [2]),
        (306, []),
        *[(n, [2] * 4) for n in range(400, 520)],
    ]
    ignored_rows = [rows[3], (6, [-9] * 4), (None, [1] * 4), (9000, [1, None])]
    embeddings_df = make_embeddings_df(spark, rows + ignored_rows, "long")
    result_df = exact_search.top_k(
        embeddings_df.where("vec_id % 3 = 0"), embeddings_df, 7, block_values=60
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_top_k(rows, [n for n, _ in rows if n % 3 == 0], 7)
    )


def test_exact_search_avoids_rounding_and_overflow(spark):
    rows = [(1, [2**29 + 1, 1]), (2, [2**29 + 1, 2]), (3, [2**29 + 1, 3])]
    embeddings_df = make_embeddings_df(spark, rows, "long")
    assert sorted(
        exact_search.top_k(embeddings_df, embeddings_df, 5).collect()
    ) == brute_force_top_k(rows, [1, 2, 3], 5)
    large_values_df = make_embeddings_df(
        spark, [(1, [2**40, 2**40]), (2, [2**40, 1 - 2**40]), (3, [2**40, 0])], "long"
    )
    result_df = exact_search.top_k(
        large_values_df.where("vec_id = 1"), large_values_df, 5
    )
    assert sorted(result_df.collect()) == [(1, 1, 3, 2**63 - 1), (1, 2, 2, 2**40)]


def test_quantized_search_skips_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, [0.0, 0.0]),
        (3, [1.0, 1.0]),
        (4, [-1e30, 0.0]),
        *INVALID_VECTORS,
    ]
    quantized_df = exact_search.quantize(make_embeddings_df(spark, rows), 1024)
    result_df = exact_search.top_k(
        quantized_df.where("vec_id NOT IN (2, 3, 4)"), quantized_df, 10
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 3, 511 * 1024),
        (1, 2, 2, 0),
        (1, 3, 4, 1 - 2**63),
    ]


def test_exact_neighbours_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        path = os.path.join(sample_dir, "embeddings.parquet")
        connection.read_parquet(path).create_view("embeddings")
        expected = connection.sql(queries.EXACT_NEIGHBOURS_SQL).fetchall()
    assert to_multiset(
        queries.exact_neighbours(spark, sample_dir).collect()
    ) == to_multiset(expected)


def test_scan_prunes_distant_pairs_and_keeps_most_close_pairs():
    points = np.random.default_rng(2).standard_normal((1100, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    distances = 2 - 2 * points[:100] @ points[100:].T
    threshold = np.quantile(distances, 0.01)
    config = ScanConfig()
    blocks = config.column_blocks(points[:100]), config.column_blocks(points[100:])
    retained_distances = distances[
        config.survivors(*blocks, np.full_like(distances, threshold))
    ]
    assert (
        len(retained_distances) > 0.98 * (distances <= threshold).sum()
        and retained_distances.max() < threshold + 0.001
    )


def test_approximate_neighbours_meet_recall_target(spark, network_dir):
    embeddings_df = queries.read_table(spark, network_dir, "embeddings")
    approximate_df = queries.approximate_neighbours(spark, network_dir)
    exact_df = exact_search.top_k(
        embeddings_df.where("vec_id % 20 = 0"), embeddings_df, 20
    )
    assert approximate_df.count() == exact_df.count()
    assert approximate_search.recall(approximate_df, exact_df) >= 0.93


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(rng.standard_normal((12, 40))[np.arange(900) % 12], 0.4)
    points *= rng.uniform(0.2, 5, (900, 1))
    points[600:] = points[0]
    rows = list(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(
        spark, [*rows, rows[30], *INVALID_VECTORS, (930, [0.0] * 40), (960, [])]
    )
    index = build_index(embeddings_df, n_lists=12)
    assert index.entries.count() == len(rows) and index.probes_for(10, 0.97) <= 4

    actual = search(
        index, embeddings_df.where("vec_id % 30 = 0"), 10, block_values=2000
    ).collect()
    expected = brute_force_top_k(rows, range(0, 900, 30), 10)
    assert len(actual) == len(expected)
    expected_hits = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    assert (
        np.mean(
            [(row.query_id, row.vec_id, row.score) in expected_hits for row in actual]
        )
        >= 0.95
    )
    for query_id in range(0, 900, 30):
        hits = [
            (-row.score, row.vec_id)
            for row in sorted(actual)
            if row.query_id == query_id
        ]
        assert hits == sorted(hits)


def test_approximate_search_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 2.0]),
        (4, [0.0, 2.0]),
        (5, [3.0]),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = search(build_index(embeddings_df), embeddings_df, 20)
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_top_k(rows, [1, 2, 3, 4, 5], 20)
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [(1, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert exact_search.top_k(embeddings_df, embeddings_df, 3).isEmpty()
    assert search(build_index(embeddings_df), embeddings_df, 3).isEmpty()
