"""Test that near-duplicate groups match connected components from exact all-pairs similarity."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm import near_dedup, queries, tables
from skyledger.llm.components import connected_components
from skyledger.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from skyledger.llm.ragged import Ragged
from skyledger.llm.signatures import Scheme
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    load_sample_texts,
    tokenize_words,
)

SCHEME = SimilarityConfig().scheme()


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}

    def find(node):
        return node if roots[node] == node else find(roots[node])

    for edge in edges:
        low, high = sorted(map(find, edge))
        roots[high] = low
    return {node: find(node) for node in nodes}


def brute_force_clusters(rows, shingle_size):
    shingle_sets = {}
    for doc_id, text in rows:
        words = tokenize_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            hash(tuple(words[start : start + shingle_size])) for start in starts
        }

    def is_similar(a, b):
        overlap = (
            len(a & b) if 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b)) else 0
        )
        return overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    roots = find_component_roots(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [(n, len(shingle_sets[n]), roots[n], roots[n] == n) for n in shingle_sets]


def apply_random_edits(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return words


def make_near_duplicate_corpus():
    """Build a corpus for near-duplicate detection.

    Includes edited copies above and below the similarity threshold, a chain of
    overlapping documents, and short texts that share a long header.
    """
    texts = [
        apply_random_edits(generate_words(1, 100), seed % 9, seed) for seed in range(90)
    ]
    chain = generate_words(2, 500)
    texts += [chain[start : start + 100] for start in range(0, 400, 10)]
    texts += [
        generate_words(3, 40) + generate_words(100 + seed, 1 + seed % 12)
        for seed in range(60)
    ]
    texts += [generate_words(4, 30)] * 40 + [
        generate_words(5, 41),
        generate_words(5, 51),
        generate_words(6, 40),
        generate_words(6, 51),
    ]
    random.Random(0).shuffle(texts)
    return [(7 * n - 300, " ".join(words)) for n, words in enumerate(texts)]


def test_signatures_within_radius_share_a_key_and_match_once(spark):
    rng = np.random.default_rng(0)
    symbols = np.zeros((60, SCHEME.n_chunks, 8), np.uint8)
    symbols[:, :, : SCHEME.chunk_symbols] = rng.integers(
        0, 256, (1, SCHEME.n_chunks, 1)
    )
    # Worst case: one chunk has a single mismatch and every other chunk has two.
    for row in symbols[1:]:
        single_mismatch_index = rng.integers(SCHEME.n_chunks)
        for chunk_index, chunk in enumerate(row):
            chunk[
                rng.permutation(SCHEME.chunk_symbols)[
                    : 2 - (chunk_index == single_mismatch_index)
                ]
            ] ^= 1
    symbols[50:, 3:] = symbols[0, 3:]
    signatures = symbols.view("<i8")[:, :, 0]
    schema = "doc_id long, signature array<long>"
    signatures_df = spark.createDataFrame(enumerate(signatures.tolist()), schema)
    buckets = defaultdict(list)
    for row in SCHEME.keys(signatures_df).collect():
        buckets[row.key].append(row.doc_id)
    match_counts = Counter(
        match_id
        for key, members in buckets.items()
        if 0 in members
        for match_id in np.array(members)[
            SCHEME.close_pairs(signatures[:1], signatures[members], key)[0]
        ]
    )
    assert match_counts == Counter(range(60))


def test_signature_distances_follow_binomial_distribution():
    hashes = np.random.default_rng(1).integers(0, 2**64, (2000, 100), np.uint64)
    left, right = (
        SCHEME.sign(Ragged.of_sizes(subset.ravel(), [90] * 2000)).copy().view(np.uint8)
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    distances = (left != right).sum(axis=1)
    mismatch_prob = 0.2 * 255 / 256
    assert distances.mean() == pytest.approx(SCHEME.n_symbols * mismatch_prob, rel=0.02)
    assert distances.var() == pytest.approx(
        SCHEME.n_symbols * mismatch_prob * (1 - mismatch_prob), rel=0.15
    )
    assert SCHEME.miss_chance(0.8) <= 1e-5 and distances.max() <= SCHEME.radius


def test_rejects_threshold_too_low_for_short_signatures():
    with pytest.raises(ValueError):
        Scheme.for_similarity(0.3, 1e-5)


def test_connected_components_handles_paths_stars_and_duplicate_edges(spark):
    path = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:]),
        *[(50, n) for n in range(30, 70)],
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    with tables.workspace(spark) as store:
        actual = connected_components(spark.createDataFrame(edges), store).collect()
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    assert to_multiset(actual) == to_multiset(
        item for item in roots.items() if item[0] != item[1]
    )


@pytest.mark.parametrize(
    "similarity, max_broadcast_rows",
    [
        (SimilarityConfig(2, tile_documents=12, tile_shingles=900), 0),
        (SimilarityConfig(5), 10**6),
    ],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, max_broadcast_rows):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = make_near_duplicate_corpus()
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), similarity)
    assert to_multiset(groups_df.collect()) == to_multiset(
        brute_force_clusters(rows, similarity.shingle_words)
    )


def test_large_group_avoids_all_pairs_comparison_when_lowest_ids_are_outliers(
    spark, monkeypatch
):
    words = generate_words(1, 200)
    rows = [(n, " ".join(words + generate_words(10 + n, 55))) for n in range(30)]
    rows += [(n, " ".join(apply_random_edits(words, 1, n))) for n in range(30, 630)]
    pair_counts = []
    original_pairs_per_member = near_dedup._pairs_per_member

    def spy_pairs_per_member(groups_df):
        pair_counts.append(original_pairs_per_member(groups_df))
        return pair_counts[-1]

    monkeypatch.setattr(near_dedup, "_pairs_per_member", spy_pairs_per_member)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(2, tile_documents=64)
    )
    assert to_multiset(groups_df.collect()) == to_multiset(
        brute_force_clusters(rows, 2)
    )
    assert pair_counts[0] > 200 and pair_counts[-1] < 30


def test_handles_edge_case_rows(spark):
    *rows_with_id, null_id_row = make_edge_case_rows(100)
    rows_with_id += [
        (n + 100, text and f"{text.upper()} ") for n, text in rows_with_id[:-2]
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, [*rows_with_id, null_id_row, (104, "a lesser text")])
    )
    assert to_multiset(groups_df.collect()) == to_multiset(
        [*brute_force_clusters(rows_with_id, 5), (None, 1, None, True)]
    )


def test_drop_near_duplicates_keeps_lowest_id_per_group_and_all_columns(spark):
    text = " ".join(generate_words(1, 200))
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (5, ""),
        (None, text),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        documents_df.where("NOT doc_id <=> 3").distinct().collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    groups_df = queries.near_duplicates(spark, sample_dir)
    assert to_multiset(groups_df.collect()) == to_multiset(
        brute_force_clusters(load_sample_texts(sample_dir), 2)
    )
