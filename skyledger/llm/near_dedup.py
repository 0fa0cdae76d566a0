"""Group near-duplicate documents using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated, and only one representative continues.
2. The bucket keys from `signatures` put every pair within the Hamming radius in a shared bucket.
3. Each document is compared with the pivots (initially the smallest ids) of up to two of its
   buckets. This connects most of a duplicate cluster of any size at linear cost. Unresolved
   documents are retried with new pivots while the candidate pair count is high and still falling.
4. If a bucket still spans several components, members outside its largest component are compared
   with all of its members, in tiles of bounded size. The pivot heuristic therefore loses no edges.

Candidate pairs are filtered by signature, then verified against the full shingle sets. Pairs are
only generated inside tasks, which emit just the edges that merge two components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.llm import tables
from skyledger.llm.components import connected_components
from skyledger.llm.ragged import Ragged
from skyledger.llm.signatures import Scheme
from skyledger.llm.tasks import map_groups, map_slices, select_texts
from skyledger.llm.words import shingles, split_words

KEYS_PER_TASK = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least
    `percent` percent. `miss` is the false negative rate of the signatures at that threshold, and
    the rate is far lower for more similar pairs. Each side of a tile is limited to roughly
    `tile_documents` documents or `tile_shingles` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-5
    tile_documents: int = 256
    tile_shingles: int = 2**19

    def scheme(self) -> Scheme:
        """Return the signature scheme for these settings."""
        return Scheme.for_similarity(self.percent / 100, self.miss)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        hashes = shingles(split_words(texts, lower=True), self.shingle_words)
        for row in hashes:
            row.sort()
        is_first = hashes.values != np.roll(hashes.values, 1)
        is_first[hashes.bounds[:-1][hashes.sizes > 0]] = True
        return Ragged.of_sizes(
            hashes.values[is_first], hashes.sums(is_first.astype(np.int64))
        )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    scheme = similarity.scheme()

    def compute_batch_signatures(doc_ids: pa.Array, text_batch: pa.Array) -> tuple:
        shingle_sets = similarity.shingle_sets(text_batch)
        digests = [xxhash.xxh3_128_digest(row) for row in shingle_sets]
        chunks = Ragged.of_sizes(
            scheme.sign(shingle_sets).ravel(),
            np.full(len(shingle_sets), scheme.n_chunks),
        )
        return doc_ids, shingle_sets.sizes, digests, chunks.to_lists()

    schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
    return map_slices(texts, compute_batch_signatures, schema)


def _find_exact_duplicates(signed: DataFrame) -> DataFrame:
    """Map each duplicate `doc_id` to the smallest id with the same shingle set, as `original`."""
    digests = signed.select("digest", "doc_id")
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    joined = frames.join_lookup(digests, originals, ["digest"], "inner")
    return joined.where("doc_id != original").select("doc_id", "original")


def _bucket_members(
    originals: DataFrame, scheme: Scheme, store: tables.Materializer
) -> DataFrame:
    """Return `key`, `doc_id` and the bucket's smallest id (`first`) for non-singleton buckets."""
    n_tasks = originals.count() * scheme.n_symbols // KEYS_PER_TASK + 1
    keys = frames.without_size_estimate(
        scheme.keys(frames.spread(originals, "doc_id", at_least=n_tasks))
    )
    bucket_stats = keys.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    return store(keys.join(store(bucket_stats.where("size > 1").drop("size")), "key"))


def _build_star_groups(members: DataFrame) -> DataFrame:
    """Group each document with its smallest and its most frequent pivot (`first`) for comparison."""
    pivot_ids = F.array_distinct(
        F.array(F.min("first"), F.max(F.struct("count", "first"))["first"])
    )
    pivot_counts = members.where("doc_id != first").groupBy("doc_id", "first").count()
    doc_pivots = pivot_counts.groupBy("doc_id").agg(pivot_ids.alias("centres"))
    leaves = doc_pivots.select(
        F.explode("centres").alias("key"), "doc_id", F.lit(False).alias("is_left")
    )
    pivots = leaves.select("key").distinct().select("key", "key", F.lit(True))
    return leaves.union(pivots).withColumns(
        {"root": F.col("doc_id"), "is_bucket": F.lit(False)}
    )


def _join_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _split_buckets(
    members: DataFrame, roots: DataFrame, store: tables.Materializer
) -> DataFrame:
    """Build groups comparing members outside a bucket's largest component with all its members."""
    with_roots = store(_join_roots(members.select("key", "doc_id"), roots))
    component_sizes = with_roots.groupBy("key", "root").count().groupBy("key")
    largest_root = F.max(F.struct("count", "root"))["root"].alias("largest")
    unresolved_buckets = store(
        component_sizes.agg(largest_root, F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    sides = F.array_distinct(F.array(F.lit(False), F.col("root") != F.col("largest")))
    unresolved_members = with_roots.join(unresolved_buckets, "key").withColumn(
        "is_bucket", F.lit(True)
    )
    return unresolved_members.withColumn("is_left", F.explode(sides)).drop("largest")


def _pairs_per_member(groups: DataFrame) -> float:
    group_sizes = groups.groupBy("key").agg(
        F.count_if("is_left").alias("left"), F.count("*").alias("n")
    )
    return (
        group_sizes.agg(F.expr("sum(double(left) * (n - left)) / sum(n)")).first()[0]
        or 0.0
    )


def _resample_pivots(groups: DataFrame, seed: int) -> DataFrame:
    """Return the left-side members with a pivot (`first`) sampled from their bucket using `seed`."""
    sampled_pivot = F.min_by("doc_id", F.xxhash64("doc_id", F.lit(seed))).alias("first")
    pivots = groups.groupBy("key").agg(sampled_pivot)
    return frames.join_lookup(groups.where("is_left"), pivots, ["key"], "inner")


def _assign_tiles(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replicate each group across a grid so that every left-right pair shares exactly one `tile`."""
    tile_fraction = F.least(F.col("n_shingles") / similarity.tile_shingles, F.lit(1.0))
    n_slots = F.ceil(tile_fraction * similarity.tile_documents)

    def count_blocks(side: Column) -> Column:
        return F.ceil(F.sum(F.when(side, n_slots)) / similarity.tile_documents)

    is_left = F.col("is_left")
    grid_sizes = groups.groupBy("key").agg(
        count_blocks(is_left).alias("n_rows"), count_blocks(~is_left).alias("n_columns")
    )
    grid_args = "doc_id", F.col("n_rows"), F.col("n_columns")
    tiles = F.when(is_left, tables.replicate_to_tile_row(*grid_args)).otherwise(
        tables.replicate_to_tile_column(*grid_args)
    )
    with_grid = frames.join_lookup(groups, grid_sizes, ["key"], "inner")
    return frames.without_size_estimate(with_grid.withColumn("tile", F.explode(tiles)))


_SEAT = ("key", "tile", "is_left", "doc_id", "root")


def _filter_by_signature(
    tiled: DataFrame, signed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep and regroup members whose signature is close to one in another component of their tile.

    Similar documents share many buckets. Each new group is keyed by its tile's smallest remaining
    root, which merges those tiles and limits how often a full shingle set is replicated.
    """
    scheme = similarity.scheme()

    def filter_tile(tile: Iterator[tuple]) -> list[tuple]:
        rows = list(tile)
        keys, _, is_left, _, roots, sizes, signatures, is_bucket = zip(*rows)
        if (n_right := is_left.count(False)) in (0, len(rows)):
            return []
        left, right = slice(n_right, None), slice(n_right)
        bucket_key = keys[0] if is_bucket[0] else None
        roots = np.array(roots)
        sizes = np.array(sizes)
        signatures = np.array(signatures)
        is_candidate = scheme.close_pairs(
            signatures[left], signatures[right], bucket_key
        )
        is_candidate &= roots[left, None] != roots[right]
        is_candidate &= 100 * sizes[left, None] >= similarity.percent * sizes[right]
        is_candidate &= 100 * sizes[right] >= similarity.percent * sizes[left, None]
        candidate_indices = np.flatnonzero(
            np.concatenate([is_candidate.any(axis=0), is_candidate.any(axis=1)])
        )
        group_key = min(roots[candidate_indices].tolist(), default=None)
        return [(group_key, *rows[index][2:6]) for index in candidate_indices]

    tile_members = tiled.join(signed.select("doc_id", "signature"), "doc_id")
    tile_members = tile_members.select(*_SEAT, "n_shingles", "signature", "is_bucket")
    schema = "key long, is_left boolean, doc_id long, root long, n_shingles long"
    return map_groups(
        tile_members, ["key", "tile"], filter_tile, schema, order=["is_left"]
    ).distinct()


def _verify_candidates(
    tile_members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Check exact Jaccard similarity across each tile and emit a spanning forest of the matches."""

    def verify_tile(tile: Iterator[tuple]) -> Iterator[tuple]:
        _, _, is_left, _, roots, packed_shingles = zip(*tile)
        hashes = Ragged.from_bytes(packed_shingles, np.uint64)
        n_right = is_left.count(False)
        encoded = pa.array(hashes.values).dictionary_encode()
        codes = Ragged(encoded.indices.to_numpy(), hashes.bounds)
        sizes = hashes.sizes
        right_codes = codes.values[: codes.bounds[n_right]]
        roots = np.array(roots)
        in_left_set = np.zeros(len(encoded.dictionary), np.int32)
        for left in range(n_right, len(codes)):
            if (roots[:n_right] == roots[left]).all():
                continue
            in_left_set[codes[left]] = 1
            n_shared = np.add.reduceat(
                in_left_set[right_codes], codes.bounds[:n_right], dtype=np.int64
            )
            in_left_set[codes[left]] = 0
            is_match = 100 * n_shared >= percent * (
                sizes[left] + sizes[:n_right] - n_shared
            )
            root = int(roots[left])
            for other_root in set(roots[:n_right][is_match].tolist()) - {root}:
                roots[roots == other_root] = root
                yield root, other_root

    with_shingles = tile_members.join(
        frames.without_size_estimate(shingle_sets), "doc_id"
    ).select(*_SEAT, "shingles")
    # The spanning forest depends on row order, so sort to keep task retries deterministic.
    return map_groups(
        with_shingles,
        ["key", "tile"],
        verify_tile,
        "a long, b long",
        ["is_left", "doc_id"],
    )


def _find_similar_edges(
    groups: DataFrame,
    signed: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: tables.Materializer,
) -> DataFrame:
    """Return edges between the `root`s of similar left and right members in each group."""

    def compute_shingle_sets(doc_ids: pa.Array, text_batch: pa.Array) -> tuple:
        return doc_ids, similarity.shingle_sets(text_batch).to_binary()

    with_sizes = store(groups.join(signed.select("doc_id", "n_shingles"), "doc_id"))
    candidates = store(
        _filter_by_signature(_assign_tiles(with_sizes, similarity), signed, similarity)
    )
    candidate_ids = tables.broadcast_if_small(candidates.select("doc_id").distinct())
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi")
    shingle_sets = map_slices(
        candidate_texts, compute_shingle_sets, "doc_id long, shingles binary"
    )
    return _verify_candidates(
        _assign_tiles(candidates, similarity), shingle_sets, similarity.percent
    )


def _find_duplicate_components(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with tables.workspace(texts.sparkSession) as store:
        signed = store(_compute_signatures(texts, similarity))
        eligible = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        exact_duplicates = store(_find_exact_duplicates(eligible))
        originals = eligible.join(exact_duplicates, "doc_id", "left_anti")
        members = _bucket_members(originals, similarity.scheme(), store)

        find_edges = partial(
            _find_similar_edges,
            signed=signed,
            texts=texts,
            similarity=similarity,
            store=store,
        )
        roots, prev_pairs_per_member = (
            connected_components(find_edges(_build_star_groups(members)), store),
            math.inf,
        )
        for seed in count():
            unresolved = store(_split_buckets(members, roots, store))
            pairs_per_member = _pairs_per_member(unresolved)
            if (
                pairs_per_member <= similarity.tile_documents
                or pairs_per_member > 0.75 * prev_pairs_per_member
            ):
                break
            edges, prev_pairs_per_member = (
                find_edges(_build_star_groups(_resample_pivots(unresolved, seed))),
                pairs_per_member,
            )
            roots = connected_components(edges.union(roots), store)
            members = unresolved.where("NOT is_left")
        roots = connected_components(
            find_edges(unresolved).union(roots).union(exact_duplicates), store
        )

        with_roots = _join_roots(signed.select("doc_id", "n_shingles"), roots)
        flagged = with_roots.withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("root"))
        )
        return tables.stored(flagged.withColumnRenamed("root", "component_id"))


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every document.

    `component_id` is the smallest id in the connected component, and that document is kept. Words
    are split on ASCII whitespace, and only A to Z are lower-cased. Shingle sets contain 64-bit
    hashes of every shingle in the full text. A text shorter than one shingle counts as one shingle.

    Null and blank texts have an empty shingle set and match nothing. A row with a null id matches
    nothing, has a null component and is kept. For duplicate ids, the row whose text sorts last is used.
    """
    return _find_duplicate_components(
        tables.deduplicate_by_key(select_texts(documents), "doc_id", "text"), similarity
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as kept, with all their columns."""
    documents = tables.deduplicate_by_key(documents, "doc_id", "text")
    duplicate_ids = (
        _find_duplicate_components(select_texts(documents), similarity)
        .where("NOT kept")
        .select("doc_id")
    )
    duplicate_ids = tables.broadcast_if_small(duplicate_ids)
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
