"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Tokens are word shingles, and a *span* is the shortest token sequence that counts as a passage
(`RepeatConfig.stretch` tokens). For each hash function, a node of a text's Cartesian tree
represents all subsequences that have it as their min-hash: a *compact window* (Peng, Wang and Deng,
"Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation", 2023).
Only about two windows per span length are wide enough to contain a span; only those are shuffled.

1. Point each window to the first occurrence of its min-hash in the corpus, its *source*. A passage
   that appears in a million documents produces a million pointers rather than all pairs.
2. Use an interval join to find where the windows of enough hash functions point to the same source.
3. Fetch the source tokens around those positions and verify the spans against them.
4. A source may share only the min-hash and mask the true origin. Spans whose min-hashes all occur
   elsewhere, but that had no exact match in step 3, are therefore joined on a fingerprint. This
   guarantees that no exact duplicate is missed.
5. A source may also mask the origin of a near duplicate, so spans with enough shared min-hashes are
   stored as *excerpts* in an inverted index. If no passage covers an excerpt but enough of its
   tokens occur in earlier documents, it is compared against a growing share of the postings of its
   rarest tokens, until it is covered or the postings are exhausted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyledger import frames
from skyledger.llm import tables
from skyledger.llm.ragged import Ragged
from skyledger.llm.tasks import (
    map_with_passthrough,
    map_slices,
    select_texts,
    sanitize_text,
)
from skyledger.llm.words import permutation_multipliers, shingles, split_words

BLOCK_TOKENS = 64
SPANS_PER_EXCERPT = 256
# Factor by which the number of postings scanned per token grows with each pass.
POSTINGS_GROWTH_FACTOR = 32
_PASSAGE_SCHEMA = "start_word int, end_word int, source_id long, shared_shingles int"
_TIE_BREAKER = np.uint32(0x9E3779B1)
_TIE_BREAKER_INVERSE = np.uint32(pow(int(_TIE_BREAKER), -1, 2**32))


@dataclass(frozen=True)
class RepeatConfig:
    """Thresholds for duplicate passage detection.

    Two spans of `min_words` words are duplicates if the Jaccard similarity of their shingles is at
    least `percent`. They are compared if `min_hashes` of their `n_hashes` min-hashes match.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 4
    min_hashes: int = 2

    def __post_init__(self):
        if not (
            0 < self.min_hashes <= self.n_hashes
            and 0 < self.shingle_words <= self.min_words
        ):
            raise ValueError(
                "need min_hashes <= n_hashes and shingle_words <= min_words"
            )

    @property
    def stretch(self) -> int:
        """The span length: the number of tokens in `min_words` words."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The minimum number of tokens two spans must share to reach `percent` similarity."""
        return math.ceil(2 * self.stretch * self.percent / (100 + self.percent))

    @property
    def slack(self) -> int:
        """The maximum number of a span's tokens that may be missing from its source."""
        return self.stretch - self.min_shared

    def tokens(self, texts: pa.Array) -> Ragged:
        """Return the shingle hashes of each text, in order."""
        return shingles(split_words(texts, lower=True), self.shingle_words)


def compact_windows(hashes: Ragged, width: int) -> tuple[np.ndarray, ...]:
    """Return the nodes of each row's Cartesian tree that cover at least `width` values.

    For node i, the minimum of `[lefts[i], rights[i])` is at `centres[i]`. The trees of all rows are
    built together, one level at a time. Values are ordered by their high 32 bits, with ties broken
    by a hash of the position, which keeps the tree shallow for repetitive text.
    """
    lefts = hashes.bounds[:-1]
    rights = hashes.bounds[1:]
    positions = np.arange(len(hashes.values)) - np.repeat(lefts, hashes.sizes)
    sort_keys = hashes.values >> 32 << 32 | positions.astype(np.uint32) * _TIE_BREAKER
    sort_keys = np.append(sort_keys, np.uint64(0))
    row_starts, nodes = lefts, [(lefts[:0],) * 3]
    while (is_wide := rights - lefts >= width).any():
        lefts = lefts[is_wide]
        rights = rights[is_wide]
        row_starts = row_starts[is_wide]
        min_keys = np.minimum.reduceat(
            sort_keys, np.column_stack([lefts, rights]).ravel()
        )[::2]
        centres = row_starts + min_keys.astype(np.uint32) * _TIE_BREAKER_INVERSE
        nodes.append((lefts, centres, rights))
        lefts = np.column_stack([lefts, centres + 1]).ravel()
        rights = np.column_stack([centres, rights]).ravel()
        row_starts = np.repeat(row_starts, 2)
    return tuple(map(np.concatenate, zip(*nodes)))


def _compute_minhash_windows(texts: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return one row per compact window.

    Spans that start between `first` and `last` have the min-hash `key`, located at `centre`.
    """

    def find_windows(doc_ids: pa.Array, batch_texts: pa.Array) -> Iterator[np.ndarray]:
        tokens, windows = config.tokens(batch_texts), []
        for multiplier in permutation_multipliers(config.n_hashes):
            hashes = Ragged(tokens.values * multiplier, tokens.bounds)
            lefts, centres, rights = compact_windows(hashes, config.stretch)
            row_indices = np.searchsorted(tokens.bounds, centres, "right") - 1
            firsts = np.maximum(lefts, centres - config.stretch + 1)
            lasts = np.minimum(centres, rights - config.stretch)
            positions = (
                pos - tokens.bounds[row_indices] for pos in (centres, firsts, lasts)
            )
            keys = hashes.values[centres].view(np.int64)
            windows.append((keys, doc_ids.to_numpy()[row_indices], *positions))
        return map(np.concatenate, zip(*windows))

    return map_slices(
        texts, find_windows, "key long, doc_id long, centre int, first int, last int"
    )


def _shared(df: DataFrame, position_col: str, store: tables.Materializer) -> DataFrame:
    """Keep rows whose `key` occurs in multiple documents.

    The key is replaced with its first occurrence, given as `source_id` and `source_place`.
    """
    key_stats = df.groupBy("key").agg(
        F.min(F.struct("doc_id", position_col)).alias("source"),
        F.max("doc_id").alias("last_id"),
    )
    sources = key_stats.where("source.doc_id != last_id").select("key", "source.*")
    return df.join(store(sources.toDF("key", "source_id", "source_place")), "key").drop(
        "key"
    )


def _find_candidate_blocks(pointers: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return each source `block` near which enough windows of `doc_id` overlap.

    This interval join uses a sweep line over the endpoints, so its cost does not grow with the
    amount of overlap.
    """
    endpoints = F.array(
        F.struct(F.col("first").alias("position"), F.lit(1).alias("step")),
        F.struct((F.col("last") + 1).alias("position"), F.lit(-1).alias("step")),
    )
    events = pointers.where("doc_id != source_id").select(
        "doc_id", "source_id", "source_place", F.inline(endpoints)
    )
    sweep_window = Window.partitionBy("doc_id", "source_id").orderBy("position")
    depths = events.withColumn("depth", F.sum("step").over(sweep_window))
    overlaps = depths.where(
        (F.col("step") == 1) & (F.col("depth") >= config.min_hashes)
    )
    first_block, last_block = (
        F.floor(F.greatest(F.col("source_place") + offset, F.lit(0)) / BLOCK_TOKENS)
        for offset in (1 - config.stretch, config.stretch - 1)
    )
    blocks = F.explode(F.sequence(first_block, last_block)).alias("block")
    return overlaps.select("doc_id", "source_id", blocks).distinct()


def _join_texts(texts: DataFrame, details: DataFrame) -> DataFrame:
    """Join `details` to `texts` on `doc_id`.

    If `details` is small, a broadcast semi-join runs first to avoid shuffling unmatched texts.
    """
    ids = details.select("doc_id")
    if ids.count() <= tables.MAX_BROADCAST_ROWS:
        texts = texts.join(F.broadcast(ids), "doc_id", "left_semi")
    return texts.join(details, "doc_id")


def _fetch_source_tokens(
    candidates: DataFrame, texts: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Collect the candidate source token `blocks` per `doc_id`, extracting each block only once."""

    def extract_blocks(
        doc_ids: pa.Array, batch_texts: pa.Array, block_ids: pa.ListArray
    ) -> tuple:
        block_ids = Ragged.from_lists(block_ids)
        blocks = [
            tokens[start : start + BLOCK_TOKENS].tobytes()
            for tokens, doc_block_ids in zip(config.tokens(batch_texts), block_ids)
            for start in (doc_block_ids * BLOCK_TOKENS).tolist()
        ]
        return doc_ids.take(block_ids.owners), block_ids.values, blocks

    requested = candidates.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block")
    )
    blocks = map_slices(
        _join_texts(texts, requested),
        extract_blocks,
        "source_id long, block long, tokens binary",
    )
    joined = candidates.join(
        frames.without_size_estimate(blocks), ["source_id", "block"]
    )
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("source_id", "block", "tokens"))
    )
    return joined.groupBy("doc_id").agg(sorted_blocks.alias("blocks"))


def _moving_sums(values: np.ndarray, width: int) -> np.ndarray:
    totals = np.cumsum(values)
    return np.concatenate([totals[width - 1 : width], totals[width:] - totals[:-width]])


def _isin_sorted(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    others = np.sort(others)
    return others.take(np.searchsorted(others, values), mode="clip") == values


def _find_passages(
    is_match: np.ndarray, config: RepeatConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and shared token count of each run of spans with enough matches."""
    starts = np.flatnonzero(_moving_sums(is_match, config.stretch) >= config.min_shared)
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > config.stretch) + 1):
        if len(run):
            matches = run[0] + np.flatnonzero(
                is_match[run[0] : run[-1] + config.stretch]
            )
            if matches[-1] - matches[0] + 1 >= config.stretch:
                yield int(matches[0]), int(matches[-1]) + config.shingle_words, len(
                    matches
                )


def _extract_excerpts(
    tokens: np.ndarray, span_mask: np.ndarray, config: RepeatConfig
) -> list[tuple]:
    """Return the start and tokens of bounded-length excerpts covering all spans in `span_mask`."""
    starts, tokens = np.flatnonzero(span_mask), tokens.view(np.int64)
    is_boundary = (np.diff(starts) > config.stretch) | (
        np.diff(starts // SPANS_PER_EXCERPT) > 0
    )
    runs = filter(len, np.split(starts, np.flatnonzero(is_boundary) + 1))
    tail_length = config.stretch + config.slack
    return [(int(run[0]), tokens[run[0] : run[-1] + tail_length]) for run in runs]


def _verify_document(
    tokens: np.ndarray, windows: np.ndarray, blocks: list[dict], config: RepeatConfig
) -> tuple:
    """Verify one document against its source blocks.

    Return its passages, the starts and fingerprints of its unresolved spans, and its excerpts.
    """
    firsts, lasts, source_ids, is_source = windows.reshape(-1, 4).T
    fingerprints = _moving_sums(tokens, config.stretch)

    def count_windows(selection: np.ndarray | slice) -> np.ndarray:
        opened = np.bincount(firsts[selection], minlength=len(fingerprints) + 1)
        closed = np.bincount(lasts[selection] + 1, minlength=len(fingerprints) + 1)
        return np.cumsum(opened - closed)[:-1]

    passages, depths = [], count_windows(slice(None))
    for source_id, source_blocks in groupby(blocks, itemgetter("source_id")):
        source_tokens = np.frombuffer(
            b"".join(block["tokens"] for block in source_blocks), np.uint64
        )
        first = int(firsts[source_ids == source_id].min())
        last = int(lasts[source_ids == source_id].max())
        is_match = _isin_sorted(tokens[first : last + config.stretch], source_tokens)
        for start, end, n_shared in _find_passages(is_match, config):
            passages.append((first + start, first + end, source_id, n_shared))
        is_exact = _isin_sorted(
            fingerprints[first : last + 1], _moving_sums(source_tokens, config.stretch)
        )
        depths[first : last + 1][is_exact] = 0
    # Skip spans that are the source of all their min-hashes: later copies already point to them.
    starts = np.flatnonzero(
        (depths == config.n_hashes) & (count_windows(is_source == 1) < depths)
    )
    excerpts = _extract_excerpts(tokens, depths >= config.min_hashes, config)
    return (
        passages,
        starts.astype(np.int32),
        fingerprints[starts].view(np.int64),
        excerpts,
    )


def _verify_candidates(
    pointers: DataFrame, sources: DataFrame, texts: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Run `_verify_document` on each document with enough shared windows to contain a duplicate."""

    def verify_batch(
        doc_ids: pa.Array, batch_texts: pa.Array, windows: pa.Array, blocks: pa.Array
    ) -> tuple:
        inputs = zip(
            config.tokens(batch_texts), Ragged.from_lists(windows), blocks.to_pylist()
        )
        results = [
            _verify_document(tokens, doc_windows, doc_blocks or [], config)
            for tokens, doc_windows, doc_blocks in inputs
        ]
        return doc_ids, *zip(*results)

    is_source = F.expr("doc_id = source_id AND centre = source_place")
    window = F.array("first", "last", "source_id", is_source.cast("int"))
    shared_windows = pointers.groupBy("doc_id").agg(
        F.flatten(F.collect_list(window)).alias("windows"),
        (F.count("*") >= config.min_hashes).alias("may_repeat"),
    )
    candidates = _join_texts(
        texts, shared_windows.where("may_repeat").drop("may_repeat")
    )
    schema = (
        f"doc_id long, passages array<struct<{_PASSAGE_SCHEMA}>>, starts array<int>, keys array<long>,"
        " excerpts array<struct<start int, tokens array<long>>>"
    )
    # Duplicate passages compress so well that the on-disk size is not a usable size estimate.
    with_sources = candidates.join(
        frames.without_size_estimate(sources), "doc_id", "left"
    )
    return map_slices(with_sources, verify_batch, schema)


def _find_missed_passages(
    verified: DataFrame, config: RepeatConfig, store: tables.Materializer
) -> DataFrame:
    """Return the runs of unresolved spans whose fingerprints also occur in an earlier document."""
    spans = verified.select("doc_id", F.inline(F.arrays_zip("starts", "keys")))
    spans = frames.without_size_estimate(spans.toDF("doc_id", "start", "key"))
    duplicates = _shared(spans, "start", store).where("doc_id != source_id")
    run_window = Window.partitionBy("doc_id", "source_id").orderBy("start")
    runs = duplicates.withColumn(
        "run", F.col("start") - F.row_number().over(run_window)
    )
    passages = runs.groupBy("doc_id", "source_id", "run").agg(
        F.min("start").alias("start_word"),
        (F.max("start") + config.min_words).alias("end_word"),
        (F.count("*") + config.stretch - 1).cast("int").alias("shared_shingles"),
    )
    return passages.drop("run")


def _build_inverted_index(excerpts: DataFrame, store: tables.Materializer) -> DataFrame:
    """Return one posting per occurrence of each token that appears in multiple documents.

    `key` is the token, `place` its position in the excerpt, `n` its total number of occurrences
    and `first_id` the first document that contains it.
    """
    tokens = excerpts.select(
        "doc_id", "start", F.posexplode("tokens").alias("place", "key")
    )
    tokens = frames.without_size_estimate(tokens)
    counts = tokens.groupBy("key").agg(
        F.count("*").alias("n"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
    )
    return tokens.join(
        store(counts.where("first_id != last_id").drop("last_id")), "key"
    )


def _find_candidate_excerpts(
    excerpts: DataFrame, postings: DataFrame, passages: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Return the excerpts that have enough tokens in earlier documents.

    `counts` holds the positions and posting counts of those tokens, and `ends` holds the
    endpoints of nearby passages.
    """
    seen_earlier = postings.where("doc_id != first_id").groupBy("doc_id", "start")
    token_counts = seen_earlier.agg(
        F.flatten(F.collect_list(F.array("place", "n"))).alias("counts")
    )
    eligible = token_counts.where(F.size("counts") >= 2 * config.min_shared)
    lookback = SPANS_PER_EXCERPT + config.slack + config.min_words
    first_block, last_block, excerpt_block = (
        F.floor(position / SPANS_PER_EXCERPT)
        for position in (
            F.col("start_word") - lookback,
            F.col("end_word"),
            F.col("start"),
        )
    )
    nearby_passages = passages.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    endpoints = nearby_passages.groupBy("doc_id", "block").agg(
        F.flatten(F.collect_list(F.array("start_word", "end_word"))).alias("ends")
    )
    candidates = excerpts.join(eligible, ["doc_id", "start"]).withColumn(
        "block", excerpt_block
    )
    return candidates.join(endpoints, ["doc_id", "block"], "left")


def _select_probe_positions(
    counts: np.ndarray, covered: np.ndarray, config: RepeatConfig
) -> np.ndarray:
    """Select token positions such that any source of a span not fully `covered` contains one.

    `counts` holds each token's posting count, or 0 if no earlier document has the token. A source
    contains both endpoints of the span and at least one of any `slack + 1` of its tokens, so the
    option with the fewest postings is probed.
    """
    width, seen_earlier = config.stretch, counts > 0
    is_candidate = _moving_sums(seen_earlier, width) >= config.min_shared
    is_candidate &= seen_earlier[: len(is_candidate)] & seen_earlier[width - 1 :]
    starts = np.flatnonzero(
        is_candidate & (_moving_sums(~covered, config.min_words) > 0)
    )
    endpoints = np.where(
        counts[starts] <= counts[starts + width - 1], starts, starts + width - 1
    )
    by_count = np.argsort(counts[starts[:, None] + np.arange(width)], kind="stable")
    rarest = starts[:, None] + by_count[:, : config.slack + 1]
    use_endpoint = counts[endpoints] < counts[rarest].sum(axis=1)
    return np.union1d(endpoints[use_endpoint], rarest[~use_endpoint])


def _advance_search(
    candidates: DataFrame, n_scanned: int, config: RepeatConfig
) -> DataFrame:
    """Keep the `passages` that cover new words, and list the `keys` with postings left to scan."""

    def advance_excerpt(
        tokens, start, count_pairs, endpoints, candidate_passages
    ) -> tuple:
        counts = np.zeros(len(tokens), np.int64)
        counts[count_pairs[0::2]] = count_pairs[1::2]
        covered = np.zeros(len(tokens) + config.shingle_words - 1, bool)
        new_passages = []
        for first, end in np.maximum(endpoints - start, 0).reshape(-1, 2):
            covered[first:end] = True
        for passage in candidate_passages or []:
            coverage = covered[
                passage["start_word"] - start : passage["end_word"] - start
            ]
            if not coverage.all():
                coverage[:] = True
                new_passages.append(passage)
        positions = _select_probe_positions(counts, covered, config)
        endpoints = start + np.flatnonzero(
            np.diff(covered, prepend=False, append=False)
        )
        return (
            endpoints.astype(np.int32),
            new_passages,
            np.unique(tokens[positions[counts[positions] > n_scanned]]),
        )

    def advance_batch(doc_ids, tokens, starts, counts, endpoints, passages) -> tuple:
        token_lists, count_lists, endpoint_lists = map(
            Ragged.from_lists, (tokens, counts, endpoints)
        )
        results = map(
            advance_excerpt,
            token_lists,
            starts.to_pylist(),
            count_lists,
            endpoint_lists,
            passages.to_pylist(),
        )
        return doc_ids, tokens, starts, counts, *zip(*results)

    input_df = candidates.select(
        "doc_id", "tokens", "start", "counts", "ends", "passages"
    )
    schema = (
        "doc_id long, tokens array<long>, start int, counts array<long>, ends array<int>,"
        f" passages array<struct<{_PASSAGE_SCHEMA}>>, keys array<long>"
    )
    return map_slices(input_df, advance_batch, schema)


def _compare_excerpts(pairs: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return the `passages` each excerpt shares with its candidate sources, sorted by source."""

    def compare_batch(doc_ids, tokens, starts, source_ids, source_tokens) -> tuple:
        match_masks = map(
            _isin_sorted, Ragged.from_lists(tokens), Ragged.from_lists(source_tokens)
        )
        passages = [
            [
                (start + first, start + end, source_id, n)
                for first, end, n in _find_passages(is_match, config)
            ]
            for is_match, start, source_id in zip(
                match_masks, starts.to_pylist(), source_ids.to_pylist()
            )
        ]
        return doc_ids, starts, passages

    # Prefilter, since most pairs share only one line. This never overcounts the missing tokens.
    n_missing = F.size(F.array_except("tokens", "theirs"))
    similar_pairs = pairs.where(F.size("tokens") - n_missing >= config.min_shared)
    input_df = similar_pairs.select("doc_id", "tokens", "start", "source_id", "theirs")
    schema = f"doc_id long, start int, passages array<struct<{_PASSAGE_SCHEMA}>>"
    matches = map_slices(input_df, compare_batch, schema).select(
        "doc_id", "start", F.inline("passages")
    )
    passage = F.struct("source_id", "start_word", "end_word", "shared_shingles")
    return matches.groupBy("doc_id", "start").agg(
        F.sort_array(F.collect_set(passage)).alias("passages")
    )


def _add_near_duplicate_passages(
    passages: DataFrame,
    verified: DataFrame,
    config: RepeatConfig,
    store: tables.Materializer,
) -> DataFrame:
    """Add the near duplicates whose source is not the first occurrence of their min-hashes."""
    excerpts = frames.without_size_estimate(
        verified.select("doc_id", F.inline("excerpts"))
    )
    postings = frames.without_size_estimate(
        store(_build_inverted_index(excerpts, store))
    )
    # Scan the first document first and the rest in hash order, so no task has to rank a hot key.
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) / 2**32
    scan_order = F.when(F.col("doc_id") == F.col("first_id"), 0).otherwise(
        hash_fraction * F.col("n")
    )
    scan_queue = postings.select("key", "doc_id", "start", scan_order)
    scan_queue = scan_queue.toDF("key", "source_id", "source_start", "turn")
    sources = excerpts.toDF("source_id", "source_start", "theirs")

    null_passages = F.lit(None).cast(f"array<struct<{_PASSAGE_SCHEMA}>>")
    candidates = _find_candidate_excerpts(
        excerpts, postings, passages, config
    ).withColumn("passages", null_passages)
    is_pending, n_scanned = F.size("keys") > 0, 0
    state = store(_advance_search(candidates, n_scanned, config).where(is_pending))
    while not state.where(is_pending).isEmpty():
        prev_scanned = n_scanned
        n_scanned = max(n_scanned, 1) * POSTINGS_GROWTH_FACTOR
        candidates = frames.without_size_estimate(
            state.where(is_pending).drop("passages")
        )
        probes = candidates.select("doc_id", "start", F.explode("keys").alias("key"))
        pass_postings = scan_queue.where(
            (F.col("turn") >= prev_scanned) & (F.col("turn") < n_scanned)
        )
        pair_ids = (
            probes.join(pass_postings, "key")
            .where("source_id < doc_id")
            .drop("key", "turn")
            .distinct()
        )
        pairs = pair_ids.join(sources, ["source_id", "source_start"]).join(
            candidates.select("doc_id", "start", "tokens"), ["doc_id", "start"]
        )
        with_matches = candidates.join(
            _compare_excerpts(pairs, config), ["doc_id", "start"], "left"
        )
        state = store(_advance_search(with_matches, n_scanned, config))
        passages = passages.unionByName(state.select("doc_id", F.inline("passages")))
    return passages


def find_duplicate_passages(
    documents: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Find the passages of each `doc_id` that also occur in a document with a smaller id.

    A passage runs from `start_word` (0-based) to `end_word` (exclusive), and `shared_shingles` of
    its shingles occur in the document `source_id`. Passages may overlap. Together they cover every
    sequence of `min_words` words that appears in an earlier document. They also cover every near
    duplicate whose first and last shingles and `min_hashes` min-hashes are in the earlier span,
    regardless of what other documents contain. Words are split on ASCII whitespace, and A to Z
    are lowercased.

    Texts are never truncated. Null and short texts have no passages, and duplicates within a single
    document are ignored. Rows with a null id are skipped, and rows that share an id are
    deduplicated by keeping the greatest text.
    """
    texts = select_texts(tables.deduplicate_by_key(documents, "doc_id", "text")).where(
        "doc_id IS NOT NULL"
    )
    with tables.workspace(documents.sparkSession) as store:
        with tables.workspace(documents.sparkSession) as store_temp:
            windows = store_temp(_compute_minhash_windows(texts, config))
            pointers = store(_shared(windows, "centre", store_temp))
        sources = _fetch_source_tokens(
            store(_find_candidate_blocks(pointers, config)), texts, config
        )
        verified = store(_verify_candidates(pointers, store(sources), texts, config))
        passages = verified.select("doc_id", F.inline("passages"))
        passages = store(
            passages.unionByName(_find_missed_passages(verified, config, store))
        )
        return tables.stored(
            _add_near_duplicate_passages(passages, verified, config, store)
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list[str | None]:
    """Remove word ranges, given as flattened (start, end) pairs, from each text.

    The result is null for texts with nothing to remove.
    """
    words = split_words(texts)
    text_bytes = Ragged.from_binary(texts)
    spans = Ragged.from_lists(spans)
    results = [None] * len(texts)
    for index in np.flatnonzero(spans.sizes):
        keep_mask = np.ones(len(text_bytes[index]), bool)
        for start, end in np.append(words.offsets(index), len(keep_mask))[
            spans[index]
        ].reshape(-1, 2):
            keep_mask[start:end] = False
        results[index] = text_bytes[index][keep_mask].tobytes().decode()
    return results


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages found by `find_duplicate_passages`, preserving all document columns.

    Each word is removed with its trailing whitespace. All other text, including nulls, is
    unchanged. Rows that share an id are deduplicated to the one that was searched.
    """
    documents = tables.deduplicate_by_key(documents, "doc_id", "text")
    endpoints = F.flatten(F.collect_list(F.array("start_word", "end_word"))).alias(
        "ends"
    )
    spans = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(endpoints)
    spans = tables.broadcast_if_small(spans, passages.count())
    joined = documents.join(spans, documents["doc_id"] == spans["cut_id"], "left")
    affected_text = sanitize_text(F.when(spans["ends"].isNotNull(), F.col("text")))
    processed = map_with_passthrough(
        joined,
        documents["*"],
        [affected_text, spans["ends"]],
        _remove_spans,
        StringType(),
    )
    cleaned_row = F.col("row").withField("text", F.coalesce("value", "row.text"))
    return processed.select(cleaned_row.alias("row")).select("row.*")
