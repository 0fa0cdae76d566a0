"""Pack documents in id order into training sequences of bounded length.

The corpus is split into shards of consecutive ids. Within each shard, dynamic programming chooses
the cuts that minimise padding plus a penalty for every cut inside a document. Shard boundaries
depend only on ids and text sizes, so the result is independent of the input partitioning.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.ragged import Ragged, concat_ranges
from skyledger.llm.tables import workspace
from skyledger.llm.tasks import WordCache, map_groups, map_slices, select_texts
from skyledger.llm.words import split_words

MAX_SHARDS = 2**17
MARKS_PER_SHARD = 8
TOKENS_PER_RUN = 2**22
SEQUENCES_PER_SHARD = 2**32
WORDS_PER_CALL = 512

_MARKER = " \x00 "
_SENTENCE_END = re.compile(r"""[.!?…。！？\n]["')\]”’]*\s*$""")
_SPACING_PROBE = " It's  a\ttest ,\r\n(of 12 words).\x0b\x0cΟΔΟΣ e \u0301 "
_PIECES = (
    "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long,"
    " ids binary"
)


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for cutting inside a document, measured in padding tokens.

    Sentences longer than `long_sentence` tokens, such as tables and lists, may also be cut every
    `long_sentence` tokens.
    """

    between_sentences: int = 8
    within_sentence: int = 64
    long_sentence: int = 64


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost cuts from the ascending `positions`, always including the last one.

    A sequence from i to j costs `length - (j - i) + penalty[j]`. Adding each cut's position to its
    best cost gives the recurrence `best[j] = min(best[i]) + length + penalty[j]` over all i within
    `length` of j. A monotonic queue provides this sliding-window minimum in amortised constant
    time. Ties favour the later cut.
    """
    queue, predecessors = deque([(0, 0)]), {}
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - length:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += length + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [positions[-1]]
    while cut := predecessors[cuts[-1]]:
        cuts.append(cut)
    return cuts[::-1]


def _find_cut_candidates(
    tokens: Ragged, ends_sentence: np.ndarray, length: int, penalties: CutPenalties
) -> tuple[list[int], list[int]]:
    """Return candidate cut positions and their penalties.

    A document's end id is treated as part of its final sentence.
    """
    document_ends = tokens.bounds[1:]
    is_end = ends_sentence[tokens.values]
    is_end[np.maximum(document_ends - 2, 0)] = False
    is_end[document_ends - 1] = True
    sentence_ends = np.flatnonzero(is_end) + 1

    step = min(penalties.long_sentence, length)
    sentence_lengths = np.diff(sentence_ends, prepend=0)
    n_inner_cuts = (sentence_lengths - 1) // step
    inner_cuts = np.repeat(
        sentence_ends - sentence_lengths, n_inner_cuts
    ) + step * concat_ranges(np.ones_like(sentence_ends), n_inner_cuts)
    positions = np.sort(np.concatenate([sentence_ends, inner_cuts]))
    costs = np.full(len(positions), penalties.between_sentences)
    costs[np.searchsorted(positions, inner_cuts)] = penalties.within_sentence
    costs[np.searchsorted(positions, document_ends)] = 0
    return positions.tolist(), costs.tolist()


class _Encoder:
    """Tokenizer wrapper that encodes each distinct word once when that gives identical output."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._end_id = end_id
        self._n_ids = max(tokenizer.get_vocab_size(), end_id + 1)
        # The broadcast loads its own copy on first use, so free this one to let it reuse the memory.
        del tokenizer
        self.dtype = np.min_scalar_type(self._n_ids - 1)
        self._memo = WordCache(spark, self.dtype, width=7)
        per_word_ids = self._encode_each(_SPACING_PROBE.split()).values
        self._drops_spacing = np.array_equal(self._encode(_SPACING_PROBE), per_word_ids)

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.value.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)

    def _encode_each(self, texts: Iterable[str]) -> Ragged:
        return Ragged.from_bytes(
            [self._encode(text).tobytes() for text in texts], self.dtype
        )

    def _encode_joined(self, words: Sequence[str]) -> Ragged:
        """Encode delimited words in one call, or one at a time if the delimiter is ambiguous."""
        delimiter_ids = self._encode(_MARKER)
        ids = self._encode(_MARKER.join([*words, ""]))
        word_ends = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(word_ends) != len(words):
            return self._encode_each(words)
        return Ragged.of_sizes(
            np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )

    def _encode_words(self, words: list[str]) -> Ragged:
        batches = [
            self._encode_each([]),
            *map(self._encode_joined, batched(words, WORDS_PER_CALL)),
        ]
        values, sizes = zip(*[(batch.values, batch.sizes) for batch in batches])
        return Ragged.of_sizes(np.concatenate(values), np.concatenate(sizes))

    def sentence_ends(self) -> np.ndarray:
        """Return a boolean mask, indexed by token id, of the tokens that end a sentence."""
        tokenizer = self._tokenizer.value
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = (
            tokenizer.decode([token_id]).removesuffix(suffix)
            for token_id in range(self._n_ids)
        )
        return np.array([_SENTENCE_END.search(token) is not None for token in tokens])

    def __call__(self, texts: pa.Array) -> Ragged:
        if self._drops_spacing:
            words = split_words(texts)
            ids = words.codes.expand(
                self._memo.apply(self._encode_words, words.distinct)
            )
        else:
            ids = self._encode_each(texts.to_pylist())
        return Ragged.of_sizes(
            np.insert(ids.values, ids.bounds[1:], self._end_id), ids.sizes + 1
        )


def _compute_shard_starts(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the boundary ids that split the corpus into shards of about `shard_bytes`.

    Shards grow larger if `MAX_SHARDS` requires it. Boundaries come from a deterministic sample of
    documents, selected by id hash with probability proportional to size.
    """
    with workspace(texts.sparkSession) as store:
        sizes = store(
            texts.select("doc_id", (F.octet_length("text") + 1).alias("size")).dropna()
        )
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        bytes_per_sample = (
            max(shard_bytes, total_bytes // MAX_SHARDS) // MARKS_PER_SHARD + 1
        )
        sampled = sizes.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(bytes_per_sample)) < F.col("size")
        )
        sampled_ids = sampled.select("doc_id").distinct().toArrow()["doc_id"].to_numpy()
    return np.sort(sampled_ids)[MARKS_PER_SHARD::MARKS_PER_SHARD]


def _batch_by_bytes(rows: Iterable[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """Yield batches of consecutive rows, ending each once its rows' last fields reach `max_bytes`."""
    batch, batch_bytes = [], 0
    for row in rows:
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(row)
        batch_bytes += len(row[-1])
    yield batch


def _split_into_pieces(
    doc_ids: Sequence, tokens: Ragged, cuts: list[int], first_sequence_id: int
) -> Iterator[tuple]:
    sequence_starts = np.array([0, *cuts])
    piece_bounds = np.union1d(sequence_starts, tokens.bounds)
    piece_starts = piece_bounds[:-1]
    sequence_indices = np.searchsorted(sequence_starts, piece_starts, "right") - 1
    doc_indices = np.searchsorted(tokens.bounds, piece_starts, "right") - 1
    return zip(
        (first_sequence_id + sequence_indices).tolist(),
        (piece_starts - sequence_starts[sequence_indices]).tolist(),
        map(doc_ids.__getitem__, doc_indices.tolist()),
        (piece_starts - tokens.bounds[doc_indices]).tolist(),
        np.diff(piece_bounds).tolist(),
        tokens.sizes[doc_indices].tolist(),
        (ids.tobytes() for ids in Ragged(tokens.values.astype("<u4"), piece_bounds)),
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    penalties: CutPenalties = CutPenalties(),
    shard_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    Each document is encoded as its token ids followed by `end_id`, for a total of `doc_tokens`
    tokens. A piece contains `length` tokens of `doc_id` beginning at `start`, stored in `ids` as
    little-endian 32-bit integers, and is placed at `offset` in `sequence_id`. Sequence ids increase
    with document order but are not contiguous. Token ids are shuffled once and raw text is never
    shuffled. Each task holds about `TOKENS_PER_RUN` tokens in memory at a time.

    A null or empty text is encoded as just `end_id`, and a long text spans multiple sequences.
    Every row is packed: null ids sort first, and rows with the same id are ordered by their tokens.
    """
    texts = select_texts(documents)
    encoder = _Encoder(documents.sparkSession, tokenizer_path, end_id)
    dtype = encoder.dtype
    ends_sentence = encoder.sentence_ends()
    shard_starts = _compute_shard_starts(texts, shard_bytes)

    def tokenize(doc_ids: pa.Array, text_batch: pa.Array) -> tuple:
        sort_keys = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        shards = np.searchsorted(shard_starts, sort_keys, "right")
        return shards, doc_ids, encoder(text_batch).to_binary()

    def pack_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        n_sequences = 0
        for batch in _batch_by_bytes(rows, TOKENS_PER_RUN * dtype.itemsize):
            shards, doc_ids, token_bytes = zip(*batch)
            tokens = Ragged.from_bytes(token_bytes, dtype)
            cuts = choose_cuts(
                *_find_cut_candidates(tokens, ends_sentence, length, penalties), length
            )
            yield from _split_into_pieces(
                doc_ids, tokens, cuts, shards[0] * SEQUENCES_PER_SHARD + n_sequences
            )
            n_sequences += len(cuts)

    tokenized = map_slices(texts, tokenize, "shard long, doc_id long, ids binary")
    return map_groups(
        tokenized, ["shard"], pack_shard, _PIECES, order=["doc_id", "ids"]
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per training sequence.

    `ids` is padded to `length` tokens, and `n_tokens` counts the non-padding tokens. `offsets`
    gives the start position of each of the `doc_ids`, for building an attention mask.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        F.rpad(concatenated_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
