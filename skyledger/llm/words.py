"""Word tokenization and shingle hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm.ragged import Ragged, concat_ranges

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = WHITE_SPACE + string.punctuation.encode()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedBatch:
    """A dictionary-encoded batch of texts, where `codes` are indices into the `distinct` words.

    This lets per-word work run once per distinct word in the batch. `starts` holds the byte offset
    of each word in the concatenated texts, and `text_starts` the byte offset of each text.
    """

    distinct: list[bytes]
    codes: Ragged
    starts: np.ndarray
    text_starts: np.ndarray

    def offsets(self, text_index: int) -> np.ndarray:
        """Return the byte offset of each word within one text."""
        return (
            Ragged(self.starts, self.codes.bounds)[text_index]
            - self.text_starts[text_index]
        )


def split_at_boundaries(
    texts: Ragged, is_boundary: np.ndarray, in_word: np.ndarray | None = None
) -> TokenizedBatch:
    """Split texts between adjacent bytes wherever `is_boundary` is true.

    If `in_word` is given, keep only the segments whose first byte it marks.
    """
    split_mask = np.zeros(len(texts.values) + 1, bool)
    split_mask[1:-1] = is_boundary
    split_mask[texts.bounds] = True
    boundaries = np.flatnonzero(split_mask)
    segments = Ragged(texts.values, boundaries).to_binary()
    starts = boundaries[:-1]
    if in_word is not None:
        is_word = in_word[starts]
        segments = segments.filter(is_word)
        starts = starts[is_word]
    encoded = segments.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    codes = Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, texts.bounds))
    return TokenizedBatch(distinct, codes, starts, texts.bounds)


def split_words(
    texts: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE
) -> TokenizedBatch:
    """Split texts into words on ASCII `separators`. `lower` affects only the letters A to Z."""
    packed = Ragged.from_binary(texts)
    data = packed.values.tobytes().lower() if lower else packed.values.tobytes()
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.translate(word_byte_table), bool)
    text_bytes = Ragged(np.frombuffer(data, np.uint8), packed.bounds)
    return split_at_boundaries(text_bytes, in_word[1:] != in_word[:-1], in_word)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return fixed odd multipliers, each a different random permutation of well-mixed hashes."""
    return mix_hashes(
        np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO_64
    ) | np.uint64(1)


def shingles(words: TokenizedBatch, width: int) -> Ragged:
    """Return a 64-bit hash of every `width` consecutive words.

    A shorter text produces a single shingle, or none if it has no words.
    """
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct), np.uint64)
    sizes = words.codes.sizes
    pad_sizes = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    hashes = np.insert(
        word_hashes[words.codes.values], np.repeat(words.codes.bounds[1:], pad_sizes), 0
    )
    padded = Ragged.of_sizes(hashes, sizes + pad_sizes)

    rolling_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolling_hashes *= _GOLDEN_RATIO_64
        rolling_hashes += hashes[offset : offset + len(rolling_hashes)]
    counts = np.maximum(padded.sizes - width + 1, 0)
    return Ragged.of_sizes(
        mix_hashes(rolling_hashes[concat_ranges(padded.bounds[:-1], counts)]), counts
    )
