"""b-bit MinHash signatures and blocking keys for finding similar pairs.

A signature stores an 8-bit *symbol* per min-hash (Li and König, "b-Bit Minwise Hashing", 2010),
and signatures are compared by Hamming distance over symbols. By the pigeonhole principle, two
signatures split into m chunks at a distance below 2m have a chunk with at most one mismatch
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each chunk emits
one key per possible mismatch position, so such a pair always shares a key.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.ragged import Ragged
from skyledger.llm.words import permutation_multipliers

SYMBOL_BITS = 8
SYMBOLS_PER_LONG = 8
# Number of low bits of a key that hold the hash. The high bits hold the masked symbol's index.
_KEY_BITS = 48
_SYMBOL_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Scheme:
    """Signature layout: `n_chunks` longs, each with `chunk_symbols` symbols in its low bytes."""

    n_chunks: int
    chunk_symbols: int

    @classmethod
    def for_similarity(cls, similarity: float, max_miss_rate: float) -> "Scheme":
        """Return the shortest scheme with a false-negative rate of at most `max_miss_rate`."""
        if not 0.5 <= similarity <= 1 or max_miss_rate <= 0:
            raise ValueError(
                "the similarity must be from 0.5 to 1, and the chance positive"
            )
        # Target about 1.25 mismatches per chunk at this similarity; the radius allows 2.
        chunk_symbols = min(SYMBOLS_PER_LONG, int(1.25 / max(1 - similarity, 0.01)))
        schemes = (cls(n_chunks, chunk_symbols) for n_chunks in count(1))
        return next(
            scheme
            for scheme in schemes
            if scheme.miss_chance(similarity) <= max_miss_rate
        )

    @property
    def n_symbols(self) -> int:
        """The number of min-hashes, which is also the number of keys per signature."""
        return self.n_chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return 2 * self.n_chunks - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that signature distance exceeds `radius` at this similarity."""
        n = self.n_symbols
        p_mismatch = (1 - similarity) * (1 - 2**-SYMBOL_BITS)
        return sum(
            math.comb(n, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (n - distance)
            for distance in range(self.radius + 1, n + 1)
        )

    def sign(self, hash_sets: Ragged) -> np.ndarray:
        """Compute a signature (a row of chunks) per set of 64-bit hashes; zeros for empty sets."""
        non_empty = hash_sets.sizes > 0
        hashes = hash_sets.values.astype(np.uint32)
        starts = hash_sets.bounds[:-1][non_empty]
        permuted = np.empty_like(hashes)
        symbols = np.zeros((len(hash_sets), self.n_chunks, SYMBOLS_PER_LONG), np.uint8)
        for symbol_idx, multiplier in enumerate(
            permutation_multipliers(self.n_symbols).astype(np.uint32)
        ):
            min_hashes = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
            chunk_idx, position = divmod(symbol_idx, self.chunk_symbols)
            symbols[non_empty, chunk_idx, position] = (
                min_hashes * _SYMBOL_HASH_MULTIPLIER >> (32 - SYMBOL_BITS)
            )
        return symbols.view("<i8")[:, :, 0]

    def keys(self, signed: DataFrame) -> DataFrame:
        """Return a blocking `key` and `doc_id` for each symbol of `signature`.

        Each key combines the symbol's index with a hash of its chunk with that symbol masked out.
        """
        chunks_df = signed.select(
            "doc_id", F.posexplode("signature").alias("number", "chunk")
        )
        masks = np.array(
            [0xFF << 8 * position for position in range(self.chunk_symbols)], np.uint64
        )
        masks = F.array(
            *[F.lit(mask).cast("long") for mask in (~masks).view(np.int64).tolist()]
        )
        masked_df = chunks_df.select("*", F.posexplode(masks).alias("place", "mask"))
        symbol_idx = (F.col("number") * self.chunk_symbols + F.col("place")).cast(
            "long"
        )
        chunk_hash = F.xxhash64(F.col("chunk").bitwiseAND(F.col("mask")))
        key = F.shiftleft(symbol_idx, _KEY_BITS) + F.shiftrightunsigned(
            chunk_hash, 64 - _KEY_BITS
        )
        return masked_df.select(key.alias("key"), "doc_id")

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, key: int | None
    ) -> np.ndarray:
        """Return a boolean matrix of the `left` and `right` signature pairs within `radius`.

        Given the shared blocking `key`, pairs that also share an earlier key are excluded, so each
        pair is reported only once across all keys.
        """
        mismatches = (left[:, None, :] ^ right).view(np.uint8) != 0
        chunk_distances = np.bitwise_count(mismatches.view(np.uint64))
        is_match = chunk_distances.sum(axis=2) <= self.radius
        if key is not None:
            chunk_idx, position = divmod(key >> _KEY_BITS, self.chunk_symbols)
            is_match &= (chunk_distances[:, :, :chunk_idx] > 1).all(axis=2)
            if position:
                is_match &= mismatches[:, :, chunk_idx * SYMBOLS_PER_LONG + position]
        return is_match
