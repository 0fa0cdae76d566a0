"""Count the tokens in the most likely unigram segmentation without materializing them.

A prefix's forward score (the score of its best segmentation) does not depend on what follows it.
The distinct pre-tokens of a batch are therefore inserted into a trie, the score is computed once
per node, and each pre-token's terminal node stores its token count.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.pieces import Vocabulary, normalize_documents, load_model
from skyledger.llm.ragged import Ragged
from skyledger.llm.tasks import WordCache, map_slices

# A cost packs the loss (in millionths of a nat) into the high bits and the token count into the low
# bits. Sums are exact, and the minimum cost is the most likely segmentation with the fewest tokens.
_LOSS_SCALE = 10**6
_COUNT_BITS = 32
_NO_PIECE_COST = 1 << 120
UNKNOWN_PENALTY = 10.0


def log_probabilities(scores: Mapping[str, float]) -> dict[str, float]:
    """Convert a model's piece scores to unigram log-probabilities.

    Unigram model scores are already log-probabilities. BPE model scores are integers that only rank
    the pieces, most frequent first, so the ranks are converted to probabilities using Zipf's law.
    """
    if not all(score.is_integer() for score in scores.values()):
        return dict(scores)
    ranked = sorted(scores, key=scores.get, reverse=True)
    normalizer = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * normalizer) for rank, piece in enumerate(ranked, 1)}


def _loss(log_probability: float) -> int:
    return round(-log_probability * _LOSS_SCALE) << _COUNT_BITS


class UnigramCosts:
    """Piece costs and the forward step of the Viterbi algorithm."""

    def __init__(self, pieces: Mapping[str, float]):
        # Also index the suffixes of each piece, so a search can stop at the first miss.
        suffixes = {
            piece[start:]: _NO_PIECE_COST
            for piece in pieces
            for start in range(len(piece) - 1)
        }
        self._costs = suffixes | {
            piece: _loss(score) + 1 for piece, score in pieces.items()
        }
        self._unknown = _loss(min(pieces.values(), default=0.0) - UNKNOWN_PENALTY)

    def forward(self, word: str, prefix_costs: list[int]) -> int:
        """Return the cost of the next prefix of `word`, given the costs of all shorter prefixes."""
        end, get_cost = len(prefix_costs), self._costs.get
        character = word[end - 1]
        best = prefix_costs[-1] + (
            get_cost(character) or self._unknown + len(character.encode())
        )
        for start in range(end - 2, -1, -1):
            if (cost := get_cost(word[start:end])) is None:
                break
            if (total := prefix_costs[start] + cost) < best:
                best = total
        return best


class PrefixTrie:
    """A trie of pre-tokens. Nodes are integer ids, and 0 is the root (the empty prefix)."""

    def __init__(self, costs: UnigramCosts):
        self._costs = costs
        self._children: dict[tuple[int, str], int] = {}
        self.forward = [0]
        self.terminal_counts: dict[int, int] = {}

    def insert(self, word: str) -> int:
        """Add a pre-token, scoring only its new prefixes, and return its terminal node."""
        children, forward = self._children, self.forward
        node, prefix_costs = 0, [0]
        for character in word:
            node = children.setdefault((node, character), len(forward))
            if node == len(forward):
                forward.append(self._costs.forward(word, prefix_costs))
            prefix_costs.append(forward[node])
        self.terminal_counts[node] = prefix_costs[-1] % (1 << _COUNT_BITS)
        return node


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, `n_pre_tokens` and `n_tokens`, using the model's `log_probabilities`.

    No shuffle is needed, and each input row produces one output row, including duplicates and rows
    with a null id. Null and empty texts have a count of 0, and long texts are not truncated. An
    out-of-vocabulary character counts as one token per UTF-8 byte. Ties between equally likely
    segmentations go to the one with the fewest tokens.
    """
    vocabulary = Vocabulary.of(load_model(model_path))
    costs = UnigramCosts(log_probabilities(vocabulary.scores))
    cache = WordCache(documents.sparkSession, np.int32, width=1)

    def count_word_tokens(words: list[str]) -> Ragged:
        trie = PrefixTrie(costs)
        counts = [trie.terminal_counts[trie.insert(word)] for word in words]
        return Ragged(np.array(counts, np.int32), np.arange(len(counts) + 1))

    def count_text_tokens(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        words = vocabulary.pre_tokens(texts)
        counts = cache.apply(count_word_tokens, words.distinct).values.astype(np.int64)
        return doc_ids, words.codes.sizes, words.codes.sums(counts[words.codes.values])

    schema = "doc_id long, n_pre_tokens long, n_tokens long"
    return map_slices(normalize_documents(documents), count_text_tokens, schema)
