"""A fastText-style document-quality classifier using learned subword embeddings.

Words and their character n-grams are hashed into an embedding table. Each document is represented
by the mean of its embeddings and classified by a linear layer with softmax (Joulin et al., "Bag of
Tricks for Efficient Text Classification", 2017).
"""

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from skyledger.llm.ragged import Ragged, concat_ranges
from skyledger.llm.tasks import (
    map_with_passthrough,
    release_memory,
    iter_slices,
    select_texts,
    sanitize_text,
)
from skyledger.llm.words import TokenizedBatch, split_words

EXAMPLES_PER_BATCH = 64
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_REPEATED_WORD_FEATURE = 0

FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    The training sample is capped at `max_examples` labelled documents and `max_text_bytes` of text.
    """

    max_examples: int = 8000
    max_text_bytes: int = 16 * 2**20
    bucket_bits: int = 18
    gram_sizes: tuple[int, ...] = (2, 3, 4)
    dimensions: int = 8
    steps: int = 30_000
    learning_rate: float = 2.0
    seed: int = 0


def _hash_word_features(words: list[bytes], config: TrainingConfig) -> Ragged:
    """Return the hash buckets of each word and of the character n-grams of `<word>`."""
    delimited_text = b"".join(b"<%b> " % word for word in words).decode()
    code_points = np.frombuffer(delimited_text.encode("utf-32-le"), np.uint32)
    separators = np.flatnonzero(code_points == ord(" "))
    remaining_chars = np.repeat(
        separators, np.diff(separators, prepend=-1)
    ) - np.arange(len(code_points))

    ngram_sizes = np.array(config.gram_sizes)
    hashes = np.ones(len(code_points), np.uint32)
    ngram_hashes = []
    for size in range(1, ngram_sizes.max() + 1):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(code_points, 1 - size)
        ) * _GRAM_MULTIPLIER
        ngram_hashes.append(hashes)
    hash_matrix = np.stack([ngram_hashes[size - 1] for size in ngram_sizes], axis=1)
    is_valid = remaining_chars[:, None] >= ngram_sizes

    # No n-gram starts at the separator after a word, so reuse that slot for the whole-word hash.
    hash_matrix[separators, 0] = np.fromiter(
        map(xxhash.xxh32_intdigest, words), np.uint32
    )
    is_valid[separators, 0] = True
    lengths = np.diff(separators, prepend=-1) - 1
    counts = 1 + np.maximum(lengths[:, None] - ngram_sizes + 1, 0).sum(axis=1)
    return Ragged.of_sizes(hash_matrix[is_valid] >> (32 - config.bucket_bits), counts)


def _count_repeated_words(words: TokenizedBatch, features: Ragged) -> np.ndarray:
    """Return the `_REPEATED_WORD_FEATURE` count for each text.

    A bag of subwords cannot distinguish consecutively repeated words from normal prose, so each
    immediate repeat increments this feature by the repeated word's own feature count.
    """
    codes = words.codes
    is_repeat = np.diff(codes.values, prepend=-1) == 0
    is_repeat[codes.bounds[:-1][codes.sizes > 0]] = False
    return codes.sums(np.where(is_repeat, features.sizes[codes.values], 0))


def extract_feature_bags(
    texts: pa.Array, config: TrainingConfig
) -> Iterator[FeatureBag]:
    """Yield the distinct feature buckets of each text and their relative frequencies."""
    for batch_slice in iter_slices(texts):
        words = split_words(texts[batch_slice])
        features = _hash_word_features(words.distinct, config)
        sizes = features.sizes
        for codes, n_repeats in zip(
            words.codes, _count_repeated_words(words, features)
        ):
            codes, counts = np.unique(codes, return_counts=True)
            word_buckets = features.values[
                concat_ranges(features.bounds[codes], sizes[codes])
            ]
            buckets, inverse = np.unique(
                np.append(word_buckets, _REPEATED_WORD_FEATURE), return_inverse=True
            )
            weights = np.bincount(
                inverse, np.append(np.repeat(counts, sizes[codes]), n_repeats)
            )
            yield buckets.astype(np.int32), (weights / max(weights.sum(), 1)).astype(
                np.float32
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket and a linear layer mapping their mean to two class logits."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    training: TrainingConfig

    def judge(self, documents: DataFrame, passthrough: Column) -> DataFrame:
        """Return the `passthrough` columns as `row` and the probability of label 1 as `value`."""
        # The output layer is linear, so tasks only need the precomputed logits of each bucket.
        logits = self.embeddings.astype(np.float64) @ self.output
        bias, config = self.bias, self.training

        def score_slice(texts: pa.Array) -> np.ndarray:
            words = split_words(texts)
            codes = words.codes
            features = _hash_word_features(words.distinct, config)
            word_logits = features.sums(logits.take(features.values, axis=0))
            repeats = _count_repeated_words(words, features)[:, None]
            totals = codes.sums(word_logits.take(codes.values, axis=0))
            counts = codes.sums(features.sizes[codes.values])[:, None] + repeats
            means = (totals + repeats * logits[_REPEATED_WORD_FEATURE]) / np.maximum(
                counts, 1
            )
            return _softmax(means + bias)[:, 1]

        text = sanitize_text(F.col("text"))
        return map_with_passthrough(
            documents, passthrough, [text], score_slice, DoubleType()
        )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample labelled texts in `doc_id` hash order, skipping any that exceed the byte budget."""
    texts = select_texts(documents)
    valid_labels = labels.where(F.col("label").isin(0, 1))
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text") + 1).alias("size"))
    candidates = sizes.join(deduplicated_labels, "doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )

    selected_rows = []
    remaining_bytes = config.max_text_bytes
    for doc_id, size, label in candidates.take(config.max_examples):
        if size <= remaining_bytes:
            selected_rows.append({"doc_id": doc_id, "label": label})
            remaining_bytes -= size
    table = pa.Table.from_pylist(
        selected_rows, pa.schema({"doc_id": "int64", "label": "int32"})
    )
    selected_df = documents.sparkSession.createDataFrame(table)
    sample = texts.join(F.broadcast(selected_df), "doc_id").toArrow()
    return sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _iter_examples(
    examples: Iterable[FeatureBag], indices: Iterable[int]
) -> Iterator[FeatureBag]:
    """Yield examples in the order given by `indices`.

    The examples are many times larger than their texts, so they are spilled to a temporary file.
    """
    with tempfile.TemporaryFile() as file:
        offsets = [0]
        for buckets, weights in examples:
            offsets.append(offsets[-1] + file.write(buckets) + file.write(weights))
        for idx in indices:
            file.seek(offsets[idx])
            packed = file.read(offsets[idx + 1] - offsets[idx])
            buckets, weights = np.frombuffer(packed, np.int32).reshape(2, -1)
            yield buckets, weights.view(np.float32)


def _fit(sample: pa.Table, config: TrainingConfig) -> QualityModel:
    batches = sample.to_batches(EXAMPLES_PER_BATCH)
    examples = (
        bag for batch in batches for bag in extract_feature_bags(batch["text"], config)
    )
    targets = np.eye(2, dtype=np.float32)[sample["label"].to_numpy()]

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    output = rng.standard_normal((config.dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    indices = rng.permutation(config.steps) % len(sample) if len(sample) else []
    for step, (buckets, weights) in enumerate(_iter_examples(examples, indices)):
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        learning_rate = config.learning_rate * (1 - step / config.steps)
        error = learning_rate * (
            _softmax(mean @ output + bias) - targets[indices[step]]
        )
        embeddings[buckets] = vectors - np.outer(weights, output @ error)
        # Every example updates the output weights and bias, so use a much lower learning rate.
        output -= 0.01 * np.outer(mean, error)
        bias -= 0.01 * error
    return QualityModel(embeddings, output, bias, config)


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train with stochastic gradient descent on a bounded sample of the labelled documents.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1, or with no matching document, are
    ignored, and conflicting labels resolve to 0. With no valid labels, the model scores every text
    0.5. Training is deterministic for the same input rows.
    """
    sample = _sample_training_data(documents, labels, config)
    release_memory()
    model = _fit(sample, config)
    del sample
    release_memory()
    return model


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted`, which is 1 when the score is at least 0.5.

    The score depends only on the text. Requires no shuffle and returns one row per input row,
    including duplicates and null ids. Null and blank texts are scored from the bias alone, and long
    texts are not truncated.
    """
    scored_df = model.judge(documents, F.col("doc_id")).select(
        "row.*", F.col("value").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least `threshold`, preserving all columns."""
    return (
        model.judge(documents, F.col("*"))
        .where(F.col("value") >= threshold)
        .select("row.*")
    )
