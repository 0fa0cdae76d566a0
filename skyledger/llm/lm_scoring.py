"""Score documents by the cross-entropy difference between target and background language models.

Both models use the same smoothing and vocabulary: every word that occurs at least twice in the
target corpus (Moore and Lewis, "Intelligent Selection of Language Model Training Data", 2010).
They are bigram models over that full vocabulary. With `discounted` as a bigram's discounted count,

    P(word | context) = discounted / count(context) + backoff(context) * P(word)

Words are first encoded as integer ids: frequent (*head*) words by an in-task lookup, and the rest
(*tail*) by a join. A token's loss starts from a baseline that assumes an unseen bigram and a head
or unknown word. One *gain* is subtracted if its bigram has a nonzero discounted count, and another
if it is a tail word. The baseline only needs lookup tables the size of the head. Gains are indexed
by a bigram or unigram *key*, and their table grows with the corpus. Gains for frequent keys are
shipped with the tasks. The rest are looked up by a join, which therefore has no hot keys.

Full texts are not shuffled to look up tail word ids. Only an *excerpt* is: the non-head words and
their neighbours. The excerpt row covers the bigrams that contain a non-head word, and the
full-text row covers all others.

Encoding tail words, counting bigrams and joining rare keys each shuffle more data than the input
texts. Each step therefore runs in `NUM_PASSES` passes and frees the shuffle files between them.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.llm.ragged import Ragged
from skyledger.llm.tables import Materializer, stored, workspace
from skyledger.llm.tasks import map_slices, select_texts
from skyledger.llm.words import TokenizedBatch, split_words

MODELS = ("target", "background")
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2
MIN_COUNT = 2
ID_ASSIGNMENT_BUCKETS = 4096
# Keys are assigned to passes modulo this value. It is odd so both words of a bigram affect the pass.
NUM_PASSES = 3


def _hash_words(words: TokenizedBatch) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct), np.uint64).view(
        np.int64
    )


def _select_head_vocab(
    vocab: DataFrame, min_share: float
) -> tuple[Column, pd.DataFrame]:
    """Return a predicate for the top words (at most `1 / min_share`) and those words by rank."""
    # The histogram is small enough to collect: k distinct counts require k * k / 2 tokens.
    count_histogram = vocab.groupBy("n").count().toPandas().set_index("n")["count"]
    cumulative_words = count_histogram.sort_index(ascending=False).cumsum()
    in_head = F.col("n") > max(
        cumulative_words.index[cumulative_words * min_share > 1], default=0
    )
    head_words = vocab.where(in_head).toArrow().to_pandas()
    return in_head, head_words.sort_values(["n", "hash"], ascending=False)


def _vocabulary(
    target: DataFrame, min_share: float, store: Materializer
) -> tuple[pd.Index, int, DataFrame]:
    """Build the vocabulary from the target corpus.

    Returns the head word hashes, the number of head words with at least `min_share` of the tokens,
    and a DataFrame mapping each tail word's `hash` to its id (`number`).
    """

    def count_words(_: pa.Array, texts: pa.Array) -> tuple:
        words = split_words(texts, lower=True)
        return _hash_words(words), np.bincount(words.codes.values)

    partial_counts = map_slices(target, count_words, "hash long, n long")
    counts = store(partial_counts.groupBy("hash").agg(F.sum("n").alias("n")))
    vocab = counts.where(F.col("n") >= MIN_COUNT)
    in_head, head = _select_head_vocab(vocab, min_share)
    n_common = int(
        (head["n"] >= min_share * (counts.agg(F.sum("n")).first()[0] or 0)).sum()
    )

    bucket = F.pmod("hash", F.lit(ID_ASSIGNMENT_BUCKETS))
    rank = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("hash")).cast("long") - 1
    )
    word_id = rank * ID_ASSIGNMENT_BUCKETS + bucket + FIRST_WORD + len(head)
    checked_id = F.when(word_id < 2**31, word_id).otherwise(
        F.raise_error("too many words to number")
    )
    tail = store(vocab.where(~in_head).select("hash", checked_id.alias("number")))
    return pd.Index(head["hash"]), n_common, tail


def _head_dtype(head: pd.Index) -> np.dtype:
    return np.min_scalar_type(FIRST_WORD + len(head))


def _join_tail_ids(rows: DataFrame, tail: DataFrame) -> DataFrame:
    """Join non-head words to the tail vocabulary on `hash` and attach the ids to each excerpt."""
    words = frames.without_size_estimate(
        rows.select("row", F.inline(F.arrays_zip("place", "hash")))
    )
    position_and_id = F.shiftleft(F.col("place").cast("long"), 32) + F.col("number")
    matched = words.join(tail.hint("shuffle_hash"), "hash")
    tail_ids = matched.groupBy("row").agg(F.collect_list(position_and_id).alias("tail"))
    excerpts = rows.select("row", "doc_id", F.col("excerpt").alias("numbers"))
    return (
        excerpts.join(tail_ids, "row", "left")
        .drop("row")
        .withColumn("is_excerpt", F.lit(True))
    )


def _encode_texts(
    texts: DataFrame, head: pd.Index, tail: DataFrame, store: Materializer
) -> DataFrame:
    """Encode each text as a full-text row and an `is_excerpt` row, with head word ids in `numbers`.

    Excerpt rows also list their tail words in `tail`, packed as `position << 32 | word_id`.
    """

    def encode_head_words(doc_ids: pa.Array, text_batch: pa.Array) -> tuple:
        words = split_words(text_batch, lower=True)
        codes, hashes = words.codes, _hash_words(words)
        # Non-head words get index -1, which maps to UNKNOWN until the tail join resolves them.
        word_ids = (head.get_indexer(hashes) + FIRST_WORD).astype(_head_dtype(head))[
            codes.values
        ]
        full_texts = Ragged(word_ids, codes.bounds)
        is_non_head = word_ids == UNKNOWN
        in_excerpt = is_non_head | np.roll(is_non_head, 1) | np.roll(is_non_head, -1)
        excerpts = full_texts.where(in_excerpt)
        non_head = Ragged(np.arange(len(excerpts.values)), excerpts.bounds).where(
            is_non_head[in_excerpt]
        )
        positions = (non_head.values - excerpts.bounds[non_head.owners]).astype(
            np.int32
        )
        lookup_arrays = positions, hashes[codes.values[is_non_head]]
        lookup_columns = [
            Ragged(values, non_head.bounds).to_lists() for values in lookup_arrays
        ]
        return doc_ids, full_texts.to_binary(), excerpts.to_binary(), *lookup_columns

    schema = "doc_id long, numbers binary, excerpt binary, place array<int>, hash array<long>"
    encoded = map_slices(texts, encode_head_words, schema)
    with workspace(texts.sparkSession) as store_temp:
        rows = store_temp(encoded.withColumn("row", F.monotonically_increasing_id()))
        passes = [
            rows.where(F.col("row") % NUM_PASSES == pass_id)
            for pass_id in range(NUM_PASSES)
        ]
        excerpts = reduce(
            DataFrame.union,
            [store(_join_tail_ids(pass_rows, tail)) for pass_rows in passes],
        )
        full_texts = store(
            rows.select("doc_id", "numbers", F.lit(False).alias("is_excerpt"))
        )
        return excerpts.unionByName(full_texts, allowMissingColumns=True)


def _build_ngram_keys(
    head_dtype: np.dtype, word_ids: pa.Array, tails: pa.ListArray, is_excerpt: pa.Array
) -> tuple[Ragged, Ragged]:
    """Return each row's bigram keys and its tail unigram keys (negated word ids).

    Each word and the end-of-text boundary yields one bigram key, `context << 32 | word`. A bigram
    belongs to the excerpt row if it contains a non-head word, and to the full-text row otherwise.
    """
    words = Ragged.from_binary(word_ids, head_dtype)
    tail = Ragged.from_lists(tails)
    positions, tail_ids = np.divmod(tail.values, 2**32)
    tokens = words.values.astype(np.int64)
    tokens[words.bounds[tail.owners] + positions] = tail_ids
    tokens = np.insert(tokens, words.bounds[1:], BOUNDARY)
    bigrams = Ragged.of_sizes(np.roll(tokens, 1) << 32 | tokens, words.sizes + 1)
    is_non_head = np.insert(words.values == UNKNOWN, words.bounds[1:], False)
    in_excerpt = np.repeat(is_excerpt.to_numpy(zero_copy_only=False), bigrams.sizes)
    row_bigrams = bigrams.where((is_non_head | np.roll(is_non_head, 1)) == in_excerpt)
    return row_bigrams, Ragged(-tail_ids, tail.bounds)


def _count_bigrams(
    corpora: dict[str, DataFrame], head_dtype: np.dtype, pass_id: int
) -> DataFrame:
    """Return one row per bigram `key` in the given pass, with a count for each of the `MODELS`."""

    def count_batch(_: pa.Array, *encoded_columns: pa.Array) -> tuple:
        keys = _build_ngram_keys(head_dtype, *encoded_columns)[0].values
        return np.unique(keys[keys % NUM_PASSES == pass_id], return_counts=True)

    # A single count plus a flag compresses better in the shuffle than one column per model.
    partial_counts, sums = [], []
    for name in MODELS:
        counts = map_slices(corpora[name], count_batch, "key long, n long")
        is_target = name == "target"
        partial_counts.append(counts.withColumn("in_target", F.lit(is_target)))
        sums.append(
            F.sum(
                F.when(F.col("in_target") == is_target, F.col("n")).otherwise(0)
            ).alias(name)
        )
    # Each batch is already aggregated, so a map-side aggregation would remove few rows.
    return (
        reduce(DataFrame.union, partial_counts)
        .repartition("key")
        .groupBy("key")
        .agg(*sums)
    )


def _kept(model: str, discount: float) -> Column:
    return F.when(F.col(model) >= MIN_COUNT, F.col(model) - discount).otherwise(0.0)


def _fit_unigram_models(
    bigrams: DataFrame, vocab_size: int, discount: float, store: Materializer
) -> DataFrame:
    """Return each word's id (`number`) and per-model count (`seen`), `backoff` and `probability`.

    Every token is a context exactly once, so context counts equal unigram counts.
    """
    special_tokens = bigrams.sparkSession.range(FIRST_WORD, numPartitions=1).select(
        F.shiftleft("id", 32), *[F.lit(0).alias(name) for name in MODELS]
    )
    by_context = bigrams.union(special_tokens).groupBy(
        F.shiftright("key", 32).alias("number")
    )
    discounted_sums = [
        F.sum(_kept(name, discount)).alias(f"{name}_kept") for name in MODELS
    ]
    sums = store(
        by_context.agg(*[F.sum(name).alias(name) for name in MODELS], *discounted_sums)
    )
    columns = {}
    for name, total in zip(MODELS, sums.agg(*map(F.sum, MODELS)).first()):
        columns[f"{name}_seen"] = word_count = F.col(name)
        columns[f"{name}_backoff"] = 1 - F.col(f"{name}_kept") / F.greatest(
            word_count, F.lit(1)
        )
        columns[f"{name}_probability"] = (word_count + 1) / (total + vocab_size)
    return sums.withColumns(columns).select("number", *columns)


def _compute_bigram_gains(
    bigrams: DataFrame, unigrams: DataFrame, n_broadcast: int, discount: float
) -> DataFrame:
    """Return the `key`, background count `n` and gains of each bigram retained by either model."""
    retained = bigrams.where(F.greatest(*MODELS) >= MIN_COUNT).withColumns(
        {"context": F.shiftright("key", 32), "word": F.col("key") % 2**32}
    )
    context_columns = [
        f"{name}_{stat}" for name in MODELS for stat in ("seen", "backoff")
    ]
    for join_key, columns in {
        "context": context_columns,
        "word": [f"{m}_probability" for m in MODELS],
    }.items():
        # Most bigrams match one of the first `n_broadcast` words, so broadcast those to avoid a shuffle.
        lookup = unigrams.select(F.col("number").alias(join_key), *columns)
        is_common = F.col(join_key) < n_broadcast
        broadcast_joined = retained.where(is_common).join(
            F.broadcast(lookup.where(is_common)), join_key
        )
        merge_joined = retained.where(~is_common).join(
            lookup.where(~is_common).hint("merge"), join_key
        )
        retained = broadcast_joined.union(merge_joined)

    def compute_gain(name: str) -> Column:
        weight = F.greatest(f"{name}_seen", F.lit(1)) * F.col(f"{name}_backoff")
        return F.log1p(
            _kept(name, discount) / (weight * F.col(f"{name}_probability"))
        ).alias(name)

    return retained.select(
        "key", F.col("background").alias("n"), *map(compute_gain, MODELS)
    )


def _compute_unigram_losses(
    unigrams: DataFrame, n_local: int
) -> tuple[np.ndarray, DataFrame]:
    """Return losses for the first `n_local` words, and gains relative to `UNKNOWN` for the rest."""
    # Each token is also a context exactly once, so its loss includes its own backoff weight.
    losses = [
        -F.log(F.col(f"{name}_backoff") * F.col(f"{name}_probability"))
        for name in MODELS
    ]
    is_local = F.col("number") < n_local
    local_losses = np.zeros((n_local, len(MODELS)))
    word_ids, *columns = (
        unigrams.where(is_local).select("number", *losses).toArrow().columns
    )
    local_losses[word_ids.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in columns]
    )
    gains = [
        unknown_loss - loss
        for unknown_loss, loss in zip(local_losses[UNKNOWN].tolist(), losses)
    ]
    tail_gains = unigrams.where(~is_local).select(
        -F.col("number"), "background_seen", *gains
    )
    return local_losses, tail_gains.toDF("key", "n", *MODELS)


def _compute_local_losses(
    texts: DataFrame,
    head_dtype: np.dtype,
    word_losses: np.ndarray,
    frequent_gains: pa.Table,
) -> DataFrame:
    """Sum each row's losses, excluding rare-key gains, and list its rare keys by pass."""
    key_index = pd.Index(frequent_gains["key"].to_numpy())
    # Missing keys get index -1, which selects the appended zero gain.
    gains = np.column_stack(
        [np.append(frequent_gains[name].to_numpy(), 0.0) for name in MODELS]
    )

    def sum_losses(doc_ids: pa.Array, *encoded_columns: pa.Array) -> tuple:
        bigrams, tail = _build_ngram_keys(head_dtype, *encoded_columns)
        contexts = bigrams.values >> 32
        contexts[contexts >= len(word_losses)] = UNKNOWN
        losses = bigrams.sums(word_losses.take(contexts, axis=0))
        merged_keys = np.insert(
            bigrams.values, bigrams.bounds[1:][tail.owners], tail.values
        )
        keys = Ragged(merged_keys, bigrams.bounds + tail.bounds)
        gain_indices = key_index.get_indexer(keys.values)
        losses -= keys.sums(gains.take(gain_indices, axis=0))
        rare_keys = keys.where(gain_indices < 0)
        pass_ids = rare_keys.values % NUM_PASSES
        keys_by_pass = [
            rare_keys.where(pass_ids == pass_id).to_lists()
            for pass_id in range(NUM_PASSES)
        ]
        return doc_ids, bigrams.sizes, *losses.T, *keys_by_pass

    loss_schema = "doc_id long, n_tokens long, target double, background double"
    rare_key_schema = ", ".join(
        f"rare_{pass_id} array<long>" for pass_id in range(NUM_PASSES)
    )
    return map_slices(texts, sum_losses, f"{loss_schema}, {rare_key_schema}")


def _compute_rare_key_adjustments(
    partial_losses: DataFrame, rare_gains: DataFrame, pass_id: int
) -> DataFrame:
    """Return the loss adjustment for each `doc_id` from the rare keys in the given pass."""
    # Putting the key column first makes a document's rows compress better in the shuffle.
    rare_keys = frames.without_size_estimate(
        partial_losses.select(F.explode(f"rare_{pass_id}").alias("key"), "doc_id")
    )
    matched = rare_keys.join(
        rare_gains.where(F.pmod("key", F.lit(NUM_PASSES)) == pass_id), "key"
    )
    adjustments = matched.groupBy("doc_id").agg(
        *[(-F.sum(name)).alias(name) for name in MODELS]
    )
    return adjustments.withColumn("n_tokens", F.lit(0))


def _compute_total_losses(
    partial_losses: DataFrame, rare_gains: DataFrame, store: Materializer
) -> DataFrame:
    adjustments = [
        store(_compute_rare_key_adjustments(partial_losses, rare_gains, pass_id))
        for pass_id in range(NUM_PASSES)
    ]
    mean_losses = [
        (F.sum(name) / F.sum("n_tokens")).alias(f"{name}_loss") for name in MODELS
    ]
    totals = (
        reduce(
            DataFrame.unionByName,
            adjustments,
            partial_losses.select("doc_id", "n_tokens", *MODELS),
        )
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), *mean_losses)
    )
    return totals.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    min_word_share: float = 2**-18,
    discount: float = 0.75,
    max_local_keys: int = 2**22,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `target_loss`, `background_loss` and their difference, `score`.

    Losses are in nats per token. A lower score means a document is more similar to the `target`
    corpus and less similar to the background corpus, which is all of `documents`. Tokens are
    lower-cased, whitespace-separated words plus an end-of-text token. The vocabulary contains every
    word that occurs at least twice in the target, with no limit on vocabulary size or word length.
    Both models map all other words to a single unknown token. Every vocabulary word has its own
    bigrams, and bigrams seen only once contribute their full count to the backoff weight. At most
    `1 / min_word_share` target words and the gains of at most `max_local_keys` bigrams and unigrams
    are shipped to the tasks. Neither setting affects the results.

    A null or empty text counts as one token, and long texts are not truncated. Rows with the same
    id, including a null id, are all counted and scored as one document. Other columns are ignored.
    An empty target yields a uniform model, and an empty `documents` yields no rows.
    """
    texts = {"target": select_texts(target), "background": select_texts(documents)}
    with workspace(documents.sparkSession) as store:
        with workspace(documents.sparkSession) as store_temp:
            head, n_common, tail = _vocabulary(
                texts["target"], min_word_share, store_temp
            )
            corpora = {
                name: _encode_texts(texts[name], head, tail, store_temp)
                for name in MODELS
            }
            head_dtype = _head_dtype(head)
            n_local = FIRST_WORD + len(head)
            with workspace(documents.sparkSession) as store_counts:
                counts = [
                    store_counts(_count_bigrams(corpora, head_dtype, pass_id))
                    for pass_id in range(NUM_PASSES)
                ]
                bigrams = reduce(DataFrame.union, counts)
                unigrams = _fit_unigram_models(
                    bigrams, n_local + tail.count(), discount, store_temp
                )
                word_losses, word_gains = _compute_unigram_losses(unigrams, n_local)
                bigram_gains = _compute_bigram_gains(
                    bigrams, unigrams, FIRST_WORD + n_common, discount
                )
                gains = store(bigram_gains.union(word_gains))

            keys_per_token = F.when(F.col("number") < n_local, 1).otherwise(2)
            n_keys = unigrams.agg(
                F.sum(F.col("background_seen") * keys_per_token)
            ).first()[0]
            is_frequent = F.col("n") > n_keys / max_local_keys
            frequent_gains = gains.where(is_frequent).toArrow()
            partial_losses = store(
                _compute_local_losses(
                    corpora["background"], head_dtype, word_losses, frequent_gains
                )
            )
        return stored(
            _compute_total_losses(partial_losses, gains.where(~is_frequent), store)
        )
