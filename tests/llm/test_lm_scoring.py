"""Test losses against a pure-Python reference implementation of the two bigram models."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise, product

import pytest

from skyledger.llm import lm_scoring, queries
from skyledger.llm.lm_scoring import cross_entropy_difference
from skyledger.llm.tables import stored
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    load_sample_texts,
    tokenize_words,
)
from tests.shuffles import measure_shuffles


def brute_force_scores(rows, target_rows):
    target_counts = Counter(
        word for _, text in target_rows for word in tokenize_words(text)
    )
    vocab = {word for word, n in target_counts.items() if n >= 2}

    def to_bigrams(text):
        tokens = [word if word in vocab else "?" for word in tokenize_words(text)]
        return list(pairwise(["|", *tokens, "|"]))

    def fit(corpus):
        counts = Counter(bigram for _, text in corpus for bigram in to_bigrams(text))
        word_counts = Counter()
        context_counts = Counter()
        discounted_counts = Counter()
        for (context, word), n in counts.items():
            word_counts[word] += n
            context_counts[context] += n
            discounted_counts[context] += (n - 0.75) * (n > 1)
        total = word_counts.total() + len(vocab) + 2

        def loss(context, word):
            n = counts[context, word]
            context_total = context_counts[context] or 1
            backoff = (
                (1 - discounted_counts[context] / context_total)
                * (word_counts[word] + 1)
                / total
            )
            return -math.log((n - 0.75) * (n > 1) / context_total + backoff)

        return loss

    bigrams_by_doc = defaultdict(list)
    models = (fit(target_rows), fit(rows))
    for doc_id, text in rows:
        bigrams_by_doc[doc_id] += to_bigrams(text)
    return {
        doc_id: (
            len(bigrams),
            *[
                sum(loss(*bigram) for bigram in bigrams) / len(bigrams)
                for loss in models
            ],
        )
        for doc_id, bigrams in bigrams_by_doc.items()
    }


@pytest.mark.parametrize(
    "min_share, max_local", [(2**-18, 2**22), (1e-4, 200), (1e-3, 2**22), (1e-2, 200)]
)
def test_losses_match_reference_for_local_and_joined_keys(
    spark, sample_dir, min_share, max_local
):
    rows = load_sample_texts(sample_dir)[:150] + make_edge_case_rows()
    target = [*rows[:150:3], (None, None), (7, "only in the target only in the target")]
    result = cross_entropy_difference(
        make_documents_df(spark, rows),
        make_documents_df(spark, target),
        min_share,
        max_local_keys=max_local,
    ).collect()
    expected = brute_force_scores(rows, target)
    assert len(result) == len(expected)
    for row in result:
        assert row[1:4] == pytest.approx(expected[row.doc_id])
        assert row.score == pytest.approx(row.target_loss - row.background_loss)


def test_in_domain_text_scores_lowest(spark):
    target_text = "rain is likely today and snow is likely tomorrow"
    rows = [
        (1, "snow is likely today"),
        *[(n, "tomorrow and today likely is") for n in (2, 3)],
    ]
    scores = cross_entropy_difference(
        make_documents_df(spark, rows), make_documents_df(spark, [(0, target_text)] * 9)
    )
    by_id = {row.doc_id: row.score for row in scores.collect()}
    assert by_id[1] < 0 < by_id[2] == by_id[3]


@pytest.mark.parametrize("word", ["sleet", "sleet" * 40])
def test_vocabulary_includes_rare_and_long_words(spark, word):
    target = make_documents_df(spark, [(0, f"{'rain ' * 500} {word} rain {word} rain")])
    documents = make_documents_df(
        spark, [(1, f"rain {word}"), *[(n, "rain lottery") for n in (2, 3, 4)]]
    )
    scores = cross_entropy_difference(documents, target, min_word_share=0.1)
    by_id = {row.doc_id: row.score for row in scores.collect()}
    # Likelihood ratio of (word, end token) to (unknown token, end token) under each model.
    backoff = (1 - (498.25 + 1.25) / 502) / 509
    target_odds = (1.25 / 502 + 3 * backoff) * (0.75 / 2) / backoff
    background_odds = (1.75 / 4 * 2 / 16 * 5 / 16) / (
        (2.25 / 4 + 1.75 / 4 * 4 / 16) * (2.25 / 3 + 0.75 / 3 * 5 / 16)
    )
    assert by_id[2] - by_id[1] == pytest.approx(
        math.log(target_odds / background_odds) / 3
    )


def test_rare_word_bigram_scores_lower_in_target_word_order(spark):
    target = make_documents_df(
        spark, [(0, "rain " * 500 + "freezing drizzle rain " * 3)]
    )
    documents = make_documents_df(
        spark, [(1, "freezing drizzle"), (2, "drizzle freezing")]
    )
    scores = cross_entropy_difference(documents, target, min_word_share=0.1)
    by_id = {row.doc_id: row.score for row in scores.collect()}
    assert by_id[1] < by_id[2] - 1


def test_handles_empty_inputs(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "a b")])
    assert cross_entropy_difference(empty_df, single_doc_df).isEmpty()
    assert cross_entropy_difference(
        single_doc_df, empty_df
    ).first().target_loss == pytest.approx(math.log(2))


def test_documents_labelled_good_score_lower(spark, sample_dir):
    scores = queries.cross_entropy_scores(spark, sample_dir)
    assert scores.count() == len(load_sample_texts(sample_dir))
    labelled = scores.join(queries.quality_labels(spark, sample_dir), "doc_id")
    means = dict(labelled.groupBy("label").avg("score").collect())
    assert means[1] < means[0]


def test_held_out_good_documents_score_lower_than_bad_ones(spark, network_dir):
    documents = queries.read_table(spark, network_dir, "documents")
    labels = queries.quality_labels(spark, network_dir)
    target = documents.join(
        labels.where("label = 1 AND doc_id % 2 = 0"), "doc_id", "left_semi"
    )
    held_out = labels.where("doc_id % 2 = 1")
    scores = (
        cross_entropy_difference(documents, target).join(held_out, "doc_id").toPandas()
    )
    good, bad = (scores.score[scores.label == label].to_numpy() for label in (1, 0))
    assert (good[:, None] < bad).mean() > 0.8


def test_does_not_shuffle_one_record_per_token(spark):
    # Use random synthetic words so that few bigrams repeat.
    rng = random.Random(0)
    words = [f"w{i}" for i in range(600)]
    rows = [(n, " ".join(rng.choices(words, k=500))) for n in range(100)]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "scoring")
    try:
        cross_entropy_difference(
            make_documents_df(spark, rows),
            make_documents_df(spark, rows[:10]),
            max_local_keys=100,
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("scoring"))
    stages = [
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    ]
    max_shuffle_records = max(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )
    assert 0 < max_shuffle_records < 100 * 500 / 2


def test_encoding_rare_words_does_not_shuffle_full_texts(spark):
    # Long synthetic texts drawn at random from a small vocabulary, each with one rare word.
    rng = random.Random(0)
    words = [f"w{i}" for i in range(16)]
    rows = [
        (n, " ".join([*rng.choices(words, k=20_000), f"rare{n // 2}"]))
        for n in range(40)
    ]
    texts = stored(make_documents_df(spark, rows))
    shuffles = measure_shuffles(
        spark, lambda: cross_entropy_difference(texts, texts, 0.05)
    )
    assert 0 < sum(shuffle.n_bytes for shuffle in shuffles) < 40 * 20_000 / 4


def test_rare_and_unknown_words_are_counted_once_at_any_position(spark):
    # Generate every short sequence of a frequent, a rare and an out-of-vocabulary word.
    texts = [
        " ".join(text)
        for n in range(6)
        for text in product(["rain", "hail", "x"], repeat=n)
    ]
    rows = [
        *enumerate(texts),
        (5, "hail rain"),
        (-1, None),
        (None, "x hail"),
        (None, " "),
    ]
    target = [
        (0, "rain " * 9),
        (0, "hail rain rain hail hail"),
        (None, "hail hail"),
        (1, None),
    ]
    result = cross_entropy_difference(
        make_documents_df(spark, rows),
        make_documents_df(spark, target),
        1,
        max_local_keys=9,
    )
    expected = {
        key: pytest.approx(value)
        for key, value in brute_force_scores(rows, target).items()
    }
    assert {row.doc_id: row[1:4] for row in result.collect()} == expected


def test_largest_shuffles_use_compact_schemas(spark, capsys):
    def get_shuffle_columns(df):
        df.explain("formatted")
        inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
        return [re.findall(r"(\w+)#", columns) for columns in inputs]

    make_empty_df = partial(spark.createDataFrame, [])
    texts = make_empty_df(
        "doc_id long, numbers binary, tail array<long>, is_excerpt boolean"
    )
    counts = lm_scoring._count_bigrams(
        dict.fromkeys(lm_scoring.MODELS, texts), "uint8", 0
    )
    assert get_shuffle_columns(counts) == [["key", "n", "in_target"]]
    gains = make_empty_df("key long, target double, background double")
    adjustments = lm_scoring._compute_rare_key_adjustments(
        make_empty_df("doc_id long, rare_0 array<long>"), gains, 0
    )
    assert ["key", "doc_id"] in get_shuffle_columns(adjustments)
