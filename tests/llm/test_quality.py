"""Test the quality classifier, measuring accuracy on held-out labels."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import quality, queries, tasks
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
)

SMALL_TRAINING_CONFIG = quality.TrainingConfig(steps=3000, bucket_bits=14)


def make_uppercase_text(seed):
    # Synthetic, deliberately corrupted text.
    return " ".join(f"{word.upper()}!!" for word in generate_words(seed, 40))


def make_labelled_data(spark, n_rows=80):
    rows = [
        (i, make_uppercase_text(i) if i % 4 == 0 else " ".join(generate_words(i, 40)))
        for i in range(n_rows)
    ]
    labels = [(i, int(i % 4 != 0)) for i in range(n_rows)]
    return rows, spark.createDataFrame(labels, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    rows, labels_df = make_labelled_data(spark)
    return quality.train(
        make_documents_df(spark, rows), labels_df, SMALL_TRAINING_CONFIG
    )


def test_held_out_accuracy(spark, network_dir):
    scores_df = queries.quality_scores(spark, network_dir)
    rows = scores_df.join(
        queries.quality_labels(spark, network_dir), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label, min_accuracy in ((0, 0.95), (1, 0.99)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.label == label
        ]
        assert np.mean(is_correct) >= min_accuracy


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows, _ = make_labelled_data(spark, 30)
    results = []
    for held_out_label in (0, 1):
        os.mkdir(data_dir := tmp_path / str(held_out_label))
        ids, texts = zip(*rows)
        held_out_mask = [zlib.crc32(b"%d" % n) % 3 == 1 for n in ids]
        labels = [
            held_out_label if is_held_out else int(n % 4 != 0)
            for n, is_held_out in zip(ids, held_out_mask)
        ]
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
        )
        pq.write_table(
            pa.table({"doc_id": ids, "quality": labels}), data_dir / "labels.parquet"
        )
        results.append(
            to_multiset(queries.quality_scores(spark, str(data_dir)).collect())
        )
    assert results[0] == results[1]


def test_score_matches_softmax_over_mean_embedding(spark, model):
    rows = make_edge_case_rows()
    texts = pa.array([text or "" for _, text in rows])
    expected = {}
    for (doc_id, _), (buckets, weights) in zip(
        rows, quality.extract_feature_bags(texts, model.training)
    ):
        mean_embedding = weights.astype(np.float64) @ model.embeddings[buckets]
        exp_logits = np.exp(mean_embedding @ model.output + model.bias)
        expected[doc_id] = exp_logits[1] / exp_logits.sum()
    scored_rows = quality.score(make_documents_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row.score == pytest.approx(expected[row.doc_id], abs=1e-5)
        assert row.predicted == (row.score >= 0.5)


def test_filter_keeps_clean_rows_and_all_columns(spark, model):
    documents_df = make_documents_df(
        spark, [(1, " ".join(generate_words(500, 30))), (2, make_uppercase_text(501))]
    )
    assert (
        quality.filter_by_quality(documents_df, model).collect()
        == documents_df.where("doc_id = 1").collect()
    )


def test_partitioning_and_invalid_labels_do_not_affect_model(spark, model):
    rows, labels_df = make_labelled_data(spark)
    invalid_labels_df = spark.createDataFrame(
        [(None, 1), (3, None), (5, 7), (0, 1), (999, 0)]
    )
    retrained_model = quality.train(
        make_documents_df(spark, rows[::-1], 5),
        labels_df.union(invalid_labels_df),
        SMALL_TRAINING_CONFIG,
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_examples": 0}, {"max_text_bytes": 10}])
def test_scores_are_one_half_without_training_examples(spark, bound):
    rows, labels_df = make_labelled_data(spark)
    untrained_model = quality.train(
        make_documents_df(spark, rows), labels_df, quality.TrainingConfig(**bound)
    )
    assert {
        row[1:]
        for row in quality.score(
            make_documents_df(spark, rows), untrained_model
        ).collect()
    } == {(0.5, 1)}


def test_training_handles_empty_and_edge_case_inputs(spark):
    for rows in ([], make_edge_case_rows(0)):
        trained_model = quality.train(
            make_documents_df(spark, rows),
            make_labelled_data(spark)[1],
            SMALL_TRAINING_CONFIG,
        )
        scores = [
            row.score
            for row in quality.score(
                make_documents_df(spark, rows), trained_model
            ).collect()
        ]
        assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)


def test_training_does_not_hold_all_features_in_memory(spark):
    rng = np.random.default_rng(0)
    config = quality.TrainingConfig(steps=100, bucket_bits=16)
    # Synthetic random hex digits maximize the number of distinct features per text.
    rows = [(n, rng.bytes(600).hex(" ", 4)) for n in range(500)]
    documents_df = make_documents_df(spark, rows)
    labels_df = make_labelled_data(spark, len(rows))[1]
    feature_bags = quality.extract_feature_bags(
        pa.array([text for _, text in rows]), config
    )
    total_feature_bytes = sum(
        buckets.nbytes + weights.nbytes for buckets, weights in feature_bags
    )
    quality.train(documents_df, labels_df, config)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tasks, "SLICE_BYTES", 2**12)
        tracemalloc.start()
        try:
            trained_model = quality.train(documents_df, labels_df, config)
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
    assert peak_bytes - trained_model.embeddings.nbytes < total_feature_bytes / 2
