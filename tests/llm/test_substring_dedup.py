"""Test that all exact and nearly all near-duplicate passages are found, with no false positives."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries, tables
from skyledger.llm.ragged import Ragged
from skyledger.llm.substring_dedup import (
    RepeatConfig,
    compact_windows,
    remove_passages,
    find_duplicate_passages,
)
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    load_sample_texts,
    tokenize_words,
)


def hash_ngrams(text, ngram_size):
    words = tokenize_words(text)
    return [
        hash(ngram) for ngram in zip(*[words[start:] for start in range(ngram_size)])
    ]


def find_exact_repeats(rows, ngram_size):
    """Return each (doc_id, word index) within an n-gram that also occurs under a lower doc_id."""
    first_doc_ids, repeated_positions = {}, set()
    for doc_id, text in sorted(rows):
        for start, ngram_hash in enumerate(hash_ngrams(text, ngram_size)):
            if first_doc_ids.setdefault(ngram_hash, doc_id) != doc_id:
                repeated_positions.update(
                    (doc_id, word_index)
                    for word_index in range(start, start + ngram_size)
                )
    return repeated_positions


def check(rows, passages, config=RepeatConfig()):
    """Assert that the passages cover all exact repeats and closely match their source documents.

    Return the set of covered (doc_id, word index) positions.
    """
    covered = {
        (p["doc_id"], n)
        for p in passages
        for n in range(p["start_word"], p["end_word"])
    }
    assert covered >= find_exact_repeats(rows, config.min_words)
    shingle_hashes = {
        doc_id: hash_ngrams(text, config.shingle_words) for doc_id, text in rows
    }
    for p in passages:
        assert (
            p["source_id"] < p["doc_id"]
            and p["end_word"] - p["start_word"] >= config.min_words
        )
        in_source = np.isin(shingle_hashes[p["doc_id"]], shingle_hashes[p["source_id"]])
        kernel = np.ones(config.stretch)
        in_repeat = np.convolve(
            np.convolve(in_source, kernel, "valid") >= config.min_shared, kernel
        )
        assert in_repeat[
            p["start_word"] : p["end_word"] - config.shingle_words + 1
        ].all()
    return covered


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 5), max_size=14), max_size=4), st.integers(1, 5)
)
def test_compact_windows_cover_each_long_span_once_with_its_min_hash(rows, width):
    values = np.array([value << 32 for row in rows for value in row], np.uint64)
    hashes = Ragged.of_sizes(values, [len(row) for row in rows])
    covered_spans = [
        (start, end, values[centre])
        for left, centre, right in zip(*compact_windows(hashes, width))
        for start in range(left, centre + 1)
        for end in range(max(centre + 1, start + width), right + 1)
    ]
    assert sorted(covered_spans) == [
        (start, end, values[start:end].min())
        for row_start, row_end in zip(hashes.bounds, hashes.bounds[1:])
        for start in range(row_start, row_end)
        for end in range(start + width, row_end + 1)
    ]


def test_repetitive_text_produces_few_windows():
    left_bounds, _, _ = compact_windows(
        Ragged.of_sizes(np.ones(100_000, np.uint64), [100_000]), 50
    )
    assert len(left_bounds) < 3 * 100_000 / 50


def test_removes_50_word_passage_and_keeps_49_word_passage(spark):
    long_passage = generate_words(1, 50)
    short_passage = generate_words(2, 49)
    rows = [
        (
            1,
            " ".join(
                generate_words(3, 80)
                + long_passage
                + generate_words(4, 20)
                + short_passage
            ),
        ),
        (2, "Kept  as\tit is.\n" + "\n".join(long_passage).upper() + "  The énd. "),
        (3, " ".join(generate_words(5, 10) + short_passage + generate_words(6, 10))),
        (4, " ".join(long_passage)),
    ]
    documents_df = make_documents_df(spark, rows)
    passages_df = find_duplicate_passages(documents_df)
    assert to_multiset(passages_df.collect()) == to_multiset(
        [(2, 4, 54, 1, 46), (4, 0, 50, 1, 46)]
    )
    cleaned_df = remove_passages(documents_df, passages_df)
    assert (
        cleaned_df.columns == documents_df.columns and cleaned_df.first().ends == "ends"
    )
    assert {row.doc_id: row.text for row in cleaned_df.collect()} == dict(rows) | {
        2: "Kept  as\tit is.\nThe énd. ",
        4: "",
    }


def test_detects_passages_with_one_word_substituted_deleted_or_inserted(spark):
    rows = []
    for n in range(60):
        passage = generate_words(n, 70)
        edited_passage = (
            passage[:35] + [["other"], [], ["other", passage[35]]][n % 3] + passage[36:]
        )
        rows.append(
            (
                n,
                " ".join(
                    generate_words(100 + n, 30) + passage + generate_words(200 + n, 30)
                ),
            )
        )
        rows.append(
            (
                1000 + n,
                " ".join(
                    generate_words(300 + n, 20)
                    + edited_passage
                    + generate_words(400 + n, 20)
                ),
            )
        )
    covered = check(
        rows, find_duplicate_passages(make_documents_df(spark, rows)).collect()
    )
    assert len({doc_id for doc_id, _ in covered}) >= 59
    assert all(20 <= word_index <= 90 for _, word_index in covered)


def test_detects_duplicates_composed_of_common_lines(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(5)
    lines = [generate_words(n, 6 + n) for n in range(9)]
    rows = [
        (n, " ".join(generate_words(50 + n, 25) + line)) for n, line in enumerate(lines)
    ]
    rows += [(n, " ".join(sum(rng.choices(lines, k=5), []))) for n in range(10, 120)]
    rows += [(n, " ".join(rng.choices("ab", k=300))) for n in range(200, 230)]
    config = RepeatConfig(min_words=20)
    assert check(
        rows,
        find_duplicate_passages(make_documents_df(spark, rows), config).collect(),
        config,
    )


def test_finds_near_duplicate_source_despite_earlier_partial_match(spark):
    rows = []
    for n in range(40):
        passage = generate_words(n, 60)
        texts = passage[10:50], passage, [*passage[:30], "other", *passage[31:]]
        rows += [
            (100 * variant + n, " ".join(text)) for variant, text in enumerate(texts)
        ]
    passages = find_duplicate_passages(make_documents_df(spark, rows)).collect()
    assert to_multiset(passages) == to_multiset(
        (200 + n, 0, 60, 100 + n, 51) for n in range(40)
    )


def test_detects_near_duplicate_when_many_earlier_documents_share_its_shingles(spark):
    rows = []
    for n in range(5):
        passage = generate_words(n, 60)
        excerpts = [passage[:40], passage[20:]] * 150
        texts = [*excerpts, passage, [*passage[:30], "other", *passage[31:]]]
        rows += enumerate(map(" ".join, texts), 1000 * n)
    rows = [(n, f"before{n} " * 20 + text + f" after{n}" * 20) for n, text in rows]
    passages = find_duplicate_passages(make_documents_df(spark, rows)).collect()
    assert to_multiset(passages) == to_multiset(
        (1000 * n + 301, 20, 80, 1000 * n + 300, 51) for n in range(5)
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(99, 60_000))
    rows = [*make_edge_case_rows(100), (None, long_text), (300, "so " * 9000)]
    duplicate_rows = [
        (200, f"{long_text} and more"),
        (200, "a lesser text"),
        (301, "so " * 50),
    ]
    documents_df = make_documents_df(spark, rows + duplicate_rows)
    cleaned_df = remove_passages(
        documents_df, find_duplicate_passages(documents_df)
    ).select("doc_id", "text")
    assert to_multiset(cleaned_df.collect()) == to_multiset(
        {*rows, (200, "and more"), (301, "")}
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert remove_passages(empty_df, find_duplicate_passages(empty_df)).isEmpty()


def test_removes_duplicate_passages_from_sample_corpus(spark, sample_dir):
    rows = load_sample_texts(sample_dir)
    result = queries.deduplicated_passages(spark, sample_dir).collect()
    passages = [
        {"doc_id": row.doc_id, **p.asDict()} for row in result for p in row.passages
    ]
    covered, texts = check(rows, passages), dict(rows)
    assert len(result) == len(rows)
    for row in result:
        words = enumerate(tokenize_words(texts[row.doc_id]))
        assert tokenize_words(row.text) == [
            word for n, word in words if (row.doc_id, n) not in covered
        ]
        assert row.removed_chars == len(texts[row.doc_id]) - len(row.text)
