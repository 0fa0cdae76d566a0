"""Test that the batch helpers match their plain Python equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import tables, tasks
from skyledger.llm.ragged import Ragged
from skyledger.llm.words import shingles, split_words
from tests.llm.corpus import make_documents_df, tokenize_words

TEXTS_STRATEGY = st.lists(st.text("aAbé \t\n\x0b\x1c\u00a0", max_size=14), max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_split_words_returns_words_and_byte_offsets(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    for index, text in enumerate(texts):
        actual = [words.distinct[code] for code in words.codes[index]]
        assert actual == tokenize_words(text)
        assert all(map(text.encode().lower().startswith, actual, words.offsets(index)))


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_map_one_to_one_to_shingles(texts, shingle_size):
    hashes, pairs = (
        shingles(split_words(pa.array(texts, pa.string()), lower=True), shingle_size),
        set(),
    )
    for row, text in zip(hashes, texts, strict=True):
        words = tokenize_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        pairs |= set(
            zip(
                row.tolist(),
                [tuple(words[i : i + shingle_size]) for i in starts],
                strict=True,
            )
        )
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_ragged_expand_and_sums_handle_empty_rows():
    rows = Ragged.of_sizes(np.array([1, 0, 2, 1]), [0, 3, 0, 1, 0])
    lookup_table = Ragged.of_sizes(np.array([7, 8, 9], np.uint16), [1, 2, 0])
    assert rows.expand(lookup_table).to_lists().to_pylist() == [
        [],
        [8, 9, 7],
        [],
        [8, 9],
        [],
    ]
    assert rows.sums(rows.values).tolist() == [0, 3, 0, 1, 0]


def test_slices_cover_batch_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = pa.array(["abcd", "", "x" * 35, "efg", "hijklmnop", "q"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in tasks.iter_slices(texts)
    ] == [["abcd", "", "x" * 35], ["efg"], ["hijklmnop"], ["q"]]
    assert list(tasks.iter_slices(texts[:0])) == []


@pytest.mark.parametrize("n_slots", [1, 2**16])
def test_word_cache_results_are_independent_of_capacity(spark, n_slots):
    cache = tasks.WordCache(spark, np.uint8, width=3, n_slots=n_slots)
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return Ragged.from_bytes([word.strip().encode() for word in words], np.uint8)

    for words in (
        [b"a", b"bb", b" ", b"long"],
        [],
        [b"bb", b"ccc", b"long", b" ", b"a"],
    ):
        assert [row.tobytes() for row in cache.apply(encode_words, words)] == list(
            map(bytes.strip, words)
        )
    assert n_slots == 1 or cache_misses == ["a", "bb", " ", "long", "ccc", "long"]


def test_deduplicate_by_key_preserves_columns_and_null_keys(spark):
    documents_df = make_documents_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c"), (None, "c")]
    )
    deduplicated_df = tables.deduplicate_by_key(documents_df, "doc_id", "text")
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(
        (str(row.doc_id), str(row.text)) for row in deduplicated_df.collect()
    ) == [("1", "b"), ("2", "None"), ("None", "c"), ("None", "c")]
