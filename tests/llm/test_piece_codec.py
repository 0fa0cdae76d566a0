"""Test that encoding and decoding exactly match the SentencePiece library."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import piece_codec, queries
from skyledger.llm.pieces import Vocabulary, load_model, resolve_tokenizer_path
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    load_sample_texts,
    with_clashing_columns,
)

TOKENIZER_PATH = resolve_tokenizer_path(queries.PIECE_MODEL)
MODEL = load_model(TOKENIZER_PATH)
VOCABULARY = Vocabulary.of(MODEL)
ENCODER = piece_codec.PrefixTableEncoder(VOCABULARY)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*VOCABULARY.ids, "\n", "🦖"]) | st.text(" a-=e"), max_size=12
    )
)
def test_prefix_table_encoder_matches_sentencepiece(pieces):
    if text := "".join(pieces):
        assert ENCODER.encode(f" {text}").tolist() == MODEL.encode(text)


def test_prefix_table_stores_last_piece_of_each_prefix():
    text = "unbelievablenesses" + " " * 40 + "aaaaaaaaaaa"
    last_pieces = ENCODER.last_pieces(f" {text}")
    for length in range(1, len(text) + 1):
        assert (
            VOCABULARY.ids[last_pieces[length + 1]] == MODEL.encode(text[:length])[-1]
        )


def test_edge_case_round_trip_matches_sentencepiece(spark):
    rows = make_edge_case_rows()
    result = piece_codec.decode(
        piece_codec.encode(make_documents_df(spark, rows), TOKENIZER_PATH),
        TOKENIZER_PATH,
    ).collect()
    encoded = [(doc_id, MODEL.encode(text or "")) for doc_id, text in rows]
    expected = [(doc_id, tuple(ids), MODEL.decode(ids)) for doc_id, ids in encoded]
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.text) for row in result
    ) == to_multiset(expected)


def test_decoding_random_ids_matches_sentencepiece(spark):
    rng = random.Random(4)
    byte_ids = [VOCABULARY.byte_ids[byte] for byte in " é▁🙂".encode()]
    candidate_ids = [
        0,
        1,
        2,
        *byte_ids,
        *map(VOCABULARY.ids.get, [" ", "  ", " the", "ing"]),
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(1, 7)) for _ in range(3000)]
    ids_df = spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>")
    decoded_df = piece_codec.decode(
        with_clashing_columns(ids_df), TOKENIZER_PATH
    ).orderBy("doc_id")
    assert [(row.ids, row.text) for row in decoded_df.collect()] == list(
        zip(id_lists, MODEL.decode(id_lists))
    )


def test_decode_drops_null_and_out_of_vocabulary_ids(spark):
    token_id = VOCABULARY.ids[" the"]
    rows = [(1, None), (2, []), (3, [None, token_id, -1, 10**6, token_id])]
    decoded_df = piece_codec.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), TOKENIZER_PATH
    )
    assert sorted(decoded_df.collect()) == [
        (1, [], ""),
        (2, [], ""),
        (3, [token_id, token_id], "the the"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert piece_codec.decode(
        piece_codec.encode(make_documents_df(spark, []), TOKENIZER_PATH), TOKENIZER_PATH
    ).isEmpty()


def test_rejects_invalid_model_file(spark):
    with pytest.raises((OSError, RuntimeError)):
        piece_codec.encode(
            make_documents_df(spark, []),
            resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        )


def test_sample_corpus_digests_match_sentencepiece(spark, sample_dir):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, MODEL.encode(text)) for doc_id, text in load_sample_texts(sample_dir)
    ]
    assert to_multiset(
        queries.piece_round_trip(spark, sample_dir).collect()
    ) == to_multiset(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(MODEL.decode(ids)))
        for doc_id, ids in encoded
    )
