"""Test that sequence packing preserves all token IDs in order and picks minimum-cost cuts."""

import zlib
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import packing, queries
from skyledger.llm.pieces import resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    load_sample_texts,
)

TOKENIZER_PATH = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
END = 1


def collect_sorted(pieces_df):
    return pieces_df.orderBy("sequence_id", "offset").collect()


def get_sequence_lengths(pieces, max_length):
    lengths = []
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        lengths.append(0)
        for piece in sequence:
            assert piece.offset == lengths[-1] and piece.length > 0
            lengths[-1] += piece.length
    assert max(lengths) <= max_length
    return lengths


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_choose_cuts_minimizes_cost(steps):
    positions = np.cumsum([gap for gap, _ in steps]).tolist()
    penalties = dict(zip(positions, [penalty for _, penalty in steps]))

    def compute_cost(cuts):
        lengths = [end - start for start, end in pairwise([0, *cuts])]
        padding = sum(8 - length for length in lengths) if max(lengths) <= 8 else np.inf
        return padding + sum(penalties[cut] for cut in cuts)

    candidates = (
        subset for n in range(len(steps)) for subset in combinations(positions[:-1], n)
    )
    chosen_cuts = packing.choose_cuts(positions, list(penalties.values()), 8)
    assert chosen_cuts[-1] == positions[-1]
    assert compute_cost(chosen_cuts) == min(
        compute_cost([*subset, positions[-1]]) for subset in candidates
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_preserve_all_tokens_in_order(spark, monkeypatch, name):
    monkeypatch.setattr(packing, "TOKENS_PER_RUN", 100)
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    pieces = collect_sorted(
        packing.pack_documents(
            make_documents_df(spark, rows), resolve_tokenizer_path(name), END, length=50
        )
    )
    get_sequence_lengths(pieces, 50)
    packed_tokens = [
        (p.doc_id, token)
        for p in pieces
        for token in np.frombuffer(p.ids, "<u4").tolist()
    ]
    assert packed_tokens == [
        (doc_id, token)
        for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0]))
        for token in [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
    ]


def test_prefers_small_padding_to_splitting_a_document(spark):
    documents_df = make_documents_df(
        spark,
        [(1, "a b c d e f g"), (2, "h. i j k"), (3, "l m n. o p q. r s t. u v w.")],
    )
    pieces = collect_sorted(
        packing.pack_documents(documents_df, TOKENIZER_PATH, END, length=10)
    )
    assert [(p.sequence_id, p.doc_id, p.start, p.length) for p in pieces] == [
        (0, 1, 0, 8),
        (1, 2, 0, 6),
        (2, 3, 0, 8),
        (3, 3, 8, 9),
    ]


def test_shards_preserve_order_and_are_independent_of_partitioning(spark):
    rows = [
        (n * n * 7919 - 10**7, " ".join(generate_words(n, 40)) + ".")
        for n in range(300)
    ]
    single_partition, multi_partition = (
        collect_sorted(
            packing.pack_documents(
                make_documents_df(spark, rows, n_partitions),
                TOKENIZER_PATH,
                END,
                length=256,
                shard_bytes=8000,
            )
        )
        for n_partitions in (1, 7)
    )
    assert single_partition == multi_partition
    assert (
        len(
            {
                piece.sequence_id // packing.SEQUENCES_PER_SHARD
                for piece in single_partition
            }
        )
        > 5
    )
    assert [(p.doc_id, p.start) for p in single_partition] == sorted(
        (p.doc_id, p.start) for p in single_partition
    )


def test_assembles_pieces_into_padded_sequences(spark):
    pieces_df = packing.pack_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), TOKENIZER_PATH, END, length=6
    )
    (sequence,) = packing.assemble_sequences(pieces_df, length=6, pad_id=7).collect()
    a, b = Tokenizer.from_file(TOKENIZER_PATH).encode("a b").ids
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [a, b, END, END, 7, 7]
    assert (sequence.n_tokens, sequence.doc_ids, sequence.offsets) == (
        4,
        [1, 2],
        [0, 3],
    )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(
        make_documents_df(spark, []), TOKENIZER_PATH, END
    ).isEmpty()


def test_sample_corpus_packs_with_low_padding(spark, sample_dir):
    doc_ids, texts = zip(*load_sample_texts(sample_dir))
    encodings = Tokenizer.from_file(TOKENIZER_PATH).encode_batch(
        texts, add_special_tokens=False
    )
    token_ids = {
        n: np.array([*encoding.ids, END], "<u4")
        for n, encoding in zip(doc_ids, encodings)
    }
    pieces = collect_sorted(queries.packed_pieces(spark, sample_dir))
    doc_offsets = dict.fromkeys(token_ids, 0)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]]
        )
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert np.mean(get_sequence_lengths(pieces, 2048)) > 0.98 * 2048
