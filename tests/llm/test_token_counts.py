"""Test that token counts from the shared prefix trie match a full-text Viterbi search."""

import math

import pytest

from skyledger.llm import queries, token_counts
from skyledger.llm.pieces import (
    SPACE_MARK,
    Vocabulary,
    load_model,
    resolve_tokenizer_path,
)
from skyledger.llm.token_counts import PrefixTrie, UnigramCosts, log_probabilities
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    load_sample_texts,
)

TOKENIZER_PATH = resolve_tokenizer_path(queries.PIECE_MODEL)
PIECE_LOG_PROBS = log_probabilities(Vocabulary.of(load_model(TOKENIZER_PATH)).scores)
PIECE_LOSSES = {
    piece: round(-score * 10**6) for piece, score in PIECE_LOG_PROBS.items()
}
UNKNOWN = round((token_counts.UNKNOWN_PENALTY - min(PIECE_LOG_PROBS.values())) * 10**6)


def viterbi_count(text):
    text = f" {text}".replace(SPACE_MARK, " ") if text else ""
    best = [(0, 0)]
    for end in range(1, len(text) + 1):
        loss, count = best[-1]
        candidates = [(loss + UNKNOWN, count + len(text[end - 1].encode()))]
        for start in range(max(end - 16, 0), end):
            if text[start:end] in PIECE_LOSSES:
                candidates.append(
                    (best[start][0] + PIECE_LOSSES[text[start:end]], best[start][1] + 1)
                )
        best.append(min(candidates))
    return best[-1][1]


def test_trie_stores_one_node_per_distinct_prefix():
    trie = PrefixTrie(
        UnigramCosts({"a": -2.0, "b": -2.0, "ab": -3.0, "bb": -1.0, "abbb": -9.0})
    )
    counts = [
        trie.terminal_counts[trie.insert(word)] for word in ("abbb", "ab", "abb", "abé")
    ]
    assert counts == [2, 1, 2, 3]
    assert len(trie.forward) == len({"", "a", "ab", "abb", "abbb", "abé"})


def test_segmentation_ties_resolve_to_fewest_tokens():
    trie = PrefixTrie(UnigramCosts({"a": -1.0, "aa": -2.0, "aaa": -3.0}))
    assert trie.terminal_counts[trie.insert("a" * 7)] == 3


def test_log_probabilities_normalizes_ranks_and_preserves_log_probs():
    assert sum(map(math.exp, PIECE_LOG_PROBS.values())) == pytest.approx(1)
    assert log_probabilities({"a": -0.4, "b": -1.1}) == {"a": -0.4, "b": -1.1}


def test_edge_case_counts_match_viterbi(spark):
    rows = make_edge_case_rows()
    counts_df = token_counts.count_tokens(
        make_documents_df(spark, rows), TOKENIZER_PATH
    ).select("doc_id", "n_tokens")
    assert to_multiset(counts_df.collect()) == to_multiset(
        (doc_id, viterbi_count(text)) for doc_id, text in rows
    )


def test_sample_corpus_counts_match_viterbi(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    rows = queries.unigram_token_counts(spark, sample_dir).collect()
    counts_by_doc_id = {row.doc_id: row.n_tokens for row in rows}
    assert len(rows) == len(texts)
    assert all(
        counts_by_doc_id[doc_id] == viterbi_count(text) for doc_id, text in texts[::10]
    )


def test_empty_input_returns_no_rows(spark):
    assert token_counts.count_tokens(
        make_documents_df(spark, []), TOKENIZER_PATH
    ).isEmpty()
