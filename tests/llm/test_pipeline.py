"""End-to-end tests that the packed sequences reflect every pipeline stage."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import queries, tables
from skyledger.llm.pieces import resolve_tokenizer_path
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})


def write_corpus(data_dir, rows, labels):
    for name, schema, table_rows in (
        ("documents", DOCUMENTS_SCHEMA, rows),
        ("labels", LABELS_SCHEMA, labels),
    ):
        records = [dict(zip(schema.names, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_removes_low_quality_documents_duplicates_and_repeated_passages(
    spark, tmp_path
):
    clean_docs = {n: " ".join(generate_words(n, 150)) for n in range(40)}
    # Synthetic, deliberately corrupted text.
    low_quality_docs = {
        n: "$$$ ".join(generate_words(n, 80)).upper() for n in range(40, 55)
    }
    unique_text = " ".join(generate_words(77, 120))
    duplicate_docs = {
        60: clean_docs[1],
        61: f"{clean_docs[2]} and more",
        62: " ".join([*generate_words(3, 60), unique_text]),
    }
    labels = [(n, int(n in clean_docs)) for n in range(10, 50)]
    data_dir = write_corpus(
        tmp_path, (clean_docs | low_quality_docs | duplicate_docs).items(), labels
    )

    packed_tokens = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, data_dir).orderBy("sequence_id", "offset").collect()
    ):
        packed_tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    expected_docs = clean_docs | {62: unique_text}
    assert packed_tokens == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in expected_docs.items()
    }


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    rows = make_edge_case_rows()
    data_dir = write_corpus(tmp_path, rows, [(None, 1), (5, None)])
    documents_df = input_df = with_clashing_columns(
        queries.read_table(spark, data_dir, "documents")
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = tables.stored(stage(spark, documents_df, data_dir))
        assert documents_df.dtypes == input_df.dtypes
    expected = {(doc_id, text, len(text)) for doc_id, text in rows if text}
    assert to_multiset(
        documents_df.select("doc_id", "text", "n_chars").collect()
    ) == to_multiset(expected)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, data_dir)
    assert pieces_df.where("start = 0").count() == len(expected)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
