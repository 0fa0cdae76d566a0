"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its
result is written as Parquet to the shared folder, and the next stage reads it from there.

Stages use only `doc_id` and the full, untruncated `text`. All but the last pass other columns
through, regardless of their names or null values. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import near_dedup, packing, quality, queries, substring_dedup, tables
from skyledger.llm.pieces import resolve_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the corpus labels. Keep all if there are none.

    Each row is scored independently, including duplicates and rows with a null id. Null text is
    scored as an empty string, and a score of exactly 0.5 passes.
    """
    return quality.filter_by_quality(
        docs, quality.train(docs, queries.quality_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates, and one row of a repeated id.

    That row is the one with the greatest text. Rows with a null id, or a null or blank text, are
    linked with nothing and stay.
    """
    return near_dedup.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty.

    Documents whose input text is null or empty are also dropped. Rows with a null id keep their
    full text, duplicate ids keep the row with the greatest text, and `n_chars` is recomputed.
    """
    cleaned_df = substring_dedup.remove_passages(
        docs, substring_dedup.find_duplicate_passages(docs)
    )
    return cleaned_df.where(F.col("text") != "").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens.

    Every row is packed, with null ids first and duplicate ids ordered by their tokens. Null or
    empty text yields only the end-of-document token, and long text spans multiple sequences.
    """
    return packing.pack_documents(
        docs,
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        queries.END_OF_DOCUMENT_ID,
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir))
    return docs
