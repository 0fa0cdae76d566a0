"""Queries that run each operator over a full corpus, as functions of `(spark, data_dir)`.

A corpus directory contains `documents`, `labels` and `embeddings` as `<name>.parquet`. Where a
result can be specified exactly, a `..._SQL` constant holds a DuckDB reference query for the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    approximate_search,
    exact_search,
    licenses,
    lm_scoring,
    near_dedup,
    packing,
    piece_codec,
    quality,
    substring_dedup,
    tables,
    token_counts,
)
from skyledger.llm.pieces import resolve_tokenizer_path
from skyledger.sources import storage

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `doc_id` and quality `label` for each labelled document: 1 for good, 0 for bad."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for common licence notices."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a unigram model over the 32,000-piece vocabulary."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(documents, resolve_tokenizer_path(PIECE_MODEL))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = approximate_search.build_index(embeddings)
    return approximate_search.search(index, embeddings.where("vec_id % 20 = 0"), k=20)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its SentencePiece ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded_df = piece_codec.encode(
        read_table(spark, data_dir, "documents"), model_path
    )
    return piece_codec.decode(encoded_df, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between those labelled good and the corpus."""
    documents = read_table(spark, data_dir, "documents")
    positive_ids = quality_labels(spark, data_dir).where("label = 1").select("doc_id")
    target_df = documents.join(
        tables.broadcast_if_small(positive_ids), "doc_id", "left_semi"
    )
    return lm_scoring.cross_entropy_difference(documents, target_df)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 by quantized inner product for each vector whose id is divisible by 100."""
    embeddings = exact_search.quantize(read_table(spark, data_dir, "embeddings"), 1024)
    return exact_search.top_k(embeddings.where("vec_id % 100 = 0"), embeddings, k=10)


EXACT_NEIGHBOURS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])), 0) AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 10
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups, linking documents with at least 80% word-bigram similarity."""
    documents = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicate_groups(
        documents, near_dedup.SimilarityConfig(shingle_words=2)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated `text`, its duplicate `passages` and `removed_chars`."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    passages = substring_dedup.find_duplicate_passages(documents)
    with_length_df = documents.withColumn("length", F.length("text"))
    passages_by_doc = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*passages.columns[1:]))).alias("passages")
    )
    passages_by_doc = tables.broadcast_if_small(passages_by_doc, passages.count())
    cleaned_df = substring_dedup.remove_passages(with_length_df, passages).join(
        passages_by_doc, "doc_id", "left"
    )
    removed_chars = F.coalesce(F.col("length") - F.length("text"), F.lit(0))
    return cleaned_df.select(
        "doc_id",
        "text",
        removed_chars.cast("long").alias("removed_chars"),
        F.coalesce("passages", F.array()).alias("passages"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the `held_out` third."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.train(
        documents, quality_labels(spark, data_dir).where(~_is_held_out())
    )
    return quality.score(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )
