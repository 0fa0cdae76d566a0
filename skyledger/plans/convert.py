"""Validate raw JSON documents and convert them to CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import documents as document_operators
from skyledger.sources import files, json_files, outputs, storage

LINE_TERMINATOR = "\r\n"


def quarantine(bodies: DataFrame, rejects_folder: str) -> DataFrame:
    """Validate documents, quarantine invalid ones unchanged, and return each one's `verdict`."""
    is_valid = document_operators.is_accepted()
    validated = document_operators.with_verdict(bodies)
    # Checkpoint so that each body is parsed once, dropping valid bodies first to keep it small.
    results = storage.checkpoint(
        validated.withColumn("body", F.when(~is_valid, F.col("body")))
    )
    outputs.write_rejects(results.where(~is_valid), rejects_folder)
    return results.drop("body")


def convert_documents_lazily(documents: DataFrame, target: str) -> DataFrame:
    """Return a lazy conversion report with one row per document.

    Evaluating it writes each valid document under `target`, mapping a/b.json to a/b.csv.
    """
    csv_path = F.concat(F.regexp_replace("path", r"\.json\z", ""), F.lit(".csv"))
    results = document_operators.with_csv(documents).select(
        "path",
        "verdict",
        "header",
        "n_records",
        "n_filled",
        F.when(document_operators.is_accepted(), csv_path).alias("target"),
        F.concat(
            F.array_join("records", LINE_TERMINATOR), F.lit(LINE_TERMINATOR)
        ).alias("content"),
    )
    return files.write_files_lazily(results, target)


def convert_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert each valid JSON file to a CSV file of the same name, and report on all files."""
    report = storage.checkpoint(
        convert_documents_lazily(json_files.read_documents(spark, source), target)
    )
    rejected = report.where(~document_operators.is_accepted())
    outputs.write_failures(rejected.select("path", "verdict"), target)
    return report


def discover_fields(
    spark: SparkSession, source: str, station_pattern: str = "(.*)/"
) -> DataFrame:
    """Count the fields and value types in a folder of JSON files.

    `station_pattern` captures a file's station from its relative path; by default its subfolder.
    """
    station = F.regexp_extract("path", station_pattern, 1)
    documents = json_files.read_documents(spark, source).withColumn("station", station)
    return document_operators.discover_fields(documents)
