"""Read folders of `.json` files, each containing one possibly multiline document.

Documents are read as raw text into `path` and `body`, so no schema is declared or inferred.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources import files, storage

SUFFIX = ".json"
_STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxFilesPerTrigger": "1",
    # By default, Spark ignores files much older than the newest one, even if they just arrived.
    "maxFileAge": "36500d",
}


def as_documents(contents_df: DataFrame) -> DataFrame:
    """Cast `content` to a string `body`. Invalid UTF-8 is preserved so it can be rejected later."""
    return contents_df.withColumn("body", F.col("content").cast("string")).drop(
        "content"
    )


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read JSON files recursively, returning one row per file with its `modified_at` time."""
    return as_documents(files.read_files(spark, root, SUFFIX))


def read_saved_files(
    spark: SparkSession, root: str, station: str | None = None
) -> DataFrame:
    """Return every file in a folder of saved responses, loading `content` only for JSON files.

    If `station` is not given, it is taken from the name of each file's top-level folder.
    """
    listing_df = files.list_files(spark, root)
    path = F.col("path")
    non_json_df = listing_df.where(~path.endswith(SUFFIX)).drop("size_bytes")
    files_df = files.read_files(spark, root, SUFFIX, listing_df).unionByName(
        non_json_df, True
    )
    top_folder = F.when(path.contains("/"), F.substring_index(path, "/", 1))
    return files_df.withColumn("station", F.coalesce(F.lit(station), top_folder))


def log_new_files(
    spark: SparkSession, root: str, log_path: str, files_per_batch: int
) -> None:
    """Append new files to the Parquet file log, in part files of up to `files_per_batch` rows.

    New files are found with a distributed listing and an anti join. A file stream directly on
    `root` would collect and keep every path on the driver, and skip empty and hidden files.
    """
    storage.make_folder(spark, log_path)
    logged_df = spark.read.schema(files.LISTING_SCHEMA).parquet(
        storage.escape_glob(log_path), recursiveFileLookup=True
    )
    listing_df = files.walk_files(spark, root, SUFFIX)
    new_files_df = storage.checkpoint(
        listing_df.join(logged_df.hint("merge"), "path", "left_anti")
    )
    if num_partitions := math.ceil(new_files_df.count() / files_per_batch):
        writer = new_files_df.repartition(num_partitions).write.option(
            "maxRecordsPerFile", files_per_batch
        )
        # Use a unique folder so this write cannot commit files left over from an interrupted one.
        writer.parquet(storage.new_unique_path(spark, log_path))


def stream_file_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Stream the file log written by `log_new_files`, one part file per micro-batch."""
    reader = spark.readStream.schema(files.LISTING_SCHEMA).options(**_STREAM_OPTIONS)
    return reader.parquet(storage.escape_glob(log_path))
