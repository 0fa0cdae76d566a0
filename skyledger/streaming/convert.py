"""Convert raw JSON files to CSV as they arrive in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans import convert
from skyledger.schemas import INT, LONG, TEXT, struct
from skyledger.sources import files, json_files, storage
from skyledger.sources.folder_table import PartitionedTable
from skyledger.streaming import runner

FILES_PER_BATCH = 100_000
# Subfolder of the checkpoint folder that logs the files discovered so far.
ARRIVALS = "arrivals"
REPORT_SCHEMA = struct(
    path=TEXT,
    verdict=TEXT,
    header=TEXT,
    n_records=INT,
    n_filled=LONG,
    target=TEXT,
    batch=LONG,
)


def report_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the conversion report table: one row per input file, partitioned by batch."""
    return PartitionedTable(spark, location, REPORT_SCHEMA, {"batch": F.col("batch")})


def _with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add a row with a null path to every trigger, since Spark runs no batch without new rows."""
    heartbeat_df = stream_df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return stream_df.unionByName(heartbeat_df.select(), allowMissingColumns=True)


def stream_json_to_csv(
    spark: SparkSession,
    source: str,
    target: str,
    report_folder: str,
    checkpoint_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Convert each valid JSON file to CSV under `target`, and report every file's `verdict`.

    The source is listed at startup. With an `interval`, it is listed again after each batch to feed
    the next one, so a new file can wait up to two intervals. Files must be written atomically.
    Files deleted before they are processed are skipped.
    """
    report = report_table(spark, report_folder)
    log_path = storage.join(checkpoint_folder, ARRIVALS)
    json_files.log_new_files(spark, source, log_path, files_per_batch)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (files_df := batch_df.where(F.col("path").isNotNull())).isEmpty():
            documents_df = json_files.as_documents(
                files.read_listed_files(files_df, source, missing_ok=True)
            )
            report.overwrite_partition(
                f"batch={batch_id}",
                convert.convert_documents_lazily(documents_df, target),
            )
        if interval:
            json_files.log_new_files(spark, source, log_path, files_per_batch)

    stream_df = _with_heartbeat(
        json_files.stream_file_log(files.with_listing_parallelism(spark), log_path)
    )
    return runner.start(stream_df, process_batch, checkpoint_folder, interval)
