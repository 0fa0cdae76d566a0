"""Incrementally update the daily table and the deduplicated readings table from raw documents."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import frames
from skyledger.operators import readings, rollup
from skyledger.schemas import DOCUMENT_KEY, DOCUMENT_VERSION, RAW_DAYS, STATION_DAY
from skyledger.sources import outputs, storage, tables
from skyledger.sources.folder_table import PartitionedTable
from skyledger.streaming import runner

SECONDS_PER_DAY = 86_400
# Clamp partition dates to this range so that outlier timestamps don't each create a partition.
FIRST_FOLDER_DAY = datetime.date(1900, 1, 1)
LAST_FOLDER_DAY = datetime.date(2100, 1, 1)


def _build_ledger_entries(summaries: DataFrame, batch_id: int) -> DataFrame:
    """Explode each document summary into one row per date: its request date and each day it covers."""
    dates = F.array_union(F.array("request_date"), "days.date")
    return summaries.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn(
        "date", F.explode(dates)
    )


def _filter_ledger_by_days(
    ledger: PartitionedTable, station_days: DataFrame
) -> DataFrame:
    partition_rows = ledger.read_beside(station_days)
    return frames.join_lookup(partition_rows, station_days, STATION_DAY, "left_semi")


def _get_document_versions(ledger: PartitionedTable, documents: DataFrame) -> DataFrame:
    request_keys = documents.select(
        "station", F.col("request_date").alias("date")
    ).distinct()
    entries = _filter_ledger_by_days(ledger, storage.checkpoint(request_keys))
    return entries.where(F.col("date") == F.col("request_date"))


def _find_changed_days(versions: DataFrame, batch_id: int) -> DataFrame:
    """Return the station-days of documents that became current or were superseded in this batch."""
    version = F.struct(*DOCUMENT_VERSION, F.col("days.date").alias("dates"))
    latest_versions = versions.groupBy(*DOCUMENT_KEY).agg(
        F.max(F.when(F.col("batch_id") < batch_id, version)).alias("before"),
        F.max(version).alias("after"),
    )
    changed = latest_versions.where(
        ~F.col("before.doc_id").eqNullSafe(F.col("after.doc_id"))
    )
    dates = F.concat(F.coalesce("before.dates", F.array()), "after.dates")
    return changed.select("station", F.explode(dates).alias("date")).distinct()


def upsert_documents(
    documents: DataFrame, batch_id: int, table: PartitionedTable, ledger_folder: str
) -> None:
    """Upsert one micro-batch of documents into the daily table.

    A day can depend on documents from any request date and any earlier batch, so summaries of
    the current documents are stored in a ledger. Each batch reads only the days it affects.
    Superseded entries are deleted last, once a retry of the batch no longer needs them.
    Documents without a station or request date are recorded as failures.
    """
    incoming = storage.checkpoint(rollup.summarize_documents(documents))
    has_null_key = F.isnull("station") | F.isnull("request_date")
    if not (invalid := incoming.where(has_null_key)).isEmpty():
        outputs.write_failures(invalid.drop("days"), table.location)
    latest = frames.latest_per_key(
        incoming.where(~has_null_key), DOCUMENT_KEY, DOCUMENT_VERSION
    )
    entries = storage.checkpoint(_build_ledger_entries(latest, batch_id))
    ledger = tables.day_partitioned_table(
        table.spark, ledger_folder, entries.schema, F.col("date")
    )
    ledger.append(entries)

    versions = storage.checkpoint(_get_document_versions(ledger, entries))
    changed_days = storage.checkpoint(_find_changed_days(versions, batch_id))
    current = frames.latest_per_key(versions, DOCUMENT_KEY, DOCUMENT_VERSION)
    version_key = [*DOCUMENT_KEY, *DOCUMENT_VERSION]
    superseded = storage.checkpoint(versions.join(current, version_key, "left_anti"))

    active_entries = _filter_ledger_by_days(ledger, changed_days).join(
        superseded, version_key, "left_anti"
    )
    summaries = rollup.get_current_day_summaries(active_entries).join(
        changed_days, list(STATION_DAY), "left_semi"
    )
    table.upsert(
        storage.checkpoint(rollup.merge_day_summaries(summaries)),
        STATION_DAY,
        changed_days,
    )
    if not superseded.isEmpty():
        ledger.upsert(
            entries.limit(0),
            [*version_key, "date"],
            _build_ledger_entries(superseded, batch_id),
        )


def stream_daily_rollup(
    spark: SparkSession,
    arriving_documents: DataFrame,
    daily_table: str,
    checkpoint_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the daily table as the rollup of all documents so far, regardless of arrival order."""
    table = tables.daily_table(spark, daily_table)
    ledger_folder = storage.join(checkpoint_folder, "ledger")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_documents(batch_df, batch_id, table, ledger_folder)

    return runner.start(arriving_documents, process_batch, checkpoint_folder, interval)


def readings_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table with one row per station and reading time, partitioned by UTC day."""
    schema = readings.extract_reading_versions(frames.empty(spark, RAW_DAYS)).schema
    min_day, max_day = (
        F.unix_date(F.lit(day)) for day in (FIRST_FOLDER_DAY, LAST_FOLDER_DAY)
    )
    epoch_day = F.least(
        F.greatest(F.floor(F.col("valid_time_gmt") / SECONDS_PER_DAY), min_day), max_day
    )
    return tables.day_partitioned_table(
        spark, location, schema, F.date_from_unix_date(epoch_day.cast("int"))
    )


def stream_distinct_readings(
    spark: SparkSession,
    arriving_documents: DataFrame,
    target: str,
    checkpoint_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of deduplicated readings, keeping the latest correction of each."""
    table = readings_table(spark, target)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming = readings.extract_reading_versions(batch_df)
        existing = table.read_beside(incoming).select(incoming.columns)
        table.replace_partitions(readings.merge_versions(existing.union(incoming)))

    return runner.start(arriving_documents, process_batch, checkpoint_folder, interval)
