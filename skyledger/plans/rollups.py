"""Aggregate raw documents into the daily table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import archives as archive_operators
from skyledger.operators import rollup, saved
from skyledger.schemas import DAILY, LONG, STATION_DAY, TEXT
from skyledger.sources import formats, json_files, outputs, raw, storage, tables
from skyledger.sources.folder_table import PartitionedTable


def _append_missing_days(
    spark: SparkSession, df: DataFrame, daily_table: str
) -> DataFrame:
    table = tables.daily_table(spark, daily_table)
    return table.append_missing(storage.checkpoint(df), STATION_DAY)


def append_new_days(
    spark: SparkSession, documents: DataFrame, daily_table: str
) -> DataFrame:
    """Roll up documents, append the station-days not yet in the table and return those rows."""
    return _append_missing_days(spark, rollup.daily_rollup(documents), daily_table)


def upsert_days(
    spark: SparkSession, documents: DataFrame, daily_table: str
) -> DataFrame:
    """Roll up documents and upsert the result into the daily table by station-day.

    Returns each upserted station-day with its `action`: "replaced" or "inserted".
    """
    rollup_df = storage.checkpoint(rollup.daily_rollup(documents))
    replaced_df = tables.daily_table(spark, daily_table).upsert(rollup_df, STATION_DAY)
    actions_df = replaced_df.withColumn("action", F.lit("replaced"))
    return (
        rollup_df.select(*STATION_DAY)
        .join(actions_df, list(STATION_DAY), "left")
        .fillna("inserted")
    )


def _overwrite_table(
    table: PartitionedTable, df: DataFrame, failures_df: DataFrame | None
) -> None:
    """Overwrite the table and record any failures. Raise rather than empty a populated table."""
    if has_rows := not df.isEmpty():
        table.overwrite(df)
    if failures_df is not None:
        outputs.write_failures(failures_df, table.location)
    if not has_rows and not table.read().isEmpty():
        raise ValueError(
            f"no document could be rolled up, so {table.location} is left as it is"
        )


def roll_up_raw_folder(
    spark: SparkSession,
    raw_folder: str,
    daily_table: str,
    start: datetime.date | None = None,
    station: str | None = None,
) -> DataFrame:
    """Roll up the raw folder and append new days to the daily table. Reruns are idempotent.

    If `start` is given, only documents with a request date on or after it are read. A file without
    landing keys is assigned to `station` and the date in its file name. Invalid inputs are recorded
    as failures.
    """
    date_filter = F.lit(True) if start is None else F.col("request_date") >= start
    reader = raw.read_daily_documents(spark, raw_folder, station, date_filter)
    summaries_df, failures_df = reader.read(
        lambda df: rollup.summarize_documents(df.where(date_filter))
    )
    rollup_df = rollup.merge_day_summaries(
        rollup.get_current_day_summaries(summaries_df)
    )
    appended_df = _append_missing_days(spark, rollup_df, daily_table)
    if failures_df is not None:
        outputs.write_failures(failures_df, daily_table)
    return appended_df.select(DAILY.names)


def roll_up_saved_files(
    spark: SparkSession,
    files_df: DataFrame,
    daily_table: str,
    prefix: str = saved.NAME_PREFIX,
) -> DataFrame:
    """Append new days from saved API responses to the daily table and return them with counts.

    Invalid files are recorded with their failure reason; see `saved.judge`.
    """
    summaries_df = storage.checkpoint(saved.summarize(saved.judge(files_df, prefix)))
    appended_df = _append_missing_days(
        spark, saved.daily_rollup(summaries_df), daily_table
    )
    failures_df = summaries_df.select(F.col("doc_id").alias("path"), "problem").dropna()
    outputs.write_failures(failures_df, daily_table)
    return appended_df


def roll_up_files(
    spark: SparkSession,
    source: str,
    daily_table: str,
    station: str | None = None,
    prefix: str = saved.NAME_PREFIX,
) -> DataFrame:
    """Roll up saved API responses named <prefix><yyyyMMdd>.json directly into the daily table.

    Files are assigned to `station` if given; otherwise their top-level folder name is the station.
    """
    storage.require_no_overlap(spark, source, daily_table)
    files_df = json_files.read_saved_files(spark, source, station)
    return roll_up_saved_files(spark, files_df, daily_table, prefix)


def roll_up_archives(
    spark: SparkSession,
    archive_folder: str,
    daily_table: str,
    station: str | None = None,
) -> DataFrame:
    """Overwrite the daily table with the historical rollup of a folder of monthly documents.

    Documents without a station default to `station`. Invalid documents are recorded as failures.
    If there are no valid documents, the table is left unchanged.
    """
    storage.require_no_overlap(spark, archive_folder, daily_table)
    table = tables.daily_table(spark, daily_table)
    reader = raw.archives(spark, archive_folder, station)
    _overwrite_table(table, *reader.read(archive_operators.historical_rollup))
    return table.read().select(DAILY.names)


def rebuild_timeline(
    spark: SparkSession, documents: DataFrame, archives: DataFrame, daily_table: str
) -> DataFrame:
    """Overwrite the daily table with one row per station-day from daily and monthly documents."""
    table = tables.daily_table(spark, daily_table, source=TEXT, n_readings=LONG)
    _overwrite_table(
        table,
        storage.checkpoint(archive_operators.build_timeline(documents, archives)),
        None,
    )
    return table.read().drop(*table.partitions)


def split_archives(spark: SparkSession, archives: DataFrame, target: str) -> DataFrame:
    """Split monthly documents into JSON input for the daily rollup, overwriting `target`.

    Archives span decades with little data per day, so the output is partitioned by year.
    """
    documents_df = archive_operators.split_into_days(archives)
    rebalanced_df = documents_df.withColumn("year", F.year("request_date")).hint(
        "rebalance", "year"
    )
    writer = (
        rebalanced_df.write.format("json")
        .options(**formats.JSON_WRITE_OPTIONS)
        .partitionBy("year")
    )
    outputs.replace(spark, writer, target)
    return spark.read.json(target, documents_df.schema).select(documents_df.columns)
