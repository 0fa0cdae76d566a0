"""Export daily rows for reporting tools and lookup clients."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.operators import days, extracts, lookup
from skyledger.sources import csv_files, outputs, storage
from skyledger.sources.csv_export import CsvExport


def export_csv(
    spark: SparkSession, daily: DataFrame, target: str, today: datetime.date
) -> None:
    """Export the full table as CSV on the first run, and append today's rows on later runs.

    Stations already exported for today are skipped, so reruns are idempotent.
    """
    export = CsvExport(spark, target)
    if not export.run_days():
        export.add_batch(daily, today)
        return
    today_rows = days.filter_on_day(daily, today)
    exported_stations = export.stations_on(today)
    new_rows = storage.checkpoint(
        frames.join_lookup(today_rows, exported_stations, ["station"], "left_anti")
    )
    if not new_rows.isEmpty():
        export.add_batch(new_rows, today)


def _extract_from_download(
    spark: SparkSession, source: str, target: str, rejects_folder: str
) -> None:
    storage.require_no_overlap(spark, source, target)
    with csv_files.records(spark, source, extracts.CELL_COLUMNS) as (
        records,
        source_columns,
    ):
        origin = F.struct("path", "line_no", "text", "problem").alias("origin")
        cells = map(
            csv_files.cell, dict.fromkeys([*source_columns, *extracts.CELL_COLUMNS])
        )
        validated = extracts.cast_strictly(
            records.select(*cells, origin), F.col("origin.problem")
        )
        is_valid = F.isnull("bad_column")
        validated = storage.checkpoint(
            validated.withColumn("origin", F.when(~is_valid, F.col("origin")))
        )
    outputs.write_rejects(
        validated.where(~is_valid).drop(*extracts.CELL_COLUMNS), rejects_folder
    )
    valid_rows = validated.where(is_valid).drop("bad_column", "cells", "origin")
    if storage.exists(spark, target) and valid_rows.isEmpty():
        raise ValueError(f"{source} has no good line, so {target} is left as it is")
    outputs.overwrite_parquet(valid_rows, target)


def export_typed_extract(
    spark: SparkSession,
    source: str | None,
    target: str,
    rejects_folder: str,
    daily: DataFrame | None = None,
) -> None:
    """Overwrite a typed Parquet extract from a CSV download, falling back to `daily` if absent.

    Invalid CSV records are quarantined with their `bad_column` and `origin`; daily rows with an
    invalid date are quarantined unchanged. An extract built from `daily` is sorted by date. A
    download with no valid records never overwrites an existing extract.
    """
    if source is not None and storage.exists(spark, source):
        _extract_from_download(spark, source, target, rejects_folder)
        return
    if daily is None:
        raise FileNotFoundError(
            f"there is no download at {source}, and no daily table is given"
        )
    is_invalid = extracts.has_invalid_date(daily)
    outputs.write_rejects(days.undated(daily).where(is_invalid), rejects_folder)
    valid_rows = extracts.cast_daily_rows(daily.where(~is_invalid))
    outputs.overwrite_parquet(
        frames.sort_with_tiebreaker(valid_rows, F.asc_nulls_last("date")), target
    )


def answer_lookups(
    spark: SparkSession, requests: DataFrame, daily: DataFrame, target: str
) -> DataFrame:
    """Write one JSON line per request with its ID, status and response object (`answer`)."""
    responses = lookup.answer_requests(requests, daily).select(
        "request_id", "status", lookup.build_response_object().alias("answer")
    )
    outputs.replace(
        spark, responses.write.format("json").option("ignoreNullFields", False), target
    )
    return spark.read.json(target, responses.schema).select(
        "request_id", "status", "answer.*"
    )
