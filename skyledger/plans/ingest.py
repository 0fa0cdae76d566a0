"""Fetch readings from a provider and land them in the raw folder."""

import datetime
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import clock, frames
from skyledger.operators import gaps, responses, saved
from skyledger.plans import rollups
from skyledger.schemas import DOCUMENT_KEY, DOCUMENT_VERSION, RESPONSES
from skyledger.sources import json_files, outputs, storage, tables
from skyledger.sources.provider import Provider


def _as_requests(station_days: DataFrame) -> DataFrame:
    return station_days.withColumnRenamed("date", "request_date")


def _build_request_report(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Report each request's outcome in its last batch and its response count across all batches."""
    detail_columns = [
        name for name in outcomes.columns if name not in (*DOCUMENT_KEY, "n_responses")
    ]
    per_request = outcomes.groupBy(*DOCUMENT_KEY).agg(
        F.sum("n_responses").alias("n_responses"),
        F.max_by(F.struct(detail_columns), "delivery").alias("last"),
    )
    joined = requests.join(per_request, list(DOCUMENT_KEY), "left").select(
        "*", "last.*"
    )
    outcome = F.when(responses.is_usable(), "landed").when(
        F.col("exhausted"), "exhausted"
    )
    report = joined.withColumn("outcome", outcome.otherwise("failed"))
    return report.drop("last", "delivery", "exhausted").fillna(
        0, ["n_responses", "n_readings"]
    )


def land_responses(
    spark: SparkSession,
    requests: DataFrame,
    batches: Iterable[DataFrame],
    raw_folder: str,
    on_batch_landed: Callable[[DataFrame], object] = lambda landed_keys: None,
) -> DataFrame:
    """Land each request's latest usable response, and report every request's `outcome`.

    Each batch of responses is upserted, and its landed request keys are passed to
    `on_batch_landed`, before the next is fetched. A document replaces only an older one for the
    same station and day, so failures and reruns leave landed data intact.

    The outcome is "landed", "failed", or "exhausted" if the retry limit was reached. The other
    report columns come from `responses.summarize_request_outcomes`. Requests that did not land are
    also logged in the raw folder.
    """
    raw_table = tables.raw_lines(spark, raw_folder)
    empty_outcomes = responses.summarize_request_outcomes(
        frames.empty(spark, RESPONSES)
    )

    def to_log_rows(outcomes: DataFrame, batch_id: int) -> DataFrame:
        return outcomes.drop("document").withColumn("delivery", F.lit(batch_id))

    with storage.scratch_folder(spark) as log_folder:
        for batch_id, batch in enumerate(batches):
            with storage.staged(
                spark, responses.summarize_request_outcomes(batch)
            ) as outcomes:
                documents = outcomes.where(responses.is_usable()).withColumnsRenamed(
                    {"response_id": "doc_id", "fetched_at": "landed_at"}
                )
                raw_table.upsert_newer(documents, DOCUMENT_KEY, DOCUMENT_VERSION)
                on_batch_landed(documents.select(*DOCUMENT_KEY))
                to_log_rows(outcomes, batch_id).write.parquet(log_folder, mode="append")
        outcome_log = spark.read.schema(to_log_rows(empty_outcomes, 0).schema).parquet(
            log_folder
        )
        report = storage.checkpoint(_build_request_report(requests, outcome_log))
    failed = report.where(F.col("outcome") != "landed")
    detail_columns = "outcome", "n_responses", "last_status"
    outputs.write_failures(failed.select(*DOCUMENT_KEY, *detail_columns), raw_folder)
    return report


def fetch_range(
    spark: SparkSession,
    stations: DataFrame,
    provider: Provider,
    raw_folder: str,
    start: datetime.date,
    end: datetime.date,
    skip_landed: bool = False,
) -> DataFrame:
    """Fetch and land every station's days from `start` to `end` inclusive, skipping failures.

    Set `skip_landed` to resume a load without requesting days already in the raw folder.
    """
    requests = _as_requests(gaps.build_date_spine(stations, start, end))
    if skip_landed:
        landed_keys = (
            tables.raw_lines(spark, raw_folder)
            .read_beside(requests)
            .select(*DOCUMENT_KEY)
        )
        requests = storage.checkpoint(requests.subtract(landed_keys))
    return land_responses(spark, requests, provider.deliveries(requests), raw_folder)


def fetch_day(
    spark: SparkSession,
    stations: DataFrame,
    provider: Provider,
    raw_folder: str,
    day: datetime.date | str | None = None,
) -> DataFrame:
    """Fetch and land one day, today by default, for every station."""
    day = clock.run_day(day)
    return fetch_range(spark, stations, provider, raw_folder, day, day)


def land_saved_files(
    spark: SparkSession,
    saved_files: DataFrame,
    raw_folder: str,
    prefix: str = saved.NAME_PREFIX,
) -> DataFrame:
    """Upsert the latest valid file per station and day into the raw folder.

    Returns every file's `outcome`; see `saved.judge` and `saved.with_outcome`. Files that did not
    land are also logged in the raw folder.
    """
    with storage.staged(
        spark, saved.with_document(saved.judge(saved_files, prefix))
    ) as validated:
        latest = frames.latest_per_key(
            validated.dropna(subset="document"), DOCUMENT_KEY, saved.FILE_VERSION
        )
        tables.raw_lines(spark, raw_folder).upsert(latest, DOCUMENT_KEY)
        outcomes = saved.with_outcome(validated.drop("document"))
        report = storage.checkpoint(
            outcomes.select("path", *DOCUMENT_KEY, "doc_id", "outcome")
        )
    outputs.write_failures(
        report.where(F.col("outcome") != "landed").drop("doc_id"), raw_folder
    )
    return report


def import_files(
    spark: SparkSession,
    source: str,
    raw_folder: str,
    station: str | None = None,
    prefix: str = saved.NAME_PREFIX,
) -> DataFrame:
    """Land saved responses named <prefix><yyyyMMdd>.json, and report every file's outcome.

    If `station` is not given, each file's station is the name of its top-level folder.
    """
    storage.require_no_overlap(spark, source, raw_folder)
    saved_files = json_files.read_saved_files(spark, source, station)
    return land_saved_files(spark, saved_files, raw_folder, prefix)


def backfill(
    spark: SparkSession,
    stations: DataFrame,
    provider: Provider,
    raw_folder: str,
    daily_table: str,
    start: datetime.date,
    today: datetime.date,
    retry: bool = False,
) -> DataFrame:
    """Fetch, land and roll up the days missing from the daily table.

    The report has one row per missing station-day; any that did not land are still missing. With
    `retry`, requests are repeated until none is retryable. Days are appended as they land, so an
    interrupted run loses at most one batch.
    """

    def append_landed_days(landed_keys: DataFrame) -> None:
        candidates = tables.raw_documents_table(spark, raw_folder).read_beside(
            landed_keys
        )
        documents = frames.join_lookup(
            candidates, landed_keys, DOCUMENT_KEY, "left_semi"
        )
        rollups.append_new_days(spark, documents, daily_table)

    existing = tables.daily_table(spark, daily_table).read()
    requests = storage.checkpoint(
        _as_requests(gaps.find_missing_days(stations, existing, start, today))
    )
    return land_responses(
        spark,
        requests,
        provider.deliveries(requests, retry),
        raw_folder,
        append_landed_days,
    )
