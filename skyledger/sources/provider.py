"""Providers of weather readings: a live HTTP service, or a replay of recorded responses.

A request is a row of `station` and `request_date`. A response is a `schemas.RESPONSES` row.
Failures are returned as ordinary responses, so one failed request does not abort the job.
"""

import datetime
import http.client
import itertools
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import frames
from skyledger.operators import responses
from skyledger.schemas import DOCUMENT_KEY, RESPONSES
from skyledger.sources import storage

TIMEOUT_SECONDS = 30
MAX_BACKOFF_SECONDS = 900


class Provider(Protocol):
    """A source of responses to deduplicated requests."""

    def deliveries(
        self, requests_df: DataFrame, retry: bool = False
    ) -> Iterator[DataFrame]:
        """Yield responses in batches, each of which can be stored before the next is fetched.

        With `retry`, each request is retried until it gets a usable response or cannot be retried.
        """


@dataclass(frozen=True)
class RecordedProvider:
    """Replays a table of recorded responses."""

    recorded: DataFrame

    def deliveries(
        self, requests_df: DataFrame, retry: bool = False
    ) -> Iterator[DataFrame]:
        """Yield a single batch, since the recording already holds the response to every retry."""
        responses_df = frames.join_lookup(
            self.recorded, requests_df, DOCUMENT_KEY, "left_semi"
        )
        yield responses.take_until_first_usable(responses_df) if retry else responses_df


def http_get(url: str) -> tuple[int | None, str | None]:
    """Return the status and body of a GET request, or `(None, None)` if there is no response."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpProvider:
    """Fetches from `url`, a template with {station} and {date} (yyyyMMdd) placeholders.

    Retries continue until a response is final, unless limited by `max_attempts`. Each batch has
    about `slice_requests` responses, so an interrupted load refetches at most one batch.
    """

    url: str
    max_requests: int = 10
    max_attempts: int | None = None
    slice_requests: int = 10_000
    pause_seconds: float = 5.0
    get: Callable[[str], tuple[int | None, str | None]] = http_get

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(RESPONSES)
        for batch in batches:
            for request in batch.to_pylist():
                station = urllib.parse.quote(request["station"], safe="")
                url = self.url.format(
                    station=station, date=f"{request['request_date']:%Y%m%d}"
                )
                status, body = self.get(url)
                now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
                response = request | {"fetched_at": now, "status": status, "body": body}
                yield pa.RecordBatch.from_pylist([response], schema)

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Send each request once, using `max_requests` tasks that each fetch sequentially.

        The responses are checkpointed, so reusing the DataFrame never resends a request.
        """
        partitioned_df = requests_df.select(*DOCUMENT_KEY).repartition(
            self.max_requests, *DOCUMENT_KEY
        )
        responses_df = partitioned_df.mapInArrow(self._ask, RESPONSES)
        response_id = F.xxhash64(*DOCUMENT_KEY, "fetched_at")
        return storage.checkpoint(responses_df.withColumn("response_id", response_id))

    def _slices(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        """Split requests into date-ordered batches, so that each writes to few partitions."""
        date = F.col("request_date")
        daily_counts = requests_df.groupBy("request_date").count().collect()
        start_day, n_requests = None, 0
        for day_number, (day, count) in enumerate(sorted(daily_counts), 1):
            start_day = start_day or day
            n_requests = n_requests + count
            if n_requests >= self.slice_requests or day_number == len(daily_counts):
                n_buckets = max(round(n_requests / self.slice_requests), 1)
                bucket = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(n_buckets))
                for index in range(n_buckets):
                    yield requests_df.where(
                        date.between(start_day, day) & (bucket == index)
                    )
                start_day, n_requests = None, 0

    def deliveries(
        self, requests_df: DataFrame, retry: bool = False
    ) -> Iterator[DataFrame]:
        """Fetch batch by batch. With `retry`, retry in rounds with exponential backoff.

        A response is marked `exhausted` if it would be retried but `max_attempts` was reached.
        """
        spark = requests_df.sparkSession
        backoff_seconds = self.pause_seconds
        pending_df = storage.checkpoint(requests_df.select(*DOCUMENT_KEY))
        for attempt in itertools.count(1):
            is_last_attempt = (
                self.max_attempts is not None and attempt >= self.max_attempts
            )
            should_retry = F.lit(retry) & responses.is_retryable()
            with storage.scratch_folder(spark) as retry_folder:
                for batch_df in self._slices(pending_df):
                    responses_df = self.fetch(batch_df).withColumn(
                        "exhausted", should_retry & is_last_attempt
                    )
                    retry_df = responses_df.where(
                        should_retry & (not is_last_attempt)
                    ).select(*DOCUMENT_KEY)
                    retry_df.write.parquet(retry_folder, mode="append")
                    yield frames.spread(responses_df, *DOCUMENT_KEY)
                pending_df = storage.checkpoint(
                    spark.read.schema(pending_df.schema).parquet(retry_folder)
                )
            if pending_df.isEmpty():
                return
            time.sleep(backoff_seconds)
            backoff_seconds = min(2 * backoff_seconds, MAX_BACKOFF_SECONDS)
