"""Process the provider's responses to requests for one station's readings on one day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions import bodies
from skyledger.functions.dates import format_compact_date
from skyledger.schemas import DOCUMENT_KEY, LANDING_FIELD

ARRIVAL_ORDER = ("fetched_at", "response_id")
HTTP_OK = 200
# Transient client errors: Request Timeout, Too Early and Too Many Requests.
RETRYABLE_CLIENT_ERRORS = (408, 425, 429)


def with_reading_count(responses: DataFrame) -> DataFrame:
    """Add `n_readings`, which is null unless the response is usable (status 200, valid body)."""
    reading_count = F.when(
        F.col("status") == HTTP_OK, bodies.count_valid_readings(F.col("body"))
    )
    return frames.with_column_evaluated_once(responses, "n_readings", reading_count)


def is_usable() -> Column:
    """Return whether a response can be landed. Requires the column from `with_reading_count`."""
    return F.col("n_readings").isNotNull()


def is_retryable() -> Column:
    """Return whether a response is a timeout, a transient HTTP error or an empty or malformed body.

    Other client errors are not retried, nor is a well-formed body, with or without readings.
    """
    status = F.col("status")
    is_empty_or_malformed = bodies.judge_body(F.col("body"))["verdict"].isin(
        "empty", "malformed"
    )
    is_transient = (
        status.isNull() | (status >= 500) | status.isin(*RETRYABLE_CLIENT_ERRORS)
    )
    return F.when(status == HTTP_OK, is_empty_or_malformed).otherwise(is_transient)


def build_document(doc_id_col: str, landed_at_col: str) -> Column:
    """Build the document to land by enriching a valid `body` with `request_date` and metadata."""
    metadata = F.struct(
        F.col(doc_id_col).alias("doc_id"),
        "station",
        F.col(landed_at_col).cast("string").alias("landed_at"),
    )
    request_date = format_compact_date(F.col("request_date"))
    return bodies.enrich_body(F.col("body"), request_date, {LANDING_FIELD: metadata})


def take_until_first_usable(responses: DataFrame) -> DataFrame:
    """Keep each request's responses up to and including the first usable one, or all if none is."""
    usable = with_reading_count(responses).where(is_usable())
    first_usable = usable.groupBy(*DOCUMENT_KEY).agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first_usable")
    )
    should_keep = F.col("first_usable").isNull() | (
        F.struct(*ARRIVAL_ORDER) <= F.col("first_usable")
    )
    joined = frames.join_lookup(responses, first_usable, DOCUMENT_KEY, "left")
    return joined.where(should_keep).select(responses.columns)


def summarize_request_outcomes(responses: DataFrame) -> DataFrame:
    """Aggregate responses to one row per request, with the document to land if any was usable.

    `response_id`, `fetched_at`, `n_readings` and `document` come from the latest usable response.
    `last_response_id` and `last_status` describe the latest response, usable or not. A request is
    `exhausted` if any of its responses is.
    """
    arrival_order = F.struct(*ARRIVAL_ORDER)
    usable_response = F.when(
        is_usable(), F.struct(*ARRIVAL_ORDER, "n_readings", "body")
    )
    exhausted = F.col("exhausted") if "exhausted" in responses.columns else F.lit(False)
    by_request = with_reading_count(responses).groupBy(*DOCUMENT_KEY)
    outcomes = by_request.agg(
        F.count("*").alias("n_responses"),
        F.max_by("response_id", arrival_order).alias("last_response_id"),
        F.max_by("status", arrival_order).alias("last_status"),
        F.bool_or(exhausted).alias("exhausted"),
        F.max(usable_response).alias("best"),
    ).select("*", "best.*")
    document = build_document("response_id", "fetched_at")
    return outcomes.withColumn("document", F.when(is_usable(), document)).drop(
        "best", "body"
    )


def compute_reliability(responses: DataFrame) -> DataFrame:
    """Count request outcomes, usable responses and failures by type for each station."""
    status = F.col("status")
    outcome_conditions = {
        "n_usable": is_usable(),
        "n_timeouts": status.isNull(),
        "n_http_errors": status != HTTP_OK,
        "n_bad_bodies": (status == HTTP_OK) & ~is_usable(),
    }
    per_request = (
        with_reading_count(responses)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.min_by(is_usable(), F.struct(*ARRIVAL_ORDER)).alias("first_try"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ],
        )
    )
    return per_request.groupBy("station").agg(
        F.count("*").alias("n_days"),
        F.count_if("first_try").alias("n_days_first_try"),
        F.count_if(F.col("n_usable") == 0).alias("n_days_lost"),
        *[F.sum(name).alias(name) for name in outcome_conditions],
    )
