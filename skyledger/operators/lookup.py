"""Serve weather lookup requests by station and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions.dates import parse_compact_day
from skyledger.operators import days
from skyledger.schemas import STATION_DAY

# Maps each measure column included in a response to its public field name.
RESPONSE_FIELD_NAMES = {
    "temperature": "temperature",
    "relative_humidity": "humidity",
    "wind_speed": "wind_speed",
    "forecast_desc": "description",
}


def answer_requests(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one response per request, with `status` ok, not_found or bad_request.

    A request specifies a station and a yyyyMMdd date. If that station-day has duplicate rows, the
    one selected by `days.deduplicate_station_days` is used.
    """
    parsed_requests = frames.with_column_evaluated_once(
        requests.withColumnRenamed("date", "asked"),
        "date",
        parse_compact_day(F.col("asked")),
    )
    requested_keys = parsed_requests.select(*STATION_DAY).distinct()
    matched = frames.join_lookup(
        days.prune_to_days(daily, parsed_requests),
        requested_keys,
        STATION_DAY,
        "left_semi",
    )
    deduplicated = days.deduplicate_station_days(
        matched, list(RESPONSE_FIELD_NAMES)
    ).withColumn("found", F.lit(True))
    status = (
        F.when(F.col("station").isNull() | F.col("date").isNull(), "bad_request")
        .when(F.col("found"), "ok")
        .otherwise("not_found")
    )
    return frames.join_lookup(
        parsed_requests, deduplicated, STATION_DAY, "left"
    ).select(
        "request_id",
        status.alias("status"),
        F.col("asked").alias("date"),
        *[F.col(measure).alias(name) for measure, name in RESPONSE_FIELD_NAMES.items()],
    )


def build_response_object() -> Column:
    """Build the response payload that is returned to the caller."""
    return F.struct("date", *RESPONSE_FIELD_NAMES.values())


def unmet_demand(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the requested station-days that are missing from the table, with request counts.

    Requests made before the requested day began in UTC are excluded, since the data could not
    have been fetched yet.
    """
    parsed_requests = frames.with_column_evaluated_once(
        requests, "date", parse_compact_day(F.col("date"))
    )
    request_counts = (
        parsed_requests.where(
            F.isnotnull("station")
            & (F.col("date") <= F.col("requested_at").cast("date"))
        )
        .groupBy(*STATION_DAY)
        .agg(
            F.count("*").alias("n_requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    stored_keys = (
        days.prune_to_days(daily, parsed_requests).select(*STATION_DAY).distinct()
    )
    return request_counts.join(stored_keys, list(STATION_DAY), "left_anti")
