"""Detect raw documents whose request date does not match the local date of their readings."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions.arrays import let
from skyledger.functions.dates import epoch_to_utc
from skyledger.schemas import DOCUMENT_KEY, DOCUMENT_VERSION

# Epoch seconds are clamped to these bounds to avoid timestamp overflow.
_FIRST_SECOND, _LAST_SECOND = (
    int(bound.replace(tzinfo=datetime.UTC).timestamp())
    for bound in (datetime.datetime(1, 1, 2), datetime.datetime(9999, 12, 30))
)


def _known_timezones(spark: SparkSession) -> Column:
    """Return the IANA zone IDs Spark supports. It also accepts offsets, but fails on all else."""
    zone_ids = spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    # Java omits EST, MST and HST from the available zone IDs, so add them explicitly.
    return F.split(F.lit(spark._jvm.String.join(" ", zone_ids) + " EST MST HST"), " ")


def _to_local_date(time: Column) -> Column:
    clamped_seconds = F.least(
        F.greatest(time, F.lit(_FIRST_SECOND)), F.lit(_LAST_SECOND)
    )
    utc_timestamp = epoch_to_utc(F.floor(clamped_seconds), "SECOND")
    return F.convert_timezone(F.lit("UTC"), F.col("timezone"), utc_timestamp).cast(
        "date"
    )


def _summarize_local_dates(local_days: Column) -> Column:
    request_date = F.col("request_date")

    def count_mismatches(day: Column) -> Column:
        return F.array_size(F.array_remove(local_days, day))

    candidates = F.transform(
        F.array_distinct(local_days),
        lambda day: F.struct(
            count_mismatches(day), day != request_date, day.alias("day")
        ),
    )
    return F.struct(
        count_mismatches(request_date).alias("n_outside"),
        F.array_min(candidates)["day"].alias("actual_date"),
    )


def find_misfiled(documents: DataFrame, stations: DataFrame) -> DataFrame:
    """Validate each request's latest document against the local dates of its readings.

    `actual_date` is the most frequent local date; ties prefer the request date, then the earliest.
    `status` is "ok", "misfiled", or "unknown" when there are no timestamps or no valid time zone.
    `refetch` is true for a misfiled request unless another document covers its request date.
    """
    times = F.coalesce(F.array_compact("observations.valid_time_gmt"), F.array()).alias(
        "times"
    )
    projected_df = documents.select(*DOCUMENT_KEY, *DOCUMENT_VERSION, times)
    timezones_df = stations.where(
        F.array_contains(_known_timezones(stations.sparkSession), F.col("timezone"))
    )
    latest_df = frames.latest_per_key(
        projected_df, DOCUMENT_KEY, DOCUMENT_VERSION
    ).join(timezones_df.select("station", "timezone"), "station", "left")
    can_resolve_date = F.isnotnull("timezone") & (F.array_size("times") > 0)
    date_summary = F.when(
        can_resolve_date,
        let(F.transform("times", _to_local_date), _summarize_local_dates),
    )
    resolved_df = latest_df.select(
        *DOCUMENT_KEY,
        "doc_id",
        F.array_size("times").alias("n_timed"),
        F.inline(F.array(date_summary)),
    )

    covered_dates_df = resolved_df.select("station", "actual_date", F.lit(True)).toDF(
        *DOCUMENT_KEY, "is_held"
    )
    dates_match = F.col("actual_date") == F.col("request_date")
    status = (
        F.when(dates_match, "ok").when(~dates_match, "misfiled").otherwise("unknown")
    )
    return resolved_df.join(
        covered_dates_df.distinct(), list(DOCUMENT_KEY), "left"
    ).select(
        *resolved_df.columns,
        status.alias("status"),
        ((status == "misfiled") & F.isnull("is_held")).alias("refetch"),
    )
