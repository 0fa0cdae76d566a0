"""Detect days that are missing from the daily table."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions.dates import format_compact_date, date_range
from skyledger.operators import days
from skyledger.schemas import STATION_DAY


def build_date_spine(
    stations: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return one row per station and day from `start` to `end` inclusive; none if `start > end`."""
    dates = date_range(F.lit(start), F.lit(end))
    station_codes = frames.spread(stations.select("station"), "station")
    return frames.without_size_estimate(
        station_codes.withColumn("date", F.explode(dates))
    )


def find_missing_days(
    stations: DataFrame, daily: DataFrame, start: datetime.date, today: datetime.date
) -> DataFrame:
    """Return the station-days from `start` to `today` that have no row.

    Any row counts as present, regardless of its measure values.
    """
    stored_keys = days.between(daily, start, today).select(*STATION_DAY).distinct()
    return build_date_spine(stations, start, today).join(
        stored_keys, list(STATION_DAY), "left_anti"
    )


def missing_dates(
    stations: DataFrame, daily: DataFrame, start: datetime.date, today: datetime.date
) -> DataFrame:
    """Return each station's missing days from `start` to `today`, sorted and in yyyyMMdd format."""
    missing = find_missing_days(stations, daily, start, today).orderBy(*STATION_DAY)
    return missing.withColumn("date", format_compact_date(F.col("date")))


def missing_runs(daily: DataFrame, today: datetime.date) -> DataFrame:
    """Return each run of consecutive missing days between a station's first day and `today`.

    Gaps are derived from adjacent stored dates, so no date spine is needed.
    """
    stored_keys = (
        days.filter_valid_dates(daily)
        .where(F.col("date") <= today)
        .select(*STATION_DAY)
        .distinct()
    )
    next_date = F.lead("date").over(Window.partitionBy("station").orderBy("date"))
    gaps = stored_keys.select(
        "station",
        F.date_add("date", 1).alias("gap_start"),
        F.coalesce(F.date_sub(next_date, 1), F.lit(today)).alias("gap_end"),
    )
    return gaps.where(F.col("gap_start") <= F.col("gap_end")).withColumns(
        {
            "n_days": F.datediff("gap_end", "gap_start") + 1,
            "ongoing": F.col("gap_end") == today,
        }
    )
