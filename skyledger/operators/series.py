"""Build the temperature time series used as forecast input."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.operators import days
from skyledger.schemas import STATION_DAY


def select_temperatures(daily: DataFrame) -> DataFrame:
    """Select station, date and temperature from rows that have all three, keeping duplicates."""
    non_null_rows = daily.where(F.col("temperature").isNotNull())
    return days.filter_valid_dates(non_null_rows).select(*STATION_DAY, "temperature")


def get_full_series(daily: DataFrame) -> DataFrame:
    """Return the output of `select_temperatures`, sorted by station and date."""
    return frames.sort_with_tiebreaker(select_temperatures(daily), *STATION_DAY)


def get_past_year_series(daily: DataFrame, today: datetime.date) -> DataFrame:
    """Return the sorted series starting 365 days before `today`."""
    return get_full_series(
        days.filter_since(daily, today - datetime.timedelta(days=365))
    )


def get_series_for_day(daily: DataFrame, day: datetime.date) -> DataFrame:
    """Return the series points for a single day."""
    return select_temperatures(days.filter_on_day(daily, day))
