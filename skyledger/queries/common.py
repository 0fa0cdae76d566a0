"""Shared constants and helpers for the dataset queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import maintenance
from skyledger.sources import storage
from skyledger.sources.dataset import read_table
from skyledger.sources.provider import RecordedProvider

# The date the sample datasets were captured, and the default as-of date for queries.
TODAY = datetime.date(2025, 3, 30)


def year_start(today: datetime.date) -> datetime.date:
    """Return January 1 of the year containing `today`."""
    return today.replace(month=1, day=1)


def create_temp_daily_table(spark: SparkSession, data_dir: str) -> str:
    """Load the dataset's daily rows into a new daily table and return its location."""
    location = storage.new_unique_path(spark)
    daily_df = read_table(spark, data_dir, "daily_weather")
    maintenance.load_daily_table(
        spark, daily_df, location, storage.new_unique_path(spark)
    )
    return location


def load_stations_and_provider(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedProvider]:
    """Return the dataset's stations and a provider that replays its recorded API responses."""
    provider = RecordedProvider(read_table(spark, data_dir, "api_responses"))
    return read_table(spark, data_dir, "stations"), provider
