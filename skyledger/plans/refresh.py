"""The scheduled daily refresh pipeline."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import forecasting, ingest, rollups
from skyledger.sources import tables
from skyledger.sources.provider import Provider


def daily_refresh(
    spark: SparkSession,
    stations: DataFrame,
    provider: Provider,
    raw_folder: str,
    daily_table: str,
    series_folder: str,
    forecast_folder: str,
    today: datetime.date,
) -> DataFrame:
    """Ingest and roll up today's data, sync the temperature history and publish a forecast.

    Each stage reads the previous stage's persisted output and skips completed work. A failure stops
    the downstream stages, and a rerun resumes from the failed stage. The history sync also picks up
    days that other jobs have inserted or updated in the daily table.
    """
    ingest.fetch_day(spark, stations, provider, raw_folder, today)
    raw_df = (
        tables.raw_documents_table(spark, raw_folder)
        .read()
        .where(F.col("request_date") == today)
    )
    rollups.append_new_days(spark, raw_df, daily_table)
    daily_df = tables.daily_table(spark, daily_table).read()
    history_df = forecasting.sync_series(spark, daily_df, series_folder, today)
    return forecasting.publish_forecast(spark, history_df, forecast_folder, today)
