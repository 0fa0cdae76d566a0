"""Maintain the temperature history, train and save models, and publish forecasts."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import forecasts, series
from skyledger.operators import runs as run_operators
from skyledger.schemas import FORECAST, SERIES, STATION_DAY
from skyledger.sources import outputs, storage, tables


def refresh_series(
    spark: SparkSession, daily: DataFrame, series_folder: str, today: datetime.date
) -> DataFrame:
    """Load the full temperature history on the first run, then append only today's new points."""
    history = tables.series_table(spark, series_folder)
    if history.is_loaded():
        history.append_missing(
            storage.checkpoint(series.get_series_for_day(daily, today)), STATION_DAY
        )
    else:
        history.overwrite(series.select_temperatures(daily))
    return history.read().select(SERIES.names)


def _compute_yearly_checksums(points: DataFrame) -> DataFrame:
    """Compute a row count and checksum per year for change detection."""
    checksum = F.sum(F.xxhash64(*SERIES.names).cast("decimal(38, 0)"))
    yearly_checksums = points.groupBy(F.trunc("date", "year")).agg(
        F.count("*"), checksum
    )
    return yearly_checksums.toDF("date", "n_points", "digest")


def sync_series(
    spark: SparkSession, daily: DataFrame, series_folder: str, today: datetime.date
) -> DataFrame:
    """Refresh the history, including days that were backfilled or corrected since the last sync.

    Only the year partitions that differ from the daily table are rewritten.
    """
    history = tables.series_table(spark, series_folder)
    points = series.select_temperatures(daily)
    was_loaded = history.is_loaded()
    refreshed = refresh_series(spark, daily, series_folder, today)
    if not was_loaded:
        return refreshed
    checksums = _compute_yearly_checksums(refreshed).union(
        _compute_yearly_checksums(points)
    )
    stale = storage.checkpoint(
        checksums.groupBy(checksums.columns).count().where("count = 1").select("date")
    )
    if stale_years := {year_start.year for (year_start,) in stale.collect()}:
        history.replace_partitions(
            points.where(F.year("date").isin(stale_years)), outdated=stale
        )
    return history.read().select(SERIES.names)


def fit_models(spark: SparkSession, daily: DataFrame, model_folder: str) -> DataFrame:
    """Train one model per station and save them for later use by `score_models`."""
    models = forecasts.fit_station_models(daily)
    outputs.overwrite_parquet(models, model_folder)
    return spark.read.schema(models.schema).parquet(model_folder)


def score_models(spark: SparkSession, daily: DataFrame, model_folder: str) -> DataFrame:
    """Score each station's history and following week with saved models, without retraining."""
    return forecasts.predict(daily, spark.read.parquet(model_folder))


def publish_forecast(
    spark: SparkSession, daily: DataFrame, forecast_folder: str, today: datetime.date
) -> DataFrame:
    """Publish a one-week forecast for every station, overwriting any earlier run from today."""
    table = tables.forecast_table(spark, forecast_folder)
    # Checkpoint before overwriting so that a failed fit leaves the published run intact.
    table.overwrite_partition(
        f"date={today}", storage.checkpoint(forecasts.forecast(daily, today))
    )
    return table.read().where(F.col("date") == today).select(FORECAST.names)


def publish_runs(
    spark: SparkSession, runs: DataFrame, forecast_folder: str, name: str = "forecast"
) -> DataFrame:
    """Upsert forecast runs and register the forecast table in the catalog as `name`.

    A run replaces only the earlier run with the same station and run date.
    """
    table = tables.forecast_table(spark, forecast_folder)
    table.upsert(
        storage.checkpoint(run_operators.get_latest_runs(runs)), run_operators.RUN_KEY
    )
    table.declare(name)
    return spark.table(name).select(FORECAST.names)
