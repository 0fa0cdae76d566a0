"""Queries for temperature time series, models and forecasts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import forecasts, model, runs, series
from skyledger.plans import forecasting, refresh
from skyledger.queries import sql
from skyledger.queries.common import (
    TODAY,
    load_stations_and_provider,
    create_temp_daily_table,
    year_start,
)
from skyledger.sources import catalog, storage, tables
from skyledger.sources.dataset import read_table

_LATEST_RUNS = """(
    SELECT * FROM forecast_runs
    QUALIFY run_id = max(run_id) OVER (PARTITION BY station, run_date))"""


def _read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_weather")


def series_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's full temperature series."""
    return series.get_full_series(_read_daily(spark, data_dir))


SERIES_ALL_SQL = (
    f"SELECT station, date, temperature FROM {sql.TEMPERATURES} ORDER BY station, date"
)


def series_past_year(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each station's temperature series for the last 365 days."""
    return series.get_past_year_series(_read_daily(spark, data_dir), today)


SERIES_PAST_YEAR_SQL = f"SELECT * FROM ({SERIES_ALL_SQL}) WHERE date >= '2024-03-30'"


def series_today(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return today's data points in the temperature series."""
    return series.get_series_for_day(_read_daily(spark, data_dir), today)


SERIES_TODAY_SQL = f"SELECT * FROM ({SERIES_ALL_SQL}) WHERE date = '2025-03-30'"


def forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates to score: each station's history plus a 7-day forecast horizon."""
    return forecasts.build_scoring_frame(_read_daily(spark, data_dir)).drop("y")


FORECAST_FRAME_SQL = f"""
    WITH history AS {sql.TEMPERATURES}
    SELECT station, date AS ds, 0 AS horizon, count(*) AS n_rows FROM history GROUP BY station, date
    UNION ALL
    SELECT station, max(date) + ahead::INT, ahead::INT, 0
    FROM history, generate_series(1, 7) horizons(ahead) GROUP BY station, ahead"""


def forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and persist one model per station, and return each model's summary statistics."""
    models_df = forecasting.fit_models(
        spark, _read_daily(spark, data_dir), storage.new_unique_path(spark)
    )
    return models_df.select(
        "station",
        "n_rows",
        "n_days",
        "first_day",
        "last_day",
        "spread",
        "rmse",
        "trend_per_year",
    )


def forecast_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist models, then use them to score each station's history and following week."""
    daily_df = _read_daily(spark, data_dir)
    model_folder = storage.new_unique_path(spark)
    forecasting.fit_models(spark, daily_df, model_folder)
    return forecasting.score_models(spark, daily_df, model_folder)


def forecast_temperature(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Publish a 7-day forecast for each station and read the published run back."""
    daily_df = _read_daily(spark, data_dir)
    return forecasting.publish_forecast(
        spark, daily_df, storage.new_unique_path(spark), today
    )


def backtest_cutoffs(today: date) -> list[date]:
    """Return the training cutoff date for each of the last four weeks, oldest first."""
    return [today - timedelta(weeks=weeks) for weeks in (4, 3, 2, 1)]


def forecast_backtest(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return out-of-sample forecasts for each of the last four weeks."""
    return forecasts.backtest(_read_daily(spark, data_dir), backtest_cutoffs(today))


def impute_missing_temperatures(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the year-to-date temperature series with missing days imputed."""
    return forecasts.impute(_read_daily(spark, data_dir), year_start(today), today)


def daily_refresh(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run the daily refresh and join its forecast with per-station training history statistics."""
    raw_folder, series_folder, forecast_folder = (
        storage.new_unique_path(spark) for _ in range(3)
    )
    folders = (
        raw_folder,
        create_temp_daily_table(spark, data_dir),
        series_folder,
        forecast_folder,
    )
    forecast_df = refresh.daily_refresh(
        spark, *load_stations_and_provider(spark, data_dir), *folders, today
    )
    history_by_station = model.build_history(
        tables.series_table(spark, series_folder).read()
    ).groupBy("station")
    history_stats_df = history_by_station.agg(
        F.count("*").alias("history_days"),
        F.max(F.when(F.col("ds") == today, F.col("y"))).alias("today_temperature"),
    )
    return forecast_df.join(history_stats_df, "station")


def publish_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish past forecast runs as CSV partitioned by run date and read them as one table."""
    folder = storage.new_unique_path(spark)
    table_name = catalog.derive_table_name(spark, "forecast", folder)
    runs_df = read_table(spark, data_dir, "forecast_runs")
    return forecasting.publish_runs(spark, runs_df, folder, table_name)


PUBLISH_FORECAST_TABLE_SQL = f"""
    SELECT station, ds, yhat, yhat_lower, yhat_upper, run_date FROM {_LATEST_RUNS}"""


def latest_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the latest forecast for each day from today on, with its change from the prior run."""
    latest_runs_df = runs.get_latest_runs(read_table(spark, data_dir, "forecast_runs"))
    return runs.latest_forecast(latest_runs_df, today)


LATEST_FORECAST_SQL = f"""
    SELECT station, ds, run_date, yhat, yhat_lower, yhat_upper, count(*) OVER so_far AS n_runs,
        yhat::DOUBLE - lag(yhat::DOUBLE) OVER so_far AS revision
    FROM {_LATEST_RUNS} WHERE yhat IS NOT NULL AND ds >= '2025-03-30'
    WINDOW so_far AS (PARTITION BY station, ds ORDER BY run_date)
    QUALIFY lead(run_date) OVER so_far IS NULL"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate past forecast runs against observed temperatures."""
    latest_runs_df = runs.get_latest_runs(read_table(spark, data_dir, "forecast_runs"))
    return runs.accuracy(latest_runs_df, _read_daily(spark, data_dir))


FORECAST_ACCURACY_SQL = f"""
    SELECT station, (ds - run_date)::INT AS lead_days, count(*) AS n_pairs, avg(miss) AS bias,
        avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
        avg((temperature BETWEEN yhat_lower AND yhat_upper)::INT)
            FILTER (yhat_lower + yhat_upper IS NOT NULL) AS coverage
    FROM (
        SELECT *, yhat::DOUBLE - temperature AS miss
        FROM {_LATEST_RUNS} JOIN (SELECT *, date AS ds FROM {sql.DAY_TEMPERATURES})
            USING (station, ds))
    WHERE yhat IS NOT NULL GROUP BY ALL"""
