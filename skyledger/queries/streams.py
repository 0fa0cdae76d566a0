"""Queries that run each streaming job over a dataset table until all input is processed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import readings, snapshots
from skyledger.plans import hourly
from skyledger.queries import sql
from skyledger.queries.common import TODAY
from skyledger.queries.hourly import ARCHIVED_SNAPSHOTS
from skyledger.queries.rollups import DAILY_ROLLUP_SQL
from skyledger.schemas import DAILY
from skyledger.sources import catalog, storage, tables
from skyledger.sources.dataset import stream_table
from skyledger.streaming import daily, fanout, live


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw documents through the daily rollup, and return the resulting table."""
    target_path = storage.new_unique_path(spark)
    state_path = storage.new_unique_path(spark)
    document_stream = stream_table(spark, data_dir, "raw_days")
    daily.stream_daily_rollup(
        spark, document_stream, target_path, state_path
    ).awaitTermination()
    return tables.daily_table(spark, target_path).read().select(DAILY.names)


STREAM_DAILY_ROLLUP_SQL = DAILY_ROLLUP_SQL


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw documents, and return deduplicated readings with their latest corrections."""
    target_path = storage.new_unique_path(spark)
    state_path = storage.new_unique_path(spark)
    document_stream = stream_table(spark, data_dir, "raw_days")
    daily.stream_distinct_readings(
        spark, document_stream, target_path, state_path
    ).awaitTermination()
    columns = [
        *readings.READING_KEY,
        "doc_id",
        "first_doc_id",
        *readings.CORRECTED_FIELDS,
    ]
    return daily.readings_table(spark, target_path).read().select(columns)


STREAM_DISTINCT_READINGS_SQL = """
    SELECT station, r.valid_time_gmt, doc_id, first(doc_id) OVER oldest_first AS first_doc_id,
        r.date, r.temp, r.rh, r.pressure, r.wx_phrase
    FROM (
        SELECT station, landed_at, doc_id, unnest(observations) AS r,
            generate_subscripts(observations, 1) AS position
        FROM raw_days)
    WHERE r.valid_time_gmt IS NOT NULL
    WINDOW oldest_first AS (
        PARTITION BY station, r.valid_time_gmt ORDER BY landed_at, doc_id, position)
    QUALIFY lead(doc_id) OVER oldest_first IS NULL"""


def stream_condition_counts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Stream all daily rows, and return the resulting weather condition counts."""
    target_path = storage.new_unique_path(spark)
    state_path = storage.new_unique_path(spark)
    daily_stream = stream_table(spark, data_dir, "daily_weather")
    live.stream_condition_counts(
        spark, daily_stream, target_path, state_path, today
    ).awaitTermination()
    return (
        tables.station_bucketed_table(spark, target_path, live.CONDITION_COUNTS_SCHEMA)
        .read()
        .drop("bucket")
    )


STREAM_CONDITION_COUNTS_SQL = f"""
    SELECT station, {sql.label("forecast_desc")} AS forecast, count(*) AS all_time,
        count(*) FILTER (day >= '2025-02-28') AS past_month,
        count(*) FILTER (day >= '2025-03-24') AS past_week
    FROM (SELECT *, {sql.day("date")} AS day FROM daily_weather) GROUP BY ALL"""


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots, and return each station's most recently observed conditions."""
    target_path = storage.new_unique_path(spark)
    state_path = storage.new_unique_path(spark)
    snapshot_stream = stream_table(spark, data_dir, "hourly_snapshots")
    live.stream_current_conditions(
        spark, snapshot_stream, target_path, state_path
    ).awaitTermination()
    return (
        tables.station_bucketed_table(
            spark, target_path, live.CURRENT_CONDITIONS_SCHEMA
        )
        .read()
        .drop("bucket")
    )


STREAM_CURRENT_CONDITIONS_SQL = """
    SELECT station, snapshot_id, now.dt, now.temp, now.feels_like, now.humidity, now.wind_speed,
        now.weather[1].description AS description
    FROM (SELECT *, "current" AS now FROM hourly_snapshots) WHERE now.dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station ORDER BY now.dt DESC, fetched_at DESC, snapshot_id DESC) = 1"""


def stream_hourly_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots to the archive and the table, and join the two sinks for comparison."""
    archive_path, table_location, state_path = (
        storage.new_unique_path(spark) for _ in range(3)
    )
    table_name = catalog.derive_table_name(spark, "snapshots", table_location)
    snapshot_stream = stream_table(spark, data_dir, "hourly_snapshots")
    fanout.stream_hourly_fanout(
        spark, snapshot_stream, archive_path, table_location, state_path, table_name
    ).awaitTermination()

    hour_keys = list(snapshots.STATION_HOUR)
    value_columns = ["current_temp", "current_weather_0_main"]
    archived = (
        tables.snapshot_archive_table(spark, archive_path)
        .read()
        .select(*hour_keys, "snapshot_id")
    )
    loaded = (
        hourly.open_table(spark, table_location, table_name)
        .read()
        .withColumns(snapshots.fetch_hour_columns())
    )
    return (
        archived.join(
            loaded.groupBy(*hour_keys).agg(F.count("*").alias("n_loaded")), hour_keys
        )
        .join(loaded.select("snapshot_id", *value_columns), "snapshot_id")
        .select(*hour_keys, "snapshot_id", "n_loaded", *value_columns)
    )


STREAM_HOURLY_FANOUT_SQL = f"""
    SELECT station, date, hour, snapshot_id, n_in_hour AS n_loaded, "current".temp AS current_temp,
        coalesce("current".weather[1].main, '') AS current_weather_0_main
    FROM {ARCHIVED_SNAPSHOTS}"""
