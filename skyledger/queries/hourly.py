"""Queries that archive, load and audit hourly snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import snapshots
from skyledger.plans import hourly
from skyledger.queries import sql
from skyledger.queries.common import TODAY
from skyledger.schemas import SNAPSHOTS
from skyledger.sources import catalog, storage, tables
from skyledger.sources.dataset import read_table, read_tables

ARCHIVED_SNAPSHOTS = """(
    SELECT *, fetched_at::DATE AS date, strftime(fetched_at, '%H') AS hour,
        count(DISTINCT snapshot_id) OVER same_hour AS n_in_hour
    FROM hourly_snapshots
    WINDOW same_hour AS (PARTITION BY station, date_trunc('hour', fetched_at))
    QUALIFY row_number() OVER (same_hour ORDER BY fetched_at DESC, snapshot_id DESC) = 1)"""


def land_hourly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest snapshot per station and hour as JSON and read the archive back."""
    archive_table = tables.snapshot_archive_table(spark, storage.new_unique_path(spark))
    snapshots_df = read_table(spark, data_dir, "hourly_snapshots")
    hourly.archive_snapshots(spark, snapshots_df, archive_table.location)
    return archive_table.read().select(
        *snapshots.STATION_HOUR,
        "snapshot_id",
        "lat",
        "lon",
        "timezone",
        F.col("current.dt").alias("current_dt"),
        F.col("current.temp").alias("current_temp"),
        F.coalesce(F.array_size("current.weather"), F.lit(0)).alias("n_conditions"),
    )


LAND_HOURLY_SNAPSHOT_SQL = f"""
    SELECT station, date, hour, snapshot_id, lat, lon, timezone, "current".dt AS current_dt,
        "current".temp AS current_temp, coalesce(len("current".weather), 0)::INT AS n_conditions
    FROM {ARCHIVED_SNAPSHOTS}"""


def load_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the flattened snapshots as CSV and load the backup into a new table."""
    snapshots_df = read_table(spark, data_dir, "hourly_snapshots")
    backup_folder = storage.new_unique_path(spark)
    table_location = storage.new_unique_path(spark)
    table_name = catalog.derive_table_name(spark, "snapshots", table_location)
    return hourly.load_snapshots(
        spark, snapshots_df, backup_folder, table_location, table_name
    ).drop("fetched_at")


_CURRENT_NUMBERS = ", ".join(
    f'"current".{name} AS current_{name}'
    for name in SNAPSHOTS["current"].dataType.names
    if name != "weather"
)
_FIRST_CONDITION_TEXTS = ", ".join(
    f"coalesce(\"current\".weather[1].{name}, '') AS current_weather_0_{name}"
    for name in ("main", "description", "icon")
)
# Expected contents of the loaded table, excluding the surrogate key, whose values are arbitrary.
FLAT_SNAPSHOTS_SQL = f"""
    SELECT DISTINCT snapshot_id, station, lat, lon, coalesce(timezone, '') AS timezone,
        timezone_offset, {_CURRENT_NUMBERS}, "current".weather[1].id AS current_weather_0_id,
        {_FIRST_CONDITION_TEXTS}
    FROM hourly_snapshots"""


def snapshot_hour_coverage(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report hourly coverage and missing hours per station for each of the last three days."""
    stations_df, snapshots_df = read_tables(
        spark, data_dir, "stations", "hourly_snapshots"
    )
    return snapshots.hour_coverage(
        stations_df, snapshots_df, today - timedelta(days=2), today
    )


SNAPSHOT_HOUR_COVERAGE_SQL = f"""
    SELECT station, date, coalesce(n_snapshots, 0) AS n_snapshots,
        coalesce(len(covered), 0)::INT AS n_hours,
        array_to_string([
            printf('%02d', h) FOR h IN range(24) IF NOT list_contains(coalesce(covered, []), h)
        ], ',') AS missing_hours
    FROM (SELECT station, date FROM stations, {sql.date_spine("2025-03-28", "2025-03-30")})
    LEFT JOIN (
        SELECT station, fetched_at::DATE AS date, count(DISTINCT snapshot_id) AS n_snapshots,
            list(DISTINCT hour(fetched_at)) FILTER ("current".dt IS NOT NULL) AS covered
        FROM hourly_snapshots GROUP BY ALL) USING (station, date)"""


def hourly_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly feed's mean temperature with the daily table's, per station and day."""
    snapshots_df = read_table(spark, data_dir, "hourly_snapshots")
    return snapshots.feed_agreement(
        snapshots_df, read_table(spark, data_dir, "daily_weather")
    )


HOURLY_FEED_AGREEMENT_SQL = f"""
    SELECT station, date, count(*) AS n_hours, avg(degrees) AS hourly_temperature, temperature,
        avg(degrees) - temperature AS difference
    FROM (
        SELECT station, "current".temp AS degrees,
            date_trunc('hour', make_timestamp(("current".dt + timezone_offset) * 1000000)) AS hour,
            hour::DATE AS date
        FROM hourly_snapshots WHERE degrees IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY station, hour ORDER BY fetched_at DESC, snapshot_id DESC) = 1)
    JOIN {sql.DAY_TEMPERATURES} USING (station, date) GROUP BY station, date, temperature"""
