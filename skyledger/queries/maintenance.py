"""Queries that load, compact, repartition and audit the stored daily rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.operators import outliers, quality, routing
from skyledger.plans import maintenance
from skyledger.queries import sql
from skyledger.schemas import MEASURES, STATION_DAY
from skyledger.sources import catalog, files, parquet_files, storage
from skyledger.sources.dataset import read_table, read_tables


def create_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily table, register it in the catalog, and query it by name."""
    table_path = storage.new_unique_path(spark)
    rejects_path = storage.new_unique_path(spark)
    table_name = catalog.derive_table_name(spark, "daily", table_path)
    daily = read_table(spark, data_dir, "daily_weather")
    maintenance.create_daily_table(spark, daily, table_path, rejects_path, table_name)
    return spark.sql(
        "SELECT * EXCEPT (month) FROM IDENTIFIER(:name)", {"name": table_name}
    )


CREATE_DAILY_TABLE_SQL = f"""
    SELECT station, date, {sql.MEASURES}, year(date)::INT AS year FROM {sql.VALID_DATE_ROWS}"""


def compact_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the daily table, deduplicated to one row per station and date."""
    daily = read_table(spark, data_dir, "daily_weather")
    table_path = storage.new_unique_path(spark)
    rejects_path = storage.new_unique_path(spark)
    compacted = maintenance.compact_daily_table(spark, daily, table_path, rejects_path)
    return compacted.select(
        *STATION_DAY, *MEASURES, "file_id", "n_copies", "n_variants"
    )


COMPACT_DAILY_TABLE_SQL = f"""
    SELECT station, date, {sql.MEASURES}, file_id, n_copies, n_variants
    FROM {sql.DEDUPLICATED_DAILY} JOIN (
        SELECT station, date, count(*) AS n_copies, count(DISTINCT ({sql.MEASURES})) AS n_variants
        FROM {sql.VALID_DATE_ROWS} GROUP BY station, date) USING (station, date)"""


def scan_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, row count, date type and any corruption of each dataset Parquet file."""
    source_files = read_table(spark, data_dir, "parquet_folder")
    folder = storage.new_unique_path(spark)
    # Prefix every path segment with "f" so that no folder is skipped as job metadata.
    contents = source_files.select(
        F.regexp_replace("path", r"\A|/", "$0f").alias("target"), "content"
    )
    written = files.write_files_lazily(frames.spread(contents, "target"), folder)
    written.write.save(format="noop", mode="append")
    inventory = maintenance.scan_folder(spark, folder)
    return inventory.withColumn("path", F.regexp_replace("path", r"(\A|/)f", "$1"))


def route_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored file's distinct date count and its route for repartitioning."""
    stored_files, daily = read_tables(spark, data_dir, "stored_files", "daily_weather")
    return routing.route_files(stored_files, daily).drop("path", "only_day")


ROUTE_PARQUET_FILES_SQL = f"""
    SELECT *, CASE
        WHEN n_dates IS NULL THEN 'error' WHEN n_dates = 1 THEN 'day'
        WHEN size_bytes < 10240 THEN 'split' ELSE 'historical' END AS route
    FROM (
        SELECT file_id, string_split(path, '/')[-1] AS file_name, size_bytes,
            if(date_type IN ('string', 'timestamp'), count(station), NULL) AS n_rows,
            if(n_rows IS NULL, NULL, count(DISTINCT {sql.day("date")})) AS n_dates
        FROM stored_files LEFT JOIN daily_weather USING (file_id)
        WHERE ends_with(path, '.parquet') GROUP BY file_id, path, size_bytes, date_type)"""


def partition_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored files' rows to date partitions and historical/, and read them back."""
    stored_files, daily = read_tables(spark, data_dir, "stored_files", "daily_weather")
    target_path = storage.new_unique_path(spark)
    maintenance.partition_rows(stored_files, daily, target_path)
    written = parquet_files.read_with_folder(spark, target_path, daily.schema)
    return written.select("folder", "file_id", *STATION_DAY, *MEASURES)


PARTITION_BY_DATE_SQL = f"""
    SELECT coalesce(strftime(CASE route
            WHEN 'day' THEN max(day) OVER (PARTITION BY file_id) WHEN 'split' THEN day END,
            'year=%Y/month=%m/day=%d'), 'historical') AS folder,
        file_id, station, date, {sql.MEASURES}
    FROM (SELECT *, {sql.day("date")} AS day FROM daily_weather)
    JOIN ({ROUTE_PARQUET_FILES_SQL}) USING (file_id) WHERE route <> 'error'"""


def daily_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's data quality issues that distort the dashboard and the forecast."""
    stations, daily = read_tables(spark, data_dir, "stations", "daily_weather")
    return quality.audit_stations(stations, daily)


DAILY_QUALITY_AUDIT_SQL = f"""
    SELECT station, bool_or(stations.station IS NOT NULL) AS listed, count(file_id) AS n_rows,
        count(file_id) - count(day) AS n_bad_dates,
        count(day) FILTER (contains(date, '-')) AS n_iso_dates, count(DISTINCT day) AS n_days,
        min(day) AS first_day, max(day) AS last_day,
        count(DISTINCT day) FILTER (copies > 1) AS n_repeated_days,
        count(file_id) - count(temperature) AS n_null_temperature,
        count(*) FILTER (relative_humidity = 0 OR pressure = 0) AS n_zero_filled,
        count(*) FILTER (uv_index < 0) AS n_negative_uv
    FROM stations FULL JOIN (
        SELECT *, count(*) OVER (PARTITION BY station, day) AS copies
        FROM (SELECT *, {sql.day("date")} AS day FROM daily_weather)) USING (station)
    GROUP BY station"""


def reconcile_raw_with_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed station-day has exactly one daily row, with a matching temperature."""
    documents, daily = read_tables(spark, data_dir, "raw_days", "daily_weather")
    return quality.reconcile(documents, daily)


RECONCILE_RAW_WITH_STORED_SQL = f"""
    SELECT station, date, raw_temperature, count(file_id) AS n_stored,
        count(file_id) FILTER (temperature IS NOT DISTINCT FROM raw_temperature) AS n_matching,
        CASE WHEN n_stored = 0 THEN 'missing' WHEN n_matching < n_stored THEN 'differs'
            WHEN n_stored > 1 THEN 'duplicated' ELSE 'ok' END AS status
    FROM (
        SELECT station, date, round(avg(r.temp))::INT AS raw_temperature
        FROM {sql.CURRENT_READINGS} GROUP BY station, date)
    LEFT JOIN {sql.VALID_DATE_ROWS} USING (station, date) GROUP BY station, date, raw_temperature"""


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of stations and station-days, by year and overall."""
    return quality.approx_coverage(read_table(spark, data_dir, "daily_weather"))


def clip_metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's pressure, humidity and UV index ranges after sigma clipping."""
    return outliers.compute_clipped_ranges(read_table(spark, data_dir, "daily_weather"))


CLIP_METRIC_OUTLIERS_SQL = """
    WITH RECURSIVE passes AS (
        SELECT station, measure, count(*) AS n_values, 0 AS rounds, list(value::DOUBLE) AS kept
        FROM (UNPIVOT daily_weather ON pressure, relative_humidity, uv_index
            INTO NAME measure VALUE value)
        GROUP BY station, measure
        UNION ALL
        SELECT station, measure, n_values, rounds + 1, remaining
        FROM (
            SELECT *, list_filter(kept, lambda x: abs(x - mean) <= reach) AS remaining
            FROM (
                SELECT *, list_avg(kept) AS mean, 3.000000000003 * list_stddev_samp(kept) AS reach
                FROM passes WHERE len(kept) > 1))
        WHERE len(remaining) < len(kept))
    SELECT station, measure, n_values, len(kept) AS n_kept, rounds, list_avg(kept) AS mean,
        list_min(kept)::FLOAT AS low, list_max(kept)::FLOAT AS high
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY station, measure)"""
