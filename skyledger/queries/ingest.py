"""Ingestion and backfill queries, using the dataset's recorded API responses as the provider."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions import arrays, bodies
from skyledger.operators import days, filing, gaps, responses
from skyledger.plans import ingest
from skyledger.queries import sql
from skyledger.queries.common import (
    TODAY,
    load_stations_and_provider,
    create_temp_daily_table,
    year_start,
)
from skyledger.schemas import DOCUMENT_KEY, STATION_DAY
from skyledger.sources import storage, tables
from skyledger.sources.dataset import read_table, read_tables

HISTORY_START = date(2024, 1, 1)

_LANDED_READINGS = f"""(
    SELECT station, request_date, position, response_id,
        trunc({sql.json_number("r", "valid_time_gmt")})::BIGINT AS valid_time_gmt,
        {sql.json_number("r", "temp")} AS temp, {sql.json_number("r", "gust")} AS gust,
        {sql.json_number("r", "precip_total")} AS precip_total,
        json_extract_string(r, '$.wx_phrase') AS wx_phrase
    FROM (
        SELECT station, request_date, response_id, unnest(readings) AS r,
            generate_subscripts(readings, 1)::INT AS position
        FROM {sql.LATEST_USABLE_RESPONSES}))"""


def fetch_and_land_today(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Fetch and land today's data for every station, and return each station's outcome."""
    raw_table = tables.raw_documents_table(spark, storage.new_unique_path(spark))
    report = ingest.fetch_day(
        spark, *load_stations_and_provider(spark, data_dir), raw_table.location, today
    )
    date_stamps = raw_table.read().select(
        "station", F.array_max("observations.date").alias("stamp")
    )
    return report.join(date_stamps, "station", "left").select(
        "station", "outcome", "n_responses", "response_id", "n_readings", "stamp"
    )


FETCH_AND_LAND_TODAY_SQL = f"""
    SELECT station, if(response_id IS NULL, 'failed', 'landed') AS outcome,
        coalesce(n_responses, 0) AS n_responses, response_id,
        coalesce(len(readings), 0)::INT AS n_readings,
        if(response_id IS NULL, NULL, '20250330') AS stamp
    FROM stations
    LEFT JOIN (SELECT * FROM {sql.LATEST_USABLE_RESPONSES} WHERE request_date = '2025-03-30') USING (station)
    LEFT JOIN (
        SELECT station, count(*) AS n_responses FROM api_responses
        WHERE request_date = '2025-03-30' GROUP BY station) USING (station)"""


def fetch_and_land_history(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Fetch and land every day since the start of 2024, and return the landed readings."""
    raw_table = tables.raw_documents_table(spark, storage.new_unique_path(spark))
    ingest.fetch_range(
        spark,
        *load_stations_and_provider(spark, data_dir),
        raw_table.location,
        HISTORY_START,
        today,
    )
    landed_readings = raw_table.read().select(
        "*", F.posexplode("observations").alias("index", "reading")
    )
    return landed_readings.select(
        *DOCUMENT_KEY,
        (F.col("index") + 1).alias("position"),
        F.col("doc_id").alias("response_id"),
        "reading.date",
        F.col("reading.valid_time_gmt").try_cast("bigint").alias("valid_time_gmt"),
        "reading.temp",
        "reading.wx_phrase",
    )


FETCH_AND_LAND_HISTORY_SQL = f"""
    SELECT station, request_date, position, response_id, strftime(request_date, '%Y%m%d') AS date,
        valid_time_gmt, temp, wx_phrase
    FROM {_LANDED_READINGS} WHERE request_date BETWEEN '2024-01-01' AND '2025-03-30'"""


def import_saved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the saved API responses, and return each file's outcome with its raw document stats."""
    raw_table = tables.raw_lines(spark, storage.new_unique_path(spark))
    saved_files = read_table(spark, data_dir, "saved_files")
    report = ingest.land_saved_files(spark, saved_files, raw_table.location)

    document = F.col("document")
    field_counts = F.transform(bodies.readings_with_blank_strings(document), F.size)
    raw_documents = raw_table.read_beside(report)
    stats = frames.with_column_evaluated_once(
        raw_documents, "readings", bodies.parse_typed_readings(document)
    ).select(
        "doc_id",
        F.array_max("readings.date").alias("stamp"),
        F.array_size("readings").alias("n_readings"),
        arrays.present_sum(field_counts).cast("bigint").alias("n_fields"),
        arrays.present_mean(F.col("readings.temp")).alias("mean_temp"),
    )
    joined = report.join(stats, "doc_id", "left").drop("doc_id")
    return joined.withColumnRenamed("request_date", "date")


def find_misfiled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw document's request date against its readings, and flag dates to refetch."""
    return filing.find_misfiled(*read_tables(spark, data_dir, "raw_days", "stations"))


FIND_MISFILED_DOCUMENTS_SQL = """
    WITH current AS (
        SELECT station, request_date, doc_id, timezone,
            [r.valid_time_gmt FOR r IN observations IF r.valid_time_gmt IS NOT NULL] AS times
        FROM raw_days LEFT JOIN (
            SELECT * FROM stations WHERE timezone IN (SELECT name FROM pg_timezone_names()))
        USING (station)
        QUALIFY row_number() OVER (
            PARTITION BY station, request_date ORDER BY landed_at DESC, doc_id DESC) = 1),
    days AS (
        SELECT station, request_date, count(*) AS n, timezone(
            timezone, to_timestamp(least(greatest(time, -62135510400), 253402128000)))::DATE AS day
        FROM (SELECT *, unnest(times) AS time FROM current WHERE timezone IS NOT NULL)
        GROUP BY ALL),
    placed AS (
        SELECT station, request_date, coalesce(sum(n) FILTER (day <> request_date), 0) AS n_outside,
            first(day ORDER BY n DESC, day <> request_date, day) AS actual_date
        FROM days GROUP BY station, request_date)
    SELECT station, request_date, doc_id, coalesce(len(times), 0)::INT AS n_timed,
        n_outside::INT AS n_outside, actual_date,
        CASE WHEN actual_date IS NULL THEN 'unknown' WHEN actual_date = request_date THEN 'ok'
            ELSE 'misfiled' END AS status,
        status = 'misfiled' AND held IS NULL AS refetch
    FROM current LEFT JOIN placed USING (station, request_date)
    LEFT JOIN (SELECT DISTINCT station, actual_date AS request_date, true AS held FROM placed)
        USING (station, request_date)"""


def missing_dates(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the year-to-date dates for which a station has no stored row."""
    stations, daily = read_tables(spark, data_dir, "stations", "daily_weather")
    return gaps.missing_dates(stations, daily, year_start(today), today)


MISSING_DATES_SQL = f"""
    SELECT station, strftime(date, '%Y%m%d') AS date FROM {sql.MISSING_DAYS} ORDER BY ALL"""


def missing_date_runs(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each station's consecutive missing dates as ranges to refetch."""
    return gaps.missing_runs(read_table(spark, data_dir, "daily_weather"), today)


MISSING_DATE_RUNS_SQL = f"""
    WITH stored AS (SELECT station, date FROM {sql.VALID_DATE_ROWS}),
    missing AS (
        SELECT station,
            unnest(generate_series(min(date), DATE '2025-03-30', INTERVAL 1 DAY))::DATE AS date
        FROM stored GROUP BY station
        EXCEPT SELECT * FROM stored)
    SELECT station, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS n_days,
        max(date) = '2025-03-30' AS ongoing
    FROM (
        SELECT *, date - row_number() OVER (PARTITION BY station ORDER BY date)::INT AS run
        FROM missing)
    GROUP BY station, run"""


def _run_backfill(
    spark: SparkSession, data_dir: str, daily_table_path: str, today: date, retry: bool
) -> DataFrame:
    paths = (storage.new_unique_path(spark), daily_table_path)
    date_range = (year_start(today), today)
    report = ingest.backfill(
        spark, *load_stations_and_provider(spark, data_dir), *paths, *date_range, retry
    )
    is_filled = F.col("outcome") == "landed"
    return report.withColumnRenamed("request_date", "date").withColumn(
        "filled", is_filled
    )


def backfill_missing(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Backfill this year's missing dates, and return each one's outcome and stored values."""
    table = tables.daily_table(spark, create_temp_daily_table(spark, data_dir))
    report = _run_backfill(spark, data_dir, table.location, today, retry=False)
    year_to_date = days.between(table.read(), year_start(today), today)
    backfilled_rows = frames.join_lookup(year_to_date, report, STATION_DAY, "left_semi")
    return report.join(backfilled_rows, list(STATION_DAY), "left").select(
        *STATION_DAY,
        F.when(F.col("filled"), "filled").otherwise("failed").alias("outcome"),
        "response_id",
        "temperature",
        "gust",
        "total_precipitation",
        "forecast_desc",
    )


BACKFILL_MISSING_SQL = f"""
    SELECT station, date, if(response_id IS NULL, 'failed', 'filled') AS outcome, response_id,
        temperature, gust, total_precipitation, forecast_desc
    FROM {sql.MISSING_DAYS} LEFT JOIN (
        SELECT station, request_date AS date, response_id, round(avg(temp))::INT AS temperature,
            max(coalesce(gust, 0))::FLOAT AS gust,
            {sql.round_two_decimals("sum(coalesce(precip_total, 0)::FLOAT)")} AS total_precipitation,
            first(wx_phrase ORDER BY valid_time_gmt NULLS LAST, position) AS forecast_desc
        FROM {_LANDED_READINGS} GROUP BY station, request_date, response_id)
    USING (station, date)"""


def backfill_with_retries(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Backfill this year's missing dates, retrying each request until a response is usable."""
    return _run_backfill(
        spark, data_dir, create_temp_daily_table(spark, data_dir), today, retry=True
    ).select(
        *STATION_DAY,
        F.col("n_responses").cast("int").alias("attempts"),
        "filled",
        F.col("last_response_id").alias("response_id"),
        F.col("last_status").alias("status"),
        "n_readings",
    )


BACKFILL_WITH_RETRIES_SQL = f"""
    WITH answers AS (
        SELECT *, request_date AS date, coalesce(status = 200 AND verdict = 'ok', false) AS usable,
            row_number() OVER (
                PARTITION BY station, request_date ORDER BY fetched_at, response_id) AS attempt
        FROM {sql.VALIDATED_RESPONSES})
    SELECT station, date, coalesce(attempt, 0)::INT AS attempts, coalesce(usable, false) AS filled,
        response_id, status, if(usable, len(readings), 0)::INT AS n_readings
    FROM {sql.MISSING_DAYS} LEFT JOIN answers USING (station, date)
    QUALIFY row_number() OVER (
        PARTITION BY station, date ORDER BY usable DESC, if(usable, attempt, -attempt)) = 1"""


def provider_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's first-attempt successes, days never fetched, and failures by type."""
    return responses.compute_reliability(read_table(spark, data_dir, "api_responses"))


PROVIDER_RELIABILITY_SQL = f"""
    SELECT station, count(DISTINCT request_date) AS n_days,
        count(*) FILTER (usable AND attempt = 1) AS n_days_first_try,
        n_days - count(DISTINCT request_date) FILTER (usable) AS n_days_lost,
        count(*) FILTER (usable) AS n_usable, count(*) FILTER (status IS NULL) AS n_timeouts,
        count(*) FILTER (status <> 200) AS n_http_errors,
        count(*) FILTER (status = 200 AND NOT usable) AS n_bad_bodies
    FROM (
        SELECT *, status = 200 AND verdict = 'ok' AS usable, row_number() OVER (
            PARTITION BY station, request_date ORDER BY fetched_at, response_id) AS attempt
        FROM {sql.VALIDATED_RESPONSES})
    GROUP BY station"""
