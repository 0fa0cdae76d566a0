"""Queries that transform raw daily and monthly documents into readings and daily rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions import arrays
from skyledger.operators import archives, readings, rollup
from skyledger.plans import rollups
from skyledger.queries import sql
from skyledger.queries.common import create_temp_daily_table
from skyledger.schemas import DAILY, STATION_DAY
from skyledger.sources import formats, storage, tables
from skyledger.sources.dataset import read_table, read_tables

_SUMMARY_MEASURES = ("temperature", "gust", "total_precipitation")
_EARLIEST_FIRST = "ORDER BY r.valid_time_gmt NULLS LAST, doc_id, position"


def _zero_filled_agg_sql(agg_func: str, field: str) -> str:
    return f"{agg_func}(coalesce(r.{field}, 0)::FLOAT::DOUBLE)"


def _strict_agg_sql(agg_func: str, field: str) -> str:
    return f"if(count(r.{field}) = count(*), {agg_func}(r.{field} ORDER BY position), NULL)"


def _integer_sum_sql(field: str) -> str:
    return f"coalesce(sum(r.{field}) FILTER (r.{field} = floor(r.{field})), 0)"


def _rounded_float_sql(expr: str) -> str:
    return sql.round_two_decimals(f"coalesce({expr}, 0)::FLOAT")


def _mode_sql(field: str) -> str:
    return f"first(r.{field} ORDER BY n_{field} DESC, r.{field} NULLS LAST)"


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw daily documents as JSON and roll them up into a new daily table."""
    table = tables.daily_table(spark, storage.new_unique_path(spark))
    with storage.scratch_folder(spark) as raw_folder:
        documents = read_table(spark, data_dir, "raw_days")
        documents.write.options(**formats.JSON_WRITE_OPTIONS).json(
            raw_folder, mode="append"
        )
        rollups.roll_up_raw_folder(spark, raw_folder, table.location)
    return table.read().select(DAILY.names)


_DAILY_ROWS = f"""(
    SELECT station, date, count(*) AS n_readings,
        round(avg(r.temp))::INT AS temperature,
        first(r.wx_phrase {_EARLIEST_FIRST}) AS forecast_desc,
        {sql.round_two_decimals(_zero_filled_agg_sql("avg", "dewPt"))} AS dew_point,
        {sql.round_two_decimals(_zero_filled_agg_sql("avg", "heat_index"))} AS heat_index,
        {sql.round_two_decimals(_zero_filled_agg_sql("avg", "rh"))} AS relative_humidity,
        {sql.round_two_decimals(_zero_filled_agg_sql("avg", "pressure"))} AS pressure,
        {sql.round_two_decimals(_zero_filled_agg_sql("avg", "vis"))} AS visibility,
        {sql.round_two_decimals(_zero_filled_agg_sql("avg", "wc"))} AS wind_chill,
        trunc(max(r.wdir))::INT AS wind_direction,
        first(r.wdir_cardinal {_EARLIEST_FIRST}) AS wind_direction_cardinal,
        {_zero_filled_agg_sql("max", "gust")}::FLOAT AS gust,
        {sql.round_two_decimals(_zero_filled_agg_sql("avg", "wspd"))} AS wind_speed,
        {sql.round_two_decimals(_zero_filled_agg_sql("sum", "precip_total"))} AS total_precipitation,
        {sql.round_two_decimals(_zero_filled_agg_sql("sum", "snow_hrly"))} AS total_snow,
        max(r.uv_desc) AS uv,
        {sql.round_two_decimals(_zero_filled_agg_sql("max", "uv_index"))} AS uv_index,
        round({_zero_filled_agg_sql("avg", "feels_like")})::INT AS feels_like
    FROM {sql.CURRENT_READINGS} GROUP BY station, date)"""

DAILY_ROLLUP_SQL = f"SELECT station, date, {sql.MEASURES} FROM {_DAILY_ROWS}"


def rollup_saved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the saved API responses directly into a new daily table; return the days added."""
    saved_files = read_table(spark, data_dir, "saved_files")
    return rollups.roll_up_saved_files(
        spark, saved_files, storage.new_unique_path(spark)
    )


def historical_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly documents as JSON and roll them up into a new daily table."""
    with storage.scratch_folder(spark) as archive_folder:
        monthly_documents = read_table(spark, data_dir, "raw_months")
        monthly_documents.write.json(archive_folder, mode="append")
        return rollups.roll_up_archives(
            spark, archive_folder, storage.new_unique_path(spark)
        )


_HISTORICAL_ROWS = f"""(
    SELECT station, archive_id, day_position, count(*) AS n_readings,
        first({sql.day("r.date")} ORDER BY position) AS date,
        round({_strict_agg_sql("avg", "temp")})::INT AS temperature,
        {_mode_sql("wx_phrase")} AS forecast_desc,
        {_rounded_float_sql(_strict_agg_sql("avg", "dewPt"))} AS dew_point,
        {_rounded_float_sql(_strict_agg_sql("avg", "heat_index"))} AS heat_index,
        {_rounded_float_sql(_strict_agg_sql("avg", "rh"))} AS relative_humidity,
        {_rounded_float_sql(_strict_agg_sql("avg", "pressure"))} AS pressure,
        {_rounded_float_sql(_integer_sum_sql("vis"))} AS visibility,
        {_rounded_float_sql(_strict_agg_sql("avg", "wc"))} AS wind_chill,
        round({_strict_agg_sql("avg", "wdir")})::INT AS wind_direction,
        {_mode_sql("wdir_cardinal")} AS wind_direction_cardinal,
        {_rounded_float_sql("avg(r.gust)")} AS gust,
        {_rounded_float_sql(_strict_agg_sql("avg", "wspd"))} AS wind_speed,
        {_rounded_float_sql(_integer_sum_sql("precip_hrly"))} AS total_precipitation,
        {_rounded_float_sql(_strict_agg_sql("sum", "snow_hrly"))} AS total_snow,
        {_mode_sql("uv_desc")} AS uv,
        {_rounded_float_sql(_strict_agg_sql("avg", "uv_index"))} AS uv_index,
        round({_strict_agg_sql("avg", "feels_like")})::INT AS feels_like
    FROM (
        SELECT *,
            count(*) OVER (PARTITION BY archive_id, day_position, r.wx_phrase) AS n_wx_phrase,
            count(*) OVER (PARTITION BY archive_id, day_position, r.uv_desc) AS n_uv_desc,
            count(*) OVER (PARTITION BY archive_id, day_position, r.wdir_cardinal)
                AS n_wdir_cardinal
        FROM {sql.ARCHIVED_READINGS})
    GROUP BY station, archive_id, day_position)"""

HISTORICAL_ROLLUP_SQL = f"SELECT station, date, {sql.MEASURES} FROM {_HISTORICAL_ROWS}"


def append_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rolled-up days missing from the daily table, and return the appended rows."""
    documents = read_table(spark, data_dir, "raw_days")
    appended = rollups.append_new_days(
        spark, documents, create_temp_daily_table(spark, data_dir)
    )
    return appended.select(*STATION_DAY, "n_readings", *_SUMMARY_MEASURES)


APPEND_NEW_DAYS_SQL = f"""
    SELECT station, date, n_readings, temperature, gust, total_precipitation
    FROM {_DAILY_ROWS} ANTI JOIN {sql.VALID_DATE_ROWS} USING (station, date)"""


def upsert_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rolled-up days into the daily table, and return each row with its merge action."""
    table = tables.daily_table(spark, create_temp_daily_table(spark, data_dir))
    actions = rollups.upsert_days(
        spark, read_table(spark, data_dir, "raw_days"), table.location
    )
    merged = frames.join_lookup(table.read(), actions, STATION_DAY, "left").fillna(
        "kept", ["action"]
    )
    return merged.select(*STATION_DAY, "action", *_SUMMARY_MEASURES)


UPSERT_DAILY_TABLE_SQL = f"""
    WITH fresh AS {_DAILY_ROWS}, stored AS {sql.VALID_DATE_ROWS}
    SELECT station, date, coalesce(action, 'inserted') AS action,
        temperature, gust, total_precipitation
    FROM fresh LEFT JOIN (SELECT DISTINCT station, date, 'replaced' AS action FROM stored)
        USING (station, date)
    UNION ALL
    SELECT station, date, 'kept', temperature, gust, total_precipitation
    FROM stored ANTI JOIN fresh USING (station, date)"""


def rebuild_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new daily table from the daily and monthly documents, one row per station-day."""
    daily_documents, monthly_documents = read_tables(
        spark, data_dir, "raw_days", "raw_months"
    )
    timeline = rollups.rebuild_timeline(
        spark, daily_documents, monthly_documents, storage.new_unique_path(spark)
    )
    return timeline.select(
        *STATION_DAY, "source", "n_readings", "temperature", "total_precipitation"
    )


REBUILD_TIMELINE_SQL = f"""
    WITH fresh AS {_DAILY_ROWS}
    SELECT station, date, 'daily' AS source, n_readings, temperature, total_precipitation FROM fresh
    UNION ALL
    SELECT station, date, 'historical', n_readings, temperature, total_precipitation
    FROM {_HISTORICAL_ROWS} ANTI JOIN fresh USING (station, date)
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station, date ORDER BY archive_id DESC, day_position DESC) = 1"""


def split_months_into_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the monthly documents into daily documents, land them, and summarise each one."""
    monthly_documents = read_table(spark, data_dir, "raw_months")
    observation_times = F.col("observations.valid_time_gmt")
    return rollups.split_archives(
        spark, monthly_documents, storage.new_unique_path(spark)
    ).select(
        "station",
        F.col("request_date").alias("date"),
        "archive_id",
        "day_position",
        "n_versions",
        arrays.count_non_null(observation_times).alias("n_timed"),
        F.array_min(observation_times).alias("first_time"),
        F.array_max(observation_times).alias("last_time"),
    )


SPLIT_MONTHS_INTO_DAYS_SQL = f"""
    SELECT station, date, archive_id, day_position,
        count(*) OVER (PARTITION BY station, date) AS n_versions, n_timed, first_time, last_time
    FROM (
        SELECT station, archive_id, day_position,
            any_value({sql.day("r.date")} ORDER BY position) AS date,
            count(r.valid_time_gmt)::INT AS n_timed,
            min(r.valid_time_gmt) AS first_time, max(r.valid_time_gmt) AS last_time
        FROM {sql.ARCHIVED_READINGS} GROUP BY station, archive_id, day_position)
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station, date ORDER BY archive_id DESC, day_position DESC) = 1"""


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest documents to one row per reading, using the daily table's column names."""
    return readings.flatten_observations(read_table(spark, data_dir, "raw_days"))


FLATTEN_OBSERVATIONS_SQL = f"""
    SELECT doc_id, position, station, date, r.valid_time_gmt,
        r.temp AS temperature, r.wx_phrase AS forecast_desc,
        coalesce(r.dewPt, 0)::FLOAT AS dew_point, coalesce(r.heat_index, 0)::FLOAT AS heat_index,
        coalesce(r.rh, 0)::FLOAT AS relative_humidity, coalesce(r.pressure, 0)::FLOAT AS pressure,
        coalesce(r.vis, 0)::FLOAT AS visibility, coalesce(r.wc, 0)::FLOAT AS wind_chill,
        r.wdir AS wind_direction, r.wdir_cardinal AS wind_direction_cardinal,
        coalesce(r.gust, 0)::FLOAT AS gust, coalesce(r.wspd, 0)::FLOAT AS wind_speed,
        coalesce(r.precip_total, 0)::FLOAT AS total_precipitation,
        coalesce(r.snow_hrly, 0)::FLOAT AS total_snow, r.uv_desc AS uv,
        coalesce(r.uv_index, 0)::FLOAT AS uv_index, coalesce(r.feels_like, 0)::FLOAT AS feels_like
    FROM {sql.CURRENT_READINGS}"""


def daily_rollup_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into daily rows, correcting the biases of the stored rollup formulas."""
    return readings.corrected_rollup(read_table(spark, data_dir, "raw_days"))


DAILY_ROLLUP_CORRECTED_SQL = f"""
    SELECT station, date, count(*) AS n_readings, avg(r.temp) AS temperature,
        avg(r.rh) AS relative_humidity, avg(r.pressure) AS pressure, avg(r.vis) AS visibility,
        avg(r.wspd) AS wind_speed, sum(r.precip_hrly) AS total_precipitation,
        sum(r.snow_hrly) AS total_snow, max(r.uv_index) FILTER (r.uv_index >= 0) AS uv_index,
        arg_max(r.uv_desc,
            list_position(['Low', 'Moderate', 'High', 'Very High', 'Extreme'], r.uv_desc)) AS uv,
        CASE WHEN sqrt(avg(east) ** 2 + avg(north) ** 2) >= 1e-6
            THEN round(round(degrees(atan2(avg(east), avg(north))) + 360, 9))::INT % 360
        END AS wind_direction
    FROM (
        SELECT *, sin(radians(r.wdir)) AS east, cos(radians(r.wdir)) AS north
        FROM {sql.CURRENT_READINGS} WHERE r.valid_time_gmt IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY station, date, r.valid_time_gmt ORDER BY doc_id DESC, position DESC) = 1)
    GROUP BY station, date"""


def conditions_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station-days per weather condition across the network, directly from raw documents."""
    return rollup.count_network_conditions(read_table(spark, data_dir, "raw_days"))


CONDITIONS_FROM_RAW_SQL = f"""
    SELECT {sql.label("forecast_desc")} AS forecast, count(*) AS forecast_count,
        count(DISTINCT station) AS n_stations
    FROM {_DAILY_ROWS} GROUP BY ALL ORDER BY forecast_count DESC, forecast"""


def rank_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each archived day's weather phrases, UV labels and wind directions by frequency."""
    return archives.rank_by_frequency(read_table(spark, data_dir, "raw_months"))


RANK_BY_FREQUENCY_SQL = f"""
    SELECT station, date, field,
        row_number() OVER (
            PARTITION BY station, date, field ORDER BY count(*) DESC, value NULLS LAST
        )::INT AS rank,
        value, count(*) AS n_readings
    FROM (
        SELECT station, {sql.day("r.date")} AS date,
            unnest(['wx_phrase', 'uv_desc', 'wdir_cardinal']) AS field,
            unnest([r.wx_phrase, r.uv_desc, r.wdir_cardinal]) AS value
        FROM {sql.ARCHIVED_READINGS})
    WHERE date IS NOT NULL GROUP BY station, date, field, value"""


def day_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived day's most frequent weather phrase, UV label and wind direction."""
    return archives.day_modes(read_table(spark, data_dir, "raw_months"))


DAY_MODES_SQL = f"""
    SELECT station, date, max(value) FILTER (field = 'wx_phrase') AS forecast_desc,
        max(value) FILTER (field = 'wdir_cardinal') AS wind_direction_cardinal,
        max(value) FILTER (field = 'uv_desc') AS uv
    FROM ({RANK_BY_FREQUENCY_SQL}) WHERE rank = 1 GROUP BY station, date"""


def compare_rollup_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the daily and historical rollup formulas on the same readings."""
    return archives.compare_formulas(read_table(spark, data_dir, "raw_months"))


COMPARE_ROLLUP_FORMULAS_SQL = f"""
    SELECT station, measure, count(*) AS n_days, avg(daily) AS daily_mean,
        avg(coalesce(historical, 0)) AS historical_mean
    FROM (
        SELECT station,
            unnest(['relative_humidity', 'pressure', 'visibility', 'gust', 'uv_index',
                'total_precipitation']) AS measure,
            unnest([avg(coalesce(r.rh, 0)), avg(coalesce(r.pressure, 0)), avg(coalesce(r.vis, 0)),
                max(coalesce(r.gust, 0)), max(coalesce(r.uv_index, 0)),
                sum(coalesce(r.precip_total, 0))]) AS daily,
            unnest([{_strict_agg_sql("avg", "rh")}, {_strict_agg_sql("avg", "pressure")}, {_integer_sum_sql("vis")},
                avg(r.gust), {_strict_agg_sql("avg", "uv_index")}, {_integer_sum_sql("precip_hrly")}])
                AS historical
        FROM {sql.ARCHIVED_READINGS} GROUP BY station, archive_id, day_position)
    GROUP BY station, measure"""
