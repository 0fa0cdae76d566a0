"""Queries for the individual dashboard cards and the full dashboard refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import cards
from skyledger.plans.dashboard import refresh_dashboard
from skyledger.queries import sql
from skyledger.queries.common import TODAY
from skyledger.sources import storage
from skyledger.sources.dataset import read_table

_TODAY_ROWS = "(SELECT * FROM daily_weather WHERE date IN ('20250330', '2025-03-30'))"
_YESTERDAY_ROWS = (
    "(SELECT * FROM daily_weather WHERE date IN ('20250329', '2025-03-29'))"
)


def _read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_weather")


def _summary_sql(relation: str) -> str:
    return f"""
    SELECT station, {sql.MEASURES} FROM (
        SELECT * REPLACE (CASE
            WHEN kind = 'Stormy' THEN 'Stormy ⛈'
            WHEN kind = 'Snowy' THEN 'Snowy ❄️'
            WHEN kind = 'Rainy' THEN 'Rainy 🌧'
            WHEN kind = 'Windy' THEN 'Windy 💨'
            WHEN kind = 'Cloudy' THEN 'Cloudy ☁️'
            WHEN upper(kind) LIKE '%FAIR%' THEN 'Fair ☀️'
            ELSE kind END AS forecast_desc)
        FROM (SELECT *, {sql.label("forecast_desc")} AS kind FROM {relation}))"""


def _humidity_sql(humidity_relation: str, remainder_relation: str) -> str:
    return f"""
    SELECT station, 'Humidity' AS label, relative_humidity::DOUBLE AS value FROM {humidity_relation}
    UNION ALL SELECT station, 'Remaining', 100 - relative_humidity::DOUBLE FROM {remainder_relation}"""


def _gauge_sql(relation: str) -> str:
    return f"""
    SELECT station, temperature AS current_temp, 100 - temperature AS remaining,
        temperature + 20 AS adjusted_temp, -20 AS min_temp
    FROM {relation}"""


def _rain_snow_sql(relation: str) -> str:
    return f"""
    SELECT station, unnest(['Rain', 'Snow']) AS metric,
        unnest([total_precipitation, total_snow]) AS value
    FROM {relation}"""


def _yearly_sql(measures: tuple[str, ...], after_year: int) -> str:
    avg_exprs = ", ".join(f"avg({name}) AS {name}" for name in measures)
    return f"""
    SELECT station, year(date)::INT AS year, {avg_exprs} FROM {sql.VALID_DATE_ROWS}
    WHERE year(date) > {after_year} GROUP BY ALL ORDER BY station, year"""


def _conditions_sql(relation: str) -> str:
    return f"""
    SELECT station, {sql.label("forecast_desc")} AS forecast, count(*) AS forecast_count
    FROM {relation} GROUP BY ALL ORDER BY station, forecast_count DESC, forecast"""


def today_raw(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return today's weather with the raw condition description."""
    return cards.day_weather(_read_daily(spark, data_dir), today)


TODAY_RAW_SQL = f"SELECT station, {sql.MEASURES} FROM {_TODAY_ROWS}"


def today_summary(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return today's weather with a condition label and icon."""
    return cards.day_summary(_read_daily(spark, data_dir), today)


TODAY_SUMMARY_SQL = _summary_sql(_TODAY_ROWS)


def yesterday_summary(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return yesterday's weather with a condition label and icon."""
    return cards.day_summary(_read_daily(spark, data_dir), today - cards.ONE_DAY)


YESTERDAY_SUMMARY_SQL = _summary_sql(_YESTERDAY_ROWS)


def today_humidity(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return dial values that pair yesterday's humidity with 100 minus today's humidity."""
    return cards.mixed_humidity_dial(_read_daily(spark, data_dir), today)


TODAY_HUMIDITY_SQL = _humidity_sql(_YESTERDAY_ROWS, _TODAY_ROWS)


def yesterday_humidity(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return dial values for yesterday's humidity and 100 minus that humidity."""
    return cards.humidity_dial(_read_daily(spark, data_dir), today - cards.ONE_DAY)


YESTERDAY_HUMIDITY_SQL = _humidity_sql(_YESTERDAY_ROWS, _YESTERDAY_ROWS)


def today_temp_gauge(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return today's temperature for the fixed-range gauge."""
    return cards.temperature_gauge(_read_daily(spark, data_dir), today)


TODAY_TEMP_GAUGE_SQL = _gauge_sql(_TODAY_ROWS)


def yesterday_temp_gauge(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return yesterday's temperature for the fixed-range gauge."""
    return cards.temperature_gauge(_read_daily(spark, data_dir), today - cards.ONE_DAY)


YESTERDAY_TEMP_GAUGE_SQL = _gauge_sql(_YESTERDAY_ROWS)


def today_temp_vs_record(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare today's temperature with the station's all-time low."""
    return cards.record_gauge(_read_daily(spark, data_dir), today)


TODAY_TEMP_VS_RECORD_SQL = f"""
    SELECT station, temperature AS current_temp, 120 - temperature AS remaining,
        temperature - min_temp AS adjusted_temp, min_temp
    FROM {_TODAY_ROWS}
    JOIN (SELECT station, min(temperature) AS min_temp FROM daily_weather GROUP BY station)
        USING (station)"""


def today_rain_snow(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return today's rain and snow totals."""
    return cards.rain_and_snow(_read_daily(spark, data_dir), today)


TODAY_RAIN_SNOW_SQL = _rain_snow_sql(_TODAY_ROWS)


def yesterday_rain_snow(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return yesterday's rain and snow totals."""
    return cards.rain_and_snow(_read_daily(spark, data_dir), today - cards.ONE_DAY)


YESTERDAY_RAIN_SNOW_SQL = _rain_snow_sql(_YESTERDAY_ROWS)


def yearly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly means of four temperature measures for the years after 1948."""
    return cards.yearly_temperatures(_read_daily(spark, data_dir))


YEARLY_TEMPERATURES_SQL = _yearly_sql(cards.YEARLY_TEMPERATURES, after_year=1948)


def yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly means of the eight measures in `cards.YEARLY_METRICS`."""
    return cards.yearly_metrics(_read_daily(spark, data_dir))


YEARLY_METRICS_SQL = _yearly_sql(cards.YEARLY_METRICS, after_year=0)


def conditions_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per station and weather condition over the full history."""
    return cards.condition_counts(_read_daily(spark, data_dir))


CONDITIONS_ALL_TIME_SQL = _conditions_sql("daily_weather")


def conditions_past_week(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count days per station and weather condition over the past week."""
    return cards.condition_counts(
        _read_daily(spark, data_dir), cards.past_week_start(today)
    )


CONDITIONS_PAST_WEEK_SQL = _conditions_sql(
    f"{sql.VALID_DATE_ROWS} WHERE date >= '2025-03-24'"
)


def conditions_past_month(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count days per station and weather condition over the past month."""
    return cards.condition_counts(
        _read_daily(spark, data_dir), cards.past_month_start(today)
    )


CONDITIONS_PAST_MONTH_SQL = _conditions_sql(
    f"{sql.VALID_DATE_ROWS} WHERE date >= '2025-02-28'"
)


def humidity_vs_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter points of humidity against pressure."""
    return cards.humidity_vs_pressure(_read_daily(spark, data_dir))


HUMIDITY_VS_PRESSURE_SQL = """
    SELECT station, relative_humidity AS humidity, pressure FROM daily_weather
    WHERE relative_humidity > 0 AND pressure > 0"""


def temperature_vs_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter points of temperature against UV index."""
    return cards.temperature_vs_uv(_read_daily(spark, data_dir))


TEMPERATURE_VS_UV_SQL = "SELECT station, temperature, uv_index AS uv FROM daily_weather"


def wind_speed_vs_chill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter points of wind chill against wind speed."""
    return cards.wind_speed_vs_chill(_read_daily(spark, data_dir))


WIND_SPEED_VS_CHILL_SQL = """
    SELECT station, wind_chill, wind_speed FROM daily_weather WHERE wind_speed > 0"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Materialize all 18 cards and return the row and station counts of each."""
    return refresh_dashboard(
        spark, _read_daily(spark, data_dir), storage.new_unique_path(spark), today
    )


_SQL_BY_CARD = {
    "today_raw": TODAY_RAW_SQL,
    "today_summary": TODAY_SUMMARY_SQL,
    "today_humidity": TODAY_HUMIDITY_SQL,
    "today_temp_gauge": TODAY_TEMP_GAUGE_SQL,
    "today_rain_snow": TODAY_RAIN_SNOW_SQL,
    "yesterday_summary": YESTERDAY_SUMMARY_SQL,
    "yesterday_humidity": YESTERDAY_HUMIDITY_SQL,
    "yesterday_temp_gauge": YESTERDAY_TEMP_GAUGE_SQL,
    "yesterday_rain_snow": YESTERDAY_RAIN_SNOW_SQL,
    "conditions_past_week": CONDITIONS_PAST_WEEK_SQL,
    "conditions_past_month": CONDITIONS_PAST_MONTH_SQL,
    "today_temp_vs_record": TODAY_TEMP_VS_RECORD_SQL,
    "yearly_temperatures": YEARLY_TEMPERATURES_SQL,
    "yearly_metrics": YEARLY_METRICS_SQL,
    "conditions_all_time": CONDITIONS_ALL_TIME_SQL,
    "humidity_vs_pressure": HUMIDITY_VS_PRESSURE_SQL,
    "temperature_vs_uv": TEMPERATURE_VS_UV_SQL,
    "wind_speed_vs_chill": WIND_SPEED_VS_CHILL_SQL,
}
DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT '{card}' AS card, count(*) AS n_rows, count(DISTINCT station) AS n_stations
    FROM ({statement})"""
    for card, statement in _SQL_BY_CARD.items()
)
