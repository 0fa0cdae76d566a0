"""Queries for climate statistics and scatter cards across the whole station network."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, scatter
from skyledger.plans import climates
from skyledger.queries import sql
from skyledger.sources import storage
from skyledger.sources.dataset import read_table

_SCATTER_POINTS = """(
    SELECT station, chart, x::DOUBLE AS x, y::DOUBLE AS y
    FROM (
        SELECT station, 'humidity_vs_pressure' AS chart, relative_humidity AS x, pressure AS y
        FROM daily_weather WHERE relative_humidity > 0 AND pressure > 0
        UNION ALL SELECT station, 'temperature_vs_uv', uv_index, temperature FROM daily_weather
        UNION ALL SELECT station, 'wind_speed_vs_chill', wind_speed, wind_chill
        FROM daily_weather WHERE wind_speed > 0)
    WHERE x IS NOT NULL AND y IS NOT NULL)"""


def monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly aggregates per station, with the year-over-year temperature change."""
    return climate.monthly_summary(read_table(spark, data_dir, "daily_weather"))


MONTHLY_CLIMATE_SUMMARY_SQL = f"""
    WITH months AS (
        SELECT station, year(date)::INT AS year, month(date)::INT AS month, count(*) AS n_days,
            avg(temperature) AS mean_temperature, min(temperature) AS min_temperature,
            max(temperature) AS max_temperature, sum(total_precipitation) AS total_precipitation,
            sum(total_snow) AS total_snow, max(gust) AS max_gust,
            count(*) FILTER (total_precipitation > 0) AS wet_days
        FROM {sql.DEDUPLICATED_DAILY} GROUP BY ALL)
    SELECT months.*, months.mean_temperature - earlier.mean_temperature AS year_change
    FROM months LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM months) earlier
        USING (station, year, month)"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's deviation from the station's mean temperature for that calendar month."""
    return climate.temperature_anomalies(read_table(spark, data_dir, "daily_weather"))


TEMPERATURE_ANOMALIES_SQL = f"""
    SELECT station, date, temperature,
        avg(temperature) OVER (PARTITION BY station, month(date)) AS normal,
        temperature - normal AS anomaly, avg(temperature) OVER past_week AS week_mean,
        (count(*) OVER past_week)::INT AS week_days
    FROM {sql.DAY_TEMPERATURES}
    WINDOW past_week AS (PARTITION BY station ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)"""


def record_temperature_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a station set a new record low or high temperature."""
    return climate.record_breaking_days(read_table(spark, data_dir, "daily_weather"))


RECORD_TEMPERATURE_DAYS_SQL = f"""
    WITH known AS {sql.DAY_TEMPERATURES}
    SELECT station, date, kind, temperature, previous_record, previous_date
    FROM (
        SELECT *, min(temperature) OVER earlier AS low, max(temperature) OVER earlier AS high,
            if(temperature < low, 'low', 'high') AS kind,
            if(temperature < low, low, high) AS previous_record
        FROM known
        WINDOW earlier AS (
            PARTITION BY station ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    JOIN (
        SELECT station, temperature AS previous_record, min(date) AS previous_date
        FROM known GROUP BY ALL) USING (station, previous_record)
    WHERE temperature NOT BETWEEN low AND high"""


def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest streak of consecutive days per station and weather condition."""
    return climate.condition_streaks(read_table(spark, data_dir, "daily_weather"))


CONDITION_SPELLS_SQL = f"""
    WITH labelled AS (
        SELECT station, date, {sql.label("forecast_desc")} AS forecast FROM {sql.DEDUPLICATED_DAILY}),
    starts AS (
        SELECT * FROM labelled EXCEPT SELECT station, date + 1, forecast FROM labelled)
    SELECT station, forecast, count(*) AS n_spells, max(n_days)::INT AS longest_days,
        first(first_day ORDER BY n_days DESC, first_day) AS longest_start
    FROM (
        SELECT station, forecast, starts.date AS first_day, count(*) AS n_days
        FROM labelled ASOF JOIN starts USING (station, forecast, date) GROUP BY ALL)
    GROUP BY station, forecast"""


def yearly_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's linear temperature trend in degrees per decade."""
    return climate.warming_trend(read_table(spark, data_dir, "daily_weather"))


YEARLY_TEMPERATURE_TREND_SQL = f"""
    SELECT station, count(*)::INT AS n_years, min(year) AS first_year, max(year) AS last_year,
        avg(mean) AS mean_temperature, 10 * regr_slope(mean, year) AS degrees_per_decade
    FROM (
        SELECT station, year(date)::INT AS year, avg(temperature) AS mean
        FROM {sql.DAY_TEMPERATURES} WHERE year(date) > 1948 GROUP BY ALL HAVING count(*) >= 300)
    GROUP BY station HAVING count(*) >= 2"""


def yearly_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of daily temperature per year across all stations."""
    return climate.yearly_quantiles(read_table(spark, data_dir, "daily_weather"))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into five climate clusters and persist the centroids."""
    daily_df = read_table(spark, data_dir, "daily_weather")
    return climates.cluster_climates(daily_df, storage.new_unique_path(spark))


def scatter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation and linear fit of each station's three scatter cards."""
    return scatter.compute_correlations(read_table(spark, data_dir, "daily_weather"))


SCATTER_CORRELATIONS_SQL = f"""
    SELECT station, chart, count(*) AS n_points,
        if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
        if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
        if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
    FROM {_SCATTER_POINTS} GROUP BY station, chart"""


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the three scatter cards into 2D histograms across all stations."""
    return scatter.compute_density_grid(read_table(spark, data_dir, "daily_weather"))


SCATTER_DENSITY_SQL = f"""
    SELECT chart, floor(x)::BIGINT AS x_cell,
        floor(y * if(chart = 'humidity_vs_pressure', 8, 1))::BIGINT AS y_cell,
        count(*) AS n_points, count(DISTINCT station) AS n_stations
    FROM {_SCATTER_POINTS} GROUP BY ALL"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 200 rows per station."""
    return scatter.sample(read_table(spark, data_dir, "daily_weather"))
