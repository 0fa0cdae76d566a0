"""Queries for the 18 dashboard cards, each computed across all stations.

Cards do not deduplicate their input: a day that is stored twice is shown or counted twice.
"""

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions.conditions import condition_label, condition_with_icon
from skyledger.operators import days
from skyledger.schemas import MEASURES

ONE_DAY = datetime.timedelta(days=1)

# Temperature gauge bounds, in degrees Fahrenheit.
GAUGE_MIN = -20
GAUGE_MAX = 100
RECORD_GAUGE_MAX = 120

# Data up to and including this year is too sparse for the temperature chart.
LAST_INCOMPLETE_YEAR = 1948

YEARLY_TEMPERATURES = ("temperature", "heat_index", "wind_chill", "feels_like")
YEARLY_METRICS = (
    "dew_point",
    "relative_humidity",
    "pressure",
    "gust",
    "wind_speed",
    "total_precipitation",
    "total_snow",
    "uv_index",
)


def past_week_start(today: datetime.date) -> datetime.date:
    """Return the start date of the seven-day period ending today."""
    return today - 6 * ONE_DAY


def past_month_start(today: datetime.date) -> datetime.date:
    """Return the date one month before tomorrow, clamped to the last day of that month."""
    tomorrow = today + ONE_DAY
    end_of_last_month = tomorrow.replace(day=1) - ONE_DAY
    return end_of_last_month.replace(day=min(tomorrow.day, end_of_last_month.day))


def day_weather(daily: DataFrame, day: datetime.date) -> DataFrame:
    """Return the measures for `day`, with the raw weather phrase."""
    return days.filter_on_day(daily, day).select("station", *MEASURES)


def day_summary(daily: DataFrame, day: datetime.date) -> DataFrame:
    """Return the measures for `day`, replacing the weather phrase with a label and icon."""
    label = condition_with_icon(F.col("forecast_desc"))
    return day_weather(daily, day).withColumn("forecast_desc", label)


def humidity_dial(daily: DataFrame, day: datetime.date) -> DataFrame:
    """Return the day's humidity and its remainder to 100 as two labelled rows."""
    humidity = F.col("relative_humidity").cast("double")
    slices = {"Humidity": humidity, "Remaining": 100 - humidity}
    return frames.unpivot_columns(
        days.filter_on_day(daily, day), ["station"], "label", slices
    )


def mixed_humidity_dial(daily: DataFrame, today: datetime.date) -> DataFrame:
    """Combine yesterday's humidity with today's remainder, matching the legacy "today" card.

    The slices may not sum to 100. Use `humidity_dial(daily, today)` for consistent values.
    """
    humidity_df = humidity_dial(daily, today - ONE_DAY).where(
        F.col("label") == "Humidity"
    )
    return humidity_df.union(
        humidity_dial(daily, today).where(F.col("label") == "Remaining")
    )


def rain_and_snow(daily: DataFrame, day: datetime.date) -> DataFrame:
    """Return the day's precipitation and snow totals as two labelled rows."""
    totals = {"Rain": F.col("total_precipitation"), "Snow": F.col("total_snow")}
    return frames.unpivot_columns(
        days.filter_on_day(daily, day), ["station"], "metric", totals
    )


def _build_gauge(df: DataFrame, lower_bound: Column, upper_bound: int) -> DataFrame:
    temperature = F.col("temperature")
    return df.select(
        "station",
        temperature.alias("current_temp"),
        F.try_subtract(F.lit(upper_bound), temperature).alias("remaining"),
        F.try_subtract(temperature, lower_bound).alias("adjusted_temp"),
        lower_bound.alias("min_temp"),
    )


def temperature_gauge(daily: DataFrame, day: datetime.date) -> DataFrame:
    """Build the day's fixed-range temperature gauge. Out-of-range values are not clamped."""
    return _build_gauge(days.filter_on_day(daily, day), F.lit(GAUGE_MIN), GAUGE_MAX)


def record_gauge(daily: DataFrame, day: datetime.date) -> DataFrame:
    """Build the day's temperature gauge, using each station's record low as the lower bound."""
    record_lows_df = daily.groupBy("station").agg(F.min("temperature").alias("record"))
    joined_df = frames.join_lookup(
        days.filter_on_day(daily, day), record_lows_df, ["station"], "inner"
    )
    return _build_gauge(joined_df, F.col("record"), RECORD_GAUGE_MAX)


def yearly_means(daily: DataFrame) -> DataFrame:
    """Pre-aggregate the measures of both yearly cards by station and year, dated 1 January.

    Those cards return the same results from this output as from the daily rows.
    """
    by_year = days.filter_valid_dates(daily).groupBy(
        "station", F.trunc("date", "year").alias("date")
    )
    return by_year.agg(
        *[F.avg(name).alias(name) for name in (*YEARLY_TEMPERATURES, *YEARLY_METRICS)]
    )


def _build_yearly_card(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    by_year = df.groupBy("station", F.year("date").alias("year"))
    return by_year.agg(*[F.avg(name).alias(name) for name in measures]).orderBy(
        "station", "year"
    )


def yearly_temperatures(
    daily: DataFrame, after_year: int = LAST_INCOMPLETE_YEAR
) -> DataFrame:
    """Return the yearly means of the four temperature measures."""
    return _build_yearly_card(
        days.filter_valid_dates(daily).where(F.year("date") > after_year),
        YEARLY_TEMPERATURES,
    )


def yearly_metrics(daily: DataFrame) -> DataFrame:
    """Return yearly means of `YEARLY_METRICS`. Precipitation and snow are averaged, not summed."""
    return _build_yearly_card(days.filter_valid_dates(daily), YEARLY_METRICS)


def condition_counts(daily: DataFrame, since: datetime.date | None = None) -> DataFrame:
    """Count rows per station and condition, most frequent first, optionally from `since` onward."""
    filtered_df = daily if since is None else days.filter_since(daily, since)
    return (
        filtered_df.groupBy(
            "station", condition_label(F.col("forecast_desc")).alias("forecast")
        )
        .agg(F.count("*").alias("forecast_count"))
        .orderBy("station", F.desc("forecast_count"), "forecast")
    )


def to_condition_increments(daily: DataFrame, *extra_columns: Column) -> DataFrame:
    """Map each batch or streaming row to a count `n` = 1 keyed by `station`, `forecast`, `day`."""
    label = condition_label(F.col("forecast_desc")).alias("forecast")
    day = days.parse_row_date(daily).alias("day")
    return daily.select("station", label, day, F.lit(1).alias("n"), *extra_columns)


def merge_condition_counts(
    counts_df: DataFrame, today: datetime.date, *extra_keys: str
) -> DataFrame:
    """Sum partial counts. Days before the past month collapse to null to keep the result small."""
    recent_day = F.when(F.col("day") >= past_month_start(today), F.col("day")).alias(
        "day"
    )
    merged_df = counts_df.groupBy("station", "forecast", recent_day, *extra_keys).agg(
        F.sum("n").alias("n")
    )
    return merged_df.where(F.col("n") != 0)


def condition_totals(counts_df: DataFrame, today: datetime.date) -> DataFrame:
    """Return the all-time, past-month and past-week counts per station and condition."""

    def count_since(start_date: datetime.date) -> Column:
        return F.sum(F.when(F.col("day") >= start_date, F.col("n")).otherwise(0))

    return counts_df.groupBy("station", "forecast").agg(
        F.sum("n").alias("all_time"),
        count_since(past_month_start(today)).alias("past_month"),
        count_since(past_week_start(today)).alias("past_week"),
    )


def humidity_vs_pressure(daily: DataFrame) -> DataFrame:
    """Return scatter plot points, excluding the zeros that represent missing values."""
    valid_df = daily.where((F.col("relative_humidity") > 0) & (F.col("pressure") > 0))
    return valid_df.select(
        "station", F.col("relative_humidity").alias("humidity"), "pressure"
    )


def temperature_vs_uv(daily: DataFrame) -> DataFrame:
    """Return scatter plot points for all rows, including nulls and invalid UV values."""
    return daily.select("station", "temperature", F.col("uv_index").alias("uv"))


def wind_speed_vs_chill(daily: DataFrame) -> DataFrame:
    """Return scatter plot points for rows with a positive wind speed."""
    return daily.where(F.col("wind_speed") > 0).select(
        "station", "wind_chill", "wind_speed"
    )


CardBuilder = Callable[[DataFrame, datetime.date], DataFrame]

# Cards that only need rows from `past_month_start(today)` onward.
RECENT_CARDS: dict[str, CardBuilder] = {
    "today_raw": day_weather,
    "today_summary": day_summary,
    "today_humidity": mixed_humidity_dial,
    "today_temp_gauge": temperature_gauge,
    "today_rain_snow": rain_and_snow,
    "yesterday_summary": lambda daily, today: day_summary(daily, today - ONE_DAY),
    "yesterday_humidity": lambda daily, today: humidity_dial(daily, today - ONE_DAY),
    "yesterday_temp_gauge": lambda daily, today: temperature_gauge(
        daily, today - ONE_DAY
    ),
    "yesterday_rain_snow": lambda daily, today: rain_and_snow(daily, today - ONE_DAY),
    "conditions_past_week": lambda daily, today: condition_counts(
        daily, past_week_start(today)
    ),
    "conditions_past_month": lambda daily, today: condition_counts(
        daily, past_month_start(today)
    ),
}

# Cards that need a full table scan.
HISTORY_CARDS: dict[str, CardBuilder] = {
    "today_temp_vs_record": record_gauge,
    "yearly_temperatures": lambda daily, _: yearly_temperatures(daily),
    "yearly_metrics": lambda daily, _: yearly_metrics(daily),
    "conditions_all_time": lambda daily, _: condition_counts(daily),
    "humidity_vs_pressure": lambda daily, _: humidity_vs_pressure(daily),
    "temperature_vs_uv": lambda daily, _: temperature_vs_uv(daily),
    "wind_speed_vs_chill": lambda daily, _: wind_speed_vs_chill(daily),
}
