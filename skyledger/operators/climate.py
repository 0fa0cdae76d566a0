"""Climate statistics over the daily table.

Per-station time series are first deduplicated to one row per day. This bounds each window
partition by the number of calendar days, regardless of how often a station was reprocessed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.conditions import condition_label
from skyledger.operators import days
from skyledger.operators.cards import LAST_INCOMPLETE_YEAR
from skyledger.schemas import STATION_DAY

MIN_DAYS_IN_USABLE_YEAR = 300

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Aggregate by station and month, including the year-over-year change in mean temperature."""
    deduplicated_df = days.deduplicate_station_days(
        daily, ["temperature", "gust", "total_precipitation", "total_snow"]
    )
    by_month = deduplicated_df.groupBy(
        "station", F.year("date").alias("year"), F.month("date").alias("month")
    )
    summary_df = by_month.agg(
        F.count("*").alias("n_days"),
        F.avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.sum("total_precipitation").alias("total_precipitation"),
        F.sum("total_snow").alias("total_snow"),
        F.max("gust").alias("max_gust"),
        F.count_if(F.col("total_precipitation") > 0).alias("wet_days"),
    )
    prior_year_window = (
        Window.partitionBy("station", "month").orderBy("year").rangeBetween(-1, -1)
    )
    yoy_change = F.col("mean_temperature") - F.first("mean_temperature").over(
        prior_year_window
    )
    return summary_df.withColumn("year_change", yoy_change)


def temperature_anomalies(daily: DataFrame) -> DataFrame:
    """Compute each day's deviation from the station's monthly normal, and a 7-day rolling mean."""
    week_window = (
        Window.partitionBy("station").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )
    # Apply the weekly window first so that the monthly window can reuse its shuffle by station.
    rolling_df = days.daily_temperatures(daily).withColumns(
        {
            "week_mean": F.avg("temperature").over(week_window),
            "week_days": F.count("*").over(week_window).cast("int"),
        }
    )
    monthly_normal = F.avg("temperature").over(
        Window.partitionBy("station", F.month("date"))
    )
    return rolling_df.withColumn("normal", monthly_normal).select(
        *STATION_DAY,
        "temperature",
        "normal",
        (F.col("temperature") - F.col("normal")).alias("anomaly"),
        "week_mean",
        "week_days",
    )


def record_breaking_days(daily: DataFrame) -> DataFrame:
    """Return the days that set a station's record low or high, along with the previous record."""
    temperature = F.col("temperature")
    preceding_window = Window.partitionBy("station").orderBy("date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    record_struct = F.struct("temperature", "date")
    running_records_df = days.daily_temperatures(daily).withColumns(
        {
            "low": F.min(record_struct).over(preceding_window),
            "high": F.max_by(
                record_struct, F.struct(temperature, -F.unix_date("date"))
            ).over(preceding_window),
        }
    )
    is_record_low = temperature < F.col("low.temperature")
    is_record_high = temperature > F.col("high.temperature")
    previous_record = F.when(is_record_low, F.col("low")).otherwise(F.col("high"))
    return running_records_df.where(is_record_low | is_record_high).select(
        *STATION_DAY,
        F.when(is_record_low, "low").otherwise("high").alias("kind"),
        "temperature",
        previous_record["temperature"].alias("previous_record"),
        previous_record["date"].alias("previous_date"),
    )


def condition_streaks(daily: DataFrame) -> DataFrame:
    """Count streaks of consecutive days per station and condition, and find the longest."""
    labelled_df = days.deduplicate_station_days(daily, ["forecast_desc"]).select(
        *STATION_DAY, condition_label(F.col("forecast_desc")).alias("forecast")
    )
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its ID.
    row_number = F.row_number().over(
        Window.partitionBy("station", "forecast").orderBy("date")
    )
    streaks_df = (
        labelled_df.withColumn("spell", F.unix_date("date") - row_number)
        .groupBy("station", "forecast", "spell")
        .agg(F.count("*").cast("int").alias("n_days"), F.min("date").alias("start"))
    )
    return streaks_df.groupBy("station", "forecast").agg(
        F.count("*").alias("n_spells"),
        F.max("n_days").alias("longest_days"),
        F.min_by("start", F.struct(-F.col("n_days"), "start")).alias("longest_start"),
    )


def warming_trend(
    daily: DataFrame, after_year: int = LAST_INCOMPLETE_YEAR
) -> DataFrame:
    """Fit a least squares slope to each station's yearly means, using nearly complete years."""
    usable_years_df = (
        days.daily_temperatures(daily)
        .groupBy("station", F.year("date").alias("year"))
        .agg(F.avg("temperature").alias("mean"), F.count("*").alias("n_days"))
        .where(
            (F.col("year") > after_year) & (F.col("n_days") >= MIN_DAYS_IN_USABLE_YEAR)
        )
    )
    trends_df = usable_years_df.groupBy("station").agg(
        F.count("*").cast("int").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("mean").alias("mean_temperature"),
        (F.regr_slope("mean", "year") * 10).alias("degrees_per_decade"),
    )
    return trends_df.where(F.col("n_years") >= 2)


def yearly_quantiles(daily: DataFrame) -> DataFrame:
    """Estimate yearly temperature quantiles across all stations, using mergeable sketches."""
    valid_df = days.filter_valid_dates(daily.where(F.col("temperature").isNotNull()))
    quantiles = F.percentile_approx(
        "temperature", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return valid_df.groupBy(F.year("date").alias("year")).agg(
        F.count("*").alias("n_values"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )
