"""Transform monthly archives, which hold one array of readings (a day list) per day.

The aggregations differ from the daily rollup: any missing value makes a mean null, only whole
numbers are summed for visibility and precipitation, and text fields use the mode.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions import arrays
from skyledger.functions.dates import format_compact_date, parse_day
from skyledger.functions.numbers import float_or_zero, nearest_int, two_places
from skyledger.operators import days, rollup
from skyledger.schemas import FLOAT, INT, MEASURE_TYPES, MEASURES, STATION_DAY

ArrayAggregator = Callable[[Column], Column]

# Maps each measure to its source field in the readings and the aggregator applied to a day list.
FORMULAS: dict[str, tuple[str, ArrayAggregator]] = {
    "temperature": ("temp", arrays.strict_mean),
    "forecast_desc": ("wx_phrase", arrays.most_frequent),
    "dew_point": ("dewPt", arrays.strict_mean),
    "heat_index": ("heat_index", arrays.strict_mean),
    "relative_humidity": ("rh", arrays.strict_mean),
    "pressure": ("pressure", arrays.strict_mean),
    "visibility": ("vis", arrays.whole_number_sum),
    "wind_chill": ("wc", arrays.strict_mean),
    "wind_direction": ("wdir", arrays.strict_mean),
    "wind_direction_cardinal": ("wdir_cardinal", arrays.most_frequent),
    "gust": ("gust", arrays.present_mean),
    "wind_speed": ("wspd", arrays.strict_mean),
    "total_precipitation": ("precip_hrly", arrays.whole_number_sum),
    "total_snow": ("snow_hrly", arrays.strict_sum),
    "uv": ("uv_desc", arrays.most_frequent),
    "uv_index": ("uv_index", arrays.strict_mean),
    "feels_like": ("feels_like", arrays.strict_mean),
}

# Unrounded array versions of the daily formulas, for the measures where the rollups differ most.
DAILY_AGGREGATORS: dict[str, ArrayAggregator] = {
    "relative_humidity": arrays.zero_filled_mean,
    "pressure": arrays.zero_filled_mean,
    "visibility": arrays.zero_filled_mean,
    "gust": arrays.zero_filled_max,
    "uv_index": arrays.zero_filled_max,
    "total_precipitation": arrays.present_sum,
}

TEXT_FIELDS = ("wx_phrase", "uv_desc", "wdir_cardinal")
LIST_VERSION_COLUMNS = ("archive_id", "day_position")


def explode_day_lists(archives: DataFrame) -> DataFrame:
    """Return one row per non-empty day list, with its `readings` and 1-based `day_position`."""
    exploded_lists = F.posexplode("observations.observations").alias(
        "index", "readings"
    )
    return (
        archives.select("station", "archive_id", "month_start", exploded_lists)
        .where(F.array_size("readings") > 0)
        .withColumn("day_position", F.col("index") + 1)
        .drop("index")
    )


def _aggregate_measure(measure: str) -> Column:
    field, aggregator = FORMULAS[measure]
    return aggregator(F.col("readings")[field])


def _to_stored_value(measure: str) -> Column:
    value = _aggregate_measure(measure)
    data_type = MEASURE_TYPES[measure]
    if data_type == INT:
        return nearest_int(value)
    return two_places(float_or_zero(value)) if data_type == FLOAT else value


def historical_rollup(archives: DataFrame) -> DataFrame:
    """Aggregate each day list into a daily row, dated by its first reading, without a shuffle.

    Duplicate days are not removed. The output includes `n_readings`, `archive_id` and
    `day_position` in addition to the measures.
    """
    first_reading_date = parse_day(F.get("readings", 0)["date"])
    day_lists_df = frames.with_column_evaluated_once(
        explode_day_lists(archives), "date", first_reading_date
    )
    return day_lists_df.select(
        *STATION_DAY,
        *[_to_stored_value(measure).alias(measure) for measure in MEASURES],
        F.array_size("readings").cast("bigint").alias("n_readings"),
        *LIST_VERSION_COLUMNS,
    )


def build_timeline(documents_df: DataFrame, archives: DataFrame) -> DataFrame:
    """Merge the daily and historical rollups into one row per station-day, tagged by `source`.

    Daily documents take precedence, followed by the last day list of the latest archive.
    """
    daily_df = rollup.daily_rollup(documents_df).withColumn("is_daily", F.lit(True))
    historical_df = days.filter_valid_dates(historical_rollup(archives)).withColumn(
        "is_daily", F.lit(False)
    )
    combined_df = daily_df.unionByName(historical_df, allowMissingColumns=True)
    source = F.when(F.col("is_daily"), "daily").otherwise("historical").alias("source")
    latest_df = frames.latest_per_key(
        combined_df, STATION_DAY, ["is_daily", *LIST_VERSION_COLUMNS]
    )
    return latest_df.select(*STATION_DAY, source, "n_readings", *MEASURES)


def split_into_days(archives: DataFrame) -> DataFrame:
    """Build one daily document per station-day from the latest day list for that day.

    The first valid reading date in a list overwrites the date of all its readings. `landed_at`
    is set to the start of the month, so any later fetch supersedes the document.
    """
    reading_dates = F.transform(F.array_distinct("readings.date"), parse_day)
    day_lists_df = frames.with_column_evaluated_once(
        explode_day_lists(archives), "date", F.get(F.array_compact(reading_dates), 0)
    )
    payload = F.struct(*LIST_VERSION_COLUMNS, "month_start", "readings")
    latest_df = (
        days.filter_valid_dates(day_lists_df)
        .groupBy(*STATION_DAY)
        .agg(
            F.max_by(payload, F.struct(*LIST_VERSION_COLUMNS)).alias("list"),
            F.count("*").alias("n"),
        )
        .select(*STATION_DAY, "list.*", F.col("n").alias("n_versions"))
    )
    compact_date = format_compact_date(F.col("date"))
    dated_readings = F.transform(
        F.array_compact("readings"),
        lambda reading: reading.withField("date", compact_date),
    )
    return latest_df.select(
        F.xxhash64(*LIST_VERSION_COLUMNS).alias("doc_id"),
        "station",
        F.col("date").alias("request_date"),
        F.col("month_start").cast("timestamp_ntz").alias("landed_at"),
        *LIST_VERSION_COLUMNS,
        "n_versions",
        dated_readings.alias("observations"),
    )


def rank_by_frequency(archives: DataFrame) -> DataFrame:
    """Rank each station-day's weather phrases, UV labels and wind directions by reading count.

    Null is counted as a value. Ties are broken by value in ascending order, nulls last.
    """
    readings_df = explode_day_lists(archives).select(
        "station", F.explode("readings").alias("reading")
    )
    field_columns = [
        F.col("reading")[field].alias(field) for field in ("date", *TEXT_FIELDS)
    ]
    unpivoted_df = days.filter_valid_dates(
        readings_df.select("station", *field_columns)
    ).unpivot(list(STATION_DAY), list(TEXT_FIELDS), "field", "value")
    counts_df = unpivoted_df.groupBy(*STATION_DAY, "field", "value").agg(
        F.count("*").alias("n_readings")
    )
    rank_window = Window.partitionBy(*STATION_DAY, "field").orderBy(
        F.desc("n_readings"), F.asc_nulls_last("value")
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return counts_df.select(*STATION_DAY, "field", rank, "value", "n_readings")


def day_modes(archives: DataFrame) -> DataFrame:
    """Return the mode of each text measure per station-day, across all of its day lists."""
    modes_df = rank_by_frequency(archives).where(F.col("rank") == 1)
    return modes_df.groupBy(*STATION_DAY).agg(
        *[
            F.max(F.when(F.col("field") == field, F.col("value"))).alias(measure)
            for measure, (field, _) in FORMULAS.items()
            if field in TEXT_FIELDS
        ]
    )


def compare_formulas(archives: DataFrame) -> DataFrame:
    """Average the daily and historical formulas over the same day lists, by station and measure."""

    def build_comparison(measure: str) -> Column:
        daily_value = DAILY_AGGREGATORS[measure](
            F.col("readings")[rollup.FORMULAS[measure].field]
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("n_days"),
            F.avg(daily_value).alias("daily_mean"),
            F.avg(F.coalesce(_aggregate_measure(measure), F.lit(0.0))).alias(
                "historical_mean"
            ),
        )

    comparisons = F.array(*map(build_comparison, DAILY_AGGREGATORS)).alias(
        "comparisons"
    )
    per_station_df = explode_day_lists(archives).groupBy("station").agg(comparisons)
    return per_station_df.select("station", F.inline("comparisons"))
