"""Roll raw daily documents up to one row per station and day.

Each document is first pre-aggregated, within its own row, to one small summary per day it contains.
Only summaries are shuffled: once to keep each request's latest document, and once to merge the
documents that share a day. Individual readings are never shuffled.

The formulas match those used to build the stored history, including their biases: most missing
values count as 0, the UV label is an alphabetical maximum and wind direction a plain maximum.
`readings.corrected_rollup` avoids these.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions import arrays
from skyledger.functions.conditions import condition_label
from skyledger.functions.dates import parse_day
from skyledger.functions.numbers import nearest_int, two_places
from skyledger.schemas import DOCUMENT_KEY, DOCUMENT_VERSION, MEASURES, STATION_DAY

Finalizer = Callable[[Column], Column]


class Formula(NamedTuple):
    """A two-phase aggregation that computes a measure from one `field` of the readings.

    `summarize` takes the field's values for one document and day, and the index of the earliest
    reading, and returns a partial aggregate. `merge` combines the partials into the measure.
    """

    field: str
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column], Column]


def _float_sum(values: Column, _: Column) -> Column:
    return arrays.present_sum(values.cast("array<float>"))


def _non_null_mean(field: str) -> Formula:
    return Formula(
        field,
        lambda values, _: F.struct(
            arrays.present_sum(values).alias("total"),
            arrays.count_non_null(values).alias("n"),
        ),
        lambda partial: nearest_int(
            F.try_divide(F.sum(partial["total"]), F.sum(partial["n"]))
        ),
    )


def _zero_filled_mean(field: str, finalize: Finalizer = two_places) -> Formula:
    return Formula(
        field,
        _float_sum,
        lambda partial: finalize(F.sum(partial) / F.sum("n_readings")),
    )


def _sum(field: str) -> Formula:
    return Formula(field, _float_sum, lambda partial: two_places(F.sum(partial)))


def _zero_filled_max(field: str, finalize: Finalizer = lambda value: value) -> Formula:
    return Formula(
        field,
        lambda values, _: arrays.zero_filled_max(values).cast("float"),
        lambda partial: finalize(F.max(partial)),
    )


def _max(field: str, finalize: Finalizer = lambda value: value) -> Formula:
    return Formula(
        field,
        lambda values, _: F.array_max(values),
        lambda partial: finalize(F.max(partial)),
    )


def _earliest(field: str) -> Formula:
    def merge(partial: Column) -> Column:
        first_time = F.col("first_time")
        return F.min_by(
            partial,
            F.struct(first_time.isNull(), first_time, "doc_id", "first_position"),
        )

    return Formula(field, F.get, merge)


FORMULAS = {
    "temperature": _non_null_mean("temp"),
    "forecast_desc": _earliest("wx_phrase"),
    "dew_point": _zero_filled_mean("dewPt"),
    "heat_index": _zero_filled_mean("heat_index"),
    "relative_humidity": _zero_filled_mean("rh"),
    "pressure": _zero_filled_mean("pressure"),
    "visibility": _zero_filled_mean("vis"),
    "wind_chill": _zero_filled_mean("wc"),
    "wind_direction": _max("wdir", lambda degrees: degrees.try_cast("int")),
    "wind_direction_cardinal": _earliest("wdir_cardinal"),
    "gust": _zero_filled_max("gust"),
    "wind_speed": _zero_filled_mean("wspd"),
    "total_precipitation": _sum("precip_total"),
    "total_snow": _sum("snow_hrly"),
    "uv": _max("uv_desc"),
    "uv_index": _zero_filled_max("uv_index", two_places),
    "feels_like": _zero_filled_mean("feels_like", nearest_int),
}


def _summarize_day(
    date_str: Column, readings: Column, formulas: dict[str, Formula]
) -> Column:
    def build_summary(earliest_index: Column) -> Column:
        return F.struct(
            parse_day(date_str).alias("date"),
            F.array_size(readings).alias("n_readings"),
            F.get(readings, earliest_index)["valid_time_gmt"]
            .try_cast("bigint")
            .alias("first_time"),
            F.get(readings, earliest_index)["position"].alias("first_position"),
            *[
                formula.summarize(readings[formula.field], earliest_index).alias(name)
                for name, formula in formulas.items()
            ],
        )

    timestamps = readings["valid_time_gmt"]
    earliest_position = F.coalesce(
        F.array_position(timestamps, F.array_min(timestamps)), F.lit(1)
    )
    return arrays.let((earliest_position - 1).cast("int"), build_summary)


def _summarize_by_day(readings: Column, formulas: dict[str, Formula]) -> Column:
    def summarize(date_str: Column) -> Column:
        day_readings = F.filter(readings, lambda reading: reading["date"] == date_str)
        return arrays.let(
            day_readings,
            lambda bound_readings: _summarize_day(date_str, bound_readings, formulas),
        )

    summaries = F.transform(F.array_distinct(readings["date"]), summarize)
    return F.coalesce(
        F.filter(summaries, lambda summary: summary["date"].isNotNull()), F.array()
    )


def summarize_documents(
    documents: DataFrame, measures: Sequence[str] = MEASURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate each document into a `days` array with one summary per valid date string.

    The document's key and version columns, and any columns in `keep`, are passed through.
    """
    formulas = {name: FORMULAS[name] for name in measures}
    fields = [
        "date",
        "valid_time_gmt",
        *(formula.field for formula in formulas.values()),
    ]
    # Zip only the required fields, rather than passing whole readings, to allow schema pruning.
    readings = F.arrays_zip(
        F.transform("observations.date", lambda _, index: index).alias("position"),
        *[F.col("observations")[field].alias(field) for field in fields],
    )
    day_summaries = arrays.let(
        readings, lambda bound_readings: _summarize_by_day(bound_readings, formulas)
    )
    return documents.select(
        *DOCUMENT_KEY, *DOCUMENT_VERSION, *keep, day_summaries.alias("days")
    )


def get_current_day_summaries(summaries: DataFrame) -> DataFrame:
    """Return one row per day summary in each request's latest document."""
    latest = frames.latest_per_key(summaries, DOCUMENT_KEY, DOCUMENT_VERSION)
    return latest.select("station", "doc_id", F.inline("days"))


def merge_day_summaries(day_summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge summaries to one row per station-day, with measures, `n_readings` and `extra_aggs`."""
    measures = [name for name in MEASURES if name in day_summaries.columns]
    return day_summaries.groupBy(*STATION_DAY).agg(
        *[FORMULAS[name].merge(F.col(name)).alias(name) for name in measures],
        F.sum("n_readings").alias("n_readings"),
        *extra_aggs,
    )


def daily_rollup(documents: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Aggregate the latest document per station and request date to one row per station and day.

    Readings are grouped by their own `date`, regardless of the document's request date, and are
    dropped if that date is invalid. Duplicate readings are all counted.
    """
    return merge_day_summaries(
        get_current_day_summaries(summarize_documents(documents, measures))
    )


def count_network_conditions(documents: DataFrame) -> DataFrame:
    """Count station-days and distinct stations per weather condition, most frequent first."""
    daily_conditions = daily_rollup(documents, ["forecast_desc"])
    return (
        daily_conditions.groupBy(
            condition_label(F.col("forecast_desc")).alias("forecast")
        )
        .agg(
            F.count("*").alias("forecast_count"),
            F.count_distinct("station").alias("n_stations"),
        )
        .orderBy(F.desc("forecast_count"), "forecast")
    )
