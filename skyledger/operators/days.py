"""Date filtering and deduplication for daily rows.

`date` may be a string, as written by legacy jobs, or a date, and the daily table's partition
columns may be absent. Each filter is built to allow predicate pushdown and partition pruning
for the given schema.
"""

import datetime
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions.dates import parse_day
from skyledger.schemas import MEASURES, STATION_DAY, TEXT

# Days 1 to 28 are valid in any month, so most rows can be validated without parsing.
ALWAYS_VALID_DATE_PATTERN = (
    r"\A[12][0-9]{3}(-?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|1[0-9]|2[0-8])\z"
)
# Maximum date ranges pushed down to a scan. Excess ranges are merged, reading a few extra rows.
MAX_PUSHDOWN_RANGES = 6

DateRange = tuple[datetime.date, datetime.date]


def has_string_dates(df: DataFrame) -> bool:
    """Return whether `date` is a string column."""
    return df.schema["date"].dataType == TEXT


def parse_row_date(df: DataFrame) -> Column:
    """Return `date` as a date column, with null for invalid values."""
    return parse_day(F.col("date")) if has_string_dates(df) else F.col("date")


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Return the rows with a valid date, with `date` converted to the date type."""
    if has_string_dates(df):
        df = frames.with_column_evaluated_once(df, "date", parse_row_date(df))
    return df.where(F.col("date").isNotNull())


def undated(df: DataFrame) -> DataFrame:
    """Return the rows that `filter_valid_dates` drops, unchanged."""
    if has_string_dates(df):
        df = df.where(
            F.isnull("date") | ~F.col("date").rlike(ALWAYS_VALID_DATE_PATTERN)
        )
    return (
        frames.with_column_evaluated_once(df, "_day", parse_row_date(df))
        .where(F.isnull("_day"))
        .drop("_day")
    )


def _has_month_columns(df: DataFrame) -> bool:
    return {"year", "month"} <= set(df.columns)


def _prune_month_partitions(
    df: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    if not _has_month_columns(df):
        return df
    month_index = F.col("year") * 12 + F.col("month")
    return df.where(
        month_index.between(
            start_date.year * 12 + start_date.month, end_date.year * 12 + end_date.month
        )
    )


def filter_on_day(df: DataFrame, day: datetime.date) -> DataFrame:
    """Return the rows for `day`, with `date` set to that day. No dates are parsed."""
    iso_date = day.isoformat()
    date_values = (
        [iso_date, iso_date.replace("-", "")] if has_string_dates(df) else [day]
    )
    matched_df = _prune_month_partitions(df, day, day).where(
        F.col("date").isin(date_values)
    )
    return matched_df.withColumn("date", F.lit(day))


def _date_range_prefilter(
    df: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> Column:
    date = F.col("date")
    if not has_string_dates(df):
        return date.between(start_date, end_date)
    # Both date formats sort chronologically, so string comparisons avoid parsing most rows.
    start_iso = start_date.isoformat()
    end_iso = end_date.isoformat()
    in_compact_range = date.between(
        start_iso.replace("-", ""), end_iso.replace("-", "")
    )
    return in_compact_range | (date.between(start_iso, end_iso) & date.contains("-"))


def between(
    df: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return the rows from `start_date` to `end_date` inclusive, with `date` parsed."""
    prefiltered_df = _prune_month_partitions(df, start_date, end_date).where(
        _date_range_prefilter(df, start_date, end_date)
    )
    return filter_valid_dates(prefiltered_df).where(
        F.col("date").between(start_date, end_date)
    )


def filter_since(df: DataFrame, start_date: datetime.date) -> DataFrame:
    """Return the rows on or after `start_date`, with `date` parsed."""
    return between(df, start_date, datetime.date.max)


def _coalesce_ranges(date_ranges: list[DateRange]) -> list[DateRange]:
    """Merge sorted ranges into at most `MAX_PUSHDOWN_RANGES`, preserving the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(date_ranges)),
        key=lambda i: date_ranges[i - 1][1] - date_ranges[i][0],
    )
    boundaries = [
        0,
        *sorted(indices_by_gap[: MAX_PUSHDOWN_RANGES - 1]),
        len(date_ranges),
    ]
    return [
        (date_ranges[start][0], date_ranges[end - 1][1])
        for start, end in pairwise(boundaries)
    ]


def prune_to_days(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Return the rows for every `date` in `dates_df`, and possibly others, with `date` parsed.

    One date range per month is collected eagerly so that the scan can skip all other partitions
    and row groups. The collected data is bounded by the number of calendar months.
    """
    by_month = dates_df.where(F.year("date").between(1, 9999)).groupBy(
        F.trunc("date", "month")
    )
    date_ranges = sorted(
        row[1:] for row in by_month.agg(F.min("date"), F.max("date")).collect()
    )
    if not date_ranges:
        return filter_valid_dates(df).limit(0)
    if _has_month_columns(df):
        month_indices = ", ".join(
            str(start_date.year * 12 + start_date.month)
            for start_date, _ in date_ranges
        )
        df = df.where(f"year * 12 + month IN ({month_indices})")
    predicates = [
        _date_range_prefilter(df, *date_range)
        for date_range in _coalesce_ranges(date_ranges)
    ]
    return filter_valid_dates(df.where(reduce(or_, predicates)))


def _file_version_columns(df: DataFrame) -> list[str]:
    return ["file_id"] if "file_id" in df.columns else []


def row_version_columns(df: DataFrame, measures: Sequence[str] = MEASURES) -> list[str]:
    """Return the ordering columns for station-day deduplication, which keeps the greatest row.

    These are `file_id`, if present, followed by the measures in table order. Columns after the
    last of `measures` cannot affect the values selected for `measures`, so they are omitted.
    """
    last_measure_index = max(MEASURES.index(name) for name in measures)
    return [*_file_version_columns(df), *MEASURES[: last_measure_index + 1]]


def deduplicate_station_days(
    daily_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the `measures` of the latest row per station-day; see `row_version_columns`."""
    latest_df = frames.latest_per_key(
        filter_valid_dates(daily_df),
        STATION_DAY,
        row_version_columns(daily_df, measures),
    )
    return latest_df.select(*STATION_DAY, *measures)


def daily_temperatures(daily_df: DataFrame) -> DataFrame:
    """Return one non-null temperature per station-day, by latest file and then highest value."""
    return deduplicate_station_days(
        daily_df.where(F.col("temperature").isNotNull()), ["temperature"]
    )
