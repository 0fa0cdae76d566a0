"""Parse and format dates in the two formats used by stored data: yyyyMMdd and yyyy-MM-dd.

Nothing here depends on the session's time zone or its date-parser settings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse_date_digits(digits: Column) -> Column:
    # Nearly every job parses a date per row, and arithmetic is several times faster than a format
    # pattern. The leading 1 makes the cast reject signs, and leaves padded input a digit short.
    number = F.concat(F.lit("1"), digits).try_cast("int") - 100_000_000
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    candidate = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    return F.when(
        (year >= 1) & month.between(1, 12),
        F.when(F.dayofmonth(candidate) == day, candidate),
    )


def parse_compact_day(text: Column) -> Column:
    """Parse a date strictly as yyyyMMdd. Return null if invalid."""
    return _parse_date_digits(F.when(F.octet_length(text) == 8, text))


def parse_day(text: Column) -> Column:
    """Parse a date strictly as yyyyMMdd or yyyy-MM-dd. Return null if invalid."""
    byte_length = F.octet_length(text)
    is_dashed = (
        (byte_length == 10) & (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-")
    )
    return _parse_date_digits(
        F.when(byte_length == 8, text).when(is_dashed, F.replace(text, F.lit("-")))
    )


def format_compact_date(date: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return F.replace(date.cast("string"), F.lit("-"))


def dashed_text(text: Column) -> Column:
    """Reformat yyyyMMdd as yyyy-MM-dd without validating it. An empty string returns null."""
    parts = text.substr(1, 4), text.substr(5, 2), F.substr(text, F.lit(7))
    already_dashed = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(already_dashed, text).when(text != "", F.concat_ws("-", *parts))


def date_partition_path(date: Column) -> Column:
    """A day as a relative folder such as year=2025/month=03/day=07."""
    text = date.cast("string")
    year = text.substr(1, 4)
    month = text.substr(6, 2)
    day_of_month = text.substr(9, 2)
    return F.concat(
        F.lit("year="), year, F.lit("/month="), month, F.lit("/day="), day_of_month
    )


def epoch_to_utc(epoch_offset: Column, unit: str) -> Column:
    """Convert a Unix epoch offset in the given unit, such as SECOND, to a UTC timestamp."""
    return F.timestamp_add(
        unit, epoch_offset, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def zero_pad(number: Column) -> Column:
    """Zero-pad an hour, month or day of the month to two digits."""
    return F.lpad(number.cast("string"), 2, "0")


def date_range(start: Column, end: Column) -> Column:
    """Return the array of dates from `start` to `end` inclusive, or null if `start` is later."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end))
    return F.when(
        start <= end,
        F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day)),
    )
