"""Per-row aggregates over array columns, which require no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def strict_sum(values: Column) -> Column:
    """Return the sum: null if any value is null, and 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def strict_mean(values: Column) -> Column:
    """Return the mean, or null if any value is null or the array is empty."""
    return F.try_divide(strict_sum(values), F.array_size(values))


def present_sum(values: Column) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    zero = F.lit(0.0)
    return F.aggregate(values, zero, lambda acc, x: acc + F.coalesce(x, zero))


def count_non_null(values: Column) -> Column:
    """Count the non-null values."""
    return F.array_size(F.array_compact(values))


def present_mean(values: Column) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return F.try_divide(present_sum(values), count_non_null(values))


def zero_filled_mean(values: Column) -> Column:
    """Return the mean, treating nulls as 0."""
    return F.try_divide(present_sum(values), F.array_size(values))


def zero_filled_max(values: Column) -> Column:
    """Return the maximum, treating nulls as 0."""
    return F.array_max(F.transform(values, lambda value: F.coalesce(value, F.lit(0.0))))


def whole_number_sum(values: Column) -> Column:
    """Return the sum of the values with no fractional part, or 0 if there are none."""
    return strict_sum(F.filter(values, lambda value: value == F.rint(value)))


def most_frequent(texts: Column) -> Column:
    """Return the mode, counting null as a value. Ties go to the smallest string, nulls last."""

    def compute_mode(values: Column) -> Column:
        def sort_key(text: Column) -> Column:
            other_values = F.coalesce(
                F.array_remove(values, text), F.array_compact(values)
            )
            return F.struct(
                F.array_size(other_values), text.isNull(), text.alias("text")
            )

        return F.array_min(F.transform(F.array_distinct(values), sort_key))["text"]

    return let(texts, compute_mode)
