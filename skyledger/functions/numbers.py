"""Rounding and casting conventions of the daily table. Halves round away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nearest_int(value: Column) -> Column:
    """Round to a 32-bit integer, or null if out of range, so a faulty sensor can't fail a job."""
    return F.round(value).try_cast("int")


def two_places(value: Column) -> Column:
    """Round to two decimal places and cast to a 32-bit float."""
    return F.round(value.cast("double"), 2).cast("float")


def float_or_zero(value: Column) -> Column:
    """Cast to a 32-bit float, replacing null with 0."""
    return F.coalesce(value, F.lit(0.0)).cast("float")


def float_to_shortest_double(value: Column) -> Column:
    """Widen a float to a double via its shortest decimal representation: 29.92, not 29.920000076."""

    def round_to_precision(precision: Column) -> Column:
        pattern = F.concat(F.lit("%."), precision, F.lit("g"))
        return F.printf(pattern, value.cast("double")).cast("double")

    # Java may emit an extra digit in scientific notation, so search for the shortest round trip there.
    candidates = F.transform(F.sequence(F.lit(1), F.lit(9)), round_to_precision)
    shortest = F.get(
        F.filter(candidates, lambda candidate: candidate.cast("float") == value), 0
    )
    is_plain_notation = (value == 0) | F.abs(value).between(1e-3, 1e6)
    return F.when(is_plain_notation, value.cast("string").cast("double")).when(
        ~is_plain_notation, shortest
    )
