"""Cast the string cells of a downloaded extract, and format daily rows for CSV export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import cells
from skyledger.functions.dates import format_compact_date, dashed_text, parse_day
from skyledger.functions.numbers import float_to_shortest_double
from skyledger.operators import days
from skyledger.schemas import FLOAT, INT, MEASURE_TYPES, MEASURES, TEXT_MEASURES

CELL_COLUMNS = ("date", *MEASURES)
BLANK_PLACEHOLDER = "Unknown"
EXPORT_HEADER = ("station", *CELL_COLUMNS)


def _parse_measure(measure: str) -> Column:
    parser = (
        cells.parse_integer if MEASURE_TYPES[measure] == INT else cells.parse_decimal
    )
    return parser(F.col(measure))


def coerce_cells(lines_df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, inferring int, float or text from the cell's value alone."""
    cell = F.col("cell")
    int_value = F.col("int_value")
    float_value = F.col("float_value")
    parsed_df = (
        lines_df.unpivot("line_id", list(CELL_COLUMNS), "column_name", "cell")
        .withColumn("int_value", cells.parse_digits(cell))
        .withColumn(
            "float_value", F.when(int_value.isNull(), cells.parse_decimal(cell))
        )
    )
    inferred_type = (
        F.when(int_value.isNotNull(), "int")
        .when(float_value.isNotNull(), "float")
        .otherwise("text")
    )
    text_value = F.when(
        inferred_type == "text", F.coalesce(cells.strip(cell), F.lit(""))
    )
    return parsed_df.select(
        "line_id",
        "column_name",
        inferred_type.alias("kind"),
        int_value,
        float_value,
        text_value.alias("text_value"),
    )


def cast_leniently(lines_df: DataFrame) -> DataFrame:
    """Cast all lines, replacing invalid numbers with null and blank text with `BLANK_PLACEHOLDER`."""

    def cast_measure(measure: str) -> Column:
        if measure not in TEXT_MEASURES:
            return _parse_measure(measure)
        return F.when(cells.is_blank(F.col(measure)), BLANK_PLACEHOLDER).otherwise(
            F.col(measure)
        )

    measure_columns = [cast_measure(measure).alias(measure) for measure in MEASURES]
    return lines_df.select(
        "line_id", "station", dashed_text(F.col("date")).alias("date"), *measure_columns
    )


def _parse_strict(name: str) -> Column:
    if name == "date":
        return parse_day(F.col(name))
    if name in TEXT_MEASURES:
        return F.coalesce(name, F.lit(""))
    # Reporting tools average temperatures, so the extract stores them as doubles.
    return (
        _parse_measure(name).cast("double")
        if name == "temperature"
        else _parse_measure(name)
    )


def cast_strictly(lines_df: DataFrame, line_error: Column | None = None) -> DataFrame:
    """Cast and validate all cells. Empty cells become null, or an empty string in text columns.

    If a non-empty cell fails to parse, `bad_column` names the first failing column and `cells`
    holds the line's raw values. Both are null for valid lines. A non-null `line_error` takes
    precedence over cell errors.
    """
    parsed_df = lines_df.withColumns(
        {"cells": F.struct(*CELL_COLUMNS)}
        | {name: _parse_strict(name) for name in CELL_COLUMNS}
    )
    cell_errors = [
        F.when((F.col("cells")[name] != "") & F.isnull(name), name)
        for name in CELL_COLUMNS
    ]
    validated_df = parsed_df.withColumn(
        "bad_column", F.coalesce(F.lit(line_error), *cell_errors)
    )
    return validated_df.withColumn(
        "cells", F.when(F.isnotnull("bad_column"), F.col("cells"))
    )


def cast_daily_rows(daily_df: DataFrame) -> DataFrame:
    """Cast daily rows to the extract schema. Floats keep their displayed value when widened."""

    def cast_measure(name: str) -> Column:
        if name in TEXT_MEASURES:
            return F.coalesce(name, F.lit(""))
        if MEASURE_TYPES[name] == FLOAT:
            return float_to_shortest_double(F.col(name).cast("float"))
        return F.col(name).cast("double" if name == "temperature" else "int")

    measure_columns = [cast_measure(name).alias(name) for name in MEASURES]
    return daily_df.select(
        "station", days.parse_row_date(daily_df).alias("date"), *measure_columns
    )


def has_invalid_date(daily_df: DataFrame) -> Column:
    """Return whether a row's `date` is non-empty but not a valid date."""
    is_non_empty = F.coalesce(F.col("date").cast("string"), F.lit("")) != ""
    return is_non_empty & days.parse_row_date(daily_df).isNull()


def format_export_record() -> Column:
    """Format a daily row with a parsed date as a CSV record.

    Text is stripped and quoted, numbers are unquoted, and nulls are written as empty values.
    """

    def format_cell(measure: str) -> Column:
        value = F.col(measure)
        if measure in TEXT_MEASURES:
            return cells.quote_cell(F.coalesce(cells.strip(value), F.lit("")))
        return value.cast("string")

    fields = [
        cells.quote_cell(F.col("station")),
        format_compact_date(F.col("date")),
        *map(format_cell, MEASURES),
    ]
    return F.array_join(F.array(*fields), ",", null_replacement="")
