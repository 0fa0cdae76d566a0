"""Queries for exports, typed extracts and lookups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import extracts, lookup
from skyledger.plans import exports
from skyledger.queries import sql
from skyledger.queries.common import TODAY
from skyledger.schemas import DAILY, INT, MEASURE_TYPES, MEASURES, TEXT_MEASURES
from skyledger.sources import formats, storage
from skyledger.sources.csv_export import CsvExport
from skyledger.sources.dataset import read_table, read_tables

EXPORTED_MEASURES = ", ".join(
    (
        f"coalesce(trim({name}, {sql.WHITESPACE}), '') AS {name}"
        if name in TEXT_MEASURES
        else name
    )
    for name in MEASURES
)


def _decimal_sql(col_name: str) -> str:
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    cast_expr = f"TRY_CAST({col_name} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({col_name}, {pattern}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def _number_sql(name: str) -> str:
    if MEASURE_TYPES[name] != INT:
        return _decimal_sql(name)
    return f"if(regexp_full_match({name}, ' *[+-]?[0-9]+ *'), TRY_CAST({name} AS INT), NULL)"


def _lenient_cast_sql(name: str) -> str:
    if name not in TEXT_MEASURES:
        return _number_sql(name)
    return f"if(trim({name}, {sql.WHITESPACE}) <> '', {name}, 'Unknown')"


def _strict_cast_sql(name: str) -> str:
    if name == "date":
        return sql.day(name)
    if name in TEXT_MEASURES:
        return f"coalesce({name}, '')"
    return (
        f"({_number_sql(name)})::DOUBLE" if name == "temperature" else _number_sql(name)
    )


def export_csv_full(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Export the full daily table as CSV in date order and read the export back."""
    export = CsvExport(spark, storage.new_unique_path(spark))
    exports.export_csv(
        spark, read_table(spark, data_dir, "daily_weather"), export.location, today
    )
    return export.read().select(DAILY.names)


EXPORT_CSV_FULL_SQL = f"""
    SELECT station, {sql.day("date")} AS date, {EXPORTED_MEASURES} FROM daily_weather"""


def export_typed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cast the downloaded extract. Rejected rows have only their keys and `bad_column`."""
    target_path = storage.new_unique_path(spark)
    rejects_path = storage.new_unique_path(spark)
    with storage.scratch_folder(spark) as download_path:
        formats.write_csv(read_table(spark, data_dir, "extract_lines"), download_path)
        exports.export_typed_extract(spark, download_path, target_path, rejects_path)
    rejected_df = spark.read.parquet(rejects_path).select(
        "line_id", "station", "bad_column"
    )
    lines_df = rejected_df.unionByName(
        spark.read.parquet(target_path), allowMissingColumns=True
    )
    return lines_df.withColumn("line_id", lines_df["line_id"].cast("bigint"))


_FIRST_BAD_COLUMN = " ".join(
    f"WHEN {name} <> '' AND {_strict_cast_sql(name)} IS NULL THEN '{name}'"
    for name in extracts.CELL_COLUMNS
)
_VALID_CELLS = ", ".join(
    f"if(bad_column IS NULL, {_strict_cast_sql(name)}, NULL) AS {name}"
    for name in extracts.CELL_COLUMNS
)
EXPORT_TYPED_EXTRACT_SQL = f"""
    SELECT line_id, station, bad_column, {_VALID_CELLS}
    FROM (SELECT *, CASE {_FIRST_BAD_COLUMN} END AS bad_column FROM extract_lines)"""


def export_typed_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed extract from daily rows. Rejected rows have only `station` and `bad_date`."""
    download_path, target_path, rejects_path = (
        storage.new_unique_path(spark) for _ in range(3)
    )
    daily_df = read_table(spark, data_dir, "daily_weather")
    exports.export_typed_extract(
        spark, download_path, target_path, rejects_path, daily_df
    )
    rejected_df = (
        spark.read.parquet(rejects_path)
        .select("station", "date")
        .toDF("station", "bad_date")
    )
    return rejected_df.unionByName(
        spark.read.parquet(target_path), allowMissingColumns=True
    )


def _cast_measure_sql(name: str) -> str:
    if name in TEXT_MEASURES:
        return f"coalesce({name}, '')"
    is_integer = MEASURE_TYPES[name] == INT and name != "temperature"
    return name if is_integer else f"{name}::VARCHAR::DOUBLE"


_CAST_MEASURES = ", ".join(
    f"if(bad_date IS NULL, {_cast_measure_sql(name)}, NULL) AS {name}"
    for name in MEASURES
)
EXPORT_TYPED_FROM_TABLE_SQL = f"""
    SELECT station, bad_date, day AS date, {_CAST_MEASURES}
    FROM (
        SELECT *, {sql.day("date")} AS day, if(day IS NULL, nullif(date, ''), NULL) AS bad_date
        FROM daily_weather)"""


def safe_cast_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently cast the downloaded extract without rejecting any rows."""
    return extracts.cast_leniently(read_table(spark, data_dir, "extract_lines"))


SAFE_CAST_DEFAULTS_SQL = f"""
    SELECT line_id, station, CASE
        WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN date
        WHEN date <> '' THEN substr(date, 1, 4) || '-' || substr(date, 5, 2) || '-'
            || substr(date, 7) END AS date,
        {", ".join(f"{_lenient_cast_sql(name)} AS {name}" for name in MEASURES)}
    FROM extract_lines"""


def coerce_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each cell of the downloaded extract independently to integer, float or text."""
    return extracts.coerce_cells(read_table(spark, data_dir, "extract_lines"))


COERCE_CSV_CELLS_SQL = f"""
    SELECT line_id, column_name,
        CASE WHEN whole IS NOT NULL THEN 'int' WHEN number IS NOT NULL THEN 'float'
            ELSE 'text' END AS kind,
        whole AS int_value, if(kind = 'float', number, NULL) AS float_value,
        if(kind = 'text', coalesce(trim(cell, {sql.WHITESPACE}), ''), NULL) AS text_value
    FROM (
        SELECT *, if(regexp_full_match(cell, '[0-9]+'), TRY_CAST(cell AS BIGINT), NULL) AS whole,
            {_decimal_sql("cell")} AS number
        FROM extract_lines
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (date, {sql.MEASURES})))"""


def lookup_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON response for each lookup request and read the responses back."""
    requests_df, daily_df = read_tables(
        spark, data_dir, "lookup_requests", "daily_weather"
    )
    return exports.answer_lookups(
        spark, requests_df, daily_df, storage.new_unique_path(spark)
    )


LOOKUP_BY_DATE_SQL = f"""
    SELECT request_id,
        CASE WHEN asked.station IS NULL OR day IS NULL THEN 'bad_request'
            WHEN file_id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
        asked.date, temperature, relative_humidity AS humidity, wind_speed,
        forecast_desc AS description
    FROM (SELECT *, if(length(date) = 8, {sql.day("date")}, NULL) AS day FROM lookup_requests) asked
    LEFT JOIN {sql.DEDUPLICATED_DAILY} stored
        ON stored.station = asked.station AND stored.date = day"""


def unanswered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested station-days missing from the daily table, to prioritize for backfill."""
    return lookup.unmet_demand(
        *read_tables(spark, data_dir, "lookup_requests", "daily_weather")
    )


UNANSWERED_LOOKUPS_SQL = f"""
    SELECT station, date, count(*) AS n_requests, max(requested_at) AS last_requested_at
    FROM (SELECT * REPLACE ({sql.day("date")} AS date) FROM lookup_requests WHERE length(date) = 8)
    ANTI JOIN {sql.VALID_DATE_ROWS} USING (station, date)
    WHERE station IS NOT NULL AND date <= requested_at GROUP BY station, date"""
