"""Validate, convert and profile schemaless JSON documents stored in a `body` string column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import bodies
from skyledger.functions.arrays import let
from skyledger.functions.cells import csv_record


def with_verdict(documents_df: DataFrame) -> DataFrame:
    """Validate each body and add its `verdict` and `n_elements`; see `bodies.judge_body`."""
    return documents_df.select("*", F.inline(F.array(bodies.judge_body(F.col("body")))))


def is_accepted() -> Column:
    """Return whether a document passed validation, based on its `verdict` column."""
    return F.col("verdict") == "ok"


def _align_to_header(reading: Column, header: Column) -> Column:
    values_by_name = F.transform(header, lambda name: reading[name])
    return F.when(F.map_keys(reading) == header, F.map_values(reading)).otherwise(
        values_by_name
    )


def _build_csv_struct(header: Column, rows: Column) -> Column:
    non_empty_cells = F.array_compact(F.array_remove(F.flatten(rows), ""))
    return F.struct(
        F.array_join(header, ",").alias("header"),
        F.array_size(rows).alias("n_records"),
        F.array_size(non_empty_cells).cast("bigint").alias("n_filled"),
        F.transform(F.array_prepend(rows, header), csv_record).alias("records"),
    )


def _readings_to_table(readings: Column) -> Column:
    def build_table(header: Column) -> Column:
        rows = F.transform(readings, lambda reading: _align_to_header(reading, header))
        return let(rows, lambda bound_rows: _build_csv_struct(header, bound_rows))

    return let(F.array_distinct(F.map_keys(readings[0])), build_table)


def with_csv(documents_df: DataFrame) -> DataFrame:
    """Add each document's `verdict` and, if it is valid, its CSV `records`, header first.

    The header is the first reading's field names, in order. Later readings are aligned to it by
    name, and extra fields are dropped. Also adds the metadata columns `header`, `n_records` and
    `n_filled` (the number of non-empty cells).
    """
    csv_struct = F.when(
        is_accepted(), let(bodies.readings_as_text(F.col("body")), _readings_to_table)
    )
    converted_df = with_verdict(documents_df).select("*", F.inline(F.array(csv_struct)))
    return converted_df.fillna(0, ["n_records", "n_filled"])


def discover_fields(documents_df: DataFrame) -> DataFrame:
    """Count the values, documents and stations for each field and JSON type in valid documents."""
    valid_df = with_verdict(documents_df).where(is_accepted())
    readings = F.explode(bodies.readings_with_blank_strings(F.col("body"))).alias(
        "reading"
    )
    values_df = (
        valid_df.select("station", "path", readings)
        .select("station", "path", F.explode("reading").alias("field", "value"))
        .withColumn("kind", bodies.json_value_type(F.col("value")))
    )
    per_document_df = values_df.groupBy("field", "kind", "station", "path").count()
    per_station_df = per_document_df.groupBy("field", "kind", "station").agg(
        F.sum("count").alias("n_values"), F.count("*").alias("n_documents")
    )
    return per_station_df.groupBy("field", "kind").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_documents").alias("n_documents"),
        F.count("*").alias("n_stations"),
    )
