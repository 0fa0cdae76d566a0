"""Definitions of the jobs' file-based tables, each with its schema and partitioning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from skyledger import frames, schemas
from skyledger.schemas import DATE, LANDING_METADATA, INT, LANDING_FIELD, TEXT, struct
from skyledger.sources import formats
from skyledger.sources.folder_table import PartitionedTable

STATION_BUCKETS = 16
LANDED_DOCUMENTS_SCHEMA = StructType(
    [*struct(**{LANDING_FIELD: LANDING_METADATA}), *schemas.RAW_DAYS_JSON]
)

_PARQUET_FORMAT = {"file_format": "parquet", "write_options": {"compression": "snappy"}}
_CSV_FORMAT = {
    "file_format": "csv",
    "read_options": formats.CSV_READ_OPTIONS,
    "write_options": formats.CSV_WRITE_OPTIONS,
}
_JSON_FORMAT = {
    "file_format": "json",
    "read_options": formats.JSON_READ_OPTIONS,
    "write_options": formats.JSON_WRITE_OPTIONS,
}


def _extend_schema(schema: StructType, **fields: DataType) -> StructType:
    return StructType([*schema, *struct(**fields)])


def _passthrough_columns(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def monthly_table(
    spark: SparkSession, location: str, schema: StructType
) -> PartitionedTable:
    """Return a Parquet table partitioned by month of `date`, so a late day rewrites one month."""
    partitions = {"year": F.year("date"), "month": F.month("date")}
    schema = _extend_schema(schema, year=INT, month=INT)
    return PartitionedTable(spark, location, schema, partitions, **_PARQUET_FORMAT)


def day_partitioned_table(
    spark: SparkSession, location: str, schema: StructType, day: Column
) -> PartitionedTable:
    """Return a Parquet table partitioned by `day`, for rows that arrive many times a day."""
    return PartitionedTable(
        spark,
        location,
        _extend_schema(schema, day=DATE),
        {"day": day},
        **_PARQUET_FORMAT
    )


def station_bucketed_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    num_buckets: int = STATION_BUCKETS,
) -> PartitionedTable:
    """Return a Parquet table hash-partitioned by station, for each station's current state.

    An update rewrites its station's bucket. All writes to a table must use the same `num_buckets`.
    """
    partitions = {"bucket": F.pmod(F.hash("station"), F.lit(num_buckets))}
    return PartitionedTable(
        spark,
        location,
        _extend_schema(schema, bucket=INT),
        partitions,
        **_PARQUET_FORMAT
    )


def daily_table(
    spark: SparkSession, location: str, **extra_columns: DataType
) -> PartitionedTable:
    """Return the daily table. Readers that do not declare its `extra_columns` ignore them."""
    return monthly_table(
        spark, location, _extend_schema(schemas.DAILY, **extra_columns)
    )


def series_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the temperature history table, stored as CSV and partitioned by year."""
    schema = _extend_schema(schemas.SERIES, year=INT)
    return PartitionedTable(
        spark, location, schema, {"year": F.year("date")}, **_CSV_FORMAT
    )


def forecast_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the published forecasts table, stored as CSV under date=<run date>."""
    schema = _extend_schema(schemas.FORECAST, date=DATE)
    return PartitionedTable(
        spark, location, schema, {"date": F.col("run_date")}, **_CSV_FORMAT
    )


def snapshot_archive_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the archive of full nested snapshots: JSON Lines partitioned by UTC date and hour."""
    schema = _extend_schema(schemas.SNAPSHOTS, date=DATE, hour=TEXT)
    return PartitionedTable(
        spark, location, schema, _passthrough_columns("date", "hour"), **_JSON_FORMAT
    )


def with_landed_identity(documents: DataFrame) -> DataFrame:
    """Set identity columns from the landing metadata, falling back to each document's own fields."""
    identity_columns = {
        name: F.coalesce(F.col(LANDING_FIELD)[name], name)
        for name in LANDING_METADATA.names
    }
    return documents.withColumns(identity_columns).drop(LANDING_FIELD)


def raw_documents_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the raw table's declared fields: one JSON line per document, by request date."""
    layout = schemas.RAW_DAYS_JSON, _passthrough_columns("request_date")
    read_kwargs = {
        "read_schema": LANDED_DOCUMENTS_SCHEMA,
        "decode": with_landed_identity,
    }
    return PartitionedTable(spark, location, *layout, **_JSON_FORMAT, **read_kwargs)


def _parse_with_identity(lines: DataFrame) -> DataFrame:
    fields = F.from_json(
        "document",
        _extend_schema(LANDING_METADATA, **{LANDING_FIELD: LANDING_METADATA}),
    )
    parsed_df = frames.with_column_evaluated_once(lines, "fields", fields).select(
        "fields.*", *lines.columns
    )
    return with_landed_identity(parsed_df)


def raw_lines(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the raw table with each `document` as text, so rewrites preserve undeclared fields."""
    schema = struct(document=TEXT, request_date=DATE)
    partitions = _passthrough_columns("request_date")
    return PartitionedTable(
        spark, location, schema, partitions, "text", decode=_parse_with_identity
    )


def read_stream(table: PartitionedTable) -> DataFrame:
    """Stream a table's files as they arrive. A rewritten partition emits its rows again."""
    reader = table.spark.readStream.format(table.file_format).options(
        **table.read_options
    )
    schema = table.read_schema or table.schema
    return table.decode(
        reader.load(table.location, schema=schema, ignoreMissingFiles=True)
    )


def read_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Read hourly snapshots from JSON Lines files."""
    return spark.read.options(**formats.JSON_READ_OPTIONS).json(
        location, schemas.SNAPSHOTS
    )


def watch_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Stream hourly snapshots from JSON Lines files as they arrive."""
    return spark.readStream.options(**formats.JSON_READ_OPTIONS).json(
        location, schemas.SNAPSHOTS
    )
