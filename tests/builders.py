"""Build small DataFrames of synthetic rows. Omitted fields default to null."""

import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas

day = datetime.date.fromisoformat
parse_datetime = datetime.datetime.fromisoformat


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def make_stored_row(
    date: str | None, station: str = "A", file_id: int = 1, **measures
) -> dict:
    return {"station": station, "date": date, "file_id": file_id, **measures}


def stored(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.TEXT_DATED_DAILY)


def stations(spark: SparkSession, *codes: str) -> DataFrame:
    return make_df(spark, [{"station": code} for code in codes], schemas.STATIONS)


def document(
    doc_id: int, date_str: str, readings: list | None, station: str = "A", **fields
) -> dict:
    """Build a raw daily document. Larger IDs land later; readings default to the request date."""
    dated_readings = readings and [
        reading and {"date": date_str, **reading} for reading in readings
    ]
    return {
        "doc_id": doc_id,
        "station": station,
        "request_date": day(date_str),
        "landed_at": parse_datetime("2025-04-01")
        + datetime.timedelta(microseconds=doc_id),
        "observations": dated_readings,
        **fields,
    }


def documents(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.RAW_DAYS)


def archive(archive_id: int, day_lists: list, station: str = "A") -> dict:
    return {
        "archive_id": archive_id,
        "station": station,
        "month_start": day("2024-01-01"),
        "observations": [{"observations": readings} for readings in day_lists],
    }


def make_response(
    response_id: int,
    request_date: str,
    body: str | None,
    status: int | None = 200,
    station: str = "A",
) -> dict:
    """Build a recorded API response. Larger IDs get a later `fetched_at`."""
    return {
        "response_id": response_id,
        "station": station,
        "request_date": day(request_date),
        "fetched_at": parse_datetime("2025-04-01")
        + datetime.timedelta(microseconds=response_id),
        "status": status,
        "body": body,
    }


def make_snapshot(
    snapshot_id: int, fetched_at: str, station: str = "A", **current
) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "station": station,
        "fetched_at": parse_datetime(fetched_at),
        "current": current or None,
    }
