"""Read a dataset: a folder holding the station network's input tables as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources import storage

TABLES = {
    "stations": schemas.STATIONS,
    "api_responses": schemas.RESPONSES,
    "raw_days": schemas.RAW_DAYS,
    "raw_months": schemas.RAW_MONTHS,
    "daily_weather": schemas.TEXT_DATED_DAILY,
    "stored_files": schemas.STORED_FILES,
    "hourly_snapshots": schemas.SNAPSHOTS,
    "forecast_runs": schemas.FORECAST_RUNS,
    "extract_lines": schemas.EXTRACT_LINES,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "saved_files": schemas.SAVED_FILES,
    "parquet_folder": schemas.PARQUET_FOLDER,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        storage.join(data_dir, f"{table_name}.parquet")
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # The file stream source treats a plain path as a directory. A glob also matches a single file.
    pattern = storage.join(data_dir, f"{{{table_name}.parquet}}")
    return spark.readStream.schema(TABLES[table_name]).parquet(pattern)
