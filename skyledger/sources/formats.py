"""Read and write options for lossless CSV and JSON round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.functions.bodies import STRICT_JSON_OPTIONS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    # If unset, this defaults to NUL and the parser drops any NUL next to a quote.
    "charToEscapeQuoteEscaping": '"',
    # An empty cell is always null. A sentinel null value stops a quoted "" from being read as null.
    "nullValue": "\N{SYMBOL FOR NULL}" * 8,
}

JSON_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
JSON_READ_OPTIONS = STRICT_JSON_OPTIONS


def write_csv(df: DataFrame, path: str) -> None:
    """Append the rows to `path` as CSV files with headers."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(path, mode="append")


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read CSV files written by this library. Their headers must match the schema."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(
        location, schema, enforceSchema=False
    )
