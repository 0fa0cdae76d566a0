"""Queries that validate recorded API response bodies as raw JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import convert
from skyledger.queries import sql
from skyledger.sources import storage
from skyledger.sources.dataset import read_table


def validate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each response body and quarantine rejected documents."""
    responses_df = read_table(spark, data_dir, "api_responses")
    validated_df = convert.quarantine(responses_df, storage.new_unique_path(spark))
    return validated_df.select("response_id", "station", "verdict", "n_elements")


VALIDATE_ENVELOPE_SQL = f"""
    SELECT response_id, station, verdict, len(readings)::INT AS n_elements
    FROM {sql.VALIDATED_RESPONSES}"""
