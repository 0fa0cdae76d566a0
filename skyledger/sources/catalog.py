"""Register folders as external tables so they can be queried by name in SQL."""

import hashlib
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skyledger.sources import storage

# Spark's placeholder for a null value in a partition path.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def derive_table_name(spark: SparkSession, prefix: str, location: str) -> str:
    """Derive a default table name from a hash of the location."""
    digest = hashlib.sha256(storage.qualify_path(spark, location).encode()).hexdigest()
    return f"{prefix}_{digest[:12]}"


def validate_table_location(
    spark: SparkSession, table_name: str, location: str
) -> None:
    """Raise ValueError if the table is registered at a different location."""
    description = spark.sql(
        f"DESCRIBE EXTENDED {_quote_identifier(table_name)} AS JSON"
    ).first()[0]
    registered_location = json.loads(description)["location"]
    if storage.qualify_path(spark, registered_location) != storage.qualify_path(
        spark, location
    ):
        raise ValueError(
            f"the table {table_name} is already declared at {registered_location}"
        )


def add_partitions(
    spark: SparkSession, table_name: str, partition_paths: Sequence[str]
) -> None:
    """Register partitions by path, such as day=2025-03-30, without listing the whole table."""

    def build_partition_clause(partition_path: str) -> str:
        assignments = (
            f"{key} = {'NULL' if value == NULL_PARTITION else _quote_literal(value)}"
            for key, value in (part.split("=", 1) for part in partition_path.split("/"))
        )
        return f"PARTITION ({', '.join(assignments)})"

    if partition_paths:
        clauses = " ".join(map(build_partition_clause, partition_paths))
        spark.sql(
            f"ALTER TABLE {_quote_identifier(table_name)} ADD IF NOT EXISTS {clauses}"
        )


def register_table(
    spark: SparkSession,
    table_name: str,
    location: str,
    schema: StructType,
    file_format: str,
    options: Mapping[str, str],
    partition_by: Sequence[str] = (),
) -> None:
    """Create the external table if it does not exist, and sync it with the current files.

    Without `partition_by`, Spark discovers partitions on each read instead of tracking them in
    the catalog, so any partition layout works.
    """
    quoted_name = _quote_identifier(table_name)
    storage.make_folder(spark, location)
    table_options = {**options, "path": storage.qualify_path(spark, location)}
    options_sql = ", ".join(
        f"{_quote_literal(key)} {_quote_literal(value)}"
        for key, value in table_options.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted_name} ({schema.toDDL()}) "
        f"USING {file_format} OPTIONS ({options_sql}) {partition_clause}"
    )
    validate_table_location(spark, table_name, location)
    spark.sql(
        f"REPAIR TABLE {quoted_name} SYNC PARTITIONS"
        if partition_by
        else f"REFRESH TABLE {quoted_name}"
    )
