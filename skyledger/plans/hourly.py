"""Archive hourly snapshots and load them into the relational table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import frames
from skyledger.functions import cells
from skyledger.operators import snapshots as snapshot_operators
from skyledger.operators.snapshots import SNAPSHOT_VERSION, STATION_HOUR
from skyledger.schemas import LONG, SNAPSHOTS, struct
from skyledger.sources import (
    csv_files,
    formats,
    outputs,
    snapshot_table,
    storage,
    tables,
)

TABLE_NAME = "snapshots"
# Number of hash buckets with interleaved ID sequences, so tasks can assign IDs in parallel.
ID_LANES = 65_536


def archive_snapshots(
    spark: SparkSession, snapshots: DataFrame, archive_folder: str
) -> None:
    """Upsert the latest snapshot per station and hour into the JSON archive."""
    hourly = snapshots.withColumns(snapshot_operators.fetch_hour_columns())
    latest = frames.latest_per_key(hourly, STATION_HOUR, SNAPSHOT_VERSION)
    tables.snapshot_archive_table(spark, archive_folder).upsert_newer(
        latest, STATION_HOUR, SNAPSHOT_VERSION
    )


def _flat_schema(spark: SparkSession) -> StructType:
    return snapshot_operators.flatten(
        frames.empty(spark, SNAPSHOTS)
    ).schema.toNullable()


def open_table(
    spark: SparkSession, address: str, name: str = TABLE_NAME
) -> snapshot_table.SnapshotTable:
    """Open the flattened snapshot table at a JDBC URL or folder path."""
    schema = StructType([*struct(id=LONG), *_flat_schema(spark)])
    return snapshot_table.open_table(spark, address, name, schema)


def _with_ids(rows: DataFrame, last_id: int) -> DataFrame:
    """Add a unique surrogate `id` above `last_id`. IDs are deterministic across task retries."""
    bucket = F.pmod(F.xxhash64("snapshot_id"), F.lit(ID_LANES))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("snapshot_id"))
        .cast("bigint")
    )
    return rows.withColumn("id", last_id + (row_number - 1) * ID_LANES + bucket + 1)


def load_flat_rows(table: snapshot_table.SnapshotTable, rows: DataFrame) -> None:
    """Append flattened snapshots that are not yet in the table, creating the table if needed."""
    table.create_if_absent()
    new_rows = rows.join(table.snapshot_ids_near(rows), "snapshot_id", "left_anti")
    # The anti join reads the table being appended to, so materialize it before writing.
    table.append(storage.checkpoint(_with_ids(new_rows, table.last_id())))


def load_snapshots(
    spark: SparkSession,
    snapshots: DataFrame,
    backup_folder: str,
    address: str,
    name: str = TABLE_NAME,
) -> DataFrame:
    """Flatten snapshots to a new CSV backup, and load the table at `address` from that backup."""
    flattened = snapshot_operators.flatten(snapshots)
    backup = outputs.new_run_folder(backup_folder)
    formats.write_csv(flattened, backup)
    table = open_table(spark, address, name)
    load_flat_rows(table, formats.read_csv(spark, backup, flattened.schema))
    return table.read()


def _parse_backup_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV records into flattened snapshots with their `path`, `line_no` and any `problem`."""
    raw_values = F.struct(*map(csv_files.cell, schema.names))
    unknown_column = F.get(F.array_except("header", F.lit(["id", *schema.names])), 0)
    record_error = F.coalesce("problem", unknown_column)
    parsed = frames.with_column_evaluated_once(
        records.withColumn("problem", record_error), "texts", raw_values
    )
    raw_col = F.col("texts")
    typed = parsed.withColumns(
        {f.name: cells.parse_as(raw_col[f.name], f.dataType) for f in schema}
    )
    cast_errors = [
        F.when((raw_col[name] != "") & F.isnull(name), name) for name in schema.names
    ]
    problem = F.coalesce(
        "problem", *cast_errors, F.when(F.isnull("snapshot_id"), "snapshot_id")
    )
    return typed.select("path", "line_no", problem.alias("problem"), *schema.names)


def restore_snapshots(
    spark: SparkSession,
    backup: str,
    address: str,
    rejects_folder: str,
    name: str = TABLE_NAME,
) -> DataFrame:
    """Restore snapshots missing from the table at `address` from a CSV backup file or folder.

    Columns are matched by header name. A file with any invalid line, value or column is rejected
    entirely and logged under `rejects_folder` with its first error. A missing backup is logged too.
    """
    table = open_table(spark, address, name)
    schema = _flat_schema(spark)
    table.create_if_absent()
    if not storage.exists(spark, backup):
        error_columns = F.lit(backup), F.lit(None).cast("bigint"), F.lit("(missing)")
        report = (
            spark.range(1).select(*error_columns).toDF("path", "line_no", "problem")
        )
        outputs.write_rejects(report, rejects_folder)
        return table.read()
    with csv_files.records(spark, backup, ["snapshot_id"]) as (records, _):
        typed = storage.checkpoint(_parse_backup_records(records, schema))
    first_error = F.min(F.struct("line_no", "problem")).alias("first")
    rejected_files = typed.dropna(subset="problem").groupBy("path").agg(first_error)
    outputs.write_rejects(rejected_files.select("path", "first.*"), rejects_folder)
    valid_rows = frames.join_lookup(typed, rejected_files, ["path"], "left_anti")
    deduplicated = frames.latest_per_key(
        valid_rows, ["snapshot_id"], ["path", "line_no"]
    ).select(schema.names)
    load_flat_rows(table, storage.checkpoint(deduplicated))
    return table.read()
