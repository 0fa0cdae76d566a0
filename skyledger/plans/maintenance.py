"""Load, compact, repartition and repair folders of daily rows written by legacy jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import days, quality, routing
from skyledger.schemas import MEASURES
from skyledger.sources import files, outputs, parquet_files, storage, tables
from skyledger.sources.parquet_files import SOURCE_FILE


def load_daily_table(
    spark: SparkSession, stored: DataFrame, daily_table: str, rejects_folder: str
) -> None:
    """Initialize the daily table from `stored`, quarantining rows with invalid dates.

    Does nothing if the table is already loaded.
    """
    table = tables.daily_table(spark, daily_table)
    if not table.is_loaded():
        outputs.write_rejects(days.undated(stored), rejects_folder)
        table.overwrite(days.filter_valid_dates(stored))


def create_daily_table(
    spark: SparkSession,
    stored: DataFrame,
    daily_table: str,
    rejects_folder: str,
    name: str,
) -> DataFrame:
    """Load the daily table and register it in the catalog, skipping any step already done."""
    load_daily_table(spark, stored, daily_table, rejects_folder)
    tables.daily_table(spark, daily_table).declare(name)
    return spark.table(name)


def query_daily_table(
    spark: SparkSession, daily_table: str, sql: str, name: str = "daily"
) -> DataFrame:
    """Register the daily table as `name` and run a SQL query against it."""
    tables.daily_table(spark, daily_table).declare(name)
    return spark.sql(sql)


def compact_daily_table(
    spark: SparkSession, stored: DataFrame, daily_table: str, rejects_folder: str
) -> DataFrame:
    """Deduplicate to one row per station-day and compact files, quarantining invalid dates.

    `stored` may be the daily table itself. Undated rows already in the table are quarantined too.
    """
    compacted = quality.compact(stored)
    table = tables.monthly_table(spark, daily_table, compacted.schema)
    source_undated = days.undated(stored)
    table_undated = table.read().where(F.isnull("year"))
    table_only = table_undated.select("station", *MEASURES).exceptAll(
        source_undated.select("station", *MEASURES)
    )
    outputs.write_rejects(
        source_undated.unionByName(table_only, allowMissingColumns=True), rejects_folder
    )
    table.replace_partitions(compacted, outdated=table_undated)
    return table.read().select(compacted.columns)


def partition_rows(
    listing: DataFrame, rows: DataFrame, target: str, key: str = "file_id"
) -> DataFrame:
    """Overwrite `target` with the listed files' rows, split into day partitions and historical/.

    Returns each file's route; see `routing.route_files`.
    """
    routes = storage.checkpoint(routing.route_files(listing, rows, key))
    routed = routing.with_folder(rows, routes, key).drop(SOURCE_FILE)
    # Stage to avoid repeating the join: rows are read once to find the layouts, then once per layout.
    with storage.staged(rows.sparkSession, routed) as staged:
        outputs.overwrite_folders(staged, target, evenly_split=True)
    rejected_files = listing.join(
        routes.where(F.col("route") == "error"), key, "left_semi"
    )
    outputs.write_failures(rejected_files.drop(SOURCE_FILE), target)
    return routes


def partition_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a folder of Parquet files into year=/month=/day= partitions and historical/.

    Files that are unreadable, lack a date column or have a conflicting schema are routed to "error".
    """
    storage.require_no_overlap(spark, source, target)
    with parquet_files.open_folder(spark, source) as folder:
        rows, listing = folder.read(needs_date=True)
        routing_columns = {
            SOURCE_FILE: F.col("path"),
            "date_type": F.when(F.isnull("error"), "string"),
        }
        routes = partition_rows(
            listing.withColumns(routing_columns), rows, target, SOURCE_FILE
        )
    return routes.drop(SOURCE_FILE)


def repair_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a Parquet folder so that all files share one schema, with the date as a string.

    The folder structure is preserved. Returns each file's original date type, or its `error`.
    """
    storage.require_no_overlap(spark, source, target)
    with parquet_files.open_folder(spark, source) as folder:
        rows, listing = folder.read()
        routed = rows.withColumn("folder", files.parent_folder(F.col(SOURCE_FILE)))
        outputs.overwrite_folders(routed.drop(SOURCE_FILE), target)
    outputs.write_failures(listing.select("path", "error").dropna(), target)
    date_type = F.when(F.isnull("error"), F.col("date_type")).alias("date_type")
    return listing.select("path", "size_bytes", date_type, "error")


def scan_folder(spark: SparkSession, source: str) -> DataFrame:
    """List each file in a Parquet folder with its size, row count, date type and any read error."""
    with parquet_files.open_folder(spark, source) as folder:
        return folder.inventory.select(parquet_files.INVENTORY_SCHEMA.names)
