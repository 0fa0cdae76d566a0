"""Route the files of a flat daily folder to date partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions.dates import date_partition_path
from skyledger.operators import days

# Multi-day files are split by day only if they are smaller than this.
SPLIT_BELOW_BYTES = 10 * 1024
HISTORICAL = "historical"
USABLE_DATE_TYPES = ("string", "timestamp")
# Caps the broadcast at a few megabytes, even if the join key is a file path.
MAX_BROADCAST_ROUTES = 50_000


def route_files(listing: DataFrame, rows: DataFrame, key: str = "file_id") -> DataFrame:
    """Assign a route to each Parquet file in `listing`, matching it to `rows` on `key`.

    `route` is "day" for a single-day file, whose date is in `only_day`; "split" for any other
    small file; "historical" for any other large file; and "error" if no date column is readable.
    """
    daily_counts = rows.groupBy(key, days.parse_row_date(rows).alias("day")).count()
    file_stats = daily_counts.groupBy(key).agg(
        F.sum("count").alias("n_rows"),
        F.count("day").alias("n_dates"),
        F.min("day").alias("day"),
    )
    is_readable = F.coalesce(F.col("date_type").isin(*USABLE_DATE_TYPES), F.lit(False))
    route = (
        F.when(~is_readable, "error")
        .when(F.col("n_dates") == 1, "day")
        .when(F.col("size_bytes") < SPLIT_BELOW_BYTES, "split")
        .otherwise(HISTORICAL)
    )
    parquet_files = listing.where(F.col("path").endswith(".parquet")).drop("n_rows")
    return parquet_files.join(file_stats, key, "left").select(
        key,
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        "size_bytes",
        *[
            F.when(is_readable, F.coalesce(c, F.lit(0))).alias(c)
            for c in ("n_rows", "n_dates")
        ],
        route.alias("route"),
        F.when(route == "day", F.col("day")).alias("only_day"),
    )


def _with_route(rows: DataFrame, routes: DataFrame, key: str) -> DataFrame:
    """Join rows to their file's `route` and `only_day` without shuffling rows of skewed files.

    A file is skewed if it holds more than 1 / `MAX_BROADCAST_ROUTES` of all rows. Only the routes
    of skewed files are broadcast, so their count stays below that limit for any folder size.
    """
    total_rows = routes.agg(F.sum("n_rows")).first()[0] or 0
    is_skewed = F.col("n_rows") > total_rows / MAX_BROADCAST_ROUTES
    columns = [key, "route", "only_day"]
    skewed_routes = F.broadcast(routes.where(is_skewed).select(columns))
    other_routes = routes.where(~is_skewed).select(columns)
    other_rows = rows.join(skewed_routes, key, "left_anti")
    return rows.join(skewed_routes, key).union(
        frames.join_lookup(other_rows, other_routes, [key], "inner")
    )


def with_folder(rows: DataFrame, routes: DataFrame, key: str = "file_id") -> DataFrame:
    """Add each row's relative output `folder`, dropping rows of files routed to "error"."""
    valid_routes = routes.where(F.col("route") != "error")
    day = F.when(F.col("route") == "split", days.parse_row_date(rows)).otherwise(
        F.col("only_day")
    )
    routed = _with_route(rows, valid_routes, key).withColumn("only_day", day)
    folder = F.coalesce(date_partition_path(F.col("only_day")), F.lit(HISTORICAL))
    return routed.select(
        folder.alias("folder"), *map(frames.column_named, rows.columns)
    )
