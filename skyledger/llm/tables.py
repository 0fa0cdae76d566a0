"""Helpers for materializing intermediate tables in shared storage and joining them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.sources import storage

MAX_BROADCAST_ROWS = 500_000
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def stored(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Materialize `rows` as a new Parquet table in shared storage, so they survive executor loss.

    The upstream shuffle files are never needed again, so Spark is told to delete them immediately.
    """
    spark = rows.sparkSession
    path = storage.new_unique_path(spark, parent)
    previous_setting = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of `stored` whose tables are deleted when the context exits."""
    with storage.scratch_folder(spark) as folder:
        yield partial(stored, parent=folder)


def broadcast_if_small(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the row count is small, to avoid shuffling the large side of a join.

    Assumes narrow rows of a few numbers each.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def deduplicate_by_key(rows: DataFrame, key: str, content: str) -> DataFrame:
    """Keep the row with the greatest `content` for each `key`. Rows with a null key are all kept.

    The keys are checked first, so a table without duplicates is not shuffled.
    """
    non_null = rows.where(F.col(key).isNotNull())
    if non_null.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    packed = non_null.select(
        F.col(key).alias("key"), content, F.struct("*").alias("row")
    )
    deduplicated = frames.latest_per_key(packed, ["key"], [content]).select("row.*")
    return deduplicated.union(rows.where(F.col(key).isNull()))


def replicate_to_tile_row(id_col: str, n_rows: Column, n_columns: Column) -> Column:
    """Hash `id_col` to one row of a row-major grid and return the ids of all tiles in that row.

    An item replicated this way shares exactly one tile with any item replicated by
    `replicate_to_tile_column`, so two sets of any size can be compared in tasks of bounded size.
    """
    first_tile = F.pmod(F.xxhash64(id_col), n_rows) * n_columns
    return F.sequence(first_tile, first_tile + n_columns - 1)


def replicate_to_tile_column(id_col: str, n_rows: Column, n_columns: Column) -> Column:
    """Hash `id_col` to one column of the `replicate_to_tile_row` grid and return its tile ids."""
    step = n_columns.cast("long")
    first_tile = F.pmod(F.xxhash64(id_col), step)
    return F.sequence(first_tile, first_tile + (n_rows - 1) * step, step)
