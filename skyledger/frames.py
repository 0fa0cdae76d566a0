"""DataFrame helpers shared by all jobs. Each keeps partitions balanced under heavy key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITE_SALT_BUCKETS = 16
TASKS_PER_SALT_BUCKET = 8


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any join or union."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def without_size_estimate(df: DataFrame) -> DataFrame:
    """Discard the size estimate of a DataFrame generated from a much smaller input.

    Spark assumes it is as small as that input, and would broadcast it and anything derived from
    it. Without an estimate, Spark only broadcasts based on runtime statistics.
    """
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    After a plain `withColumn`, Spark inlines the expression into every downstream filter on the
    column. Wrapping it in a generator prevents this.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `version_cols` with nulls ranked lowest.

    Spark also applies the limit before the shuffle, so each task emits one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, version_cols))
    ranked_df = df.withColumn("_rank", F.row_number().over(window))
    return ranked_df.where(F.col("_rank") == 1).drop("_rank")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` of any size with unique keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle, and a lookup just aggregated by `keys` would skip its shuffle. Adding a hash of
    the keys to the join keys forces one.
    """
    key_hash = F.xxhash64(*keys)
    hashed_df, hashed_lookup_df = (
        side.withColumn("_hash", key_hash) for side in (df, lookup_df)
    )
    return hashed_df.join(hashed_lookup_df, ["_hash", *keys], how).drop("_hash")


def spread(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition small rows evenly across all cores before an expensive per-row step."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores * math.ceil(at_least / num_cores), *keys)


def rebalance_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance before a write, so small partitions produce few files and large ones many.

    AQE splits partitions by compressed size, which is tiny for duplicate rows. Rows are therefore
    also salted by input task, regardless of their content.
    """
    if not partition_cols:
        return df.hint("rebalance")
    salt = F.floor(F.spark_partition_id() / TASKS_PER_SALT_BUCKET) % WRITE_SALT_BUCKETS
    return (
        df.withColumn("_lane", salt)
        .hint("rebalance", *partition_cols, "_lane")
        .drop("_lane")
    )


def sort_with_tiebreaker(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort globally, breaking ties by input partition so equal keys can span multiple tasks."""
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.orderBy(*sort_cols, "_origin").drop("_origin")


def unpivot_columns(
    df: DataFrame, id_cols: Sequence[str], label_col: str, values: dict[str, Column]
) -> DataFrame:
    """Unpivot `values` into the columns `label_col` and `value` in a single scan."""
    wide_df = df.select(
        *id_cols, *[value.alias(name) for name, value in values.items()]
    )
    return wide_df.unpivot(list(id_cols), list(values), label_col, "value")
