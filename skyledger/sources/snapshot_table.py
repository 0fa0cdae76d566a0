"""The relational table of flattened snapshots, backed by a database or a Parquet folder."""

import posixpath
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import frames
from skyledger.sources import catalog, storage, tables
from skyledger.sources.folder_table import PartitionedTable

UNIQUE_COLUMNS = ("id", "snapshot_id")
LAST_ID = "_last_id"


class SnapshotTable(Protocol):
    """A table of flattened snapshots with a surrogate key `id`."""

    def create_if_absent(self) -> None:
        """Create the table if it does not exist, so that it can be read and written."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def last_id(self) -> int:
        """Return an upper bound on the stored `id` values, or 0 for a new table."""

    def snapshot_ids_near(self, df: DataFrame) -> DataFrame:
        """Return stored `snapshot_id`s, including at least all those that also occur in `df`."""

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""


@dataclass(frozen=True)
class ParquetSnapshotTable:
    """A catalog table over a Parquet folder, partitioned by fetch date.

    Load cost scales with the input: a load reads and registers only its own partitions, and gets
    the highest id from a marker file's name. Rows restored without a fetch time have a null day.
    """

    folder: PartitionedTable
    name: str

    def create_if_absent(self) -> None:
        if self.folder.spark.catalog.tableExists(self.name):
            catalog.validate_table_location(
                self.folder.spark, self.name, self.folder.location
            )
        else:
            self.folder.declare(self.name)

    def read(self) -> DataFrame:
        return self.folder.read().drop(*self.folder.partitions)

    def _markers(self) -> list[str]:
        marker_folder = storage.join(self.folder.location, LAST_ID)
        return [
            storage.join(marker_folder, name)
            for name in storage.list_names(self.folder.spark, marker_folder)
        ]

    def last_id(self) -> int:
        if markers := self._markers():
            return int(posixpath.basename(markers[-1]))
        return self.read().agg(F.max("id")).first()[0] or 0

    def snapshot_ids_near(self, df: DataFrame) -> DataFrame:
        fetch_times_df = df.select("fetched_at")
        if fetch_times_df.where(F.isnull("fetched_at")).isEmpty():
            null_time_df = df.sparkSession.range(1).select(F.lit(None))
            return self.folder.read_beside(fetch_times_df.union(null_time_df)).select(
                "snapshot_id"
            )
        min_id, max_id = df.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
        return (
            self.read()
            .select("snapshot_id")
            .where(F.col("snapshot_id").between(min_id, max_id))
        )

    def append(self, df: DataFrame) -> None:
        spark = self.folder.spark
        max_id = df.agg(F.max("id")).first()[0]
        if max_id is None:
            return
        # Reserve ids and register partitions first, so a failure at any point leaves only a gap.
        if max_id > self.last_id():
            marker = storage.join(self.folder.location, LAST_ID, f"{max_id:019d}")
            if markers := self._markers():
                storage.rename(spark, markers[-1], marker)
            storage.create_marker_file(spark, marker)
        self.folder.declare_partitions(self.name, df)
        self.folder.append(df)
        spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class JdbcSnapshotTable:
    """A database table accessed over JDBC.

    Spark commits each partition separately, so a failed load may leave some rows behind; the next
    load skips them. Unique indexes prevent duplicates when a task is retried after committing.
    """

    spark: SparkSession
    url: str
    name: str
    schema: StructType
    connections: int = 8

    @contextmanager
    def _connection(self) -> Iterator:
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        ) as connection:
            yield connection

    def _reader(self, **options):
        base_options = {
            "url": self.url,
            "preferTimestampNTZ": True,
            "fetchsize": 10_000,
        }
        return self.spark.read.format("jdbc").options(**base_options, **options)

    def create_if_absent(self) -> None:
        frames.empty(self.spark, self.schema).write.jdbc(
            self.url, self.name, mode="ignore"
        )
        with self._connection() as connection:
            metadata = connection.getMetaData()
            quote = metadata.getIdentifierQuoteString()
            stored_name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            indexes = metadata.getIndexInfo(
                connection.getCatalog(), None, stored_name, True, True
            )
            indexed_columns = set()
            while indexes.next():
                indexed_columns.add(indexes.getString("COLUMN_NAME"))
            for column in sorted(set(UNIQUE_COLUMNS) - indexed_columns):
                connection.createStatement().execute(
                    f"CREATE UNIQUE INDEX {self.name}_{column} "
                    f"ON {self.name} ({quote}{column}{quote})"
                )

    def _read_between(
        self, column: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        partition_options = {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        df = self._reader(
            dbtable=self.name, numPartitions=self.connections, **partition_options
        ).load()
        return df.where(F.col(column).between(lower_bound, upper_bound))

    def read(self) -> DataFrame:
        return self._read_between("id", 0, self.last_id())

    def last_id(self) -> int:
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        query = f"SELECT MAX({quote}id{quote}) AS last_id FROM {self.name}"
        return self._reader(query=query).load().first()[0] or 0

    def snapshot_ids_near(self, df: DataFrame) -> DataFrame:
        min_id, max_id = df.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
        return self._read_between("snapshot_id", min_id or 0, max_id or 0).select(
            "snapshot_id"
        )

    def append(self, df: DataFrame) -> None:
        writer = df.select(self.schema.names).write
        writer.options(numPartitions=self.connections, batchsize=10_000).jdbc(
            self.url, self.name, mode="append"
        )


def open_table(
    spark: SparkSession, location: str, name: str, schema: StructType
) -> SnapshotTable:
    """Open the table `name`, given in lowercase, at `location`: a JDBC URL or a folder."""
    if location.startswith("jdbc:"):
        return JdbcSnapshotTable(spark, location, name, schema)
    table = tables.day_partitioned_table(
        spark, location, schema, F.col("fetched_at").cast("date")
    )
    return ParquetSnapshotTable(table, name)
