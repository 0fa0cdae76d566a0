"""A partitioned table stored as plain files, with retry-safe writes."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import frames
from skyledger.sources import catalog, outputs, storage

PENDING_FOLDER = "_pending"
APPLIED_MARKER = "_APPLIED"


@dataclass(frozen=True)
class PartitionedTable:
    """A file-based partitioned table. Concurrent writers are not supported.

    `partitions` maps each partition column to the expression that derives it. Partitions are
    calendar periods or a fixed number of buckets, so their count stays small as the table grows.
    Files are read with `read_schema`, if set, and the result is passed through `decode`.

    Key-based writes evaluate their input more than once; checkpoint it if it is expensive.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partitions: Mapping[str, Column]
    file_format: str = "parquet"
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_schema: StructType | None = None
    decode: Callable[[DataFrame], DataFrame] = lambda df: df

    def exists(self) -> bool:
        """Return whether the table folder exists."""
        return storage.exists(self.spark, self.location)

    def is_loaded(self) -> bool:
        """Return whether a write has completed. False after an interrupted initial load."""
        return storage.exists(self.spark, storage.join(self.location, outputs.SUCCESS))

    def read(self) -> DataFrame:
        """Read the current rows with partition columns. Empty if the table does not exist."""
        return self._load([self.location])

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that `df` maps to. Writer only, as it runs recovery."""
        self.recover()
        return self._read_folders(self._folders_of(df) if self.exists() else ())

    def read_matching(self, pattern: str) -> DataFrame:
        """Read the partitions that match a glob pattern such as `year=*/month={1,2}`."""
        matched_paths = storage.expand_glob(
            self.spark, storage.join(storage.escape_glob(self.location), pattern)
        )
        return self._load(matched_paths)

    def declare(self, table_name: str) -> None:
        """Create the catalog table if it does not exist, and register its partitions."""
        options = {**self.write_options, **self.read_options}
        table_spec = (
            self.location,
            self.schema,
            self.file_format,
            options,
            list(self.partitions),
        )
        catalog.register_table(self.spark, table_name, *table_spec)

    def declare_partitions(self, table_name: str, df: DataFrame) -> None:
        """Add only the partitions that `df` maps to to the existing catalog table."""
        catalog.add_partitions(self.spark, table_name, sorted(self._folders_of(df)))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        outputs.replace(self.spark, self._writer(self._rebalanced(df)), self.location)

    def overwrite_partition(self, partition_path: str, df: DataFrame) -> None:
        """Overwrite one partition, such as `date=2025-03-30`, even if `df` is empty."""
        self.recover()
        self._overwrite_folder(partition_path, df)

    def replace_partitions(
        self, df: DataFrame, outdated: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions that `df` maps to. `df` may be derived from this table.

        Partitions that only `outdated` rows map to are truncated.
        """
        self.recover()
        if self.exists():
            self._rewrite(df, None if outdated is None else self._folders_of(outdated))
        else:
            self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append all rows without checking for duplicates."""
        self.recover()
        self._writer(self._rebalanced(df)).save(self.location, mode="append")

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append and return the rows whose key is not in the table yet. No file is rewritten."""
        if self.exists():
            existing_keys_df = self.read_beside(df).select(*keys).distinct()
            df = storage.checkpoint(
                frames.join_lookup(df, existing_keys_df, keys, "left_anti")
            )
        self.append(df)
        return df

    def upsert(
        self, df: DataFrame, keys: Sequence[str], outdated: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df`, replacing all rows with matching keys, and return the keys that matched.

        If given, `outdated` lists the keys to delete instead and must include those of `df`. The
        keys must determine the partition. Only partitions with deleted rows are rewritten.
        """
        self.recover()
        outdated = (df if outdated is None else outdated).select(*keys)
        if not self.exists():
            self.append(df)
            return outdated.limit(0)
        affected_partitions = self._folders_of(outdated)
        existing_keys_df = (
            self._read_folders(affected_partitions).select(*keys).distinct()
        )
        matched_keys_df = storage.checkpoint(
            existing_keys_df.join(outdated.distinct(), list(keys), "left_semi")
        )
        stale_partitions = self._folders_of(matched_keys_df)
        df = self._conform(df)
        in_stale_partition = self._folder().isin(sorted(stale_partitions))
        if stale_partitions:
            unchanged_df = frames.join_lookup(
                self._read_folders(stale_partitions), matched_keys_df, keys, "left_anti"
            )
            self._rewrite(
                self._conform(unchanged_df).union(df.where(in_stale_partition)),
                may_empty=stale_partitions,
            )
        if affected_partitions - stale_partitions:
            self.append(df.where(~in_stale_partition))
        return matched_keys_df

    def upsert_newer(
        self, df: DataFrame, keys: Sequence[str], version: Sequence[str]
    ) -> None:
        """Upsert rows that are new or have a higher `version`. Keys must be unique in `df`."""
        if self.exists():
            latest_version = F.max(F.struct(*version)).alias("_held")
            existing_versions_df = (
                self.read_beside(df).groupBy(*keys).agg(latest_version)
            )
            is_newer = F.col("_held").isNull() | (F.struct(*version) > F.col("_held"))
            df = storage.checkpoint(
                df.join(existing_versions_df, list(keys), "left").where(is_newer)
            )
        self.upsert(df, keys)

    def recover(self) -> None:
        """Complete a rewrite interrupted during the partition swap. Runs before writes."""
        pending_path = storage.join(self.location, PENDING_FOLDER)
        for name in storage.list_names(self.spark, pending_path):
            staging_path = storage.join(pending_path, name)
            if storage.exists(self.spark, storage.join(staging_path, outputs.SUCCESS)):
                self._apply(staging_path)

    def _rewrite(self, df: DataFrame, may_empty: set[str] | None = None) -> None:
        # Spark deletes each old partition just before moving the new one in. Keep a full staged
        # copy of the new rows until the swap finishes, so a failure in between loses no data.
        with storage.scratch_folder(
            self.spark, storage.join(self.location, PENDING_FOLDER)
        ) as staging_path:
            writer = self._rebalanced(df).write.options(**outputs.MARK_SUCCESS)
            writer.parquet(staging_path, mode="append")
            staged_df = self._apply(staging_path)
            if may_empty:
                for partition_path in may_empty - self._folders_of(staged_df):
                    self._overwrite_folder(partition_path, staged_df.limit(0))

    def _overwrite_folder(self, partition_path: str, df: DataFrame) -> None:
        data_columns = [
            name for name in self.schema.names if name not in self.partitions
        ]
        writer = (
            df.select(data_columns)
            .hint("rebalance")
            .write.options(**self.write_options)
        )
        writer.save(
            storage.join(self.location, partition_path),
            self.file_format,
            mode="overwrite",
        )

    def _apply(self, staging_path: str) -> DataFrame:
        """Commit fully staged data, then rename its marker so that it is never replayed."""
        df = self.spark.read.schema(self.schema).parquet(staging_path)
        self._swap_in(df)
        storage.rename(
            self.spark,
            storage.join(staging_path, outputs.SUCCESS),
            storage.join(staging_path, APPLIED_MARKER),
        )
        return df

    def _swap_in(self, df: DataFrame) -> None:
        self._writer(df).save(
            self.location, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).partitionBy(*self.partitions)
        return writer.options(**self.write_options, **outputs.MARK_SUCCESS)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(self.partitions)).select(self.schema.names)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return frames.rebalance_for_write(self._conform(df), *self.partitions)

    def _folder(self) -> Column:
        partition_values = {
            name: F.coalesce(F.col(name).cast("string"), F.lit(catalog.NULL_PARTITION))
            for name in self.partitions
        }
        return F.concat_ws(
            "/",
            *[
                F.concat(F.lit(f"{name}="), partition_values[name])
                for name in partition_values
            ],
        )

    def _folders_of(self, df: DataFrame) -> set[str]:
        paths_df = (
            df.withColumns(dict(self.partitions)).select(self._folder()).distinct()
        )
        return {path for (path,) in paths_df.collect()}

    def _read_folders(self, partition_paths: Collection[str]) -> DataFrame:
        return self._load(
            [storage.join(self.location, path) for path in sorted(partition_paths)]
        )

    def _load(self, locations: list[str]) -> DataFrame:
        existing_locations = storage.filter_existing(self.spark, locations)
        schema = self.read_schema or self.schema
        if not existing_locations:
            return self.decode(frames.empty(self.spark, schema))
        reader = self.spark.read.options(**self.read_options, basePath=self.location)
        patterns = [storage.escape_glob(location) for location in existing_locations]
        return self.decode(reader.load(patterns, self.file_format, schema))
