"""Overwrite job outputs, and write rejected rows and failure reports."""

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.sources import files, storage

FAILURES = "_reports/failures"
SUCCESS = "_SUCCESS"
UNFINISHED = "_UNFINISHED"
_MARKING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
MARK_SUCCESS = {_MARKING: "true"}

LAYOUTS_WRITTEN_IN_PLACE = 4
# Patterns for partition folder names that Spark's writer reproduces unchanged.
_VALUE = "[0-9A-Za-z][0-9A-Za-z_.-]*"
_PARTITION = f"([a-z][a-z0-9_]*)={_VALUE}"


def replace(
    spark: SparkSession, writer: DataFrameWriter, folder: str, complete: bool = True
) -> None:
    """Overwrite a previous run's output, marking it `_SUCCESS` if `complete`, else `_UNFINISHED`.

    Raise FileExistsError if the folder holds other content, so a mistyped path cannot delete data.
    """
    existing_names = set(storage.list_names(spark, folder)) - {"_reports"}
    if existing_names and not {SUCCESS, UNFINISHED, "_temporary"} & existing_names:
        raise FileExistsError(f"{folder} holds files that are not the output of a job")
    writer = writer.option(_MARKING, complete).option(
        "partitionOverwriteMode", "static"
    )
    writer.save(folder, mode="overwrite")
    if not complete:
        storage.create_marker_file(spark, storage.join(folder, UNFINISHED))


def overwrite_parquet(df: DataFrame, folder: str) -> None:
    """Overwrite the folder with `df` as Parquet, using the safety check in `replace`."""
    replace(df.sparkSession, df.write.format("parquet"), folder)


def _snappy_writer(
    df: DataFrame, partition_cols: list[str], evenly_split: bool = False
) -> DataFrameWriter:
    if partition_cols or not evenly_split:
        df = frames.rebalance_for_write(df, *partition_cols)
    writer = df.write.format("parquet").partitionBy(*partition_cols)
    return writer.option("compression", "snappy").option(_MARKING, False)


class _PartitionLayout(NamedTuple):
    """The target of one write: all partitions with the same `keys`, or a single `plain` folder."""

    keys: list[str]
    plain: str

    def holds(self, folder: Column) -> Column:
        """Return whether a relative folder path matches this layout."""
        pattern = "/".join(f"{key}={_VALUE}" for key in self.keys)
        return folder.rlike(rf"\A{pattern}\z") if self.keys else folder == self.plain

    def writer(self, df: DataFrame, evenly_split: bool) -> DataFrameWriter:
        """Return a writer for the rows matching this layout, to be saved in the `plain` folder."""
        partition_values = F.str_to_map("folder", F.lit("/"), F.lit("="))
        layout_df = df.where(self.holds(F.col("folder"))).withColumns(
            {k: partition_values[k] for k in self.keys}
        )
        return _snappy_writer(layout_df.drop("folder"), self.keys, evenly_split)


def _find_largest_layouts(df: DataFrame, limit: int) -> list[_PartitionLayout]:
    folder = F.col("folder")
    keys = F.split(F.regexp_replace(folder, _PARTITION, "$1"), "/")
    has_no_name_conflicts = (
        F.array_except(keys, F.lit([name.lower() for name in df.columns])) == keys
    )
    is_partitioned = (
        folder.rlike(rf"\A{_PARTITION}(/{_PARTITION})*\z") & has_no_name_conflicts
    )
    by_layout = (
        df.groupBy("folder")
        .count()
        .groupBy(
            F.when(is_partitioned, keys).otherwise(F.array()).alias("keys"),
            F.when(is_partitioned, "").otherwise(folder).alias("plain"),
        )
    )
    layout_counts_df = by_layout.sum("count").orderBy(
        F.desc("sum(count)"), "keys", "plain"
    )
    return [
        _PartitionLayout(row["keys"], row["plain"])
        for row in layout_counts_df.take(limit)
    ]


def _write_and_move(df: DataFrame, root: str) -> None:
    """Stage any number of folders in one job, then move the files into place in parallel."""
    spark = df.sparkSession
    with storage.scratch_folder(spark, storage.join(root, "_staging")) as staging_path:
        hashed_df = df.withColumn("folder", F.md5("folder"))
        _snappy_writer(hashed_df, ["folder"]).save(staging_path, mode="append")
        folders_df = df.select("folder").distinct()
        staged_files_df = files.list_files(spark, staging_path, ".parquet")
        path = F.col("path")
        moves_df = staged_files_df.join(
            folders_df, path.substr(len("folder=") + 1, 32) == F.md5("folder")
        )
        new_path = F.concat_ws(
            "/", F.nullif("folder", F.lit("")), F.substring_index(path, "/", -1)
        )
        files.transfer_files(
            moves_df.withColumn("new_path", new_path),
            staging_path,
            root,
            keep_source=False,
        )


def overwrite_folders(df: DataFrame, root: str, evenly_split: bool = False) -> None:
    """Overwrite `root` with Snappy Parquet via `replace`, routing rows by their relative `folder`.

    The largest layouts, such as year=/month=/day= and historical, are written in place. Set
    `evenly_split` if the input partitions are already balanced, as in a staged table, to skip the
    shuffle for unpartitioned folders such as historical. The success marker is written last.
    """
    spark = df.sparkSession
    layouts = _find_largest_layouts(df, LAYOUTS_WRITTEN_IN_PLACE + 1)
    in_place_layouts = layouts[:LAYOUTS_WRITTEN_IN_PLACE]
    root_layout = next(
        (layout for layout in in_place_layouts if not layout.plain),
        _PartitionLayout([], ""),
    )
    replace(spark, root_layout.writer(df, evenly_split), root, complete=False)
    remaining_df = df.where(~root_layout.holds(F.col("folder")))
    for layout in in_place_layouts:
        if layout != root_layout:
            layout.writer(df, evenly_split).save(
                storage.join(root, layout.plain), mode="append"
            )
            remaining_df = remaining_df.where(~layout.holds(F.col("folder")))
    if layouts != in_place_layouts:
        _write_and_move(remaining_df, root)
    storage.rename(spark, storage.join(root, UNFINISHED), storage.join(root, SUCCESS))


def new_run_folder(parent: str) -> str:
    """Return a run=<UTC timestamp> path for output that must not overwrite earlier runs."""
    return storage.join(
        parent, f"run={datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S.%fZ}"
    )


def write_rejects(rejects_df: DataFrame, rejects_folder: str) -> None:
    """Write rejected rows as Parquet to a new run folder."""
    rejects_df.hint("rebalance").write.parquet(new_run_folder(rejects_folder))


def write_failures(failures_df: DataFrame, output_folder: str) -> None:
    """Write a report of skipped inputs to a subfolder of the output that readers ignore."""
    write_rejects(failures_df, storage.join(output_folder, FAILURES))
