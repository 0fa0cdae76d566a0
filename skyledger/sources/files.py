"""List and read every file in a folder, and write files with explicit names.

Spark's readers skip empty files and names that start with _ or ., and its writers generate their
own file names. These helpers work around both by doing the I/O in executor tasks, on any file
system that Arrow supports. Paths in DataFrames are relative to a root folder.
"""

import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import frames
from skyledger.functions.dates import epoch_to_utc
from skyledger.schemas import BYTES, LONG, TEXT, TIMESTAMP, struct
from skyledger.session import clone_session
from skyledger.sources import storage

LISTING_SCHEMA = struct(path=TEXT, size_bytes=LONG, modified_at=TIMESTAMP)
CONTENTS_SCHEMA = struct(path=TEXT, modified_at=TIMESTAMP, content=BYTES)
# Folders that Spark and this library use for uncommitted output and reports.
INTERNAL_FOLDERS = frozenset({"_temporary", "_pending", "_staging", "_reports"})
BYTES_PER_TASK = 32 * 2**20
FILES_PER_BATCH = 256
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Folder(NamedTuple):
    """An Arrow file system and root path, for file access inside tasks."""

    filesystem: fs.FileSystem
    root: str

    @classmethod
    def open(cls, qualified_location: str) -> "Folder":
        """Open a location returned by `storage.qualify_path`."""
        scheme, path = qualified_location.split(":", 1)
        uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
        return cls(*fs.FileSystem.from_uri(uri))

    def locate(self, path: str) -> str:
        """Resolve a relative path against the root."""
        return posixpath.join(self.root, path).rstrip("/")

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a temporary file that is moved to `path` on success."""
        target_path = self.locate(path)
        self.filesystem.create_dir(parent := posixpath.dirname(target_path))
        temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}")
        with self.filesystem.open_output_stream(temp_path) as stream:
            yield stream
        self.filesystem.move(temp_path, target_path)


def flat_map_rows(
    df: DataFrame,
    root: str,
    func: Callable[[Folder, dict], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Flat-map `func` over the rows, passing it the opened `root`. Tasks may rerun `func`."""
    location = storage.qualify_path(df.sparkSession, root)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder.open(location)
        input_rows = (row for batch in batches for row in batch.to_pylist())
        results = (result for row in input_rows for result in func(folder, row))
        for chunk in batched(results, FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _entries(folder: Folder, path: str) -> Iterator[dict]:
    """Yield the direct children of a path, or the root if it is a file. Folders have null size."""
    get_file_info = folder.filesystem.get_file_info
    is_file = not path and get_file_info(folder.root).is_file
    for entry in get_file_info(
        [folder.root] if is_file else fs.FileSelector(folder.locate(path))
    ):
        entry_path = posixpath.join(path, entry.base_name)
        if entry.is_file:
            yield {
                "path": entry_path,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }
        elif entry.base_name not in INTERNAL_FOLDERS:
            yield {"path": entry_path, "size_bytes": None}


def walk_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Recursively list the files ending in `suffix`, as a lazy DataFrame with `LISTING_SCHEMA`.

    The listing is recomputed on every action. Only `INTERNAL_FOLDERS` are excluded. Subfolders
    are distributed across tasks, which list one folder at a time.
    """

    def walk(folder: Folder, entry: dict) -> Iterator[dict]:
        if entry["size_bytes"] is not None:
            yield entry
            return
        for child in _entries(folder, entry["path"]):
            yield from walk(folder, child)

    seed_df = spark.range(1, numPartitions=1)
    top_level_df = flat_map_rows(
        seed_df, root, lambda folder, _: _entries(folder, ""), LISTING_SCHEMA
    )
    listing_df = flat_map_rows(
        frames.spread(top_level_df, "path"), root, walk, LISTING_SCHEMA
    )
    return frames.without_size_estimate(
        listing_df.where(F.col("path").endswith(suffix))
    )


def list_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Return a checkpointed snapshot of the `walk_files` listing."""
    return storage.checkpoint(walk_files(spark, root, suffix))


def is_hidden(path: Column) -> Column:
    """Return whether a path segment starts with _ or ., so Spark's readers may skip the file."""
    return path.rlike(r"(\A|/)[_.]")


def filter_skipped_by_spark(listing_df: DataFrame) -> DataFrame:
    """Return the hidden or empty files, for which Spark's readers produce no rows."""
    return listing_df.where(is_hidden(F.col("path")) | (F.col("size_bytes") == 0))


def with_listing_parallelism(spark: SparkSession) -> SparkSession:
    """Return a session that lists files with one task per core instead of one per file."""
    return clone_session(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    )


def repartition_by_size(listing_df: DataFrame) -> DataFrame:
    """Repartition a file listing so that no task gets much more than `BYTES_PER_TASK`."""
    min_partitions = (
        listing_df.agg(F.sum("size_bytes")).first()[0] or 0
    ) // BYTES_PER_TASK + 1
    return frames.spread(listing_df, "path", at_least=min_partitions)


def read_listed_files(
    listing_df: DataFrame, root: str, missing_ok: bool = False
) -> DataFrame:
    """Read only the listed files into `CONTENTS_SCHEMA`. Each task opens one file at a time.

    A file deleted since it was listed raises an error, or is skipped if `missing_ok` is set.
    """
    root_is_file = storage.is_file(listing_df.sparkSession, root)

    def read_file(folder: Folder, entry: dict) -> list[dict]:
        location = folder.root if root_is_file else folder.locate(entry["path"])
        try:
            with folder.filesystem.open_input_file(location) as file:
                return [entry | {"content": file.read()}]
        except FileNotFoundError:
            if missing_ok:
                return []
            raise

    return flat_map_rows(
        repartition_by_size(listing_df), root, read_file, CONTENTS_SCHEMA
    )


def read_files(
    spark: SparkSession, root: str, suffix: str, listing_df: DataFrame | None = None
) -> DataFrame:
    """Read every file returned by `list_files` into `CONTENTS_SCHEMA`.

    Spark's built-in scan would keep every path on the driver and launch a task per 32 small files.
    """
    listing_df = list_files(spark, root, suffix) if listing_df is None else listing_df
    return read_listed_files(listing_df.where(F.col("path").endswith(suffix)), root)


def _write_file(folder: Folder, row: dict) -> list[dict]:
    if row["content"] is not None:
        with folder.create(row["target"]) as stream:
            stream.write(row["content"])
    return [row]


def write_files_lazily(df: DataFrame, root: str) -> DataFrame:
    """Return `df` without `content`. Evaluating it writes each non-null content to its `target`.

    Writes are idempotent: a retried task overwrites the same paths.
    """
    storage.make_folder(df.sparkSession, root)
    files_df = df.withColumn("content", F.col("content").cast("binary"))
    return flat_map_rows(files_df, root, _write_file, df.drop("content").schema)


def write_lines(lines_df: DataFrame, root: str, header: str, suffix: str) -> None:
    """Write a single string column as one numbered file per partition, each with the `header`."""
    location = storage.qualify_path(lines_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():06d}{suffix}"
        with Folder.open(location).create(file_name) as stream:
            stream.write(f"{header}\n".encode())
            for batch in batches:
                batch_lines = pa.ListArray.from_arrays([0, len(batch)], batch.column(0))
                stream.write(pc.binary_join(batch_lines, "")[0].as_buffer())
        return iter(())

    terminated_df = lines_df.select(F.concat(*lines_df.columns, F.lit("\n")))
    terminated_df.mapInArrow(write_partition, "nothing int").write.save(
        format="noop", mode="append"
    )


def transfer_files(
    listing_df: DataFrame, source: str, target: str, keep_source: bool
) -> None:
    """Copy or move each listed `path` under `source` to its `new_path` under `target`."""
    location = storage.qualify_path(listing_df.sparkSession, target)

    def transfer_file(folder: Folder, entry: dict) -> tuple:
        target_folder = Folder.open(location)
        source_path = folder.locate(entry["path"])
        target_path = target_folder.locate(entry["new_path"])
        if keep_source:
            with folder.filesystem.open_input_file(source_path) as file:
                with target_folder.create(entry["new_path"]) as stream:
                    shutil.copyfileobj(file, stream)
        elif not target_folder.filesystem.get_file_info(target_path).is_file:
            target_folder.filesystem.create_dir(posixpath.dirname(target_path))
            target_folder.filesystem.move(source_path, target_path)
        return ()

    flat_map_rows(
        repartition_by_size(listing_df), source, transfer_file, LISTING_SCHEMA
    ).write.save(None, "noop", "append")


def modified_at() -> Column:
    """Return the UTC modification time of each row's source file, for file-based DataFrames."""
    return epoch_to_utc(
        F.unix_micros("_metadata.file_modification_time"), "MICROSECOND"
    )


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return the relative path of each row's source file, for a DataFrame read from `root`.

    If `root` is the file itself, return the file name.
    """
    prefix = storage.qualify_path(spark, root).split(":", 1)[1].rstrip("/") + "/"
    uri = F.col("_metadata.file_path")
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    location = F.when(uri.contains("%"), decoded_uri).otherwise(uri)
    subpath = F.substr(location, F.instr(location, prefix) + len(prefix))
    return F.when(location.contains(prefix), subpath).otherwise(
        F.substring_index(location, "/", -1)
    )


def parent_folder(path: Column) -> Column:
    """Return the parent folder of a relative path, or an empty string for a file in the root."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)
