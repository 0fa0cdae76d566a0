"""Helpers for any file system Spark is configured for, and the cluster's shared scratch space."""

import atexit
import posixpath
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_local_mode

MAX_PARALLEL_CHECKS = 8

join = posixpath.join


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme, which resolves the same on every node."""
    return _resolve_path(spark, location)[1].toString()


def escape_glob(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing file rather than a folder."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.isFile(path)


def filter_existing(spark: SparkSession, locations: Sequence[str]) -> list[str]:
    """Return the locations that exist. Long lists are checked in parallel."""
    with ThreadPoolExecutor(MAX_PARALLEL_CHECKS) as pool:
        map_fn = pool.map if len(locations) > MAX_PARALLEL_CHECKS else map
        return list(compress(locations, map_fn(partial(exists, spark), locations)))


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the locations that match a glob pattern."""
    filesystem, path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def iter_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily iterate over the names of a folder's direct children."""
    filesystem, path = _resolve_path(spark, folder)
    statuses = filesystem.listStatus(path) if filesystem.exists(path) else ()
    return (status.getPath().getName() for status in statuses)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    return sorted(iter_names(spark, folder))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _resolve_path(spark, folder)
    filesystem.mkdirs(path)


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not exist."""
    filesystem, path = _resolve_path(spark, location)
    filesystem.createNewFile(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    filesystem, target_path = _resolve_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def require_no_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise `ValueError` if the target equals the source, is inside it or contains it."""
    source_prefix, target_prefix = (
        qualify_path(spark, location).rstrip("/") + "/" for location in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"{target} overlaps {source}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which all executors can reach.

    A local session without one gets a new temporary folder, which goes when the process ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="skyledger-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    context.setCheckpointDir(temp_folder)
    return context.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder, so that they survive executor loss."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def new_unique_path(spark: SparkSession, parent: str | None = None) -> str:
    """Return a new unique path under `parent`, which defaults to the shared folder."""
    return join(parent or get_shared_folder(spark), f"skyledger-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a temporary folder that is deleted on exit, but left in place after an error."""
    folder = new_unique_path(spark, parent)
    make_folder(spark, folder)
    yield folder
    filesystem, path = _resolve_path(spark, folder)
    filesystem.delete(path, True)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage the rows as temporary Parquet files, readable by `spark` until the context exits."""
    with scratch_folder(spark) as folder:
        rows.write.parquet(folder, mode="append")
        yield spark.read.schema(rows.schema).parquet(folder)
