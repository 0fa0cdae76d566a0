"""Helpers for running Python code in Spark tasks, on slices of bounded size or per group."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from skyledger.llm.ragged import Ragged, concat_ranges

SLICE_BYTES = 2**20
ROWS_PER_BATCH = 2048
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, so other columns are pruned and cannot collide."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text(F.col("text")).alias("text"),
    )


def iter_slices(column: pa.Array) -> Iterator[slice]:
    """Split a text or list column into slices of `SLICE_BYTES` bytes or items.

    Rows are never split, so a slice may exceed the limit by at most one row.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    sizes = length_func(column).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(column)]))


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def release_memory() -> None:
    """Return freed memory to the OS, which this process's allocators would otherwise retain."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` with small batches, unless the session already sets a batch size.

    The executor and its Python worker each hold several off-heap copies of a batch (64 MB by
    default). Workers are reused across jobs, so each task also releases memory that earlier tasks
    have freed.
    """

    def release_and_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        return func(batches)

    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, 4 * SLICE_BYTES)
    return df.mapInArrow(release_and_run, schema)


def map_slices(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Call `func` with the Arrow columns of each slice, using `iter_slices` on the second column.

    `func` returns the output columns. Task memory therefore scales with the longest text rather
    than the partition size.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch.column(1)):
                yield _to_record_batch(func(*batch[row_slice].columns), arrow_schema)

    return _map_batches(df, process_batches, schema)


def map_with_passthrough(
    df: DataFrame,
    passthrough: Column,
    inputs: Sequence[Column],
    func: Callable,
    kind: DataType,
) -> DataFrame:
    """Return the `passthrough` columns as a `row` struct and `func(*inputs)` as `value`.

    The first input is a text column. Nesting the passthrough columns avoids name collisions.
    """
    input_df = df.select(F.struct(passthrough).alias("row"), *inputs)
    schema = StructType([input_df.schema["row"]]).toNullable().add("value", kind)
    return map_slices(input_df, lambda row, *columns: (row, func(*columns)), schema)


def _to_python_list(column: pa.Array) -> list:
    if column.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream the rows of each group, sorted by `order`, through `func`, which yields output rows.

    Unlike `applyInArrow`, this does not buffer whole groups and has almost no per-group overhead.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    get_key = itemgetter(*map(df.columns.index, keys))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*map(_to_python_list, batch.columns))
        )
        output_rows = (
            row for _, group in groupby(input_rows, get_key) for row in func(group)
        )
        for chunk in batched(output_rows, ROWS_PER_BATCH):
            yield _to_record_batch(zip(*chunk), arrow_schema)

    return _map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_batches,
        schema,
    )


class WordCache:
    """A per-worker cache for a pure function that maps words to rows of numbers.

    Each Python worker keeps its own copy of a broadcast value, which lets the cache persist across
    tasks. The cache is direct-mapped with a fixed size: a word's hash selects its slot and evicts
    any previous entry. Rows longer than `width` are not cached. Results never depend on the cache
    contents.
    """

    def __init__(
        self, spark: SparkSession, dtype: DTypeLike, width: int, n_slots: int = 2**21
    ):
        self._shared = spark.sparkContext.broadcast({})
        self._entry = np.dtype(
            [("check", "u8"), ("size", "u2"), ("row", dtype, (width,))]
        )
        self._width, self._n_slots = width, n_slots

    def _table(self) -> np.ndarray:
        if not self._shared.value:
            self._shared.value["table"] = np.zeros(self._n_slots, self._entry)
        return self._shared.value["table"]

    def apply(
        self, compute: Callable[[list[str]], Ragged], words: Sequence[bytes]
    ) -> Ragged:
        """Return one row per word, calling `compute` only on the cache misses."""
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64)
        slots = hashes[0::2] % self._n_slots
        checksums = hashes[1::2]
        entries = self._table()[slots]
        misses = np.flatnonzero(entries["check"] != checksums)
        computed = compute([words[index].decode() for index in misses.tolist()])

        cacheable = computed.sizes <= self._width
        new_entries = np.zeros(len(misses), self._entry)
        new_entries["check"], new_entries["size"] = checksums[misses], computed.sizes
        new_entries["row"] = computed.padded(self._width)
        self._table()[slots[misses[cacheable]]] = new_entries[cacheable]

        starts = np.arange(len(words)) * self._width
        sizes = entries["size"].astype(np.int64)
        starts[misses], sizes[misses] = (
            entries["row"].size + computed.bounds[:-1],
            computed.sizes,
        )
        values = np.concatenate([entries["row"].ravel(), computed.values])
        return Ragged.of_sizes(values[concat_ranges(starts, sizes)], sizes)
