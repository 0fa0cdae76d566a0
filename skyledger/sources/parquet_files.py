"""Read folders of Parquet files that have inconsistent schemas or corrupt data.

Footers are read on the executors. Files with matching column types are then read by one native
Spark scan, regardless of column order or missing columns, and the scans are cast to a common
schema.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    NumericType,
    ShortType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_type

from skyledger import frames
from skyledger.functions.dates import epoch_to_utc
from skyledger.schemas import DOUBLE, LONG, MEASURE_TYPES, TEXT, TIMESTAMP, struct
from skyledger.sources import files, storage

SUFFIX = ".parquet"
SOURCE_FILE = "_source_file"
# Reserved because the jobs add columns with these names.
RESERVED_COLUMNS = [SOURCE_FILE, "folder", "route", "only_day"]
SMALL_FILE_BYTES = 2**20

INVENTORY_SCHEMA = struct(
    path=TEXT, size_bytes=LONG, state=TEXT, n_rows=LONG, date_type=TEXT, date_unit=TEXT
)
_FOOTER_SCHEMA = StructType(
    [*INVENTORY_SCHEMA, *struct(columns=ArrayType(struct(name=TEXT, kind=TEXT)))]
)
_READ_ERRORS = (pa.ArrowException, OSError)
_COPY_SUFFIX = "/copy"

# A column's encoded type (the `kind` field) is its Spark type as JSON, or one of these sentinels.
_NANOS, _UNSUPPORTED = "nanos", "unsupported"
# The types Spark uses for unsigned integers, keyed by bit width.
_UNSIGNED_TO_SPARK_TYPE = {
    8: ShortType(),
    16: IntegerType(),
    32: LONG,
    64: DecimalType(20),
}


def _encode_arrow_type(arrow_type: pa.DataType, is_int96: bool) -> str:
    if is_int96:
        return TimestampType().json()
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        return _NANOS
    if pa.types.is_unsigned_integer(arrow_type):
        return _UNSIGNED_TO_SPARK_TYPE[arrow_type.bit_width].json()
    try:
        return (
            _UNSUPPORTED
            if pa.types.is_time(arrow_type)
            else from_arrow_type(arrow_type, True).json()
        )
    except PySparkTypeError:
        return _UNSUPPORTED


def _describe_date_type(arrow_type: pa.DataType | None, is_int96: bool) -> dict:
    if arrow_type is None:
        return {"date_type": "absent"}
    if pa.types.is_timestamp(arrow_type):
        return {
            "date_type": "timestamp",
            "date_unit": "int96" if is_int96 else arrow_type.unit,
        }
    if _encode_arrow_type(arrow_type, False) == TEXT.json():
        return {"date_type": "string"}
    return {"date_type": "date" if pa.types.is_date(arrow_type) else "other"}


def _read_footer_metadata(source: pa.NativeFile) -> dict:
    """Return a file's state, row count and column types from its Parquet footer."""
    try:
        schema = (footer := pq.read_metadata(source)).schema
        arrow_schema = schema.to_arrow_schema()
    except _READ_ERRORS:
        return {"state": "unreadable" if source.size() else "empty"}
    int96_columns = {
        column.path for column in schema if column.physical_type == "INT96"
    }
    names = [name.lower() for name in arrow_schema.names]
    columns = [
        (
            name,
            (
                _encode_arrow_type(field.type, field.name in int96_columns)
                if names.count(name) == 1
                else _UNSUPPORTED
            ),
        )
        for name, field in zip(names, arrow_schema)
        if not pa.types.is_null(field.type)
    ]
    date_info = _describe_date_type(
        dict(zip(arrow_schema.names, arrow_schema.types)).get("date"),
        "date" in int96_columns,
    )
    return {"state": "ok", "n_rows": footer.num_rows, "columns": columns, **date_info}


def _decode_spark_type(encoded_type: str) -> DataType:
    if encoded_type == _NANOS:
        return LONG
    return StructField.fromJson({"name": "", "type": json.loads(encoded_type)}).dataType


def _normalized_type(encoded_type: str) -> DataType:
    return (
        TIMESTAMP
        if encoded_type in (_NANOS, TimestampType().json())
        else _decode_spark_type(encoded_type)
    )


def _normalize_column(name: str, encoded_type: str) -> Column:
    """Convert a stored column to its `_normalized_type`. All timestamps are normalized to UTC."""
    column = frames.column_named(name)
    if encoded_type == _NANOS:
        micros = F.call_function(
            "div", column - F.pmod(column, F.lit(1000)), F.lit(1000)
        )
        return epoch_to_utc(micros, "MICROSECOND")
    is_tz_aware = encoded_type == TimestampType().json()
    return epoch_to_utc(F.unix_micros(column), "MICROSECOND") if is_tz_aware else column


def _collect_column_types(files_df: DataFrame) -> dict[str, list[str]]:
    """Map columns, in their most common order, to their supported types, most frequent first."""
    columns_df = files_df.select(F.posexplode("columns")).select("pos", "col.*")
    grouped = columns_df.where(F.col("kind") != _UNSUPPORTED).groupBy("name", "kind")
    type_stats = grouped.agg(-F.count("*"), F.mode("pos", True)).collect()
    types_by_column = defaultdict(list)
    for name, encoded_type, _, position in sorted(
        type_stats, key=lambda row: (row[2], row[1])
    ):
        types_by_column[name].append((position, encoded_type))
    ordered_names = sorted(
        types_by_column, key=lambda name: (types_by_column[name][0][0], name)
    )
    return {
        name: [encoded_type for _, encoded_type in types_by_column[name]]
        for name in ordered_names
    }


def _type_family(dtype: DataType) -> DataType:
    return DOUBLE if isinstance(dtype, NumericType) else dtype


def _resolve_common_type(name: str, encoded_types: list[str]) -> DataType:
    """Pick a known measure's type family, or else the most frequent type's, and widen within it."""
    types = [_normalized_type(encoded_type) for encoded_type in encoded_types]
    measure_types = [
        dtype
        for dtype in types
        if _type_family(dtype) == _type_family(MEASURE_TYPES.get(name))
    ]
    compatible_types = {
        dtype
        for dtype in types
        if _type_family(dtype) == _type_family((measure_types or types)[0])
    }
    if len(compatible_types) == 1:
        return compatible_types.pop()
    return (
        LONG
        if all(isinstance(dtype, IntegralType) for dtype in compatible_types)
        else DOUBLE
    )


def _has_hidden_name() -> Column:
    return files.is_hidden(F.substring_index("path", "/", -1))


@dataclass(frozen=True)
class _FileScanner:
    """Scans listed files. Spark does not read hidden files, so those are read from `copies`."""

    spark: SparkSession
    root: str
    copies: str

    def scans(
        self, files_df: DataFrame, **options
    ) -> Iterator[tuple[DataFrame, dict[str, str]]]:
        """Yield a scan with `SOURCE_FILE`, and its column types, per group of compatible files."""
        default_types = {
            name: column_types[0]
            for name, column_types in _collect_column_types(files_df).items()
        }
        default_type_map = F.from_json(
            F.lit(json.dumps(default_types)), "map<string, string>"
        )
        overrides = F.filter(
            "columns", lambda c: ~c["kind"].eqNullSafe(default_type_map[c["name"]])
        )
        # As with any Spark scan, the driver needs the file paths for planning.
        keyed_paths_df = files_df.select(
            F.to_json(F.sort_array(overrides)), _has_hidden_name(), "path"
        )
        groups = defaultdict(list)
        for overrides_json, is_copy, path in keyed_paths_df.toLocalIterator(
            prefetchPartitions=True
        ):
            groups[overrides_json, is_copy].append(path)

        reader = files.with_listing_parallelism(self.spark).read.options(
            recursiveFileLookup=True, **options
        )
        for (overrides_json, is_copy), paths in sorted(groups.items()):
            column_types = default_types | {
                column["name"]: column["kind"] for column in json.loads(overrides_json)
            }
            column_types = {
                name: encoded_type
                for name, encoded_type in column_types.items()
                if encoded_type != _UNSUPPORTED
            }
            root, suffix = (self.copies, _COPY_SUFFIX) if is_copy else (self.root, "")
            schema = struct(
                **{
                    name: _decode_spark_type(encoded_type)
                    for name, encoded_type in column_types.items()
                }
            )
            locations = [
                storage.escape_glob(storage.join(root, path + suffix)) for path in paths
            ]
            path = files.relative_path(self.spark, root)
            source_file = F.left(path, F.length(path) - len(suffix))
            yield reader.schema(schema).parquet(*locations).withColumn(
                SOURCE_FILE, source_file
            ), column_types

    def readable_rows(self, files_df: DataFrame) -> DataFrame:
        """Return each `path` with `n_read`, the number of rows read before any corruption."""
        count_dfs = [
            frames.empty(self.spark, struct(path=TEXT, n_read=LONG, n_values=LONG))
        ]
        for scan_df, column_types in self.scans(files_df, ignoreCorruptFiles=True):
            # Count non-null values to force the scan to decode every column.
            non_null_flags = (
                frames.column_named(name).isNotNull().cast("int")
                for name in column_types
            )
            n_values = F.sum(sum(non_null_flags, F.lit(0)))
            count_dfs.append(scan_df.groupBy(SOURCE_FILE).agg(F.count("*"), n_values))
        return storage.checkpoint(reduce(DataFrame.union, count_dfs)).drop("n_values")


@dataclass(frozen=True)
class ParquetFolder:
    """A folder and its `inventory`, which has one row per `.parquet` file at any depth.

    `state` is empty, unreadable (invalid footer), damaged (some of the data cannot be read), or
    ok. `date_type` and `date_unit` describe the column named `date`, matched case-sensitively.
    """

    inventory: DataFrame
    scanner: _FileScanner

    def read(self, needs_date: bool = False) -> tuple[DataFrame, DataFrame]:
        """Return the rows of all valid files with `SOURCE_FILE`, and the inventory with `error`.

        The schema is the union of all valid files' columns, in lowercase. `date` is a string:
        timestamps become yyyy-MM-dd, strings are unchanged, and a missing column becomes null.
        Numeric types are widened to a common type; files with any other type conflict are rejected.
        """
        has_date = F.array_contains("columns.name", "date")
        error = (
            F.when(F.col("state") != "ok", F.col("state"))
            .when(F.lit(needs_date) & ~has_date, "no date column")
            .when(
                F.array_contains("columns.kind", _UNSUPPORTED),
                "a column cannot be read",
            )
            .when(
                F.arrays_overlap("columns.name", F.lit(RESERVED_COLUMNS)),
                "a reserved column name",
            )
        )
        files_df = self.inventory.withColumn("error", error)
        types_by_column = _collect_column_types(files_df.where(F.isnull("error")))
        target_types = {
            name: _resolve_common_type(name, types_by_column[name])
            for name in types_by_column
        } | {"date": TEXT}
        type_conflicts = [
            f"{name} is {encoded_type}"
            for name in types_by_column.keys() - {"date"}
            for encoded_type in types_by_column[name]
            if _type_family(_normalized_type(encoded_type))
            != _type_family(target_types[name])
        ]
        type_labels = F.transform(
            "columns", lambda c: F.concat_ws(" is ", c["name"], c["kind"])
        )
        first_conflict = F.get(
            F.filter(type_labels, lambda label: label.isin(type_conflicts)), 0
        )
        files_df = files_df.withColumn("error", F.coalesce("error", first_conflict))

        def cast_to_target(name: str, encoded_type: str | None) -> Column:
            value = (
                F.lit(None)
                if encoded_type is None
                else _normalize_column(name, encoded_type)
            )
            is_timestamp_date = (
                name == "date"
                and encoded_type is not None
                and _normalized_type(encoded_type) == TIMESTAMP
            )
            return (
                (value.cast("date") if is_timestamp_date else value)
                .cast(target_types[name])
                .alias(name)
            )

        dfs = [
            frames.empty(
                self.scanner.spark, struct(**target_types, **{SOURCE_FILE: TEXT})
            )
        ]
        for scan_df, scan_types in self.scanner.scans(
            files_df.where(F.isnull("error"))
        ):
            dfs.append(
                scan_df.select(
                    *[cast_to_target(n, scan_types.get(n)) for n in target_types],
                    SOURCE_FILE,
                )
            )
        return reduce(DataFrame.union, dfs), files_df.drop("columns")


@contextmanager
def open_folder(spark: SparkSession, root: str) -> Iterator[ParquetFolder]:
    """Build a folder's file inventory. Its rows can be read until the context exits."""

    def read_footer(folder: files.Folder, file_info: dict) -> list[dict]:
        with folder.filesystem.open_input_file(
            folder.locate(file_info["path"])
        ) as source:
            return [file_info | _read_footer_metadata(source)]

    listing_df = frames.spread(files.list_files(spark, root, SUFFIX), "path")
    footers_df = storage.checkpoint(
        files.flat_map_rows(listing_df, root, read_footer, _FOOTER_SCHEMA)
    )
    valid_df = footers_df.where(F.col("state") == "ok")
    with storage.scratch_folder(spark) as copies_folder:
        if not (hidden_df := valid_df.where(_has_hidden_name())).isEmpty():
            renamed_df = hidden_df.withColumn(
                "new_path", F.concat("path", F.lit(_COPY_SUFFIX))
            )
            files.transfer_files(renamed_df, root, copies_folder, keep_source=True)
        scanner = _FileScanner(spark, root, copies_folder)
        counts_df = footers_df.join(scanner.readable_rows(valid_df), "path", "left")
        has_count_mismatch = F.coalesce("n_read", F.lit(0)) != F.col("n_rows")
        inventory_df = counts_df.withColumn(
            "state", F.when(has_count_mismatch, "damaged").otherwise(F.col("state"))
        )
        yield ParquetFolder(storage.checkpoint(inventory_df.drop("n_read")), scanner)


def read_with_folder(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read the output of `outputs.overwrite_folders`, adding each row's relative `folder`."""
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(root)
    # Scan by size separately: with many small files, Spark packs the large ones into few tasks.
    is_small = F.col("_metadata.file_size") < SMALL_FILE_BYTES
    path = files.relative_path(spark, root).alias("folder")
    small_df, large_df = (
        df.where(size_filter).select(path, "*") for size_filter in (is_small, ~is_small)
    )
    return large_df.union(small_df).withColumn(
        "folder", files.parent_folder(F.col("folder"))
    )
