"""Read daily and monthly JSON documents, reporting every one that cannot be used.

A *regular* document is a single line that includes its keys, as this library writes it. A folder of
those needs one scan. Anything else goes through a fallback pass, which parses multiline files and
fills in missing keys from the caller's station and from the file's name and modification time.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import frames
from skyledger.functions import bodies
from skyledger.functions.cells import strip
from skyledger.functions.dates import parse_compact_day
from skyledger.schemas import RAW_DAYS_JSON, RAW_MONTHS_JSON, TEXT, struct
from skyledger.sources import catalog, files, formats, json_files, storage, tables

FAILURES_SCHEMA = struct(path=TEXT, problem=TEXT, text=TEXT)
_CORRUPT_RECORD_COLUMN = "corrupt_text"
_JSON_READ_OPTIONS = {
    **formats.JSON_READ_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Matches Spark writer output: partition folders, part files and the success marker.
_SPARK_OUTPUT_PATTERN = re.compile(r"[a-z]\w*=.*|part-[0-9]{5}-.*|_SUCCESS")

DocumentReducer = Callable[[DataFrame], DataFrame]


class DocumentReadResult(NamedTuple):
    """Rows from the valid documents, and any failures as `FAILURES_SCHEMA` rows."""

    rows: DataFrame
    failures: DataFrame | None


def _with_corrupt_record_field(schema: StructType) -> StructType:
    return StructType([*struct(**{_CORRUPT_RECORD_COLUMN: TEXT}), *schema])


def _is_corrupt_record() -> Column:
    # Spark also flags lines with mere type mismatches as corrupt, but those keep their observations.
    return F.col(_CORRUPT_RECORD_COLUMN).isNotNull() & F.col("observations").isNull()


@dataclass(frozen=True)
class RawFolder:
    """A folder's parsed `lines`, required `keys`, and fallback field expressions (`stand_ins`)."""

    location: str
    lines: DataFrame
    schema: StructType
    keys: tuple[str, ...]
    stand_ins: dict[str, Column]

    def _is_regular(self) -> Column:
        return ~_is_corrupt_record() & ~F.array_contains(
            F.array(*map(F.isnull, self.keys)), True
        )

    def _whole_files(self, lines_df: DataFrame) -> DataFrame:
        """Parse multiline files, which hold one JSON value but whose first line is invalid JSON."""
        first_lines_df = lines_df.where(F.col("opens_file") & _is_corrupt_record())
        contents_df = files.read_listed_files(
            first_lines_df.select(files.LISTING_SCHEMA.names), self.location
        )
        body = F.col("body")
        valid_df = json_files.as_documents(contents_df).where(
            bodies.is_single_json_value(body)
        )
        parsed = F.from_json(
            body, _with_corrupt_record_field(self.schema), _JSON_READ_OPTIONS
        )
        return valid_df.select("path", "modified_at", F.inline(F.array(parsed)))

    def _second_look(self) -> DataFrame:
        """Return every irregular document with its keys filled in, or with a `problem` set."""
        positioned_df = self.lines.withColumn(
            "place", F.struct("offset", F.monotonically_increasing_id())
        )
        # Keep only the position of regular lines, which is enough to find each file's first line.
        irregular_line = F.when(
            ~self._is_regular(), F.struct(*self.lines.drop("path", "offset").columns)
        )
        lines_df = storage.checkpoint(
            positioned_df.select("path", "place", irregular_line.alias("line"))
        )
        file_stats_df = lines_df.groupBy("path").agg(
            F.min("place").alias("first"), F.count("*").alias("n")
        )
        lines_df = frames.join_lookup(
            lines_df.where(F.isnotnull("line")), file_stats_df, ["path"], "inner"
        )
        lines_df = lines_df.select(
            "path",
            "line.*",
            (F.col("place") == F.col("first")).alias("opens_file"),
            (F.col("n") == 1).alias("is_alone"),
        )
        multiline_df = storage.checkpoint(
            self._whole_files(lines_df).withColumn("is_alone", F.lit(True))
        )
        documents_df = (
            lines_df.join(multiline_df, "path", "left_anti")
            .select(multiline_df.columns)
            .union(multiline_df)
        )

        missing_key_errors = [F.when(F.isnull(key), f"no {key}") for key in self.keys]
        problem = F.coalesce(
            F.when(_is_corrupt_record(), "unreadable"), *missing_key_errors
        )
        return storage.checkpoint(
            documents_df.withColumns(self.stand_ins).withColumn("problem", problem)
        )

    def read(self, reducer: DocumentReducer | None = None) -> DocumentReadResult:
        """Read the documents, applying `reducer` if given, which saves a scan of a regular folder."""
        if reducer is None:
            result_df = self.lines.where(self._is_regular()).select(self.schema.names)
            all_regular = self.lines.where(~self._is_regular()).isEmpty()
        else:
            observation = Observation()
            lines_df = self.lines.observe(
                observation, F.count_if(~self._is_regular()).alias("n_irregular")
            )
            regular_df = lines_df.where(self._is_regular()).select(self.schema.names)
            result_df = storage.checkpoint(reducer(regular_df))
            all_regular = observation.get["n_irregular"] == 0
        if all_regular:
            return DocumentReadResult(result_df, None)

        irregular_df = self._second_look()
        recovered_df = irregular_df.where(F.isnull("problem")).select(self.schema.names)
        failures_df = irregular_df.dropna(subset="problem").select(
            "path", "problem", _CORRUPT_RECORD_COLUMN
        )
        result_df = result_df.union(reducer(recovered_df) if reducer else recovered_df)
        return DocumentReadResult(
            result_df,
            None if failures_df.isEmpty() else failures_df.toDF(*FAILURES_SCHEMA.names),
        )


def _with_file_metadata(scan_df: DataFrame, location: str) -> DataFrame:
    return scan_df.select(
        "*",
        files.relative_path(scan_df.sparkSession, location).alias("path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        files.modified_at().alias("modified_at"),
        F.col("_metadata.file_block_start").alias("offset"),
    )


def _read_skipped_files(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read the lines of hidden JSON files, and emit one corrupt record for each empty file."""
    listing_df = files.filter_skipped_by_spark(
        files.list_files(spark, location, json_files.SUFFIX)
    )
    lines_df = json_files.as_documents(
        files.read_listed_files(listing_df, location)
    ).select(
        "path",
        "modified_at",
        F.octet_length("body").alias("size_bytes"),
        F.posexplode(F.split(strip(F.col("body")), r"[\r\n]\s*")).alias(
            "offset", "text"
        ),
    )
    parsed_df = frames.with_column_evaluated_once(
        lines_df, "fields", F.from_json("text", schema, _JSON_READ_OPTIONS)
    )
    corrupt_record = F.when(F.col("text") == "", "").otherwise(
        F.col(_CORRUPT_RECORD_COLUMN)
    )
    return (
        parsed_df.select("fields.*", *lines_df.columns)
        .withColumn(_CORRUPT_RECORD_COLUMN, corrupt_record)
        .drop("text")
    )


def _read_all_lines(scan_df: DataFrame, location: str) -> DataFrame:
    """Return a scan's lines plus, unless Spark wrote the folder, those of the files it skips.

    The scan skips files next to partition folders or in other subfolders, and those matched by
    `files.filter_skipped_by_spark`.
    """
    spark = scan_df.sparkSession
    lines_df = _with_file_metadata(scan_df, location)
    names = storage.iter_names(spark, location)
    if all(
        name in files.INTERNAL_FOLDERS or _SPARK_OUTPUT_PATTERN.fullmatch(name)
        for name in names
    ):
        return lines_df
    reader = spark.read.options(**_JSON_READ_OPTIONS, recursiveFileLookup=True)
    recursive_df = _with_file_metadata(
        reader.json(storage.escape_glob(location), scan_df.schema), location
    )
    in_partition = F.col("path").rlike("=.*/")
    unpartitioned_df = recursive_df.where(
        ~in_partition & ~files.is_hidden(F.col("path"))
    )
    skipped_df = _read_skipped_files(spark, location, scan_df.schema)
    return (
        lines_df.where(in_partition)
        .unionByName(unpartitioned_df)
        .unionByName(skipped_df)
    )


def read_daily_documents(
    spark: SparkSession,
    location: str,
    station: str | None = None,
    predicate: Column | None = None,
) -> RawFolder:
    """Read daily documents in any folder layout through a catalog table.

    A document without keys is assigned to `station` and, if it is the only one in its file, to the
    yyyyMMdd date that ends the file name. Lines with a request date are filtered by `predicate`.
    """
    table_name = catalog.derive_table_name(spark, "raw_lines", location)
    schema = tables.LANDED_DOCUMENTS_SCHEMA
    catalog.register_table(
        spark,
        table_name,
        location,
        _with_corrupt_record_field(schema),
        "json",
        _JSON_READ_OPTIONS,
    )
    lines_df = tables.with_landed_identity(
        _read_all_lines(spark.table(table_name), location)
    )
    if predicate is not None:
        lines_df = lines_df.where(F.isnull("request_date") | predicate)
    filename_date = parse_compact_day(
        F.regexp_extract("path", r"(?<![0-9])([0-9]{8})\.json\z", 1)
    )
    fallbacks = {
        "station": F.coalesce(F.lit(station), "station"),
        "request_date": F.coalesce(
            "request_date", F.when(F.col("is_alone"), filename_date)
        ),
        "landed_at": F.coalesce("landed_at", "modified_at"),
        "doc_id": F.coalesce("doc_id", F.xxhash64("path")),
    }
    return RawFolder(
        location, lines_df, RAW_DAYS_JSON, ("station", "request_date"), fallbacks
    )


def archives(
    spark: SparkSession, location: str, station: str | None = None
) -> RawFolder:
    """Read monthly historical documents, defaulting a missing station to `station`."""
    reader = spark.read.options(**_JSON_READ_OPTIONS).schema(
        _with_corrupt_record_field(RAW_MONTHS_JSON)
    )
    lines_df = _read_all_lines(reader.json(storage.escape_glob(location)), location)
    fallbacks = {"station": F.coalesce("station", F.lit(station))}
    return RawFolder(location, lines_df, RAW_MONTHS_JSON, ("station",), fallbacks)
