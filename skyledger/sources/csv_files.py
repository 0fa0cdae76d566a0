"""Read external CSV files so that a malformed line never corrupts other records.

Spark's multiline reader lets an unclosed quote consume the following lines, rewrites line breaks
inside cells, and reads each file in a single task. This module scans files as plain text instead.
A line that opens a quoted cell is merged with the lines up to the closing quote only if the result
is a valid record; otherwise it is treated as a single malformed record.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions import cells
from skyledger.sources import files, storage

LINES_PER_CHUNK = 4096


class CsvRecords(NamedTuple):
    """Parsed CSV `rows`, and the column `names` found in the valid headers."""

    rows: DataFrame
    names: list[str]


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Convert scan ids, which are consecutive within a split, to a 1-based `line_no` per file."""
    splits_df = lines_df.groupBy("path", "offset").agg(
        F.min("id").alias("low"), F.count("*").alias("n")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("path").orderBy("offset")
    ) - F.col("n")
    shifts_df = splits_df.select(
        "path", "offset", (preceding_count + 1 - F.col("low")).alias("shift")
    )
    joined_df = frames.join_lookup(
        lines_df, storage.checkpoint(shifts_df), ["path", "offset"], "inner"
    )
    return joined_df.select(
        "path", (F.col("id") + F.col("shift")).alias("line_no"), "text"
    )


def _explode_line_spans(spans_df: DataFrame) -> DataFrame:
    """Return one row per `line_no` from `first` to `last`, exploding in chunks to cap array size."""
    chunk_starts = F.explode(F.sequence("first", "last", F.lit(LINES_PER_CHUNK)))
    chunk_lines = F.sequence(
        "line_no", F.least(F.col("line_no") + LINES_PER_CHUNK - 1, "last")
    )
    exploded_df = spans_df.withColumn("line_no", chunk_starts).withColumn(
        "line_no", F.explode(chunk_lines)
    )
    return frames.without_size_estimate(exploded_df)


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return the valid multiline records, each spanning the lines from `line_no` to `last`."""
    file_window = Window.partitionBy("path").orderBy("line_no")
    text = F.col("text")
    odd_quotes_df = lines_df.where(
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1
    )
    opens_quote = cells.ends_inside_quotes(text)
    closes_quote = cells.is_valid_record(F.concat(F.lit('"'), text))
    boundaries_df = odd_quotes_df.select(
        "path", "line_no", opens_quote.alias("opens"), closes_quote.alias("closes")
    )
    # Validate the closing line first to avoid collecting every line between two unclosed quotes.
    lead_cols = {
        "last": F.lead("line_no").over(file_window),
        "closed": F.lead("closes").over(file_window),
    }
    spans_df = boundaries_df.withColumns(lead_cols).where("opens AND closed")
    span_lines_df = _explode_line_spans(
        spans_df.withColumnRenamed("line_no", "first")
    ).join(lines_df, ["path", "line_no"])
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", text)))["text"], "\n"
    )
    by_record = span_lines_df.groupBy("path", F.col("first").alias("line_no"), "last")
    valid_df = by_record.agg(record_text.alias("text")).where(
        cells.is_valid_record(text)
    )

    # A closing line may also appear to open the next record. Keep alternate spans in such a chain.
    overlaps_previous = F.lag("last").over(file_window).eqNullSafe(F.col("line_no"))
    ranked_df = valid_df.withColumns(
        {"rank": F.row_number().over(file_window), "follows": overlaps_previous}
    )
    chain_start = F.max(F.when(~F.col("follows"), F.col("rank"))).over(file_window)
    non_overlapping_df = ranked_df.withColumn(
        "counts", (F.col("rank") - chain_start) % 2 == 0
    ).where("counts")
    return non_overlapping_df.select(valid_df.columns)


def _has_valid_header(required: Sequence[str]) -> Column:
    header = F.col("header")
    has_required = F.array_size(F.array_except(F.lit(list(required)), header)) == 0
    return F.coalesce(has_required & (F.array_distinct(header) == header), F.lit(False))


def _record_error(required: Sequence[str]) -> Column:
    return (
        F.when(~_has_valid_header(required), "(header)")
        .when(F.isnull("cells"), "(syntax)")
        .when(F.array_size("cells") != F.array_size("header"), "(cell count)")
    )


def _extract_headers(df: DataFrame) -> DataFrame:
    first_lines_df = df.groupBy("path").agg(F.min("line_no").alias("line_no"))
    return df.join(first_lines_df, first_lines_df.columns).select(
        "path",
        F.col("line_no").alias("top"),
        F.transform("cells", F.lower).alias("header"),
    )


def _collect_column_names(headers_df: DataFrame) -> list[str]:
    names_df = (
        headers_df.select("header").distinct().select(F.posexplode("header")).dropna()
    )
    return [
        name
        for name, _ in names_df.groupBy("col")
        .min("pos")
        .sort("min(pos)", "col")
        .collect()
    ]


@contextmanager
def records(
    spark: SparkSession, location: str, required: Sequence[str]
) -> Iterator[CsvRecords]:
    """Yield the CSV records of a file or folder, usable only inside the `with` block.

    Lines may end in LF or CRLF. Each record has its `path`, starting `line_no`, `text`, `cells`
    and the file's lowercased `header`. `problem` says why it cannot be read by column name: a
    header missing `required` columns, malformed quoting or UTF-8, or a cell count mismatch. Blank
    lines and valid headers are dropped. An empty or hidden CSV file yields one row with `problem`
    set accordingly.
    """
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    path = files.relative_path(spark, location)
    text_df = reader.text(storage.escape_glob(location)).where(~files.is_hidden(path))
    raw_lines_df = text_df.select(
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("text"),
    )
    skipped_df = files.filter_skipped_by_spark(
        files.list_files(spark, location, ".csv")
    )
    skipped_df = skipped_df.select(
        "path", F.lit("(empty or hidden file)").alias("problem")
    )
    with storage.staged(spark, raw_lines_df) as staged_lines_df:
        lines_df = _with_line_numbers(staged_lines_df)
        multiline_df = storage.checkpoint(_find_multiline_records(lines_df))
        consumed_lines_df = _explode_line_spans(
            multiline_df.select("path", F.col("line_no").alias("first"), "last")
        )
        single_line_df = lines_df.join(
            consumed_lines_df, ["path", "line_no"], "left_anti"
        )
        records_df = single_line_df.where(~F.col("text").isin("", "\r")).unionByName(
            multiline_df.drop("last")
        )
        parsed_df = records_df.withColumn("cells", cells.split_record(F.col("text")))
        with storage.staged(spark, parsed_df) as staged_records_df:
            headers_df = storage.checkpoint(_extract_headers(staged_records_df))
            with_header_df = frames.join_lookup(
                staged_records_df, headers_df, ["path"], "inner"
            )
            validated_df = with_header_df.withColumn("problem", _record_error(required))
            result_df = validated_df.where("line_no > top OR problem IS NOT NULL").drop(
                "top"
            )
            column_names = _collect_column_names(
                headers_df.where(_has_valid_header(required))
            )
            yield CsvRecords(
                result_df.unionByName(skipped_df, allowMissingColumns=True),
                column_names,
            )


def cell(name: str) -> Column:
    """Look up a record's cell by header name. Return null if it is empty or missing."""
    return F.get("cells", (F.array_position("header", name) - 1).cast("int")).alias(
        name
    )
