"""Process API responses saved as files, whose station and date come only from the path.

Each file is a row of `path`, `station`, `modified_at` and `content`.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions import bodies
from skyledger.functions.arrays import let
from skyledger.functions.dates import format_compact_date, parse_compact_day
from skyledger.operators import responses, rollup
from skyledger.schemas import DOCUMENT_KEY

NAME_PREFIX = "weather_data_"
FILE_VERSION = ("modified_at", "path")


def _body_error(body: Column) -> Column:
    def verdict_to_error(verdict: Column) -> Column:
        # The parser rejects a mistyped `observations` even if a later duplicate key overrides it.
        is_recoverable = bodies.count_valid_readings(
            bodies.deduplicate_json_keys(body)
        ).isNotNull()
        is_valid = (verdict == "ok") | ((verdict == "bad_element") & is_recoverable)
        return F.when(verdict.isin("empty", "malformed"), "malformed").when(
            ~is_valid, "bad_shape"
        )

    return let(bodies.judge_body(body)["verdict"], verdict_to_error)


def judge(saved_files: DataFrame, prefix: str = NAME_PREFIX) -> DataFrame:
    """Validate each file, adding `request_date` (from the file name), `body` and `problem`.

    `problem` is the first that applies, or null: "skipped" (not a JSON file), "bad_name" (not
    named exactly <prefix><yyyyMMdd>.json), "no_station", "malformed" or "bad_shape".
    """
    date_str = F.regexp_extract(
        "path", rf"(?:\A|/){re.escape(prefix)}([0-9]{{8}})\.json\z", 1
    )
    df = saved_files.select(
        "path", "station", "modified_at", F.col("content").cast("string")
    )
    df = frames.with_column_evaluated_once(
        df, "request_date", parse_compact_day(date_str)
    )
    problem = (
        F.when(~F.col("path").endswith(".json"), "skipped")
        .when(F.isnull("request_date"), "bad_name")
        .when(F.isnull("station"), "no_station")
        .otherwise(_body_error(F.col("body")))
    )
    return frames.with_column_evaluated_once(
        df.withColumnRenamed("content", "body"), "problem", problem
    )


def with_document(validated: DataFrame) -> DataFrame:
    """Replace `body` with the raw `document` to land, which is null for invalid files."""
    document = F.when(
        F.isnull("problem"), responses.build_document("doc_id", "modified_at")
    )
    with_doc_id = validated.withColumn("doc_id", F.xxhash64("station", "path"))
    return with_doc_id.withColumn("document", document).drop("body")


def with_outcome(validated: DataFrame) -> DataFrame:
    """Replace `problem` with `outcome`, which is "landed" or "superseded" for valid files."""
    version = F.struct(*FILE_VERSION)
    is_valid = F.isnull("problem")
    valid_files = validated.where(is_valid)
    latest_versions = valid_files.groupBy(*DOCUMENT_KEY).agg(
        F.max(version).alias("newest")
    )
    labeled = frames.join_lookup(
        valid_files, latest_versions, DOCUMENT_KEY, "inner"
    ).withColumn(
        "problem", F.when(version == F.col("newest"), "landed").otherwise("superseded")
    )
    all_files = labeled.drop("newest").unionByName(validated.where(~is_valid))
    return all_files.withColumnRenamed("problem", "outcome")


def summarize(validated: DataFrame) -> DataFrame:
    """Summarize each file with `rollup.summarize_documents`, using its path as `doc_id`.

    Readings without a date default to the date in the file name.
    """

    def fill_missing_date(reading: Column) -> Column:
        file_date = format_compact_date(F.col("request_date"))
        return reading.withField("date", F.coalesce(reading["date"], file_date))

    readings = F.transform(
        bodies.parse_typed_readings(F.col("body")), fill_missing_date
    )
    parsed = frames.with_column_evaluated_once(
        validated, "observations", F.when(F.isnull("problem"), readings)
    )
    documents = parsed.withColumnsRenamed(
        {"path": "doc_id", "modified_at": "landed_at"}
    )
    return rollup.summarize_documents(documents, keep=["problem"])


def daily_rollup(summaries: DataFrame) -> DataFrame:
    """Aggregate to one row per station-day, using the latest valid file per station and file date."""
    current = rollup.get_current_day_summaries(summaries.where(F.isnull("problem")))
    return rollup.merge_day_summaries(
        current, F.count_distinct("doc_id").alias("n_files")
    )
