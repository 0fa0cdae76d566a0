"""Incremental CSV export of the daily table. Each run with new rows appends one batch.

A batch is stored at exported_on=<day>/batch=<number>. It is written to a staging folder and
committed atomically with a single rename. Earlier batches are never modified.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions.dates import parse_compact_day
from skyledger.operators import days, extracts
from skyledger.schemas import DAILY, DATE, MEASURE_TYPES, STATION_DAY, TEXT, struct
from skyledger.sources import files, formats, storage

# Per-batch index of the station-days on or after the export date, hidden from CSV readers.
# Later runs read these small indexes instead of parsing the whole export.
INDEX_PATH = "_index/days"
_EXPORT_PARTITION_PREFIX = "exported_on="


def _write_sorted_by_date(df: DataFrame, path: str) -> None:
    # Spark's CSV writer cannot quote all strings but leave numbers unquoted, so write plain text.
    sorted_df = frames.sort_with_tiebreaker(
        df.select(DAILY.names), F.asc_nulls_last("date")
    )
    header = ",".join(f'"{name}"' for name in extracts.EXPORT_HEADER)
    files.write_lines(
        sorted_df.select(extracts.format_export_record()), path, header, ".csv"
    )


@dataclass(frozen=True)
class CsvExport:
    """An append-only CSV export stored at `location`."""

    spark: SparkSession
    location: str

    def run_days(self) -> list[datetime.date]:
        """Return the dates on which a batch was added, or an empty list if there is no export."""
        return [
            datetime.date.fromisoformat(name.removeprefix(_EXPORT_PARTITION_PREFIX))
            for name in storage.list_names(self.spark, self.location)
            if name.startswith(_EXPORT_PARTITION_PREFIX)
            and storage.list_names(self.spark, storage.join(self.location, name))
        ]

    def read(self) -> DataFrame:
        """Read all exported rows as typed columns, including the `exported_on` date."""
        schema = struct(station=TEXT, date=TEXT, **MEASURE_TYPES, exported_on=DATE)
        df = formats.read_csv(self.spark, self.location, schema).select(schema.names)
        return df.withColumn("date", parse_compact_day(F.col("date")))

    def stations_on(self, day: datetime.date) -> DataFrame:
        """Return the distinct stations already exported for `day`."""
        if day < max(self.run_days()):
            exported_df = self.read()
        else:
            reader = self.spark.read.schema(struct(station=TEXT, date=DATE))
            exported_df = reader.parquet(
                storage.join(
                    self.location, f"{_EXPORT_PARTITION_PREFIX}*", "*", INDEX_PATH
                )
            )
        return exported_df.where(F.col("date") == day).select("station").distinct()

    def add_batch(self, daily_df: DataFrame, run_date: datetime.date) -> None:
        """Append the rows as one batch, sorted by date across its files with nulls last."""
        partition_path = storage.join(
            self.location, f"{_EXPORT_PARTITION_PREFIX}{run_date}"
        )
        batch_number = len(storage.list_names(self.spark, partition_path))
        with storage.scratch_folder(
            self.spark, storage.join(self.location, "_staging")
        ) as staging_path:
            batch_path = storage.join(staging_path, "batch")
            _write_sorted_by_date(
                daily_df.withColumn("date", days.parse_row_date(daily_df)), batch_path
            )
            index_df = (
                days.filter_since(daily_df, run_date).select(*STATION_DAY).distinct()
            )
            index_df.write.parquet(storage.join(batch_path, INDEX_PATH))
            storage.rename(
                self.spark,
                batch_path,
                storage.join(partition_path, f"batch={batch_number}"),
            )
