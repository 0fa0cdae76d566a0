"""Streaming jobs that maintain live tables with a few rows per station."""

import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import clock, frames
from skyledger.operators import cards, snapshots
from skyledger.schemas import DATE, DOUBLE, INT, LONG, TEXT, struct
from skyledger.sources import catalog, files, outputs, storage, tables
from skyledger.sources.folder_table import PartitionedTable
from skyledger.streaming import runner

_COUNT_FIELDS = {"station": TEXT, "forecast": TEXT, "day": DATE, "n": LONG}
_MONTH_PARTITION_PATTERN = r"/year=[^/]*/month=[^/]*\z"
_NULL_PARTITION_PATH = f"/year={catalog.NULL_PARTITION}/month={catalog.NULL_PARTITION}"
CONDITION_COUNTS_SCHEMA = struct(
    station=TEXT, forecast=TEXT, all_time=LONG, past_month=LONG, past_week=LONG
)
CURRENT_CONDITIONS_SCHEMA = struct(
    station=TEXT,
    snapshot_id=LONG,
    dt=LONG,
    temp=DOUBLE,
    feels_like=DOUBLE,
    humidity=INT,
    wind_speed=DOUBLE,
    description=TEXT,
)


class _ConditionCountState:
    """State store for the daily table's per-file condition counts and their running totals.

    Totals keep daily granularity only for the past month. They alternate between two directories,
    so each batch reads the previous batch's totals without overwriting them and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        schema = struct(**_COUNT_FIELDS, file=TEXT, source=TEXT, batch=LONG)
        partitions = {
            "source": F.md5(files.parent_folder(F.col("file"))),
            "batch": F.col("batch"),
        }
        self._entries = PartitionedTable(
            spark, storage.join(folder, "entries"), schema, partitions
        )

    def _read_entries(self, source_glob: str, batch_glob: str) -> DataFrame:
        return self._entries.read_matching(f"source={source_glob}/batch={batch_glob}")

    def totals(self, batch_id: int) -> DataFrame:
        """Return the running totals as of one of the last two batches; empty before the first."""
        location = self._slot(batch_id)
        schema = struct(**_COUNT_FIELDS, batch=LONG)
        if not storage.exists(self._spark, storage.join(location, outputs.SUCCESS)):
            return frames.empty(self._spark, schema)
        return self._spark.read.schema(schema).parquet(location)

    def latest_totals(self) -> DataFrame:
        """Return the most recently committed totals."""
        last_batch_id = (
            self.totals(0).union(self.totals(1)).agg(F.max("batch")).first()[0]
        )
        return self.totals(last_batch_id or 0)

    def _slot(self, batch_id: int) -> str:
        return storage.join(self._folder, f"totals-{batch_id % 2}")

    def _withdrawals(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return retractions (negated counts) for files deleted from the new files' partitions.

        The null-date partition is also checked, because compaction empties it without producing
        any new rows there.
        """
        folder = files.parent_folder(F.col("file"))
        null_partition = F.regexp_replace(
            folder, _MONTH_PARTITION_PATTERN, _NULL_PARTITION_PATH
        )
        folder_hash = F.explode(F.array(F.md5(folder), F.md5(null_partition)))
        folder_hashes = incoming.select(folder_hash).distinct().collect()
        source_glob = "{" + ",".join(source for (source,) in folder_hashes) + "}"
        prior_entries = self._read_entries(source_glob, "*").where(
            F.col("batch") < batch_id
        )
        file_counts = (
            prior_entries.groupBy("file")
            .agg(F.sum("n").alias("n"))
            .where("n != 0")
            .collect()
        )
        existing_files = set(
            storage.filter_existing(
                self._spark, [unquote(row.file) for row in file_counts]
            )
        )
        deleted_files = [
            row.file for row in file_counts if unquote(row.file) not in existing_files
        ]
        return prior_entries.where(F.col("file").isin(deleted_files)).withColumn(
            "n", -F.col("n")
        )

    def enter(self, increments: DataFrame, batch_id: int, today: datetime.date) -> None:
        """Add the counts from a batch of new files and retract those of the files they replace."""
        incoming = storage.checkpoint(
            cards.merge_condition_counts(increments, today, "file")
        )
        changes = incoming.union(
            self._withdrawals(incoming, batch_id).select(incoming.columns)
        )
        self._entries.replace_partitions(
            changes.withColumn("batch", F.lit(batch_id).cast(LONG))
        )
        batch_entries = self._read_entries("*", str(batch_id)).select(*_COUNT_FIELDS)
        totals = cards.merge_condition_counts(
            self.totals(batch_id - 1).drop("batch").union(batch_entries), today
        )
        versioned_totals = totals.withColumn("batch", F.lit(batch_id).cast(LONG))
        outputs.overwrite_parquet(versioned_totals, self._slot(batch_id))


def stream_condition_counts(
    spark: SparkSession,
    arriving_rows: DataFrame,
    target: str,
    checkpoint_folder: str,
    today: datetime.date | None = None,
    interval: str | None = None,
    buckets: int = tables.STATION_BUCKETS,
) -> StreamingQuery:
    """Update the condition counts incrementally as files of daily rows are added or rewritten.

    The past-week and past-month windows end on `today`, which defaults to each batch's run date.
    """
    table = tables.station_bucketed_table(
        spark, target, CONDITION_COUNTS_SCHEMA, buckets
    )
    state = _ConditionCountState(spark, storage.join(checkpoint_folder, "ledger"))

    def publish_counts(totals: DataFrame, run_date: datetime.date) -> None:
        counts = cards.condition_totals(totals, run_date)
        published = table.read().drop("bucket")
        changed = storage.checkpoint(counts.subtract(published))
        affected = storage.checkpoint(published.subtract(counts).union(changed))
        if not affected.isEmpty():
            table.upsert(changed, ["station", "forecast"], affected)

    def process_batch(increments: DataFrame, batch_id: int) -> None:
        run_date = clock.run_day(today)
        state.enter(increments, batch_id, run_date)
        publish_counts(state.totals(batch_id), run_date)

    table.recover()
    publish_counts(state.latest_totals(), clock.run_day(today))
    increments = cards.to_condition_increments(
        arriving_rows, F.col("_metadata.file_path").alias("file")
    )
    return runner.start(increments, process_batch, checkpoint_folder, interval)


def stream_current_conditions(
    spark: SparkSession,
    arriving_snapshots: DataFrame,
    target: str,
    checkpoint_folder: str,
    interval: str | None = None,
    buckets: int = tables.STATION_BUCKETS,
) -> StreamingQuery:
    """Maintain a table of each station's most recently observed conditions."""
    table = tables.station_bucketed_table(
        spark, target, CURRENT_CONDITIONS_SCHEMA, buckets
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Stage the batch to files so that the state is updated only once and the write runs in the
        # caller's session. A stateful stream's own session has adaptive query execution disabled.
        with storage.staged(spark, batch_df) as staged_df:
            table.upsert(staged_df, ["station"])

    current = snapshots.get_current_conditions(arriving_snapshots)
    return runner.start(current, process_batch, checkpoint_folder, interval)
