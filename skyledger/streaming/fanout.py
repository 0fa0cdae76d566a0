"""Write each hourly snapshot to the JSON archive and then to the relational table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators import snapshots
from skyledger.plans import hourly
from skyledger.streaming import runner


def stream_hourly_fanout(
    spark: SparkSession,
    arriving_snapshots: DataFrame,
    archive_folder: str,
    address: str,
    checkpoint_folder: str,
    name: str = hourly.TABLE_NAME,
    interval: str | None = None,
) -> StreamingQuery:
    """Archive and load incoming snapshots. On retry, both sinks skip rows already written."""
    table = hourly.open_table(spark, address, name)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        hourly.archive_snapshots(spark, batch_df, archive_folder)
        hourly.load_flat_rows(table, snapshots.flatten(batch_df))

    return runner.start(arriving_snapshots, process_batch, checkpoint_folder, interval)
