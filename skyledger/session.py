"""SparkSession setup for the CLI and the tests.

Library code works with any session. These settings only improve performance or reduce output.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # AQE splits join and write partitions that are skewed by a high-volume station.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Historical months and raw responses are tiny files. At the default open cost of 4 MB, they
    # take up most tasks and the large files get packed into the remaining few.
    "spark.sql.files.openCostInBytes": "256k",
    # Streaming queries keep per-station state, which may not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Streaming queries checkpoint every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A dashboard refresh or micro-batch generates more classes than the default cache size of 100,
    # so they would be recompiled and need JIT warm-up on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _configure_local_shuffle_partitions(spark: SparkSession) -> None:
    """Use one shuffle partition per core, even for small data, unless already configured."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }
    for key, value in shuffle_conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    app_name: str = "skyledger",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark):
        _configure_local_shuffle_partitions(spark)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the SQL config of `spark` plus overrides. `spark` is unchanged."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
