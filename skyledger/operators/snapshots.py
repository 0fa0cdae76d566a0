"""Transform hourly snapshots of current conditions."""

import datetime
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skyledger import frames
from skyledger.functions.dates import zero_pad
from skyledger.operators import days, gaps
from skyledger.schemas import SNAPSHOTS, STATION_DAY

STATION_HOUR = ("station", "date", "hour")
SNAPSHOT_VERSION = ("fetched_at", "snapshot_id")
HOURS = range(24)


def fetch_hour_columns() -> dict[str, Column]:
    """Return the UTC `date` and two-digit `hour` columns derived from `fetched_at`."""
    return {
        "date": F.col("fetched_at").cast("date"),
        "hour": zero_pad(F.hour("fetched_at")),
    }


def _flatten_fields(column: Column, data_type: DataType, name: str) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _flatten_fields(
                column[field.name], field.dataType, f"{name}_{field.name}"
            )
    elif isinstance(data_type, ArrayType):
        yield from _flatten_fields(F.get(column, 0), data_type.elementType, f"{name}_0")
    else:
        yield column.alias(name)


def flatten(snapshots: DataFrame) -> DataFrame:
    """Flatten snapshots into columns such as `current_weather_0_main`, and deduplicate them.

    Only the first element of an array is kept. Null strings become empty; null numbers stay null.
    """
    columns = [
        leaf
        for field in SNAPSHOTS
        for leaf in _flatten_fields(F.col(field.name), field.dataType, field.name)
    ]
    return snapshots.select(*columns).fillna("").distinct()


def get_current_conditions(snapshots: DataFrame) -> DataFrame:
    """Return each station's latest observed conditions from a batch or streaming DataFrame.

    Snapshots are ordered by event time, so a stale response fetched later cannot replace a newer
    observation.
    """
    conditions = F.struct(
        "snapshot_id",
        *[
            f"current.{name}"
            for name in ("dt", "temp", "feels_like", "humidity", "wind_speed")
        ],
        F.get("current.weather", 0)["description"].alias("description"),
    )
    latest = F.max_by(conditions, F.struct("current.dt", *SNAPSHOT_VERSION)).alias(
        "freshest"
    )
    observations = snapshots.where(F.col("current.dt").isNotNull())
    return observations.groupBy("station").agg(latest).select("station", "freshest.*")


def hour_coverage(
    stations: DataFrame, snapshots: DataFrame, first: datetime.date, last: datetime.date
) -> DataFrame:
    """Report the hours in which no poll returned an observation, per station and UTC day."""
    hour_bit = F.when(
        F.col("current.dt").isNotNull(), F.expr("shiftleft(1, hour(fetched_at))")
    )
    poll_stats = (
        snapshots.withColumn("date", F.col("fetched_at").cast("date"))
        .where(F.col("date").between(first, last))
        .groupBy(*STATION_DAY)
        .agg(
            F.count_distinct("snapshot_id").alias("n_snapshots"),
            F.bit_or(hour_bit).alias("bits"),
        )
    )
    coverage = gaps.build_date_spine(stations, first, last).join(
        poll_stats, list(STATION_DAY), "left"
    )
    missing_hours = [
        F.when(F.bit_get("bits", F.lit(hour)) == 0, f"{hour:02d}") for hour in HOURS
    ]
    return coverage.fillna(0).select(
        *STATION_DAY,
        "n_snapshots",
        F.bit_count("bits").alias("n_hours"),
        F.concat_ws(",", *missing_hours).alias("missing_hours"),
    )


def feed_agreement(snapshots: DataFrame, daily: DataFrame) -> DataFrame:
    """Reconcile the hourly feed's mean temperature with `daily`, per station and local day.

    The two come from different services, so a persistent `difference` suggests a faulty sensor or
    a wrong station location. Each observation hour is deduplicated to its latest snapshot.
    """
    local_seconds = F.try_add("current.dt", "timezone_offset")
    observations = snapshots.select(
        "station",
        *SNAPSHOT_VERSION,
        "current.temp",
        F.floor(local_seconds / 3600).alias("hour"),
    ).dropna()
    local_day = F.date_from_unix_date(
        F.floor(F.col("hour") / 24).try_cast("int")
    ).alias("date")
    feed_means = (
        frames.latest_per_key(observations, ["station", "hour"], SNAPSHOT_VERSION)
        .groupBy("station", local_day)
        .agg(F.count("*").alias("n_hours"), F.avg("temp").alias("hourly_temperature"))
    )
    daily_temps = days.daily_temperatures(
        days.prune_to_days(daily, observations.select(local_day))
    )
    return feed_means.join(daily_temps, list(STATION_DAY)).withColumn(
        "difference", F.col("hourly_temperature") - F.col("temperature")
    )
