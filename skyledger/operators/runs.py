"""Deduplicate past forecast runs and evaluate their accuracy."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators import days
from skyledger.schemas import FORECAST, STATION_DAY

RUN_KEY = ("station", "run_date")


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run per station and run date. A rerun fully replaces the earlier run."""
    rank = F.rank().over(Window.partitionBy(*RUN_KEY).orderBy(F.desc("run_id")))
    return (
        runs.withColumn("rank", rank).where(F.col("rank") == 1).select(FORECAST.names)
    )


def latest_forecast(forecasts: DataFrame, today: datetime.date) -> DataFrame:
    """Return the latest forecast per station and upcoming day.

    `revision` is the change in `yhat` since the previous run.
    """
    upcoming = forecasts.where(F.col("yhat").isNotNull() & (F.col("ds") >= today))
    day_window = Window.partitionBy("station", "ds")
    recency_window = day_window.orderBy(F.desc("run_date"))
    yhat = F.col("yhat").cast("double")
    ranked = upcoming.withColumns(
        {
            "rank": F.row_number().over(recency_window),
            "n_runs": F.count("*").over(day_window),
            "revision": yhat - F.lead(yhat).over(recency_window),
        }
    )
    return ranked.where(F.col("rank") == 1).select(
        "station",
        "ds",
        "run_date",
        "yhat",
        "yhat_lower",
        "yhat_upper",
        "n_runs",
        "revision",
    )


def accuracy(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute error metrics and interval coverage against actuals, by station and lead time."""
    predictions = forecasts.where(F.col("yhat").isNotNull()).withColumn(
        "date", F.col("ds")
    )
    pairs = predictions.join(
        days.daily_temperatures(days.prune_to_days(daily, predictions)),
        list(STATION_DAY),
    )
    temperature, lower, upper = (
        F.col(name).cast("double")
        for name in ("temperature", "yhat_lower", "yhat_upper")
    )
    error = F.col("yhat").cast("double") - temperature
    in_interval = F.when(
        lower.isNotNull() & upper.isNotNull(), temperature.between(lower, upper)
    )
    return pairs.groupBy(
        "station", F.datediff("date", "run_date").alias("lead_days")
    ).agg(
        F.count("*").alias("n_pairs"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(in_interval.cast("int")).alias("coverage"),
    )
