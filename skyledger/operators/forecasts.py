"""Apply the temperature model: forecast, score history, backtest and impute missing days."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import date_range
from skyledger.operators import days, model, series
from skyledger.schemas import STATION_DAY

HORIZON_DAYS = 7
PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")

# Days of each month that are held out from imputation to measure its accuracy.
CHECK_DAYS = (10, 20)


def _future_dates(last_day: Column, horizon: int) -> Column:
    return date_range(F.date_add(last_day, 1), F.date_add(last_day, horizon))


def build_scoring_frame(daily: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each station's historical days (with `horizon` 0) and the future days to score."""
    temperatures = series.select_temperatures(daily)
    history = model.build_history(temperatures).select(
        "station", "ds", F.lit(0).alias("horizon"), "n_rows", "y"
    )
    future = (
        temperatures.groupBy("station")
        .agg(F.max("date").alias("last_day"))
        .withColumn("ds", F.explode(_future_dates(F.col("last_day"), horizon)))
        .select("station", "ds", F.datediff("ds", "last_day"), F.lit(0), F.lit(None))
    )
    return history.union(future)


def fit_station_models(daily: DataFrame) -> DataFrame:
    """Fit one model per station on its full history, skipping stations with under two days."""
    return model.fit(model.build_history(series.select_temperatures(daily)))


def predict(
    daily: DataFrame, models: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Score the rows from `build_scoring_frame` for every station that has a model."""
    scored = model.with_prediction(
        build_scoring_frame(daily, horizon).drop("n_rows").join(models, "station")
    )
    return scored.select("station", "ds", "y", *PREDICTION_COLUMNS, "trend", "seasonal")


def forecast(
    daily: DataFrame, run_date: datetime.date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Fit a model per station and score its historical and future days from `run_date` onward.

    The horizon starts at the end of each station's history, so a station that stopped reporting
    more than `horizon` days ago produces no rows.
    """
    recent = series.select_temperatures(days.filter_since(daily, run_date))
    observed_days = recent.groupBy("station").agg(
        F.collect_set("date").alias("known_days")
    )
    scoring_dates = F.concat(
        F.coalesce("known_days", F.array()), _future_dates(F.col("last_day"), horizon)
    )
    scoring_df = (
        fit_station_models(daily)
        .join(observed_days, "station", "left")
        .withColumn("ds", F.explode(scoring_dates))
    )
    return model.with_prediction(scoring_df.where(F.col("ds") >= run_date)).select(
        "station",
        "ds",
        *[F.col(name).cast("float") for name in PREDICTION_COLUMNS],
        F.lit(run_date).alias("run_date"),
    )


def _to_history(daily_temperatures: DataFrame) -> DataFrame:
    """Add the `model.build_history` columns to rows that are already unique per station-day."""
    y = F.col("temperature").cast("double")
    return daily_temperatures.withColumns(
        {"ds": F.col("date"), "y": y, "n_rows": F.lit(1), "variance": F.lit(0.0)}
    )


def backtest(
    daily: DataFrame, cutoffs: Sequence[datetime.date], horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Train on the days up to each cutoff and forecast the `horizon` days after it.

    `actual` is the stored temperature, and `naive` is a baseline that repeats the temperature of
    the last training day.
    """
    join_keys = ["station", "cutoff"]
    models = model.fit(_to_history(days.daily_temperatures(daily)), cutoffs)
    held_out = (
        days.daily_temperatures(days.filter_since(daily, min(cutoffs)))
        .withColumnRenamed("date", "ds")
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .where(F.datediff("ds", "cutoff").between(1, horizon))
    )
    scored = model.with_prediction(held_out.join(models, join_keys))
    return scored.select(
        *join_keys,
        "ds",
        F.col("n_days").alias("n_train"),
        F.col("temperature").alias("actual"),
        F.col("last_y").cast("int").alias("naive"),
        *PREDICTION_COLUMNS,
    )


def _interpolate_residual(residual: Column) -> Column:
    """Estimate a day's residual from those of the nearest observed day on each side.

    Residuals are assumed to follow an AR(1) process, decaying by the model's `persistence` per day.
    """
    observation = F.when(residual.isNotNull(), F.struct(residual.alias("error"), "ds"))

    def find_neighbour(order: Column) -> tuple[Column, Column]:
        window = Window.partitionBy("station").orderBy(order)
        nearest = F.last(observation, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        correlation = F.col("persistence") ** F.abs(F.datediff("ds", nearest["ds"]))
        return F.coalesce(correlation, F.lit(0.0)), F.coalesce(
            nearest["error"], F.lit(0.0)
        )

    (prev_corr, prev_residual), (next_corr, next_residual) = find_neighbour(
        F.asc("ds")
    ), find_neighbour(F.desc("ds"))
    weighted_sum = (
        prev_corr * (1 - next_corr**2) * prev_residual
        + next_corr * (1 - prev_corr**2) * next_residual
    )
    return weighted_sum / (1 - (prev_corr * next_corr) ** 2)


def impute(daily: DataFrame, start: datetime.date, today: datetime.date) -> DataFrame:
    """Return a gap-free temperature series from `start` to `today`, within each station's history.

    A missing day is imputed as the model's prediction plus a residual interpolated from the
    surrounding days. `CHECK_DAYS` in the range are held out and estimated as if they were missing.
    """
    date = F.col("date")
    is_holdout = date.between(start, today) & F.dayofmonth(date).isin(*CHECK_DAYS)
    models = model.fit(
        _to_history(days.daily_temperatures(daily).where(~is_holdout)), min_days=1
    )

    span = date_range(
        F.greatest(F.min(date), F.lit(start)), F.least(F.max(date), F.lit(today))
    )
    spans = series.select_temperatures(daily).groupBy("station").agg(span.alias("span"))
    date_spine = spans.select("station", F.explode("span").alias("date"))
    temperatures = days.daily_temperatures(days.between(daily, start, today))

    observed = F.col("temperature")
    kind = (
        F.when(observed.isNull(), "missing")
        .when(is_holdout, "check")
        .otherwise("known")
    )
    scoring_df = date_spine.join(temperatures, list(STATION_DAY), "left").withColumns(
        {"kind": kind, "ds": date}
    )
    scored = model.with_prediction(scoring_df.join(models, "station", "left"))
    known_value = F.when(F.col("kind") == "known", observed.cast("double"))
    estimate = F.coalesce(
        known_value, F.col("yhat") + _interpolate_residual(known_value - F.col("yhat"))
    )
    return scored.select(
        *STATION_DAY, "kind", observed.alias("observed"), estimate.alias("estimate")
    )
