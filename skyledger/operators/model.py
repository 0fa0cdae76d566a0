"""Per-station additive temperature model: piecewise-linear trend, yearly and weekly seasonality.

The model follows Taylor and Letham, "Forecasting at Scale" (2018), and is fitted by ridge
regression. Spark first aggregates each series to one row per day, which bounds a fitting task's
input by the number of calendar days. A model is a plain row, and scoring is a column expression.
"""

import datetime
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from skyledger.schemas import DATE, DOUBLE, LONG, TEXT, struct

DAYS_PER_YEAR = 365.25
DAYS_PER_WEEK = 7.0

# Days of history required to fit each kind of term.
MIN_DAYS_FOR_WEEKLY = 14
MIN_DAYS_FOR_YEARLY = 60
DAYS_PER_CHANGEPOINT = 365
MAX_CHANGEPOINTS = 25
# Changepoints fall only in this leading fraction of the history, so the last trend segment is long.
CHANGEPOINT_RANGE = 0.8

# Prior scale of each coefficient, in °F or °F per year. Smaller means stronger regularization.
YEARLY_PRIOR_SCALES = (20.0, 1.5, 0.7, 0.4, 0.3, 0.2)
WEEKLY_PRIOR_SCALES = (0.2, 0.2, 0.2)
CHANGEPOINT_PRIOR_SCALE = 0.03
CLIMATE_SLOPE_PRIOR_SCALE = 0.3
SEASONAL_SLOPE_PRIOR_SCALE = 60.0

# Daily weather is autocorrelated, so it carries less information than independent samples would.
NOISE_INFLATION = 1.8
# Pseudo-observations (days, and typical error in °F) that stabilize a short history's interval.
PRIOR_WEIGHT_DAYS = 3
PRIOR_ERROR = 6.0
# Z-score for a two-sided 80% interval of a normal distribution.
Z_80 = 1.2815515655446004

EPOCH = datetime.date(1970, 1, 1)

# `level` and `trend_per_year` define the trend at `last_day`. Each changepoint in `bends` adds its
# slope going back in time from its position, and `waves` holds the Fourier terms. `spread` (the
# standard deviation) and `rmse` are computed over the history's rows, `sigma` is the daily residual
# standard error, and `persistence` is the lag-1 autocorrelation of the residuals.
MODEL_SCHEMA = struct(
    station=TEXT,
    cutoff=DATE,
    n_rows=LONG,
    n_days=LONG,
    first_day=DATE,
    last_day=DATE,
    spread=DOUBLE,
    rmse=DOUBLE,
    trend_per_year=DOUBLE,
    level=DOUBLE,
    bends=ArrayType(struct(years_ago=DOUBLE, slope=DOUBLE)),
    waves=ArrayType(struct(period=DOUBLE, amplitude=DOUBLE, phase=DOUBLE)),
    sigma=DOUBLE,
    persistence=DOUBLE,
    last_y=DOUBLE,
)


def build_history(temperatures: DataFrame) -> DataFrame:
    """Aggregate to one row per station and day `ds`, with mean `y`, `n_rows` and `variance`."""
    return temperatures.groupBy("station", F.col("date").alias("ds")).agg(
        F.avg("temperature").alias("y"),
        F.count("*").alias("n_rows"),
        F.var_pop("temperature").alias("variance"),
    )


def _fourier_prior_scales(n_days: int) -> dict[float, float]:
    """Map period (in days) to prior scale for each Fourier term that the history can support."""
    scales = {}
    if n_days >= MIN_DAYS_FOR_YEARLY:
        scales |= {
            DAYS_PER_YEAR / order: scale
            for order, scale in enumerate(YEARLY_PRIOR_SCALES, 1)
        }
    if n_days >= MIN_DAYS_FOR_WEEKLY:
        scales |= {
            DAYS_PER_WEEK / order: scale
            for order, scale in enumerate(WEEKLY_PRIOR_SCALES, 1)
        }
    return scales


def _fit_ridge(
    features: np.ndarray, y: np.ndarray, weights: np.ndarray, prior_scales: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a weighted ridge regression and return its coefficients and effective degrees of freedom.

    Each iteration rescales the penalties using the residual variance of the previous fit.
    """
    weighted_features = features.T * weights
    gram = weighted_features @ features
    moments = weighted_features @ y
    residuals = y - np.average(y, weights=weights)
    for _ in range(3):
        noise_variance = max(
            NOISE_INFLATION**2 * np.average(residuals**2, weights=weights), 1e-4
        )
        inverse = np.linalg.inv(gram + np.diag(noise_variance / prior_scales**2))
        coefficients = inverse @ moments
        residuals = y - features @ coefficients
    return coefficients, np.sum(inverse * gram)


def _fit_series(
    epoch_days: np.ndarray, y: np.ndarray, n_rows: np.ndarray, variance: np.ndarray
) -> dict:
    """Fit one series, which must be sorted by `epoch_days`, and return `MODEL_SCHEMA` values."""
    n_days = len(epoch_days)
    years_ago = (epoch_days[-1] - epoch_days) / DAYS_PER_YEAR
    n_changepoints = min(n_days // DAYS_PER_CHANGEPOINT, MAX_CHANGEPOINTS)
    changepoints = years_ago[
        np.linspace(0, CHANGEPOINT_RANGE * n_days, n_changepoints + 1).astype(int)[1:]
    ]
    fourier_scales = _fourier_prior_scales(n_days)
    angles = 2 * np.pi * epoch_days[:, None] / np.array(list(fourier_scales))
    hinge_features = np.maximum(years_ago[:, None] - changepoints, 0)
    features = np.column_stack(
        [np.ones(n_days), -years_ago, hinge_features, np.cos(angles), np.sin(angles)]
    )
    # Without yearly Fourier terms, the slope has to absorb the seasonal change.
    slope_scale = (
        CLIMATE_SLOPE_PRIOR_SCALE
        if DAYS_PER_YEAR in fourier_scales
        else SEASONAL_SLOPE_PRIOR_SCALE
    )
    prior_scales = np.array(
        [
            np.inf,
            slope_scale,
            *[CHANGEPOINT_PRIOR_SCALE] * n_changepoints,
            *list(fourier_scales.values()) * 2,
        ]
    )

    # Weighting each day by its row count is equivalent to fitting all rows, duplicates included.
    weights = n_rows / n_rows.mean()
    coefficients, effective_dof = _fit_ridge(features, y, weights, prior_scales)
    (level, slope), changepoint_slopes, cos_coefs, sin_coefs = np.split(
        coefficients, np.cumsum([2, n_changepoints, len(fourier_scales)])
    )
    residuals = y - features @ coefficients
    sum_squares = residuals @ residuals + PRIOR_WEIGHT_DAYS * PRIOR_ERROR**2
    lag1_products = (residuals[1:] * residuals[:-1])[np.diff(epoch_days) == 1]

    def row_level_rms(deviations: np.ndarray) -> float:
        return np.sqrt(np.average(deviations**2 + variance, weights=weights))

    return {
        "n_rows": n_rows.sum(),
        "n_days": n_days,
        "first_day": int(epoch_days[0]),
        "last_day": int(epoch_days[-1]),
        "spread": row_level_rms(y - np.average(y, weights=weights)),
        "rmse": row_level_rms(residuals),
        "trend_per_year": slope,
        "level": level,
        "bends": list(zip(changepoints, changepoint_slopes)),
        "waves": list(
            zip(
                fourier_scales,
                np.hypot(cos_coefs, sin_coefs),
                np.arctan2(sin_coefs, cos_coefs),
            )
        ),
        "sigma": np.sqrt(sum_squares / (n_days - effective_dof + PRIOR_WEIGHT_DAYS)),
        "persistence": np.clip(lag1_products.sum() / sum_squares, 0, 0.95),
        "last_y": y[-1],
    }


def fit(
    history: DataFrame,
    cutoffs: Sequence[datetime.date] = (datetime.date.max,),
    min_days: int = 2,
) -> DataFrame:
    """Fit one model per station and cutoff on the `build_history` rows up to that cutoff.

    Returns `MODEL_SCHEMA` rows. A station with fewer than `min_days` training days is skipped.
    """
    arrow_schema = to_arrow_schema(MODEL_SCHEMA)
    cutoff_epoch_days = [(cutoff - EPOCH).days for cutoff in cutoffs]

    def fit_station(table: pa.Table) -> pa.Table:
        order = np.argsort(table["day"].to_numpy())
        columns = [
            table[name].to_numpy()[order] for name in ("day", "y", "n_rows", "variance")
        ]
        models = [
            {"station": table["station"][0].as_py(), "cutoff": cutoff}
            | _fit_series(*(column[:n_days] for column in columns))
            for cutoff, n_days in zip(
                cutoffs, np.searchsorted(columns[0], cutoff_epoch_days, "right")
            )
            if n_days >= min_days
        ]
        return pa.Table.from_pylist(models, arrow_schema)

    training_df = history.select(
        "station", F.unix_date("ds").alias("day"), "y", "n_rows", "variance"
    )
    return training_df.groupBy("station").applyInArrow(fit_station, MODEL_SCHEMA)


def _sum_terms(array_col: str, term_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + term_fn(x))


def with_prediction(df: DataFrame) -> DataFrame:
    """Add `trend`, `seasonal`, `yhat` and its 80% interval to rows with model columns and `ds`."""
    days_ahead = F.datediff("ds", "last_day")
    years_ago = -days_ahead / DAYS_PER_YEAR
    angular_time = F.unix_date("ds") * (2 * np.pi)
    changepoint_effect = _sum_terms(
        "bends",
        lambda changepoint: changepoint["slope"]
        * F.greatest(years_ago - changepoint["years_ago"], F.lit(0.0)),
    )
    seasonal = _sum_terms(
        "waves",
        lambda term: term["amplitude"]
        * F.cos(angular_time / term["period"] - term["phase"]),
    )
    trend = F.col("level") - F.col("trend_per_year") * years_ago + changepoint_effect
    yhat = F.col("trend") + F.col("seasonal")
    # Trend uncertainty grows with a shorter history and a longer forecast horizon.
    variance_factor = 1 + (1 + F.greatest(days_ahead, F.lit(0))) / F.col("n_days")
    margin = Z_80 * F.col("sigma") * F.sqrt(variance_factor)
    return df.withColumns({"trend": trend, "seasonal": seasonal}).withColumns(
        {"yhat": yhat, "yhat_lower": yhat - margin, "yhat_upper": yhat + margin}
    )
