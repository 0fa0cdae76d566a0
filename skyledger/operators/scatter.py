"""Aggregate and downsample data for the three scatter charts when there are too many points."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import frames

PRESSURE_CHART = "humidity_vs_pressure"
# Grid cells are one unit square, except that pressure, in inHg, needs a finer resolution.
PRESSURE_CELL_SIZE = 0.125

SAMPLE_SIZE = 200
SAMPLE_COLUMNS = (
    "date",
    "temperature",
    "relative_humidity",
    "pressure",
    "wind_speed",
    "wind_chill",
    "uv_index",
)


def points(daily: DataFrame) -> DataFrame:
    """Return the non-null points of all three charts as `station`, `chart`, `x` and `y`."""

    def make_point(x: Column, y: Column) -> Column:
        return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))

    def positive_or_null(name: str) -> Column:
        return F.when(F.col(name) > 0, F.col(name))

    charts = {
        PRESSURE_CHART: make_point(
            positive_or_null("relative_humidity"), positive_or_null("pressure")
        ),
        "temperature_vs_uv": make_point(F.col("uv_index"), F.col("temperature")),
        "wind_speed_vs_chill": make_point(
            positive_or_null("wind_speed"), F.col("wind_chill")
        ),
    }
    unpivoted = frames.unpivot_columns(daily, ["station"], "chart", charts)
    return unpivoted.select("station", "chart", "value.*").dropna(subset=["x", "y"])


def compute_correlations(daily: DataFrame) -> DataFrame:
    """Compute the least squares fit and Pearson correlation per station and chart."""
    x_varies, y_varies = (F.min(axis) < F.max(axis) for axis in ("x", "y"))
    covariance = F.covar_pop("x", "y")
    slope = F.when(x_varies, F.try_divide(covariance, F.var_pop("x")))
    correlation = F.try_divide(covariance, F.sqrt(F.var_pop("x") * F.var_pop("y")))
    per_chart = points(daily).groupBy("station", "chart")
    return per_chart.agg(
        F.count("*").alias("n_points"),
        slope.alias("slope"),
        (F.avg("y") - slope * F.avg("x")).alias("intercept"),
        F.when(x_varies & y_varies, correlation).alias("correlation"),
    )


def compute_density_grid(daily: DataFrame) -> DataFrame:
    """Count points and stations per non-empty grid cell of each chart, across all stations."""
    cell_height = F.when(
        F.col("chart") == PRESSURE_CHART, PRESSURE_CELL_SIZE
    ).otherwise(1.0)
    per_cell = points(daily).groupBy(
        "chart",
        F.floor("x").alias("x_cell"),
        F.floor(F.col("y") / cell_height).alias("y_cell"),
    )
    return per_cell.agg(
        F.count("*").alias("n_points"), F.count_distinct("station").alias("n_stations")
    )


def _smallest_sample_keys(row_hash: Column, n_copies: Column, size: int) -> Column:
    """Return the `size` smallest of `n_copies` i.i.d. exponential keys without generating them all.

    The spacing between the i-th smallest of n such keys and the next is itself exponential, with
    rate n - i (Rényi, "On the theory of order statistics", 1953).
    """

    def draw_spacing(i: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(row_hash, i), 11) + 1) / 2**53
        return -F.log(uniform) / (n_copies - i)

    first_key = F.array(draw_spacing(F.lit(0)))
    remaining_indices = F.sequence(
        F.lit(1), F.least(n_copies, F.lit(size)).cast("int") - 1
    )
    sample_keys = F.aggregate(
        remaining_indices,
        first_key,
        lambda acc, i: F.array_append(acc, F.element_at(acc, -1) + draw_spacing(i)),
    )
    return F.when(F.least(n_copies, F.lit(size)) == 1, first_key).otherwise(sample_keys)


def sample(daily: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Sample `size` rows per station, uniformly and without replacement.

    Every row, including each duplicate, gets a pseudorandom key from its values and the seed.
    The smallest keys are selected, so the sample does not depend on row order or partitioning.
    """
    columns = ["station", *SAMPLE_COLUMNS]
    distinct_rows = daily.groupBy(*columns).agg(F.count("*").alias("copies"))
    # xxhash64 skips nulls, so hash each column's null flag too.
    row_hash = F.xxhash64(F.lit(seed), *columns, *map(F.isnull, SAMPLE_COLUMNS))
    hashed = distinct_rows.withColumn("row_hash", row_hash)
    sample_key = F.explode(
        _smallest_sample_keys(F.col("row_hash"), F.col("copies"), size)
    )
    row_number = F.row_number().over(Window.partitionBy("station").orderBy("ticket"))
    ranked = hashed.withColumn("ticket", sample_key).withColumn("sample_no", row_number)
    station_counts = daily.groupBy("station").agg(F.count("*").alias("n_source"))
    sampled = ranked.where(F.col("sample_no") <= size).join(station_counts, "station")
    return sampled.select("station", "sample_no", "n_source", *SAMPLE_COLUMNS)
