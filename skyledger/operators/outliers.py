"""Find each station's plausible range for a measure by sigma clipping.

Values more than three standard deviations from the mean are removed iteratively until convergence.
Rows are first aggregated into a histogram of distinct values. Most stations have a few hundred
bins, which are clipped as an array in a single row; larger histograms use distributed aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions.arrays import let
from skyledger.sources.storage import checkpoint

FAULT_PRONE_MEASURES = ("pressure", "relative_humidity", "uv_index")
OUTLIER_DEVIATIONS = 3
# Prevents floating-point error from removing a value that lies exactly on the threshold.
TOLERANCE_FACTOR = 1 + 1e-12
MAX_BINS_PER_ROW = 100_000

GROUP = ["station", "measure"]


def _clip_threshold(stddev: Column) -> Column:
    return F.coalesce(stddev, F.lit(0.0)) * (OUTLIER_DEVIATIONS * TOLERANCE_FACTOR)


def _weighted_count(bins: Column) -> Column:
    return F.aggregate(bins, F.lit(0).cast("bigint"), lambda acc, x: acc + x["n"])


def _weighted_mean(bins: Column) -> Column:
    total = F.aggregate(bins, F.lit(0.0), lambda acc, x: acc + x["value"] * x["n"])
    return total / _weighted_count(bins)


def _clip_once(bins: Column) -> Column:
    def remove_outliers(mean: Column) -> Column:
        sum_squares = F.aggregate(
            bins, F.lit(0.0), lambda acc, x: acc + x["n"] * (x["value"] - mean) ** 2
        )
        return let(
            _clip_threshold(
                F.sqrt(F.try_divide(sum_squares, _weighted_count(bins) - 1))
            ),
            lambda threshold: F.filter(
                bins, lambda x: F.abs(x["value"] - mean) <= threshold
            ),
        )

    return let(_weighted_mean(bins), remove_outliers)


def _clip_state(
    start: Column, length: Column, passes: Column, converged: Column
) -> Column:
    """Build the iteration state. Retained bins are always a contiguous slice of the sorted bins."""
    fields = {"start": start, "length": length, "passes": passes, "settled": converged}
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _kept(state: Column) -> Column:
    return F.slice("bins", state["start"], state["length"])


def _next_clip_state(before: Column, _: Column) -> Column:
    def build_state(retained_bins: Column) -> Column:
        start = F.array_position(F.col("bins.value"), retained_bins[0]["value"]).cast(
            "int"
        )
        length = F.size(retained_bins)
        return _clip_state(
            start, length, before["passes"] + 1, length == before["length"]
        )

    return F.when(before["settled"], before).otherwise(
        let(_clip_once(_kept(before)), build_state)
    )


def _clip_with_arrays(bins: DataFrame) -> DataFrame:
    histogram = F.sort_array(F.collect_list(F.struct("value", "n"))).alias("bins")
    initial_state = _clip_state(F.lit(1), F.size("bins"), F.lit(0), F.lit(False))
    # Every pass but the last removes a bin, so one pass per bin guarantees convergence.
    final_state = F.aggregate("bins", initial_state, _next_clip_state)
    retained_bins = _kept(F.col("clipped"))
    return frames.with_column_evaluated_once(
        bins.groupBy(*GROUP).agg(histogram), "clipped", final_state
    ).select(
        *GROUP,
        _weighted_count(F.col("bins")).alias("n_values"),
        _weighted_count(retained_bins).alias("n_kept"),
        (F.col("clipped.passes") - 1).alias("rounds"),
        _weighted_mean(retained_bins).alias("mean"),
        F.array_min(retained_bins["value"]).alias("low"),
        F.array_max(retained_bins["value"]).alias("high"),
    )


def _aggregate_bin_stats(bins: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute per-group statistics, centering on an approximate `mean` for numerical stability."""
    n = F.sum("n")
    offset = F.col("value") - F.col("mean")
    mean_offset = F.sum(offset * F.col("n")) / n
    sum_squares = F.greatest(
        F.sum(offset**2 * F.col("n")) - mean_offset**2 * n, F.lit(0.0)
    )
    return bins.groupBy(*GROUP, *passthrough_cols).agg(
        n.alias("n_kept"),
        (F.first("mean") + mean_offset).alias("mean"),
        _clip_threshold(F.sqrt(F.try_divide(sum_squares, n - 1))).alias("reach"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _clip_distributed(bins: DataFrame) -> DataFrame:
    """Keep one row of statistics per group, and narrow its range with one job per pass."""
    value = F.col("value")
    means = bins.groupBy(*GROUP).agg(
        (F.sum(value * F.col("n")) / F.sum("n")).alias("mean")
    )
    ranges = _aggregate_bin_stats(frames.join_lookup(bins, means, GROUP, "inner"))
    ranges = ranges.withColumns({"n_values": F.col("n_kept"), "rounds": F.lit(0)})
    is_inlier = value.between(F.col("low"), F.col("high")) & (
        (F.abs(value - F.col("mean")) <= F.col("reach"))
        | (F.col("low") == F.col("high"))
    )
    was_clipped = F.col("n_kept") < F.col("n_before")
    while True:
        previous_ranges = ranges.drop("n_before").withColumnRenamed(
            "n_kept", "n_before"
        )
        retained_bins = frames.join_lookup(bins, previous_ranges, GROUP, "inner").where(
            is_inlier
        )
        updated_ranges = _aggregate_bin_stats(
            retained_bins, "n_values", "n_before", "rounds"
        )
        ranges = checkpoint(
            updated_ranges.withColumn(
                "rounds", F.col("rounds") + was_clipped.cast("int")
            )
        )
        if ranges.where(was_clipped).isEmpty():
            return ranges


def compute_clipped_ranges(
    daily: DataFrame,
    measures: Sequence[str] = FAULT_PRONE_MEASURES,
    max_bins_in_row: int = MAX_BINS_PER_ROW,
) -> DataFrame:
    """Return the count, mean, min and max of the sigma-clipped values per station and measure."""
    columns = {name: F.col(name).cast("double") for name in measures}
    values = frames.unpivot_columns(daily, ["station"], "measure", columns).dropna(
        subset="value"
    )
    bins = checkpoint(values.groupBy(*GROUP, "value").agg(F.count("*").alias("n")))
    large_groups = (
        bins.groupBy(*GROUP)
        .count()
        .where(F.col("count") > max_bins_in_row)
        .select(*GROUP)
    )
    if large_groups.isEmpty():
        ranges = _clip_with_arrays(bins)
    else:
        ranges = _clip_with_arrays(
            frames.join_lookup(bins, large_groups, GROUP, "left_anti")
        )
        large_group_bins = checkpoint(
            frames.join_lookup(bins, large_groups, GROUP, "left_semi")
        )
        ranges = ranges.union(
            _clip_distributed(large_group_bins).select(ranges.columns)
        )
    return ranges.withColumns(
        {name: F.col(name).cast("float") for name in ("low", "high")}
    )
