"""Detect and measure data quality issues that reruns and legacy jobs left in the daily table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.operators import days, rollup
from skyledger.schemas import MEASURES, STATION_DAY

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14


def audit_stations(stations: DataFrame, daily: DataFrame) -> DataFrame:
    """Count each station's invalid dates, duplicate days, zero-filled rows and faulty values."""
    day = F.col("day")
    is_iso_date = (
        F.col("date").contains("-") if days.has_string_dates(daily) else F.lit(False)
    )
    defect_conditions = {
        "n_null_temperature": F.col("temperature").isNull(),
        "n_zero_filled": (F.col("relative_humidity") == 0) | (F.col("pressure") == 0),
        "n_negative_uv": F.col("uv_index") < 0,
    }
    per_day = (
        frames.with_column_evaluated_once(daily, "day", days.parse_row_date(daily))
        .groupBy("station", "day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_iso_date).alias("n_dashed"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in defect_conditions.items()
            ],
        )
    )
    per_station = per_day.groupBy("station").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(day.isNull(), F.col("n_rows"))).alias("n_bad_dates"),
        F.sum(F.when(day.isNotNull(), F.col("n_dashed"))).alias("n_iso_dates"),
        F.count(day).alias("n_days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count_if(day.isNotNull() & (F.col("n_rows") > 1)).alias("n_repeated_days"),
        *[F.sum(name).alias(name) for name in defect_conditions],
    )
    listed_stations = stations.select("station", F.lit(True).alias("listed"))
    return listed_stations.join(per_station, "station", "full").fillna(False).fillna(0)


def compact(daily: DataFrame) -> DataFrame:
    """Deduplicate to one row per station-day, with counts of its copies and distinct variants.

    Rows are ranked by `days.row_version_columns`. Values from different rows are never combined.
    """
    version_cols = days.row_version_columns(daily)
    latest_file_aggs = [
        F.max(name).alias(name) for name in version_cols if name not in MEASURES
    ]
    by_variant = days.filter_valid_dates(daily).groupBy(*STATION_DAY, *MEASURES)
    by_day = by_variant.agg(F.count("*").alias("n_copies"), *latest_file_aggs).groupBy(
        *STATION_DAY
    )
    deduplicated = by_day.agg(
        F.max(F.struct(*version_cols)).alias("kept"),
        F.sum("n_copies").alias("n_copies"),
        F.count("*").alias("n_variants"),
    )
    return deduplicated.select(*STATION_DAY, "kept.*", "n_copies", "n_variants")


def reconcile(documents: DataFrame, daily: DataFrame) -> DataFrame:
    """Check that each station-day in the raw documents is stored once with the same temperature."""
    expected = rollup.daily_rollup(documents, ["temperature"]).select(
        *STATION_DAY, F.col("temperature").alias("raw_temperature")
    )
    raw_dates = documents.select(
        F.explode(F.array_distinct("observations.date")).alias("date")
    )
    stored = days.prune_to_days(daily, days.filter_valid_dates(raw_dates))
    stored_counts = stored.groupBy(*STATION_DAY, "temperature").agg(
        F.count("*").alias("n")
    )

    n_rows = F.coalesce("n", F.lit(0))
    is_match = F.col("temperature").eqNullSafe(F.col("raw_temperature"))
    compared = (
        expected.join(stored_counts, list(STATION_DAY), "left")
        .groupBy(*STATION_DAY, "raw_temperature")
        .agg(
            F.sum(n_rows).alias("n_stored"),
            F.sum(F.when(is_match, n_rows).otherwise(0)).alias("n_matching"),
        )
    )
    status = (
        F.when(F.col("n_stored") == 0, "missing")
        .when(F.col("n_matching") < F.col("n_stored"), "differs")
        .when(F.col("n_stored") > 1, "duplicated")
        .otherwise("ok")
    )
    return compared.withColumn("status", status)


def approx_coverage(daily: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations and station-days, per year and for `all` years.

    A single scan builds mergeable HyperLogLog sketches per year, which avoids shuffling the
    station and day keys.
    """
    yearly_sketches = (
        days.filter_valid_dates(daily)
        .groupBy(F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("station"), SKETCH_BITS).alias("n_stations"),
            F.hll_sketch_agg(F.xxhash64(*STATION_DAY), SKETCH_BITS).alias(
                "n_station_days"
            ),
        )
    )
    sketch_cols = ["n_stations", "n_station_days"]
    by_year = yearly_sketches.select(
        F.format_string("%04d", "year").alias("period"), "n_rows", *sketch_cols
    )
    overall = yearly_sketches.agg(
        F.lit("all"), F.sum("n_rows"), *map(F.hll_union_agg, sketch_cols)
    )
    # Union each sketch with itself so that its estimate does not depend on input row order.
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union(name, name)) for name in sketch_cols
    }
    return by_year.union(overall).withColumns(estimates).fillna(0)
