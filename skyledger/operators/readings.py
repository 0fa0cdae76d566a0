"""Extract individual readings from raw daily documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.functions.numbers import float_or_zero, nearest_int
from skyledger.operators import days
from skyledger.operators.rollup import FORMULAS
from skyledger.schemas import DOCUMENT_KEY, DOCUMENT_VERSION, STATION_DAY, TEXT_MEASURES

# The provider's UV labels, in ascending order of severity.
UV_LABELS = ["Low", "Moderate", "High", "Very High", "Extreme"]

# If the mean unit vector is shorter than this, the winds cancel out and direction is undefined.
MIN_WIND_VECTOR_LENGTH = 1e-6

READING_KEY = ("station", "valid_time_gmt")
CORRECTED_FIELDS = ("date", "temp", "rh", "pressure", "wx_phrase")


def _select_reading_fields(documents: DataFrame, fields: list[str]) -> DataFrame:
    projected = F.arrays_zip(
        *[F.col("observations")[field].alias(field) for field in fields]
    )
    return documents.select(
        *DOCUMENT_KEY, *DOCUMENT_VERSION, projected.alias("observations")
    )


def explode_readings(documents: DataFrame) -> DataFrame:
    """Return one row per reading, with its document's identifiers and its 1-based `position`."""
    id_cols = ["station", *DOCUMENT_VERSION]
    exploded = documents.select(
        *id_cols, F.posexplode("observations").alias("index", "reading")
    )
    flattened = exploded.select(
        *id_cols, (F.col("index") + 1).alias("position"), "reading.*"
    )
    return flattened.withColumn(
        "valid_time_gmt", F.col("valid_time_gmt").try_cast("bigint")
    )


def get_current_readings(documents: DataFrame, fields: list[str]) -> DataFrame:
    """Return the given `fields` of readings with valid dates in each request's latest document."""
    projected = _select_reading_fields(documents, ["date", "valid_time_gmt", *fields])
    return days.filter_valid_dates(
        explode_readings(
            frames.latest_per_key(projected, DOCUMENT_KEY, DOCUMENT_VERSION)
        )
    )


def flatten_observations(documents: DataFrame) -> DataFrame:
    """Return the readings used by the daily rollup, with the same column names and zero filling."""
    nullable_measures = {"temperature", "wind_direction", *TEXT_MEASURES}
    source_fields = {name: formula.field for name, formula in FORMULAS.items()}
    measures = [
        (
            F.col(field) if name in nullable_measures else float_or_zero(F.col(field))
        ).alias(name)
        for name, field in source_fields.items()
    ]
    readings = get_current_readings(documents, list(source_fields.values()))
    return readings.select(
        "doc_id", "position", *STATION_DAY, "valid_time_gmt", *measures
    )


def _circular_mean(degrees: str) -> Column:
    east = F.avg(F.sin(F.radians(degrees)))
    north = F.avg(F.cos(F.radians(degrees)))
    # Round to nine decimals to remove floating-point error, so an exact half degree rounds up.
    direction = nearest_int(F.round(F.degrees(F.atan2(east, north)) + 360, 9)) % 360
    return F.when(F.hypot(east, north) >= MIN_WIND_VECTOR_LENGTH, direction)


def _max_uv_label(label: str) -> Column:
    severity = F.array_position(F.lit(UV_LABELS), F.col(label))
    return F.get(F.lit(UV_LABELS), F.max(severity).cast("int") - 1)


def corrected_rollup(documents: DataFrame) -> DataFrame:
    """Aggregate readings to daily rows without the biases of the legacy formulas.

    Readings are deduplicated by timestamp, keeping the last correction. Nulls and invalid UV values
    are ignored, hourly precipitation keeps its fractions, and wind direction is a circular mean.
    """
    aggregates = {
        "temperature": ("temp", F.avg),
        "relative_humidity": ("rh", F.avg),
        "pressure": ("pressure", F.avg),
        "visibility": ("vis", F.avg),
        "wind_speed": ("wspd", F.avg),
        "total_precipitation": ("precip_hrly", F.sum),
        "total_snow": ("snow_hrly", F.sum),
        "uv_index": (
            "uv_index",
            lambda field: F.max(F.when(F.col(field) >= 0, F.col(field))),
        ),
        "uv": ("uv_desc", _max_uv_label),
        "wind_direction": ("wdir", _circular_mean),
    }
    readings = get_current_readings(
        documents, [field for field, _ in aggregates.values()]
    )
    timestamped = readings.where(F.col("valid_time_gmt").isNotNull())
    deduplicated = frames.latest_per_key(
        timestamped, [*STATION_DAY, "valid_time_gmt"], ["doc_id", "position"]
    )
    return deduplicated.groupBy(*STATION_DAY).agg(
        F.count("*").alias("n_readings"),
        *[agg_fn(field).alias(name) for name, (field, agg_fn) in aggregates.items()],
    )


def extract_reading_versions(documents: DataFrame) -> DataFrame:
    """Return all timestamped readings, in the input and output schema of `merge_versions`."""
    readings = explode_readings(
        _select_reading_fields(documents, ["valid_time_gmt", *CORRECTED_FIELDS])
    )
    return readings.where(F.col("valid_time_gmt").isNotNull()).select(
        *READING_KEY,
        *DOCUMENT_VERSION,
        "position",
        *CORRECTED_FIELDS,
        F.col("landed_at").alias("first_landed_at"),
        F.col("doc_id").alias("first_doc_id"),
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per station and timestamp, and the first document to contain it.

    The merge is order-independent and idempotent.
    """
    merged = versions.groupBy(*READING_KEY).agg(
        F.max(F.struct(*DOCUMENT_VERSION, "position", *CORRECTED_FIELDS)).alias(
            "newest"
        ),
        F.min(F.struct("first_landed_at", "first_doc_id")).alias("oldest"),
    )
    return merged.select(*READING_KEY, "newest.*", "oldest.*")
