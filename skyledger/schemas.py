"""Table schemas. Units are degrees Fahrenheit, mph, miles, inches and inHg; timestamps are UTC."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BYTES = BinaryType()


def struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


STATION_DAY = ("station", "date")
DOCUMENT_KEY = ("station", "request_date")
DOCUMENT_VERSION = ("landed_at", "doc_id")

# Landing metadata is nested under one field to avoid name collisions with the response body.
LANDING_FIELD = "_landing"
LANDING_METADATA = struct(doc_id=LONG, station=TEXT, landed_at=TIMESTAMP)

# The 17 daily measures, in column order. forecast_desc is the observed phrase, not a prediction.
MEASURE_TYPES = {
    "temperature": INT,
    "forecast_desc": TEXT,
    "dew_point": FLOAT,
    "heat_index": FLOAT,
    "relative_humidity": FLOAT,
    "pressure": FLOAT,
    "visibility": FLOAT,
    "wind_chill": FLOAT,
    "wind_direction": INT,
    "wind_direction_cardinal": TEXT,
    "gust": FLOAT,
    "wind_speed": FLOAT,
    "total_precipitation": FLOAT,
    "total_snow": FLOAT,
    "uv": TEXT,
    "uv_index": FLOAT,
    "feels_like": INT,
}
MEASURES = tuple(MEASURE_TYPES)
TEXT_MEASURES = tuple(
    name for name, data_type in MEASURE_TYPES.items() if data_type == TEXT
)

# Fields of a single observation, using the provider's field names.
READING_TYPES = {
    "key": TEXT,
    "obs_name": TEXT,
    "valid_time_gmt": LONG,
    "date": TEXT,
    "temp": DOUBLE,
    "feels_like": DOUBLE,
    "heat_index": DOUBLE,
    "wc": DOUBLE,
    "dewPt": DOUBLE,
    "rh": DOUBLE,
    "pressure": DOUBLE,
    "vis": DOUBLE,
    "wdir": DOUBLE,
    "wdir_cardinal": TEXT,
    "wspd": DOUBLE,
    "gust": DOUBLE,
    "precip_total": DOUBLE,
    "precip_hrly": DOUBLE,
    "snow_hrly": DOUBLE,
    "wx_phrase": TEXT,
    "uv_desc": TEXT,
    "uv_index": DOUBLE,
}
READINGS = ArrayType(struct(**READING_TYPES))

# Any JSON number, including epoch times, may be an integer or a decimal; only DOUBLE parses both.
JSON_READINGS = ArrayType(struct(**{**READING_TYPES, "valid_time_gmt": DOUBLE}))


def _day_document_schema(readings_type: ArrayType) -> StructType:
    return struct(
        doc_id=LONG,
        station=TEXT,
        landed_at=TIMESTAMP,
        observations=readings_type,
        request_date=DATE,
    )


def _month_document_schema(readings_type: ArrayType) -> StructType:
    day_lists_type = ArrayType(struct(observations=readings_type))
    return struct(
        archive_id=LONG, station=TEXT, month_start=DATE, observations=day_lists_type
    )


RAW_DAYS = _day_document_schema(READINGS)
RAW_DAYS_JSON = _day_document_schema(JSON_READINGS)
RAW_MONTHS = _month_document_schema(READINGS)
RAW_MONTHS_JSON = _month_document_schema(JSON_READINGS)

STATIONS = struct(station=TEXT, obs_name=TEXT, lat=DOUBLE, lon=DOUBLE, timezone=TEXT)
RESPONSES = struct(
    response_id=LONG,
    station=TEXT,
    request_date=DATE,
    fetched_at=TIMESTAMP,
    status=INT,
    body=TEXT,
)

# The daily schema this library writes, and the legacy schema, which stores the date as a string.
DAILY = struct(station=TEXT, date=DATE, **MEASURE_TYPES)
TEXT_DATED_DAILY = struct(station=TEXT, date=TEXT, **MEASURE_TYPES, file_id=LONG)
STORED_FILES = struct(
    file_id=LONG, path=TEXT, size_bytes=LONG, modified_at=TIMESTAMP, date_type=TEXT
)

# An hourly snapshot. Unlike the other schemas, pressure is in hPa and visibility is in metres.
SNAPSHOTS = struct(
    snapshot_id=LONG,
    station=TEXT,
    fetched_at=TIMESTAMP,
    lat=DOUBLE,
    lon=DOUBLE,
    timezone=TEXT,
    timezone_offset=INT,
    current=struct(
        dt=LONG,
        sunrise=LONG,
        sunset=LONG,
        temp=DOUBLE,
        feels_like=DOUBLE,
        pressure=INT,
        humidity=INT,
        dew_point=DOUBLE,
        uvi=DOUBLE,
        clouds=INT,
        visibility=INT,
        wind_speed=DOUBLE,
        wind_deg=DOUBLE,
        wind_gust=DOUBLE,
        weather=ArrayType(struct(id=INT, main=TEXT, description=TEXT, icon=TEXT)),
    ),
)

SERIES = struct(station=TEXT, date=DATE, temperature=INT)
_FORECAST_TYPES = {"ds": DATE, "yhat": FLOAT, "yhat_lower": FLOAT, "yhat_upper": FLOAT}
FORECAST = struct(station=TEXT, **_FORECAST_TYPES, run_date=DATE)
FORECAST_RUNS = struct(run_id=LONG, station=TEXT, **_FORECAST_TYPES, run_date=DATE)

EXTRACT_LINES = struct(
    line_id=LONG, station=TEXT, date=TEXT, **dict.fromkeys(MEASURES, TEXT)
)
LOOKUP_REQUESTS = struct(
    request_id=LONG, station=TEXT, date=TEXT, requested_at=TIMESTAMP
)

# Folder contents stored as tables, with one row per file containing its raw bytes.
SAVED_FILES = struct(
    saved_id=LONG, station=TEXT, path=TEXT, modified_at=TIMESTAMP, content=BYTES
)
PARQUET_FOLDER = struct(entry_id=LONG, path=TEXT, content=BYTES)
