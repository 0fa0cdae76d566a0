"""DuckDB SQL fragments shared by several queries."""

from skyledger.schemas import MEASURES as MEASURE_NAMES

MEASURES = ", ".join(MEASURE_NAMES)
DEDUP_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("file_id", *MEASURE_NAMES)
)
WHITESPACE = "' ' || chr(9) || chr(10) || chr(13)"


def day(expr: str) -> str:
    """Return SQL that parses a yyyyMMdd or yyyy-MM-dd string as a date, or null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, '[0-9]{{8}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND {expr} >= '0001'
        THEN try_strptime(replace({expr}, '-', ''), '%Y%m%d')::DATE END"""


def round_two_decimals(expr: str) -> str:
    """Return SQL that rounds a number's shortest decimal representation, so 1.005 becomes 1.01."""
    return (
        f"round(({expr})::DOUBLE::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE::FLOAT"
    )


def label(phrase: str) -> str:
    """Return SQL that maps a weather phrase to its condition label."""
    return f"""CASE
        WHEN upper({phrase}) LIKE '%STORM%' THEN 'Stormy'
        WHEN upper({phrase}) LIKE '%SNOW%' THEN 'Snowy'
        WHEN regexp_matches(upper({phrase}), 'RAIN|UNKNOWN') THEN 'Rainy'
        WHEN upper({phrase}) LIKE '%WINDY%' THEN 'Windy'
        WHEN upper({phrase}) LIKE '%CLOUDY%' THEN 'Cloudy'
        ELSE coalesce({phrase}, 'Fair') END"""


def date_spine(start_date: str, end_date: str) -> str:
    """Return a subquery with one `date` row per day from `start_date` to `end_date`, inclusive."""
    date_series = (
        f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    )
    return f"(SELECT unnest({date_series})::DATE AS date)"


def json_number(reading: str, field: str) -> str:
    """Return SQL that extracts a JSON reading's field as a double, or null if it is not numeric."""
    return f"""CASE WHEN json_type({reading}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract({reading}, '$.{field}')::DOUBLE END"""


VALID_DATE_ROWS = f"""(
    SELECT * FROM (SELECT * REPLACE ({day("date")} AS date) FROM daily_weather)
    WHERE date IS NOT NULL)"""

DEDUPLICATED_DAILY = f"""(
    SELECT * FROM {VALID_DATE_ROWS}
    QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY {DEDUP_ORDER}) = 1)"""

TEMPERATURES = f"(SELECT * FROM {VALID_DATE_ROWS} WHERE temperature IS NOT NULL)"

DAY_TEMPERATURES = f"""(
    SELECT station, date, first(temperature ORDER BY file_id DESC, temperature DESC) AS temperature
    FROM {TEMPERATURES} GROUP BY station, date)"""

MISSING_DAYS = f"""(
    SELECT station, date FROM stations, {date_spine("2025-01-01", "2025-03-30")}
    EXCEPT SELECT station, date FROM {VALID_DATE_ROWS})"""

CURRENT_READINGS = f"""(
    SELECT * FROM (
        SELECT *, {day("r.date")} AS date
        FROM (
            SELECT station, doc_id, unnest(observations) AS r,
                generate_subscripts(observations, 1)::INT AS position
            FROM (
                SELECT * FROM raw_days QUALIFY row_number() OVER (
                    PARTITION BY station, request_date ORDER BY landed_at DESC, doc_id DESC) = 1)))
    WHERE date IS NOT NULL)"""

DAY_LISTS = """(
    SELECT station, archive_id, day_position, entry.observations AS readings
    FROM (
        SELECT station, archive_id, unnest(observations) AS entry,
            generate_subscripts(observations, 1)::INT AS day_position
        FROM raw_months)
    WHERE len(entry.observations) > 0)"""

ARCHIVED_READINGS = f"""(
    SELECT station, archive_id, day_position, unnest(readings) AS r,
        generate_subscripts(readings, 1) AS position
    FROM {DAY_LISTS})"""

VALIDATED_RESPONSES = f"""(
    SELECT *, CASE
        WHEN body IS NULL OR trim(body, {WHITESPACE}) = '' THEN 'empty'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN readings IS NULL THEN 'no_list'
        WHEN len(readings) = 0 THEN 'empty_list'
        WHEN list_distinct(json_type(document, '$.observations[*]')) <> ['OBJECT']
            THEN 'bad_element'
        ELSE 'ok' END AS verdict
    FROM (
        SELECT *, CASE WHEN json_type(document, '$.observations') = 'ARRAY'
            THEN json_extract(document, '$.observations[*]') END AS readings
        FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM api_responses)))"""

LATEST_USABLE_RESPONSES = f"""(
    SELECT * FROM {VALIDATED_RESPONSES}
    WHERE status = 200 AND verdict = 'ok' AND station IN (SELECT station FROM stations)
    QUALIFY row_number() OVER (
        PARTITION BY station, request_date ORDER BY fetched_at DESC, response_id DESC) = 1)"""
