"""Edge-case rows for every table. All data is synthetic, including the corrupted text.

IDs are negative so that the rows can be added to any dataset without collisions.
"""

import itertools
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq

from skyledger.schemas import MEASURES
from skyledger.sources.dataset import TABLES
from tests.builders import (
    archive,
    make_arrow_table,
    day,
    document,
    parse_datetime,
    make_response,
    make_snapshot,
    make_stored_row,
)

STATIONS = ["", " pad ", 'a,"b"', "é/ü=%2F", "#1", "two\nlines", "null"]
TIME_ZONES = ["America/Chicago", "+02:00", "Asia/Kolkata", "Nowhere/Town", None, ""]
TEXTS = [
    None,
    "",
    " \t\r\n",
    '"',
    "a\r\nb",
    "a\rb",
    "back\\",
    '\\"',
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    "bell\x07",
    "\N{CLOUD WITH RAIN}",
    "\N{HALFWIDTH KATAKANA LETTER A}",
    "unfair, brainstorm",
    "Affair",
    '{"date":1.50}',
]
DATES = [
    "20250330",
    "2025-03-30",
    "20250329",
    "2025-03-29",
    "20250331",
    "20240229",
    "2025-02-28",
    "20250110",
    "19481231",
    "1582-10-10",
    "99981231",
    None,
    "",
    "20230229",
    "00000101",
    "2025-0330",
    "2025-3-300",
    "+2025033",
    "2025033 ",
    "20250330\n",
    "2025-03-3T",
    "2025.330",
    "２０２５０３３０",
]
CELL_VALUES = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "007",
        " +7 ",
        "\t7",
        "7\n",
        "12.0",
        ".5",
        "3.",
        ".",
        "1e2",
        "1e",
    ),
    *("1E-400", "1e400", "41F", "2d", "0x1p3", "1_0", "NaN", "inf", "٣", "2147483647"),
    *(
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "9" * 400,
    ),
]
RESPONSE_BODIES = [
    None,
    " \n",
    "null",
    '"{}"',
    '[{"observations": [{}]}]',
    '{"observations": [{}]} x',
    '{"observations": [{}]}, {}',
    '{"observations": [{}]}]',
    "{'observations': [{}]}",
    '{"Observations": [{}]}',
    '{"inner": {"observations": [{}]}}',
    '{"observations": "[{}]"}',
    '{"observations": {"a": [{}]}}',
    '{"observations": ["{}"]}',
    '{"observations": [{}, null]}',
    '{"observations": [[{}]]}',
    '{"observations": [1, {"observations": [{}]}]}',
    '\n {"observations": [{}, {"temp": 3}]}\t',
    '{"station": 5, "doc_id": "x", "seal": [], "observations": [{"date": "x", "temp": "12"}]}',
    '{"observations": [{"temp": "NaN", "gust": [1], "valid_time_gmt": 7.0}, {"temp": -2.5}]}',
    '{"observations": [{"a,b": true, "Temp": 1, "temp": {"x": [0.5, "y"]}}, {"temp": 4, "z": 1}]}',
    json.dumps(
        {"observations": [{"wx_phrase": text, "temp": 1.25} for text in TEXTS]},
        indent=1,
    ),
]
FILE_CONTENTS = [
    *[(body or "").encode() for body in RESPONSE_BODIES],
    b'{"observations": [{"wx_phrase": "\xff"}]}',
    b'\xef\xbb\xbf{"observations": [{}]}',
    b'{"observations": [{}], "observations": 5}',
    b'{"observations": [{}], "observations": null}',
    b'{"observations": 5, "observations": [{"temp": 1.10}]}',
    b'{"observations": [{"temp": 5, "temp": "M", "date": 1, "date": null}, {"temp": 4.1e1}]}',
    b'{"observations": [{"temp": "M", "temp": 7, "date": "2025-03-01"}, {"date": ""}]}',
]
SAVED_FILE_NAMES = [
    *[f"weather_data_2025{month:02d}01.json" for month in range(1, 13)],
    *(
        "weather_data_20250230.json",
        "Weather_data_20250101.json",
        "weather_data_20250101.JSON",
    ),
]


def _cycle_with_ids(count: int, *value_lists: list) -> zip:
    return zip(range(-1, -count - 1, -1), *map(itertools.cycle, value_lists))


def _make_readings(offset: int) -> list:
    numbers = [None, -2.5, 0.0, 0.125, 1.005, 10.0, 359.9]
    readings = [
        dict.fromkeys(
            ("temp", "rh", "vis", "wdir", "gust", "precip_hrly", "uv_index"), number
        )
        | dict.fromkeys(("wx_phrase", "uv_desc", "wdir_cardinal"), text)
        | {"date": date, "valid_time_gmt": time}
        for _, date, text, number, time in _cycle_with_ids(
            60, DATES[:4] + DATES, TEXTS, numbers, [5, None, -5, 5, 2**52]
        )
    ]
    return [*readings[offset:], None]


def _build_edge_case_rows() -> dict[str, list[dict]]:
    day_lists = [
        _make_readings(0),
        None,
        [],
        _make_readings(1),
        [None],
        _make_readings(58),
        _make_readings(16),
    ]
    temperatures = [None, -40, 0, 0, 3, 130]
    float_columns = "pressure", "relative_humidity", "wind_speed"
    run_dates = ["2025-03-28", "2025-03-31"]
    return {
        "stations": [
            {"station": code, "timezone": zone}
            for code, zone in zip(STATIONS[:-1], TIME_ZONES)
        ],
        "api_responses": [
            make_response(row_id, request_date, body, station=code)
            for row_id, body, code, request_date in _cycle_with_ids(
                3 * len(RESPONSE_BODIES),
                RESPONSE_BODIES,
                STATIONS,
                ["20250330", "20250105", "20250106", "20240101"],
            )
        ],
        "raw_days": 2
        * [
            document(row_id, request_date, readings, code)
            for row_id, readings, code, request_date in _cycle_with_ids(
                40, day_lists, STATIONS[:4], ["20250330", "20250329", "19480101"]
            )
        ],
        "raw_months": [
            *(
                archive(row_id, day_lists, code)
                for row_id, code in _cycle_with_ids(5, STATIONS[:3])
            ),
            archive(-6, []),
            archive(-7, []) | {"observations": None},
            archive(-8, [])
            | {"observations": [None, {"observations": _make_readings(2)}]},
        ],
        "daily_weather": 2
        * [
            make_stored_row(
                date,
                code,
                row_id % -9,
                temperature=degrees,
                forecast_desc=text,
                uv=text,
            )
            | dict.fromkeys(float_columns, degrees and 1 / degrees)
            for row_id, date, code, text, degrees in _cycle_with_ids(
                400, DATES, STATIONS, TEXTS, temperatures
            )
        ],
        "stored_files": [
            {
                "file_id": row_id,
                "path": f"{row_id}{suffix}",
                "size_bytes": size,
                "modified_at": parse_datetime("2025-03-30"),
                "date_type": date_type,
            }
            for row_id, suffix, size, date_type in _cycle_with_ids(
                12,
                [".parquet", "/a b.parquet", "/.parquet", ".parquet", ".PARQUET"],
                [10_239, 10_240, 0],
                ["string", "timestamp", "absent", "timestamp", None, "String"],
            )
        ],
        "hourly_snapshots": 2
        * [
            make_snapshot(
                row_id,
                fetched_at,
                code,
                dt=dt,
                temp=1e-7,
                weather=[{"main": text, "icon": text}, None],
            )
            for row_id, fetched_at, code, text, dt in _cycle_with_ids(
                60,
                [
                    "2025-03-30 02:30:00.000002",
                    "2025-03-30 02:30:00.000001",
                    "2025-03-09 02:00",
                ],
                STATIONS,
                TEXTS,
                [None, 7, 7, -1],
            )
        ]
        + [
            make_snapshot(-61, "2025-03-28"),
            make_snapshot(-62, "2025-03-29", weather=[None]),
        ],
        "forecast_runs": [
            {
                "run_id": row_id,
                "station": code,
                "run_date": day(run_date),
                "ds": day("2025-03-30"),
            }
            | {"yhat": yhat, "yhat_lower": lower, "yhat_upper": 0.1}
            for row_id, code, run_date, yhat, lower in _cycle_with_ids(
                30, STATIONS, run_dates, [None, 1e-5, 3e9], [None, 0.0, 9.0, -50.0]
            )
        ],
        "extract_lines": [
            {
                "line_id": row_id,
                "station": code,
                "date": date,
                "uv": text,
                measure: cell,
            }
            for row_id, code, date, text, measure, cell in _cycle_with_ids(
                len(MEASURES) * len(CELL_VALUES),
                STATIONS,
                DATES[:8] * 3 + DATES,
                TEXTS,
                MEASURES,
                CELL_VALUES,
            )
        ],
        "lookup_requests": [
            {"request_id": row_id, "station": code, "date": date}
            | {"requested_at": parse_datetime("2025-03-30")}
            for row_id, code, date in _cycle_with_ids(200, [*STATIONS, None], DATES)
        ],
        "saved_files": [
            {"saved_id": row_id, "station": code, "path": f"{code}/{row_id}/{name}"}
            | {"modified_at": parse_datetime("2025-03-30"), "content": content}
            for row_id, code, name, content in _cycle_with_ids(
                300, STATIONS, SAVED_FILE_NAMES, FILE_CONTENTS
            )
        ],
        "parquet_folder": [
            {"entry_id": row_id, "path": f"{row_id}/.parquet", "content": content}
            for row_id, content in _cycle_with_ids(
                3, [b"", b"PAR1", b"PAR1\x00\x00\x00\x00PAR1"]
            )
        ],
    }


def write_dataset(source_dir: str, target_dir: Path) -> None:
    """Write each table as a directory of two Parquet files: source rows and edge-case rows."""
    for name, rows in _build_edge_case_rows().items():
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        shutil.copyfile(
            Path(source_dir, f"{name}.parquet"), table_dir / "ordinary.parquet"
        )
        pq.write_table(
            make_arrow_table(rows, TABLES[name]), table_dir / "awkward.parquet"
        )
