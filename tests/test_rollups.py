"""Test the daily and historical rollups on worked examples, and the jobs that write them."""

import pytest

from skyledger.operators import archives, readings, rollup
from skyledger.plans import maintenance, rollups
from skyledger.schemas import RAW_MONTHS
from skyledger.sources import tables
from tests.builders import (
    archive,
    day,
    document,
    documents,
    make_df,
    stored,
    make_stored_row,
    values,
)

READING_FIELDS = (
    "temp rh pressure vis wdir gust precip_total precip_hrly snow_hrly wx_phrase uv_desc uv_index"
).split()
READING_VALUES_BY_DATE = {
    "20240101": [
        (10, 80, 29.5, 10, 350, None, None, 0, None, "Fair", "Low", 0),
        (11, None, 29.75, 0.5, 10, 20, 0.25, 0.25, None, "Cloudy", "High", 6),
        (12, 70, 30.0, 10, 350, 30, None, 1, 1, "Cloudy", "Moderate", 3),
        (13, 90, 29.75, 9, 10, None, 0.5, 0.5, 2, "Light Snow", "Low", 1),
    ],
    "20240102": [
        (-2, 60, 29.0, 10, 180, None, None, 0, None, None, "Low", 0),
        (-3, 61, 29.5, 10, 181, None, None, 0, None, "Fog", "Low", 1),
    ],
}
READINGS = {
    date: [
        dict(zip(READING_FIELDS, row), date=date, valid_time_gmt=time)
        for time, row in enumerate(rows)
    ]
    for date, rows in READING_VALUES_BY_DATE.items()
}
MEASURES = (
    "temperature relative_humidity pressure visibility wind_direction gust "
    "total_precipitation total_snow forecast_desc uv uv_index"
).split()


@pytest.fixture
def two_days(spark):
    return documents(
        spark, *[document(int(date), date, rows) for date, rows in READINGS.items()]
    )


def collect_by_date(df, *columns):
    return [tuple(row) for row in df.orderBy("date").select(*columns).collect()]


def test_daily_formulas(two_days):
    assert collect_by_date(rollup.daily_rollup(two_days), *MEASURES) == [
        pytest.approx((12, 60, 29.75, 7.38, 350, 30, 0.75, 3, "Fair", "Moderate", 6)),
        pytest.approx((-3, 60.5, 29.25, 10, 181, 0, 0, 0, None, "Low", 1)),
    ]


def test_historical_formulas(spark):
    month_df = make_df(spark, [archive(1, [*READINGS.values(), [], None])], RAW_MONTHS)
    assert collect_by_date(archives.historical_rollup(month_df), *MEASURES) == [
        (12, 0, 29.75, 29, 180, 25, 1, 0, "Cloudy", "Low", 2.5),
        (-3, 60.5, 29.25, 20, 181, 0, 0, 0, "Fog", "Low", 0.5),
    ]


def test_corrected_formulas(two_days):
    columns = "relative_humidity", "total_precipitation", "uv", "wind_direction"
    assert collect_by_date(readings.corrected_rollup(two_days), *columns) == [
        (80, 1.75, "High", 0),
        (60.5, 0, "Low", 181),
    ]


def test_opposite_winds_yield_null_direction(spark):
    wind_readings = [
        {"wdir": 90, "valid_time_gmt": 1},
        {"wdir": 270, "valid_time_gmt": 2},
    ]
    result_df = readings.corrected_rollup(
        documents(spark, document(1, "20240101", wind_readings))
    )
    assert values(result_df, "wind_direction") == [(None,)]


def test_daily_rollup_aggregates_readings_from_latest_document_per_request(spark):
    previous_day_reading = {
        "date": "2024-01-01",
        "temp": 30,
        "wx_phrase": "First",
        "valid_time_gmt": 1,
    }
    latest_doc = document(2, "20240101", [{"temp": 10, "wx_phrase": "Untimed"}])
    raw_df = documents(
        spark,
        document(1, "20240101", [{"temp": 99}]),
        latest_doc,
        latest_doc,
        document(
            3, "20240102", [previous_day_reading, {"date": "NaT", "temp": 99}, None]
        ),
        document(4, "20240103", [{"temp": 99}]),
        document(5, "20240103", None),
    )
    result = values(
        rollup.daily_rollup(raw_df),
        "date",
        "n_readings",
        "temperature",
        "forecast_desc",
    )
    assert result == [(day("20240101"), 2, 20, "First")]


def test_overflowing_readings_yield_null_instead_of_raising(spark):
    overflow_df = documents(
        spark, document(1, "20240101", [{"temp": 1e300, "wdir": -1e300}])
    )
    assert values(
        rollup.daily_rollup(overflow_df), "temperature", "wind_direction"
    ) == [(None, None)]


def test_rerunning_daily_job_adds_only_new_days(spark, at, two_days):
    raw_table = tables.raw_documents_table(spark, at("raw"))
    raw_table.append(two_days)
    assert (
        rollups.roll_up_raw_folder(
            spark, at("raw"), at("daily"), day("20240102")
        ).count()
        == 1
    )
    assert rollups.roll_up_raw_folder(spark, at("raw"), at("daily")).count() == 1
    raw_table.append(documents(spark, document(9, "20231105", [{"temp": 40}])))
    assert rollups.roll_up_raw_folder(spark, at("raw"), at("daily")).count() == 1
    daily_df = tables.daily_table(spark, at("daily")).read()
    assert collect_by_date(daily_df, "temperature") == [(40,), (12,), (-3,)]


def test_upsert_replaces_all_duplicates_of_a_day_and_preserves_other_days(
    spark, at, two_days
):
    existing_rows = [
        make_stored_row(date, temperature=1)
        for date in ("20240101", "20240105", "19990101")
    ]
    maintenance.load_daily_table(
        spark, stored(spark, *existing_rows, *existing_rows), at("daily"), at("rejects")
    )
    assert collect_by_date(
        rollups.upsert_days(spark, two_days, at("daily")), "action"
    ) == [
        ("replaced",),
        ("inserted",),
    ]
    rollups.upsert_days(spark, two_days, at("daily"))
    daily_df = tables.daily_table(spark, at("daily")).read()
    assert collect_by_date(daily_df, "temperature") == [
        (1,),
        (1,),
        (12,),
        (-3,),
        (1,),
        (1,),
    ]


def test_archive_rollup_overwrites_table_and_accepts_mixed_ints_and_floats(
    spark, at, tmp_path
):
    maintenance.load_daily_table(
        spark, stored(spark, make_stored_row("19990101")), at("daily"), at("x")
    )
    archive_dir = tmp_path / "archives"
    archive_dir.mkdir()
    (archive_dir / "month.json").write_text(
        '{"observations": [{"observations": ['
        '{"date": "20240101", "vis": 10, "temp": 1}, {"vis": 0.5, "temp": 2.5}]}]}'
    )
    daily_df = rollups.roll_up_archives(
        spark, str(archive_dir), at("daily"), station="HOME"
    )
    assert values(daily_df, "station", "date", "visibility", "temperature") == [
        ("HOME", day("20240101"), 10, 2)
    ]


def test_split_archives_roll_up_like_daily_documents(spark, at, two_days):
    months = [
        archive(1, [[{"date": "20240101", "temp": 99}]]),
        archive(2, list(READINGS.values())),
    ]
    rollups.split_archives(spark, make_df(spark, months, RAW_MONTHS), at("raw"))
    added_df = rollups.roll_up_raw_folder(spark, at("raw"), at("daily"))
    assert values(added_df) == values(rollup.daily_rollup(two_days), *added_df.columns)
