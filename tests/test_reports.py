"""Test each report on small synthetic datasets against hand-calculated results."""

import datetime

import pytest
from pytest import approx

from skyledger import queries
from skyledger.operators import (
    archives,
    climate,
    filing,
    lookup,
    quality,
    responses,
    runs,
    scatter,
    series,
    snapshots,
)
from skyledger.plans import forecasting
from skyledger.schemas import (
    FORECAST,
    LOOKUP_REQUESTS,
    RAW_MONTHS,
    RESPONSES,
    SNAPSHOTS,
    STATIONS,
)
from skyledger.sources.dataset import read_table
from tests.builders import (
    archive,
    day,
    document,
    documents,
    make_df,
    parse_datetime,
    make_response,
    make_snapshot,
    stations,
    stored,
    make_stored_row,
    values,
)


def to_epoch_seconds(text):
    return int(parse_datetime(text).replace(tzinfo=datetime.UTC).timestamp())


def collect_sorted(df, *drop_columns):
    return sorted(map(tuple, df.drop("station", *drop_columns).collect()))


def make_temperatures_df(spark, **temps_by_date):
    rows = [
        make_stored_row(key[2:], temperature=temp)
        for key, temp in temps_by_date.items()
    ]
    return stored(spark, *rows)


def forecasts(spark, *rows):
    columns = "run_date", "ds", "yhat", "yhat_lower", "yhat_upper"
    records = [
        dict(zip(columns, (day(run), day(ds), *rest)), station="A")
        for run, ds, *rest in rows
    ]
    return make_df(spark, records, FORECAST)


@pytest.mark.parametrize("period", ["all_time", "past_week", "past_month", "from_raw"])
def test_conditions_are_sorted_by_station_and_descending_count(
    spark, awkward_dir, period
):
    rows = queries.get_queries_by_name()[f"conditions_{period}"](
        spark, awkward_dir
    ).collect()
    keys = [
        (row.asDict().get("station", ""), -row.forecast_count, row.forecast)
        for row in rows
    ]
    assert len(keys) > 5 and keys == sorted(keys)


@pytest.mark.parametrize(
    "name",
    [
        "yearly_temperatures",
        "yearly_metrics",
        "missing_dates",
        "series_past_year",
        "series_all",
    ],
)
def test_time_series_are_sorted_by_station_and_time(spark, awkward_dir, name):
    keys = [
        row[:2]
        for row in queries.get_queries_by_name()[name](spark, awkward_dir).collect()
    ]
    assert len(keys) > 5 and keys == sorted(keys)


def test_refresh_series_adds_only_today_and_reads_back_sorted(spark, at, sample_dir):
    daily_df = read_table(spark, sample_dir, "daily_weather")
    initial_df = daily_df.where("date = '20250301'")
    for df, today in (
        (initial_df, "20250301"),
        (daily_df, "20250330"),
        (daily_df, "20250330"),
    ):
        history_df = forecasting.refresh_series(spark, df, at("series"), day(today))
    expected_df = daily_df.where(
        "date IN ('20250301', '20250330', '2025-03-30') AND temperature IS NOT NULL"
    )
    expected = sorted((row.station, day(row.date)) for row in expected_df.collect())
    assert [row[:2] for row in series.get_full_series(history_df).collect()] == expected


def test_monthly_summary(spark):
    df = stored(
        spark,
        make_stored_row("20230101", temperature=5),
        make_stored_row("20240101", temperature=99, gust=99),
        make_stored_row(
            "20240101", file_id=2, temperature=10, gust=4, total_precipitation=0.5
        ),
        make_stored_row(
            "20240102", temperature=20, gust=7, total_precipitation=0, total_snow=2
        ),
        make_stored_row("20260101", temperature=0),
    )
    assert collect_sorted(climate.monthly_summary(df)) == [
        (2023, 1, 1, 5, 5, 5, None, None, None, 0, None),
        (2024, 1, 2, 15, 10, 20, 0.5, 2, 7, 1, 10),
        (2026, 1, 1, 0, 0, 0, None, None, None, 0, None),
    ]


def test_temperature_anomalies(spark):
    df = make_temperatures_df(
        spark, on20240101=10, on20240107=20, on20240108=60, on20240201=5
    )
    assert collect_sorted(climate.temperature_anomalies(df)) == [
        (day("20240101"), 10, 30, -20, 10, 1),
        (day("20240107"), 20, 30, -10, 15, 2),
        (day("20240108"), 60, 30, 30, 40, 2),
        (day("20240201"), 5, 5, 0, 5, 1),
    ]


def test_record_breaking_days(spark):
    df = make_temperatures_df(
        spark, on20240101=10, on20240102=10, on20240103=12, on20240104=9
    )
    assert collect_sorted(climate.record_breaking_days(df)) == [
        (day("20240103"), "high", 12, 10, day("20240101")),
        (day("20240104"), "low", 9, 10, day("20240101")),
    ]


def test_condition_streaks(spark):
    phrases = {1: "Rain", 2: "light rain", 3: "Snow", 4: "Rain", 5: "Rain", 7: "Rain"}
    rows = [
        make_stored_row(f"2024010{n}", forecast_desc=phrase)
        for n, phrase in phrases.items()
    ]
    assert collect_sorted(climate.condition_streaks(stored(spark, *rows))) == [
        ("Rainy", 3, 2, day("20240101")),
        ("Snowy", 1, 1, day("20240103")),
    ]


def test_warming_trend(spark):
    years = {1948: (300, 0), 2000: (300, 40), 2004: (300, 42), 2010: (299, 90)}
    rows = [
        make_stored_row(
            str(datetime.date(year, 1, 1) + datetime.timedelta(n)), temperature=temp
        )
        for year, (n_days, temp) in years.items()
        for n in range(n_days)
    ]
    assert collect_sorted(climate.warming_trend(stored(spark, *rows))) == [
        (2, 2000, 2004, 41, approx(5))
    ]


def test_scatter_correlations(spark):
    points = [(0, 1), (1, 3), (2, 2)]
    df = stored(
        spark, *[make_stored_row(None, uv_index=x, temperature=y) for x, y in points]
    )
    assert collect_sorted(scatter.compute_correlations(df)) == [
        ("temperature_vs_uv", 3, approx(0.5), approx(1.5), approx(0.5))
    ]


def test_scatter_density(spark):
    points = [
        ("A", 50.5, 30),
        ("A", 50, 30.1),
        ("B", 50.9, 30.12),
        ("B", 50, 30.13),
        ("B", 0, 30),
    ]
    rows = [
        make_stored_row(None, station, relative_humidity=x, pressure=y)
        for station, x, y in points
    ]
    grid_df = scatter.compute_density_grid(stored(spark, *rows))
    assert collect_sorted(grid_df, "chart") == [(50, 240, 3, 2), (50, 241, 1, 1)]


def test_quality_audit(spark):
    df = stored(
        spark,
        make_stored_row("20240101", temperature=1, pressure=0),
        make_stored_row("2024-01-01", uv_index=-5),
        make_stored_row("20240105"),
        make_stored_row("NaT"),
    )
    assert values(quality.audit_stations(stations(spark, "B"), df)) == [
        ("A", False, 4, 1, 1, 2, day("20240101"), day("20240105"), 1, 3, 1, 1),
        ("B", True, 0, 0, 0, 0, None, None, 0, 0, 0, 0),
    ]


def test_reconciliation(spark):
    raw_df = documents(
        spark, *[document(n, f"2024010{n}", [{"temp": 7}]) for n in (1, 2, 3, 4)]
    )
    stored_temps = [(2, 7), (3, 7), (3, 7), (4, 7), (4, 8)]
    daily_df = stored(
        spark,
        *[make_stored_row(f"2024010{n}", temperature=temp) for n, temp in stored_temps],
    )
    assert collect_sorted(quality.reconcile(raw_df, daily_df), "date") == [
        (7, 0, 0, "missing"),
        (7, 1, 1, "ok"),
        (7, 2, 1, "differs"),
        (7, 2, 2, "duplicated"),
    ]


def test_hour_coverage(spark):
    rows = [make_snapshot(n, f"2025-03-30 {n:02d}:10", dt=1) for n in range(2, 23)]
    rows += [
        rows[0],
        make_snapshot(50, "2025-03-30 02:50", dt=1),
        make_snapshot(51, "2025-03-30 23:00"),
    ]
    date_range = day("20250330"), day("20250330")
    coverage_df = snapshots.hour_coverage(
        stations(spark, "A"), make_df(spark, rows, SNAPSHOTS), *date_range
    )
    assert collect_sorted(coverage_df, "date") == [(23, 21, "00,01,23")]


def test_feed_agreement(spark):
    observations = [
        ("2025-03-30 01:10", 99.0),
        ("2025-03-30 01:50", 10.0),
        ("2025-03-29 20:00", 20.0),
    ]
    snapshot_rows = [
        make_snapshot(n, time, dt=to_epoch_seconds(time), temp=temp)
        | {"timezone_offset": -6 * 3600}
        for n, (time, temp) in enumerate(observations)
    ]
    daily_df = make_temperatures_df(spark, on20250329=12, on20250330=50)
    agreement_df = snapshots.feed_agreement(
        make_df(spark, snapshot_rows, SNAPSHOTS), daily_df
    )
    assert collect_sorted(agreement_df) == [(day("20250329"), 2, 15, 12, 3)]


def test_latest_forecast(spark):
    forecast_df = forecasts(
        spark,
        ("20250327", "20250329", 1),
        ("20250327", "20250330", 10),
        ("20250328", "20250330", 12.5, 11, 14),
        ("20250329", "20250330", None),
    )
    assert collect_sorted(runs.latest_forecast(forecast_df, day("20250330"))) == [
        (day("20250330"), day("20250328"), 12.5, 11, 14, 2, 2.5)
    ]


def test_forecast_accuracy(spark):
    forecast_df = forecasts(
        spark,
        ("20250301", "20250302", 17, 9, 20),
        ("20250302", "20250303", 19, 18, 19.5),
        ("20250303", "20250304", 50),
    )
    daily_df = make_temperatures_df(spark, on20250302=10, on20250303=20)
    assert collect_sorted(runs.accuracy(forecast_df, daily_df)) == [
        (1, 2, 3, 4, 5, 0.5)
    ]


def test_timeline_prefers_daily_documents_then_newer_archives(spark):
    def make_daily_readings(temp):
        return [[{"date": date, "temp": temp}] * 2 for date in ("20240101", "20240102")]

    months_df = make_df(
        spark,
        [archive(2, make_daily_readings(20)), archive(1, make_daily_readings(10))],
        RAW_MONTHS,
    )
    timeline_df = archives.build_timeline(
        documents(spark, document(1, "20240102", [{"temp": 30}])), months_df
    )
    assert values(timeline_df, "date", "source", "n_readings", "temperature") == [
        (day("20240101"), "historical", 2, 20),
        (day("20240102"), "daily", 1, 30),
    ]


def test_daily_and_historical_formulas_differ(spark):
    readings = [{"vis": 10, "gust": 6, "rh": 40}, {"vis": 0.5, "gust": 2}]
    comparison_df = archives.compare_formulas(
        make_df(spark, [archive(1, [readings])], RAW_MONTHS)
    )
    means = {
        row.measure: (row.daily_mean, row.historical_mean)
        for row in comparison_df.collect()
    }
    assert (means["visibility"], means["gust"]) == ((5.25, 10), (6, 4))


def test_frequency_ranks_and_modes(spark):
    phrases = ["Rain", None, "Fog", "Rain", None, "Cloudy"]
    reading_lists = [
        [{"date": "20240101", "wx_phrase": phrase, "uv_desc": "Low"}]
        for phrase in phrases
    ]
    months_df = make_df(spark, [archive(1, reading_lists)], RAW_MONTHS)
    ranks_df = archives.rank_by_frequency(months_df).where("field = 'wx_phrase'")
    assert collect_sorted(ranks_df, "date", "field") == [
        (1, "Rain", 2),
        (2, None, 2),
        (3, "Cloudy", 1),
        (4, "Fog", 1),
    ]
    modes = values(
        archives.day_modes(months_df), "forecast_desc", "uv", "wind_direction_cardinal"
    )
    assert modes == [("Rain", "Low", None)]


def test_provider_reliability(spark):
    valid_body = '{"observations": [{}]}'
    response_rows = [
        make_response(1, "20250101", valid_body),
        make_response(2, "20250102", None, None),
        make_response(3, "20250102", valid_body),
        make_response(4, "20250103", valid_body, 500),
        make_response(5, "20250103", "{}"),
    ]
    reliability_df = responses.compute_reliability(
        make_df(spark, response_rows, RESPONSES)
    )
    assert collect_sorted(reliability_df) == [(3, 1, 1, 2, 1, 1, 1)]


def test_unmet_lookup_demand(spark):
    lookups = [
        ("20250301", 5),
        ("20250302", 5),
        ("20250302", 6),
        ("20250309", 5),
        ("2025-03-02", 7),
    ]
    requests = [
        {"station": "A", "date": date, "requested_at": parse_datetime(f"2025-03-0{n}")}
        for date, n in lookups
    ]
    daily_df = make_temperatures_df(spark, on20250301=1)
    unmet_df = lookup.unmet_demand(make_df(spark, requests, LOOKUP_REQUESTS), daily_df)
    assert collect_sorted(unmet_df) == [
        (day("20250302"), 2, parse_datetime("2025-03-06"))
    ]


def test_misfiled_documents(spark):
    def make_document(doc_id, *times, station="A"):
        readings = [
            {"valid_time_gmt": to_epoch_seconds(f"2025-03-{time}")} for time in times
        ]
        return document(doc_id, f"2025030{doc_id}", readings, station)

    raw_df = documents(
        spark,
        make_document(1, "02 05:59", "02 06:00"),
        make_document(2, "03 12:00", "03 13:00", "02 12:00"),
        make_document(3, "09 12:00", "08 12:00"),
        make_document(4),
        make_document(5, "05 12:00", station="B"),
    )
    station_rows = [
        {"station": "A", "timezone": "Etc/GMT+6"},
        {"station": "B", "timezone": "-06:00"},
    ]
    result_df = filing.find_misfiled(raw_df, make_df(spark, station_rows, STATIONS))
    assert collect_sorted(result_df, "request_date") == [
        (1, 2, 1, day("20250301"), "ok", False),
        (2, 3, 2, day("20250303"), "misfiled", True),
        (3, 2, 2, day("20250308"), "misfiled", False),
        (4, 0, None, None, "unknown", False),
        (5, 1, None, None, "unknown", False),
    ]
