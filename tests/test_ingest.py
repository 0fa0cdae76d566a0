"""Tests for fetching, landing and backfilling, using a fake service and synthetic bad responses."""

import json
from pathlib import Path

import pytest

from skyledger.plans import forecasting, ingest, maintenance, refresh, rollups
from skyledger.schemas import LANDING_FIELD, RESPONSES
from skyledger.sources import outputs, tables
from skyledger.sources.provider import HttpProvider, RecordedProvider, http_get
from tests.builders import (
    day,
    document,
    documents,
    make_df,
    make_response,
    stations,
    stored,
    make_stored_row,
    values,
)


def body(temperature):
    return json.dumps(
        {"metadata": {"units": "e"}, "observations": [{"temp": temperature, "x": 1}]}
    )


def recorded(spark, *responses):
    return RecordedProvider(make_df(spark, list(responses), RESPONSES))


def read_landed_lines(folder):
    files = Path(folder).glob("request_date=*/part-*")
    return [line for file in files for line in file.read_text().splitlines()]


def landed(folder):
    return sorted(
        map(json.loads, read_landed_lines(folder)),
        key=lambda record: record[LANDING_FIELD]["station"],
    )


def make_logging_service(log_path, respond):
    """Return a fake service that logs each URL and returns `respond(url, attempt_number)`."""

    def service(url):
        with log_path.open("a") as log_file:
            log_file.write(url + "\n")
        return respond(url, log_path.read_text().count(url))

    return service


def test_refetch_upserts_by_station_and_keeps_existing_data_on_failure(spark, at):
    def fetch(*responses):
        stations_df = stations(spark, "A", "B", "C")
        return ingest.fetch_day(
            spark, stations_df, recorded(spark, *responses), at("raw"), "20250330"
        )

    fetch(
        make_response(1, "20250330", body(1)),
        make_response(2, "20250330", body(2), station="B"),
    )
    report_df = fetch(
        make_response(3, "20250330", body(3)),
        make_response(4, "20250330", "<html>", station="B"),
    )
    assert values(report_df, "station", "outcome", "n_responses") == [
        ("A", "landed", 1),
        ("B", "failed", 1),
        ("C", "failed", 0),
    ]
    failures_df = spark.read.parquet(at(f"raw/{outputs.FAILURES}"))
    assert values(failures_df, "station", "last_status") == [
        ("B", 200),
        ("C", None),
        ("C", None),
    ]
    record_a, record_b = landed(at("raw"))
    assert record_a["observations"] == [{"temp": 3, "x": 1, "date": "20250330"}]
    assert record_b["observations"] == [{"temp": 2, "x": 1, "date": "20250330"}]
    assert record_b["metadata"] == {"units": "e"}

    files_before = set(Path(at("raw")).glob("*/part-*"))
    fetch(
        make_response(1, "20250330", body(1)),
        make_response(2, "20250330", body(2), station="B"),
    )
    assert set(Path(at("raw")).glob("*/part-*")) == files_before


def test_resumed_load_skips_landed_days(spark, at):
    source_args = stations(spark, "A"), recorded(
        spark, make_response(1, "20250329", body(1))
    )
    for _ in range(2):
        date_range = day("20250329"), day("20250330")
        report_df = ingest.fetch_range(
            spark, *source_args, at("raw"), *date_range, skip_landed=True
        )
    assert values(report_df, "request_date", "outcome") == [(day("20250330"), "failed")]
    assert len(landed(at("raw"))) == 1


def test_invalid_date_raises_and_reversed_range_fetches_nothing(spark, at):
    source_args = stations(spark, "A"), recorded(
        spark, make_response(1, "20250330", body(1))
    )
    with pytest.raises(ValueError):
        ingest.fetch_day(spark, *source_args, at("raw"), "20250230")
    report_df = ingest.fetch_range(
        spark, *source_args, at("raw"), day("20250331"), day("20250329")
    )
    assert report_df.isEmpty() and landed(at("raw")) == []


def test_backfill_retries_only_missing_days(spark, at, tmp_path):
    log_path = tmp_path / "requests.log"
    valid_body = body(7)

    def service(url):
        with log_path.open("a") as log_file:
            log_file.write(url + "\n")
        flaky_status = 429 if log_path.read_text().count(url) == 1 else 200
        responses = {
            "A%201/20250102": (200, valid_body),
            "A%201/20250103": (flaky_status, valid_body),
        }
        return responses.get(url, (None, None))

    provider = HttpProvider(
        "{station}/{date}", 2, max_attempts=3, pause_seconds=0, get=service
    )
    stored_df = stored(spark, make_stored_row("20250101", "A 1", temperature=1))
    maintenance.load_daily_table(spark, stored_df, at("daily"), at("rejects"))

    def backfill():
        date_range = day("20250101"), day("20250104")
        source_args = stations(spark, "A 1"), provider
        report_df = ingest.backfill(
            spark, *source_args, at("raw"), at("daily"), *date_range, retry=True
        )
        return [
            (row.request_date.day, row.outcome, row.n_responses)
            for row in report_df.collect()
        ]

    assert sorted(backfill()) == [
        (2, "landed", 1),
        (3, "landed", 2),
        (4, "exhausted", 3),
    ]
    assert backfill() == [(4, "exhausted", 3)]
    assert len(log_path.read_text().splitlines()) == 9
    daily_df = tables.daily_table(spark, at("daily")).read()
    assert values(daily_df, "temperature") == [(1,), (7,), (7,)]


def test_max_requests_limits_fetch_parallelism(spark):
    requests_df = make_df(
        spark,
        [make_response(1, f"202501{n:02d}", None) for n in range(1, 30)],
        RESPONSES,
    )
    responses_df = HttpProvider(
        "{date}", max_requests=3, get=lambda url: (404, url)
    ).fetch(requests_df)
    assert responses_df.rdd.getNumPartitions() == 3
    assert responses_df.select("body").distinct().count() == 29


def test_http_get_returns_no_status_for_unreachable_url(tmp_path):
    assert http_get((tmp_path / "absent.json").as_uri()) == (None, None)


def test_retries_are_unlimited_by_default_and_stop_on_non_retryable_response(
    spark, at, tmp_path
):
    valid_body = body(7)

    def respond(url, attempt):
        non_retryable = {
            "20250102": (404, ""),
            "20250103": (200, '{"observations": []}'),
        }
        return (
            non_retryable.get(url)
            or [(503, ""), (200, '{"obs'), (200, valid_body)][attempt // 4]
        )

    service = make_logging_service(tmp_path / "log", respond)
    source_args = stations(spark, "A"), HttpProvider(
        "{date}", 1, pause_seconds=0, get=service
    )
    date_range = day("20250101"), day("20250103")
    report_df = ingest.backfill(
        spark, *source_args, at("raw"), at("daily"), *date_range, retry=True
    )
    assert [
        (row.outcome, row.n_responses)
        for row in report_df.orderBy("request_date").collect()
    ] == [
        ("landed", 8),
        ("failed", 1),
        ("failed", 1),
    ]


def test_interrupted_load_does_not_refetch_landed_batches(
    spark, at, tmp_path, monkeypatch
):
    log_path = tmp_path / "log"
    valid_body = body(7)
    original_fetch = HttpProvider.fetch
    service = make_logging_service(log_path, lambda *_: (200, valid_body))
    source_args = stations(spark, "A"), HttpProvider(
        "{date}", 1, slice_requests=2, get=service
    )
    date_range = day("20250101"), day("20250105")

    def fail_on_second_batch(provider, requests_df):
        if log_path.exists():
            raise InterruptedError
        return original_fetch(provider, requests_df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HttpProvider, "fetch", fail_on_second_batch)
        ingest.fetch_range(spark, *source_args, at("raw"), *date_range)
    assert len(landed(at("raw"))) == 2
    ingest.fetch_range(spark, *source_args, at("raw"), *date_range, skip_landed=True)
    assert len(landed(at("raw"))) == len(log_path.read_text().split()) == 5


def test_landing_preserves_original_fields_and_number_formatting(spark, at):
    body_fields = (
        '"station":"roof","doc_id":"A-7","landed_at":[1.10],"z":{"b":1e400,"a":"s"}'
    )
    reading = '"temp":0.12345678901234567890123,"x":[1e2,-0]'
    response = make_response(
        1, "20250330", f'{{{body_fields},"observations":[{{"date":1,{reading}}}]}}'
    )
    ingest.fetch_day(
        spark, stations(spark, "A"), recorded(spark, response), at("raw"), "20250330"
    )
    (line,) = read_landed_lines(at("raw"))
    assert line.endswith(
        f'{body_fields},"observations":[{{{reading},"date":"20250330"}}]}}'
    )
    added_df = rollups.roll_up_raw_folder(spark, at("raw"), at("daily"))
    assert values(added_df, "station", "temperature") == [("A", 0)]


def test_daily_refresh_picks_up_backfilled_and_corrected_days(spark, at):
    history = [
        make_stored_row(date, temperature=40)
        for date in ("20230101", "20240101", "20250320")
    ]
    maintenance.load_daily_table(
        spark, stored(spark, *history), at("daily"), at("rejects")
    )
    responses = [make_response(n, f"202503{n}", body(n)) for n in range(21, 31)]
    source_args = stations(spark, "A"), recorded(spark, *responses)
    folders = list(map(at, ("raw", "daily", "series", "forecast")))

    refresh.daily_refresh(spark, *source_args, *folders, day("20250329"))
    files_before = set(Path(at("series"), "year=2023").iterdir())
    ingest.backfill(spark, *source_args, *folders[:2], day("20250321"), day("20250329"))
    corrected_df = documents(spark, document(1, "20240101", [{"temp": 5}]))
    rollups.upsert_days(spark, corrected_df, at("daily"))
    refresh.daily_refresh(spark, *source_args, *folders, day("20250330"))

    series_rows = values(
        tables.series_table(spark, at("series")).read(), "date", "temperature"
    )
    assert series_rows == values(
        tables.daily_table(spark, at("daily")).read(), "date", "temperature"
    )
    assert (
        len(series_rows) == 13
        and set(Path(at("series"), "year=2023").iterdir()) == files_before
    )


def test_daily_refresh_resumes_after_failed_stage(spark, at, monkeypatch):
    history = [make_stored_row(f"202503{n}", temperature=40) for n in range(20, 29)]
    maintenance.load_daily_table(
        spark, stored(spark, *history), at("daily"), at("rejects")
    )
    provider = recorded(
        spark,
        make_response(1, "20250329", body(40)),
        make_response(2, "20250330", body(40)),
    )

    def run_refresh(run_date):
        folders = map(at, ("raw", "daily", "series", "forecast"))
        return refresh.daily_refresh(
            spark, stations(spark, "A"), provider, *folders, day(run_date)
        )

    run_refresh("20250329")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(forecasting, "refresh_series", None)
        run_refresh("20250330")
    forecast_table = tables.forecast_table(spark, at("forecast"))
    assert forecast_table.read().count() == 8

    assert values(run_refresh("20250330"), "yhat") == [(pytest.approx(40),)] * 8
    assert forecast_table.read().count() == 16
    assert tables.daily_table(spark, at("daily")).read().count() == 11
    assert tables.series_table(spark, at("series")).read().count() == 11
