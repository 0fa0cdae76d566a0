"""Test that streaming results match batch results regardless of arrival order or failure point."""

import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger import clock
from skyledger.operators import cards, readings, rollup, snapshots
from skyledger.plans import hourly, maintenance, rollups
from skyledger.schemas import DAILY, RAW_DAYS
from skyledger.sources import catalog, outputs, tables
from skyledger.sources.dataset import TABLES, read_table
from skyledger.sources.folder_table import PartitionedTable
from skyledger.streaming import convert, daily, fanout, live
from tests.builders import (
    day,
    document,
    documents,
    make_df,
    stored,
    make_stored_row,
    values,
)

TODAY = day("2025-03-30")


def fail_after(patch, target, name):
    """Patch a function to raise after it completes, simulating a crash at that point."""
    original = getattr(target, name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise InterruptedError

    patch.setattr(target, name, call_then_raise)


@pytest.fixture
def deliver(spark, sample_dir, tmp_path, monkeypatch):
    """Stream a table in random order as two micro-batches, failing and replaying the second."""

    def run(table_name, start_query, failure_point):
        arrow_table = pq.read_table(Path(sample_dir, f"{table_name}.parquet"))
        indices = random.Random(0).sample(range(len(arrow_table)), len(arrow_table))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = spark.readStream.schema(TABLES[table_name]).parquet(str(input_dir))

        pq.write_table(arrow_table.take(indices[::2]), input_dir / "first.parquet")
        start_query(stream_df).awaitTermination()
        pq.write_table(arrow_table.take(indices[1::2]), input_dir / "second.parquet")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            fail_after(patch, *failure_point)
            start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()
        return read_table(spark, sample_dir, table_name)

    return run


def test_daily_rollup(spark, at, deliver):
    source_df = deliver(
        "raw_days",
        lambda stream_df: daily.stream_daily_rollup(
            spark, stream_df, at("daily"), at("state")
        ),
        (PartitionedTable, "upsert"),
    )
    actual_df = tables.daily_table(spark, at("daily")).read()
    assert values(actual_df, *DAILY.names) == values(
        rollup.daily_rollup(source_df), *DAILY.names
    )


def test_newer_document_retracts_old_readings_and_stale_document_is_ignored(spark, at):
    history_df = stored(spark, make_stored_row("19990101", temperature=-1))
    maintenance.load_daily_table(spark, history_df, at("daily"), at("rejects"))
    raw_table = tables.raw_documents_table(spark, at("raw"))

    def ingest_documents(*docs):
        raw_table.append(documents(spark, *docs).select(RAW_DAYS.names))
        query = daily.stream_daily_rollup(
            spark, tables.read_stream(raw_table), at("daily"), at("state")
        )
        query.awaitTermination()
        daily_df = tables.daily_table(spark, at("daily")).read()
        return {f"{row.date:%y%m%d}": row.temperature for row in daily_df.collect()}

    multi_day_readings = [
        {"temp": 10},
        {"date": "20241105", "temp": 20},
        {"date": "20250101", "temp": 40},
    ]
    initial_temps = ingest_documents(
        document(5, "20250330", multi_day_readings),
        document(6, "20250101", [{"temp": 60}]),
    )
    assert initial_temps == {"990101": -1, "241105": 20, "250101": 50, "250330": 10}
    stale_doc = document(1, "20250101", [{"date": "19990101", "temp": 99}])
    updated_temps = ingest_documents(document(7, "20250330", [{"temp": 11}]), stale_doc)
    assert updated_temps == {"990101": -1, "250101": 60, "250330": 11}
    assert values(spark.read.parquet(at("state/ledger")), "doc_id") == [(6,), (7,)]


def test_streamed_document_with_null_key_is_skipped_and_recorded_as_failure(spark, at):
    table = tables.daily_table(spark, at("daily"))
    batch = [document(1, "20250330", [{"temp": 1}], station) for station in ("A", None)]
    daily.upsert_documents(documents(spark, *batch), 0, table, at("ledger"))
    assert values(table.read(), "station") == [("A",)]
    assert spark.read.parquet(at(f"daily/{outputs.FAILURES}")).count() == 1


def test_distinct_readings(spark, at, deliver):
    source_df = deliver(
        "raw_days",
        lambda stream_df: daily.stream_distinct_readings(
            spark, stream_df, at("readings"), at("state")
        ),
        (PartitionedTable, "_swap_in"),
    )
    expected_df = readings.merge_versions(readings.extract_reading_versions(source_df))
    actual_df = daily.readings_table(spark, at("readings")).read()
    assert values(actual_df, *expected_df.columns) == values(expected_df)


def test_condition_counts(spark, at, deliver):
    source_df = deliver(
        "daily_weather",
        lambda stream_df: live.stream_condition_counts(
            spark, stream_df, at("live"), at("state"), TODAY
        ),
        (PartitionedTable, "upsert"),
    )
    actual_df = (
        tables.station_bucketed_table(spark, at("live"), live.CONDITION_COUNTS_SCHEMA)
        .read()
        .drop("bucket")
    )
    increments_df = cards.to_condition_increments(source_df)
    assert values(actual_df) == values(cards.condition_totals(increments_df, TODAY))


def test_rewritten_partitions_are_counted_once_and_trailing_windows_advance(
    spark, at, monkeypatch
):
    rows = [
        make_stored_row(date, forecast_desc="Rain")
        for date in ("19990101", "20250324", "20250330")
    ]
    maintenance.load_daily_table(
        spark, stored(spark, *rows), at("daily"), at("rejects")
    )
    table = tables.daily_table(spark, at("daily"))

    def refresh_counts(today):
        monkeypatch.setattr(clock, "today", lambda: day(today))
        stream_df = tables.read_stream(table)
        live.stream_condition_counts(
            spark, stream_df, at("live"), at("state")
        ).awaitTermination()
        counts_df = tables.station_bucketed_table(
            spark, at("live"), live.CONDITION_COUNTS_SCHEMA
        ).read()
        return values(counts_df.drop("station", "bucket"))

    assert refresh_counts("20250330") == [("Rainy", 3, 2, 2)]
    refetched_df = documents(spark, document(1, "20250330", [{"wx_phrase": "Snow"}]))
    rollups.upsert_days(spark, refetched_df, at("daily"))
    assert refresh_counts("20250330") == [("Rainy", 2, 1, 1), ("Snowy", 1, 1, 1)]
    assert refresh_counts("20250331") == [("Rainy", 2, 1, 0), ("Snowy", 1, 1, 1)]
    maintenance.compact_daily_table(spark, table.read(), at("daily"), at("rejects"))
    assert refresh_counts("20250425") == [("Rainy", 2, 0, 0), ("Snowy", 1, 1, 0)]


def test_null_date_rows_are_removed_from_counts_when_compaction_rejects_them(spark, at):
    rows = [
        {"station": "A", "date": date, "forecast_desc": "Rain"}
        for date in (TODAY, None)
    ]
    table = tables.daily_table(spark, at("daily"))
    table.append(make_df(spark, rows, DAILY))

    def refresh_all_time_counts():
        stream_args = tables.read_stream(table), at("live"), at("state"), TODAY
        live.stream_condition_counts(spark, *stream_args).awaitTermination()
        counts_df = tables.station_bucketed_table(
            spark, at("live"), live.CONDITION_COUNTS_SCHEMA
        ).read()
        return values(counts_df, "all_time")

    assert refresh_all_time_counts() == [(2,)]
    maintenance.compact_daily_table(spark, table.read(), at("daily"), at("rejects"))
    assert refresh_all_time_counts() == [(1,)]


def test_current_conditions(spark, at, deliver):
    source_df = deliver(
        "hourly_snapshots",
        lambda stream_df: live.stream_current_conditions(
            spark, stream_df, at("live"), at("state")
        ),
        (PartitionedTable, "upsert"),
    )
    actual_df = (
        tables.station_bucketed_table(spark, at("live"), live.CURRENT_CONDITIONS_SCHEMA)
        .read()
        .drop("bucket")
    )
    assert values(actual_df) == values(snapshots.get_current_conditions(source_df))


def test_fanout_recovers_from_failure_between_sink_writes(spark, at, deliver):
    table_name = catalog.derive_table_name(spark, "snapshots", at("table"))
    fanout_args = at("archive"), at("table"), at("state"), table_name
    source_df = deliver(
        "hourly_snapshots",
        lambda stream_df: fanout.stream_hourly_fanout(spark, stream_df, *fanout_args),
        (hourly, "archive_snapshots"),
    )
    hourly.archive_snapshots(spark, source_df, at("at once"))
    batch_archive_df = tables.snapshot_archive_table(spark, at("at once")).read()
    assert values(tables.snapshot_archive_table(spark, at("archive")).read()) == values(
        batch_archive_df
    )
    assert values(spark.table(table_name).drop("id", "day")) == values(
        snapshots.flatten(source_df)
    )


def test_each_input_file_is_reported_exactly_once(spark, at, monkeypatch):
    raw_dir = Path(at("raw"))
    raw_dir.mkdir(parents=True)

    def write_and_convert(**bodies):
        for name, body in bodies.items():
            (raw_dir / f"{name}.json").write_text(body)
        dirs = map(at, ("raw", "processed", "report", "state"))
        convert.stream_json_to_csv(spark, *dirs).awaitTermination()

    # The invalid payloads are synthetic test data.
    write_and_convert(a='{"observations": [{"x": 1}]}', b="")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after(patch, PartitionedTable, "overwrite_partition")
        write_and_convert(c='{"observations": [{"x": 2}]}', d="[")
    write_and_convert(e="", _f='{"observations": [{"x": 3}]}')
    write_and_convert()
    assert values(
        convert.report_table(spark, at("report")).read(), "path", "verdict"
    ) == [
        ("_f.json", "ok"),
        ("a.json", "ok"),
        ("b.json", "empty"),
        ("c.json", "ok"),
        ("d.json", "malformed"),
        ("e.json", "empty"),
    ]
    assert {path.name for path in Path(at("processed")).iterdir()} == {
        "_f.csv",
        "a.csv",
        "c.csv",
    }


def write_documents(directory, *names):
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name in names:
        part_path = Path(directory, f"{name}.part")
        part_path.write_text('{"observations": [{"x": 1}]}')
        part_path.rename(part_path.with_suffix(".json"))


def test_stream_checkpoints_file_batches_and_resumes_after_failure(
    spark, at, monkeypatch
):
    names = [f"answer_{i}" for i in range(10, 40)]
    write_documents(at("raw"), *names)
    dirs = list(map(at, ("raw", "processed", "report", "state")))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after(patch, PartitionedTable, "overwrite_partition")
        convert.stream_json_to_csv(spark, *dirs, files_per_batch=20).awaitTermination()
    pending = set(names) - {path.stem for path in Path(at("processed")).iterdir()}
    assert 10 <= len(pending) < 30
    Path(at("raw"), f"{min(pending)}.json").unlink()
    convert.stream_json_to_csv(spark, *dirs, files_per_batch=20).awaitTermination()

    report_rows = values(
        convert.report_table(spark, at("report")).read(), "path", "verdict"
    )
    assert report_rows == [
        (f"{name}.json", "ok") for name in names if name != min(pending)
    ]
    # Spark keeps every source log entry in driver memory, so expect one per batch, not per file.
    source_log = "".join(
        path.read_text() for path in Path(at("state")).glob("sources/0/[0-9]*")
    )
    assert source_log.count('"path"') == 2


def test_running_stream_discovers_files_added_while_idle(spark, at):
    write_documents(at("raw"))
    dirs = list(map(at, ("raw", "processed", "report", "state")))
    query = convert.stream_json_to_csv(spark, *dirs, interval="1 second")

    def wait_for(condition):
        deadline = time.monotonic() + 90
        while not condition():
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    try:
        wait_for(lambda: query.lastProgress)
        write_documents(at("raw"), "a", "_b")
        wait_for(lambda: len(list(Path(at("processed")).glob("*.csv"))) == 2)
    finally:
        query.stop()
    convert.stream_json_to_csv(spark, *dirs).awaitTermination()
    report_rows = values(
        convert.report_table(spark, at("report")).read(), "path", "verdict"
    )
    assert report_rows == [("_b.json", "ok"), ("a.json", "ok")]
