"""Tests for rolling up externally written raw folders. All malformed documents are synthetic."""

import json
from pathlib import Path

import pytest

from skyledger.plans import maintenance, rollups
from skyledger.schemas import RAW_MONTHS
from skyledger.sources import outputs, tables
from tests.builders import (
    day,
    document,
    documents,
    make_df,
    stored,
    make_stored_row,
    values,
)


def write(folder, **texts):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, text in texts.items():
        Path(folder, f"{name}.json").write_text(text)
    return folder


def make_keyless_document(date, temperature, indent=None):
    return json.dumps(
        {"observations": [{"date": date, "temp": temperature}]}, indent=indent
    )


def month(date, indent=None, **fields):
    return json.dumps(
        {**fields, "observations": [json.loads(make_keyless_document(date, 7))]},
        indent=indent,
    )


def read_failures(spark, table_path):
    return values(
        spark.read.parquet(f"{table_path}/{outputs.FAILURES}"), "path", "problem"
    )


def test_keyless_daily_files_derive_keys_from_station_argument_and_file_name(spark, at):
    folder = write(
        at("raw"),
        day_20250101=make_keyless_document("20250101", 1),
        day_20250102=make_keyless_document("20250102", 2, indent=2),
        day_20250103=make_keyless_document("20250103", "M"),
        day_20250104=make_keyless_document("20250104", 4)[:-5],
        day_20250105=make_keyless_document("20250105", 5)
        + "\n"
        + make_keyless_document("20250106", 6),
        unnamed=make_keyless_document("20250107", 7),
    )
    added_df = rollups.roll_up_raw_folder(spark, folder, at("daily"), station="HOME")
    assert values(added_df, "station", "date", "temperature") == [
        ("HOME", day("20250101"), 1),
        ("HOME", day("20250102"), 2),
        ("HOME", day("20250103"), None),
    ]
    assert read_failures(spark, at("daily")) == [
        ("day_20250104.json", "unreadable"),
        *[("day_20250105.json", "no request_date")] * 2,
        ("unnamed.json", "no request_date"),
    ]


def test_keyless_files_alongside_landed_partitions_are_filtered_by_start_date(
    spark, at
):
    landed_df = documents(spark, document(1, "20250103", [{"temp": 3}]))
    tables.raw_documents_table(spark, at("raw")).append(landed_df)
    folder = write(
        at("raw"),
        day_20250101=make_keyless_document("20250101", 1),
        day_20250102=make_keyless_document("20250102", 2),
    )
    added_df = rollups.roll_up_raw_folder(
        spark, folder, at("daily"), day("20250102"), "HOME"
    )
    assert values(added_df, "station", "date") == [
        ("A", day("20250103")),
        ("HOME", day("20250102")),
    ]


def test_daily_files_are_discovered_recursively(spark, at):
    write(
        at("raw/2025/01"),
        day_20250101=make_keyless_document("20250101", 1),
        _day_20250102=make_keyless_document("20250102", 2),
    )
    added_df = rollups.roll_up_raw_folder(spark, at("raw"), at("daily"), station="HOME")
    assert values(added_df, "date", "temperature") == [
        (day("20250101"), 1),
        (day("20250102"), 2),
    ]


def test_document_without_station_is_reported_and_skipped(spark, at):
    folder = write(at("raw"), day_20250101=make_keyless_document("20250101", 1))
    assert rollups.roll_up_raw_folder(spark, folder, at("daily")).isEmpty()
    assert read_failures(spark, at("daily")) == [("day_20250101.json", "no station")]


def test_multiline_archives_roll_up_and_truncated_records_are_reported(spark, at):
    lines = [month("20240201", station="B")[:-9], month("20240301", station="B")]
    folder = write(
        at("archives"), pretty=month("20240101", 1, station="A"), lines="\n".join(lines)
    )
    daily_df = rollups.roll_up_archives(spark, folder, at("daily"))
    assert values(daily_df, "station", "date") == [
        ("A", day("20240101")),
        ("B", day("20240301")),
    ]
    assert read_failures(spark, at("daily")) == [("lines.json", "unreadable")]


def test_nested_and_hidden_archives_are_included(spark, at):
    folder = write(
        at("archives"), top=month("20240101"), _old=month("20240201", 1), empty=""
    )
    write(at("archives/2024/spring"), march=month("20240301"))
    write(at("archives/.kept"), two=f"{month('20240401')}\r\n\r\n{month('20240501')}\n")
    daily_df = rollups.roll_up_archives(spark, folder, at("daily"), station="HOME")
    assert values(daily_df, "date") == [(day(f"20240{n}01"),) for n in range(1, 6)]
    assert read_failures(spark, at("daily")) == [("empty.json", "unreadable")]


@pytest.mark.parametrize("texts", [{}, {"cut": month("20240101", station="A")[:-9]}])
def test_folder_without_valid_documents_raises_and_leaves_table_unchanged(
    spark, at, texts
):
    maintenance.load_daily_table(
        spark, stored(spark, make_stored_row("19990101")), at("daily"), at("x")
    )
    with pytest.raises(ValueError, match="left as it is"):
        rollups.roll_up_archives(spark, write(at("archives"), **texts), at("daily"))
    with pytest.raises(ValueError, match="left as it is"):
        rollups.rebuild_timeline(
            spark, documents(spark), make_df(spark, [], RAW_MONTHS), at("daily")
        )
    assert values(tables.daily_table(spark, at("daily")).read(), "date") == [
        (day("19990101"),)
    ]
