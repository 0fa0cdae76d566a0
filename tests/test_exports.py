"""Tests for files written by exports, conversions and lookups. Invalid inputs are synthetic."""

import csv
import itertools
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.plans import convert, exports
from skyledger.schemas import LOOKUP_REQUESTS, MEASURES, RESPONSES
from skyledger.sources import formats
from skyledger.sources.csv_export import CsvExport
from skyledger.sources.csv_files import cell, records
from skyledger.sources.dataset import read_table
from tests.builders import day, make_df, make_response, stored, make_stored_row, values

TODAY = day("2025-03-30")


def list_csv_files(folder):
    return sorted(Path(folder).rglob("*.csv"))


def test_special_characters_round_trip_through_csv(spark, at):
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\r",
        "\n",
        "\t",
        "\0",
        "#",
        "'",
        "é",
        "\x85",
        "\ufeff",
    ]
    texts = [
        "".join(combo)
        for n in range(4)
        for combo in itertools.product(tokens, repeat=n)
    ]
    daily_df = stored(
        spark, *[make_stored_row(None, text, uv=text, temperature=1) for text in texts]
    )

    text_df = daily_df.select("station", "date", "uv")
    formats.write_csv(text_df, at("plain"))
    assert values(formats.read_csv(spark, at("plain"), text_df.schema)) == values(
        text_df
    )

    with records(spark, at("plain"), text_df.columns) as (parsed_df, columns):
        assert values(parsed_df.select(*map(cell, columns))) == values(text_df)

    exports.export_csv(spark, daily_df, at("export"), TODAY)
    exported = values(CsvExport(spark, at("export")).read(), "station", "uv")
    assert sorted(exported) == sorted((text, text.strip(" \t\r\n")) for text in texts)


def test_export_quotes_strings_but_not_numbers(spark, at):
    row = make_stored_row(
        "2025-03-30", " A", temperature=-6, forecast_desc=' a "b"\n', dew_point=1.5
    )
    exports.export_csv(spark, stored(spark, row), at("export"), TODAY)
    (file,) = list_csv_files(at("export"))
    assert (
        file.read_text().splitlines()[1]
        == '" A",20250330,-6,"a ""b""",1.5,,,,,,,"",,,,,"",,'
    )


def test_export_files_have_headers_and_are_globally_sorted_by_date(
    spark, at, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    daily_df = read_table(session, sample_dir, "daily_weather")
    exports.export_csv(session, daily_df, at("export"), TODAY)
    assert len(list_csv_files(at("export"))) > 1
    dates = []
    for file in list_csv_files(at("export")):
        with file.open(newline="") as handle:
            header, *rows = csv.reader(handle)
        assert header == ["station", "date", *MEASURES]
        dates += [row[1] or "none" for row in rows]
    assert dates == sorted(dates) and len(dates) == daily_df.count()


def test_incremental_export_appends_only_new_station_days(spark, at):
    def run_export(today, *rows):
        exports.export_csv(spark, stored(spark, *rows), at("export"), day(today))
        exported = CsvExport(spark, at("export")).read().collect()
        return sorted(
            f"{row.station}{row.date.day}@{row.exported_on.day}" for row in exported
        )

    initial_rows = [make_stored_row("20250328"), make_stored_row("20250330")]
    late_rows = [
        make_stored_row(date, "B") for date in ("20250328", "20250330", "2025-03-30")
    ]
    first_run = run_export("20250329", *initial_rows)
    original_contents = {
        file: file.read_bytes() for file in list_csv_files(at("export"))
    }
    assert first_run == ["A28@29", "A30@29"]
    assert run_export("20250330", *initial_rows, *late_rows) == [
        *first_run,
        "B30@30",
        "B30@30",
    ]
    assert run_export("20250330", *late_rows, make_stored_row("20250330", "C"))[
        -2:
    ] == ["B30@30", "C30@30"]
    assert run_export("20250328", *initial_rows, *late_rows) == [
        *first_run,
        "B28@28",
        "B30@30",
        "B30@30",
        "C30@30",
    ]
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )


def test_extract_loads_valid_rows_and_rejects_invalid_rows(spark, at, tmp_path):
    download_path = tmp_path / "download.csv"
    with download_path.open("w", newline="") as handle:
        writer = csv.DictWriter(handle, ["DATE", *MEASURES])
        writer.writeheader()
        writer.writerow({"DATE": "20250330", "temperature": "12.0", "gust": "n/a"})
        writer.writerow({"DATE": "20250330", "temperature": " 7 ", "feels_like": "3"})
    exports.export_typed_extract(
        spark, str(download_path), at("extract"), at("rejects")
    )
    loaded_df = spark.read.parquet(at("extract"))
    assert values(loaded_df, "date", "temperature", "feels_like", "uv") == [
        (TODAY, 7.0, 3, "")
    ]
    rejected_df = spark.read.parquet(at("rejects"))
    assert values(rejected_df, "bad_column", "cells.temperature", "cells.gust") == [
        ("temperature", "12.0", "n/a")
    ]


def line(temperature, description="", n_cells=18):
    return ",".join(["20250330", str(temperature), description, *[""] * (n_cells - 3)])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_malformed_csv_line_does_not_affect_other_lines(spark, at, tmp_path, ending):
    lines = [
        "\ufeff" + ",".join(["date", *MEASURES]),
        line(1, '"a\r\nb"'),
        line(2, n_cells=4),
        line(3, '"never closed'),
        line(4, '5" of snow'),
        line(5, n_cells=19),
        "",
        line(6, '"never closed'),
        line(7, '"x,""y""\n\n"'),
        line(8, '"\n"'),
        line(9, '"never closed'),
        line(10, '""'),
    ]
    (tmp_path / "download.csv").write_bytes(ending.join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    source = str(tmp_path / "download.csv")
    exports.export_typed_extract(session, source, at("extract"), at("rejects"))
    assert dict(
        values(spark.read.parquet(at("extract")), "temperature", "forecast_desc")
    ) == {1: "a\r\nb", 4: '5" of snow', 7: 'x,"y"\n\n', 8: "\n", 10: ""}
    assert dict(
        values(spark.read.parquet(at("rejects")), "origin.line_no", "bad_column")
    ) == {
        4: "(cell count)",
        5: "(syntax)",
        7: "(cell count)",
        9: "(syntax)",
        15: "(syntax)",
    }


def test_parses_quoted_cell_spanning_many_lines(spark, tmp_path):
    note = "rain\n" * 100_500
    (tmp_path / "notes.csv").write_text(
        f'id,note\n1,"{note}"\n2,"never closed\n3,dry\n'
    )
    with records(spark, str(tmp_path / "notes.csv"), ["id"]) as parsed:
        assert parsed.rows.count() == 3
        valid_df = parsed.rows.where("problem IS NULL").select(cell("id"), cell("note"))
        assert dict(valid_df.collect()) == {"1": note, "3": "dry"}


def test_download_without_valid_rows_does_not_overwrite_extract(spark, at, tmp_path):
    folders = at("extract"), at("rejects")
    exports.export_typed_extract(
        spark, None, *folders, stored(spark, make_stored_row("20250330"))
    )
    (tmp_path / "download.csv").write_text("<html>Try again later</html>")
    with pytest.raises(ValueError, match="left as it is"):
        exports.export_typed_extract(spark, str(tmp_path / "download.csv"), *folders)
    assert spark.read.parquet(at("extract")).count() == 1


def test_extract_falls_back_to_daily_table_sorted_by_date(spark, at):
    dates = ["20250302", None, "2025-03-01", "20250230", "", "19480101"]
    daily_df = stored(
        spark, *[make_stored_row(date, pressure=29.92, gust=1e23) for date in dates]
    )
    for _ in range(2):
        exports.export_typed_extract(
            spark, at("absent"), at("extract"), at("rejects"), daily_df
        )
    files = sorted(Path(at("extract")).glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    expected_dates = [day("19480101"), day("20250301"), day("20250302"), None, None]
    assert [row["date"] for row in rows] == expected_dates
    assert {(row["pressure"], row["gust"], row["uv"]) for row in rows} == {
        (29.92, 1e23, "")
    }
    assert set(values(spark.read.parquet(at("rejects")), "date")) == {("20250230",)}
    with pytest.raises(FileNotFoundError):
        exports.export_typed_extract(spark, at("absent"), at("extract"), at("rejects"))


def test_lookup_response_is_json_object_with_all_five_fields(spark, at):
    request = {"request_id": 1, "station": "A", "date": "20250330"}
    requests_df = make_df(spark, [request], LOOKUP_REQUESTS)
    daily_df = stored(
        spark,
        make_stored_row("20250330", temperature=90, wind_speed=9),
        make_stored_row("2025-03-30", file_id=2, temperature=5, relative_humidity=50),
    )
    exports.answer_lookups(spark, requests_df, daily_df, at("answers"))
    response = json.loads(
        "".join(file.read_text() for file in Path(at("answers")).glob("*.json"))
    )
    assert response["answer"] == {
        "date": "20250330",
        "temperature": 5,
        "humidity": 50,
        "wind_speed": None,
        "description": None,
    }


def test_converts_each_json_file_to_csv_with_same_name(spark, at):
    raw_dir = Path(at("raw"))
    (raw_dir / "März 100%").mkdir(parents=True)
    (raw_dir / "März 100%/a+b.json").write_text(
        '{\n"observations": [{"z": 1.50, "a": "x,y"},\n{"a": null, "new": 1, "z": 2}]}'
    )
    (raw_dir / "cut.json").write_text('{"observations": [{')
    (raw_dir / "empty.json").write_text("")
    (raw_dir / "notes.txt").write_text("")
    for _ in range(2):
        report_df = convert.convert_folder(spark, str(raw_dir), at("processed"))
    assert dict(values(report_df, "path", "verdict")) == {
        "März 100%/a+b.json": "ok",
        "cut.json": "malformed",
        "empty.json": "empty",
    }
    assert list_csv_files(at("processed")) == [
        Path(at("processed"), "März 100%/a+b.csv")
    ]
    assert (
        list_csv_files(at("processed"))[0].read_bytes()
        == b'z,a\r\n1.50,"x,y"\r\n2,\r\n'
    )


def test_convert_handles_hidden_files_nested_numbers_and_invalid_encoding(spark, at):
    raw_dir = Path(at("raw [1]"))
    nested = "[1.10,1e2,0.12345678901234567890123]"
    for name in ("_b.json", ".old/c.json", "_k=v/d.json", "_temporary/e.json"):
        (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / name).write_text(f'{{"observations": [{{"x": {nested}}}]}}')
    (raw_dir / "latin.json").write_bytes(b'{"observations": [{"x": "\xe9"}]}')
    report_df = convert.convert_folder(spark, str(raw_dir), at("processed"))
    assert values(report_df, "path", "verdict") == [
        (".old/c.json", "ok"),
        ("_b.json", "ok"),
        ("_k=v/d.json", "ok"),
        ("latin.json", "malformed"),
    ]
    assert Path(at("processed"), "_b.csv").read_text() == f'x\n"{nested}"\n'


def test_quarantine_stores_rejected_documents_unchanged(spark, at):
    responses = [
        make_response(1, "20250330", '{"observations": [{}]}'),
        make_response(2, "20250330", " <p> "),
    ]
    convert.quarantine(make_df(spark, responses, RESPONSES), at("rejects"))
    assert values(spark.read.parquet(at("rejects")), "body", "verdict") == [
        (" <p> ", "malformed")
    ]
