"""Tests for the command-line interface."""

import os
import shlex

import pytest

from skyledger import cli
from skyledger.sources import formats
from skyledger.sources.dataset import TABLES, read_table
from tests.builders import day, stored, make_stored_row, values

# End-to-end run against one data lake. Order matters: later commands read earlier outputs.
CLI_SCRIPT = """
create-table --stored {daily_weather} --daily-table {daily} --rejects-folder {new} --name lake
fetch-day --stations {stations} --provider {api_responses} --raw-folder {raw} --day 20250329
fetch-range --stations {stations} --provider {api_responses} --raw-folder {raw} \
    --start 20250101 --end 20250329 --skip-landed
daily-rollup --raw-folder {raw} --daily-table {daily}
upsert-days --documents {raw} --daily-table {daily}
compact --stored {daily} --daily-table {daily} --rejects-folder {new}
sql --daily-table {daily} --name lake --sql "SELECT * FROM lake"
missing-dates --stations {stations} --daily {daily} --start 20250101 --today 20250330
missing-runs --daily {daily} --today 20250330
audit --stations {stations} --daily {daily}
reconcile --documents {raw} --daily {daily}
find-misfiled --documents {raw} --stations {stations}
scan-files --source {daily}/year=2025
corrected-rollup --documents {raw}
monthly-summary --daily {daily}
cluster-climates --daily {daily} --target {new} --k 2
impute --daily {daily} --start 20250101 --today 20250330
lookup --requests {lookup_requests} --daily {daily} --target {new}
export-csv --daily {daily} --target {lake}/export --today 20250330
export-extract --source {lake}/export --target {new}/good --rejects-folder {new}/bad
refresh-series --daily {daily} --series-folder {new} --today 20250330
fit-models --daily {daily} --model-folder {lake}/models
score-models --daily {daily} --model-folder {lake}/models
publish-runs --runs {forecast_runs} --forecast-folder {lake}/forecast --name lake_forecast
forecast --daily {daily} --forecast-folder {lake}/forecast --today 20250330
forecast-accuracy --forecasts {lake}/forecast --daily {daily}
latest-forecast --forecasts {lake}/forecast --today 20250330
validate --bodies {api_responses} --rejects-folder {new}
rebuild-timeline --documents {raw} --archives {lake}/raw_months --daily-table {new}
hour-coverage --stations {stations} --snapshots {polls} --first 20250329 --last 20250330
stream-distinct-readings --arriving-documents {raw} --target {new} --checkpoint-folder {state}
stream-condition-counts --arriving-rows {daily} --target {new} --checkpoint-folder {state}
query --name today_temp_gauge --data-dir {data} --today 20250330
"""


def test_commands_run_end_to_end(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    paths = {name: os.path.join(data_dir, f"{name}.parquet") for name in TABLES}
    paths |= {
        "data": data_dir,
        "lake": tmp_path,
        "polls": tmp_path / "hourly_snapshots",
    }
    paths |= {"raw": tmp_path / "raw", "daily": tmp_path / "daily"}
    for name in ("raw_months", "hourly_snapshots"):
        writer = read_table(spark, data_dir, name).write.options(
            **formats.JSON_WRITE_OPTIONS
        )
        writer.json(str(tmp_path / name))

    for command, *options in map(shlex.split, CLI_SCRIPT.strip().splitlines()):
        cmd_paths = {
            name: tmp_path / "own" / command / name
            for name in ("new", "state", "result")
        }
        args = [option.format(**paths, **cmd_paths) for option in options]
        cli.main([command, *args, "--output", str(cmd_paths["result"])])
        if not command.startswith("export"):
            output_path = (
                cmd_paths["new"]
                if command.startswith("stream")
                else cmd_paths["result"]
            )
            assert not spark.read.parquet(str(output_path)).isEmpty(), command
    extract_df = spark.read.parquet(str(tmp_path / "own/export-extract/new/good"))
    assert extract_df.count() == spark.table("lake").count()


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert command in capsys.readouterr().out


def test_rejects_invalid_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["dashboard", "--daily", "in", "--target", "out", "--today", "20250230"]
        )
    assert "20250230" in capsys.readouterr().err


def test_station_option_fills_missing_station_column(spark, at):
    stored(spark, make_stored_row("20250328")).drop("station", "file_id").write.parquet(
        at("single")
    )
    options = ["--daily", at("single"), "--station", "HOME", "--today", "20250330"]
    cli.main(["missing-runs", *options, "--output", at("runs")])
    assert values(spark.read.parquet(at("runs")), "station", "n_days") == [("HOME", 2)]


def test_previews_result_without_output_path(spark, sample_dir, capsys):
    cli.main(["query", "--name", "today_temp_gauge", "--data-dir", sample_dir])
    assert "adjusted_temp" in capsys.readouterr().out


def test_query_respects_today_option(spark, at, sample_dir):
    options = [
        "--name",
        "series_today",
        "--data-dir",
        sample_dir,
        "--today",
        "20250115",
    ]
    cli.main(["query", *options, "--output", at("points")])
    assert set(values(spark.read.parquet(at("points")), "date")) == {(day("20250115"),)}


def test_migrates_single_station_files(spark, at, tmp_path):
    source_dir = tmp_path / "saved"
    source_dir.mkdir()
    (source_dir / "weather_data_20250102.json").write_text(
        '{"observations": [{"temp": 5}]}'
    )
    (source_dir / "backup.csv").write_text("snapshot_id,station\n1,HOME\n")
    source_args = ["--source", str(source_dir), "--station", "HOME"]
    rejects_args = ["--rejects-folder", at("rejects")]

    cli.main(["import-files", *source_args, "--raw-folder", at("raw")])
    cli.main(["rollup-files", *source_args, "--daily-table", at("daily")])
    cli.main(
        [
            "export-extract",
            "--daily",
            at("daily"),
            "--target",
            at("extract"),
            *rejects_args,
        ]
    )
    table_args = ["--address", at("snapshots"), "--name", "moved_in"]
    cli.main(
        [
            "restore-snapshots",
            "--backup",
            str(source_dir / "backup.csv"),
            *table_args,
            *rejects_args,
        ]
    )
    assert values(spark.read.json(at("raw")), "request_date") == [(day("20250102"),)]
    assert values(spark.read.parquet(at("extract")), "station", "temperature") == [
        ("HOME", 5)
    ]
    assert values(spark.table("moved_in"), "station") == [("HOME",)]
