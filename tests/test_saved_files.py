"""Test ingestion of saved response files against a pure-Python reference parser."""

import datetime
import json
import os
import re
from collections import defaultdict
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from skyledger.operators import rollup
from skyledger.plans import ingest, rollups
from skyledger.queries.ingest import import_saved_files
from skyledger.queries.rollups import rollup_saved_files
from skyledger.schemas import READING_TYPES, TEXT
from skyledger.sources import outputs, tables
from tests.builders import day, document, documents, values
from tests.compare import assert_same_rows


def parse_date_or_none(text):
    try:
        return (
            day(text)
            if re.fullmatch(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def is_number(value):
    return type(value) in (int, float)


def filter_to_schema(reading):
    fields = {name: reading.get(name) for name in READING_TYPES}
    return {
        name: value
        for name, value in fields.items()
        if (isinstance(value, str) if READING_TYPES[name] == TEXT else is_number(value))
    }


def judge(file):
    name_match = re.fullmatch(
        r"weather_data_([0-9]{8})\.json", file["path"].rsplit("/", 1)[-1]
    )
    file = file | {"date": name_match and parse_date_or_none(name_match[1])}
    if not file["date"]:
        return file | {
            "outcome": "bad_name" if file["path"].endswith(".json") else "skipped"
        }
    try:
        body = json.loads(file["content"].decode())
    except ValueError:
        return file | {"outcome": "malformed"}
    readings = body.get("observations") if isinstance(body, dict) else None
    if not (
        isinstance(readings, list) and {type(reading) for reading in readings} == {dict}
    ):
        return file | {"outcome": "bad_shape"}
    return file | {"outcome": "superseded", "readings": readings}


def classify_files(data_dir):
    rows = pq.read_table(Path(data_dir, "saved_files.parquet")).to_pylist()
    files = sorted(
        map(judge, rows), key=lambda file: (file["modified_at"], file["path"])
    )
    for file in {
        (f["station"], f["date"]): f for f in files if "readings" in f
    }.values():
        file["outcome"] = "landed"
    return files


def test_import_reports_outcome_for_every_file(spark, awkward_dir):
    def compute_expected_stats(file):
        if file["outcome"] != "landed":
            return [None] * 4
        readings = [reading | {"date": ""} for reading in file["readings"]]
        temps = [
            reading["temp"] for reading in readings if is_number(reading.get("temp"))
        ]
        mean_temp = fmean(temps) if temps else None
        return (
            f"{file['date']:%Y%m%d}",
            len(readings),
            sum(map(len, readings)),
            mean_temp,
        )

    expected = [
        (
            file["path"],
            file["station"],
            file["date"],
            file["outcome"],
            *compute_expected_stats(file),
        )
        for file in classify_files(awkward_dir)
    ]
    assert_same_rows(import_saved_files(spark, awkward_dir).collect(), expected)


def test_file_rollup_matches_typed_document_rollup(spark, awkward_dir):
    landed_files = [
        file for file in classify_files(awkward_dir) if file["outcome"] == "landed"
    ]
    typed_docs, doc_ids_by_key = [], defaultdict(set)
    for doc_id, file in enumerate(sorted(landed_files, key=lambda file: file["path"])):
        readings = [
            {"date": str(file["date"])} | filter_to_schema(raw)
            for raw in file["readings"]
        ]
        typed_docs.append(
            document(doc_id, str(file["date"]), readings, file["station"])
        )
        for reading in readings:
            doc_ids_by_key[file["station"], parse_date_or_none(reading["date"])].add(
                doc_id
            )
    expected = rollup.daily_rollup(documents(spark, *typed_docs)).collect()
    assert_same_rows(
        rollup_saved_files(spark, awkward_dir).collect(),
        [(*row, len(doc_ids_by_key[row.station, row.date])) for row in expected],
    )


@pytest.fixture
def real_folder(at, sample_dir):
    for file in classify_files(sample_dir):
        (path := Path(at("saved"), file["path"])).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_bytes(file["content"])
        os.utime(
            path, (file["modified_at"].replace(tzinfo=datetime.UTC).timestamp(),) * 2
        )
    return at("saved")


def test_directory_import_matches_reference_and_replaces_only_imported_days(
    spark, at, sample_dir, real_folder
):
    files = classify_files(sample_dir)
    landed_keys = [
        (file["station"], file["date"]) for file in files if file["outcome"] == "landed"
    ]
    station, date = landed_keys[0]
    raw_table = tables.raw_documents_table(spark, at("raw"))
    raw_table.append(
        documents(
            spark, *[document(1, str(date), [], code) for code in (station, "other")]
        )
    )
    for _ in range(2):
        report_df = ingest.import_files(spark, real_folder, at("raw"))
    assert dict(values(report_df, "path", "outcome")) == {
        f["path"]: f["outcome"] for f in files
    }
    stored_keys = values(raw_table.read(), "station", "request_date")
    assert sorted(stored_keys) == sorted([*landed_keys, ("other", date)])
    assert values(raw_table.read().where("size(observations) = 0"), "station") == [
        ("other",)
    ]


def test_directory_rollup_matches_query_and_is_idempotent(
    spark, at, sample_dir, real_folder
):
    added_df = rollups.roll_up_files(spark, real_folder, at("daily"))
    assert_same_rows(
        added_df.collect(), rollup_saved_files(spark, sample_dir).collect()
    )
    failures_df = spark.read.parquet(at(f"daily/{outputs.FAILURES}"))
    assert failures_df.count() == sum(
        "readings" not in file for file in classify_files(sample_dir)
    )
    assert rollups.roll_up_files(spark, real_folder, at("daily")).isEmpty()


def test_import_derives_date_from_filename(spark, at, tmp_path):
    saved_dir = tmp_path / "saved"
    saved_dir.mkdir()
    (saved_dir / "day_20250102.json").write_text('{"observations": [{"temp": 5}]}')
    (saved_dir / "day_20250103.json").write_text("{}")
    (saved_dir / "notes.json").write_text('{"observations": [{"temp": 6}]}')
    report_df = ingest.import_files(
        spark, str(saved_dir), at("raw"), station="HOME", prefix="day_"
    )
    assert values(report_df, "outcome") == [("bad_name",), ("bad_shape",), ("landed",)]
    raw_df = tables.raw_documents_table(spark, at("raw")).read()
    assert values(raw_df, "station", "observations.date") == [("HOME", ["20250102"])]
