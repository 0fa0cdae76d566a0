"""Tests for the snapshot archive and the relational snapshot table."""

import uuid
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from skyledger.operators.snapshots import flatten
from skyledger.plans import hourly
from skyledger.schemas import SNAPSHOTS
from skyledger.sources import storage, tables
from tests.builders import make_df, make_snapshot, values

LONG_TEXT = 'long, "quoted"\n' * 200


@pytest.fixture
def database():
    """Return the JDBC URL of an in-memory Derby database in the test JVM (no server or port)."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_archive_upserts_latest_snapshot_per_station_hour(spark, at):
    def archive(*snapshots):
        hourly.archive_snapshots(
            spark, make_df(spark, list(snapshots), SNAPSHOTS), at("archive")
        )
        archived_df = tables.snapshot_archive_table(spark, at("archive")).read()
        return values(archived_df, "station", "hour", "snapshot_id")

    archive(
        make_snapshot(1, "2025-03-30 07:10"),
        make_snapshot(2, "2025-03-30 07:30:00.000002", "B"),
    )
    assert archive(
        make_snapshot(3, "2025-03-30 07:50"),
        make_snapshot(4, "2025-03-30 07:30:00.000001", "B"),
        make_snapshot(5, "2025-03-30 08:00"),
    ) == [("A", "07", 3), ("A", "08", 5), ("B", "07", 2)]


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_overlapping_loads_deduplicate_snapshots(spark, at, database, kind):
    location = database if kind == "database" else at("table")
    table_name = f"snapshots_{uuid.uuid4().hex}"
    snapshots = [
        make_snapshot(
            1, "2025-03-29 23:00", temp=1.25, weather=[{"description": LONG_TEXT}]
        ),
        make_snapshot(2, "2025-03-30 00:00"),
        make_snapshot(3, "2025-03-30 00:30"),
    ]

    def load(*rows):
        batch_df = make_df(spark, list(rows), SNAPSHOTS)
        loaded_df = hourly.load_snapshots(
            spark, batch_df, at("backups"), location, table_name
        )
        return values(
            loaded_df,
            "snapshot_id",
            "current_temp",
            "current_weather_0_description",
            "id",
        )

    initial_rows = load(*snapshots[:2], *snapshots[:2])
    assert [row[:3] for row in initial_rows] == [(1, 1.25, LONG_TEXT), (2, None, "")]
    all_rows = load(*snapshots)
    assert (
        all_rows[:2] == initial_rows
        and len({row[-1] for row in all_rows}) == len(all_rows) == 3
    )
    assert load(*snapshots) == all_rows


def test_database_rejects_duplicate_partition_write(spark, at, database):
    snapshots_df = make_df(spark, [make_snapshot(1, "2025-03-30 00:00")], SNAPSHOTS)
    loaded_df = storage.checkpoint(
        hourly.load_snapshots(spark, snapshots_df, at("backups"), database)
    )
    table = hourly.open_table(spark, database)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.append(loaded_df)
    assert table.read().count() == 1


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_restore_inserts_missing_rows_by_column_name(
    spark, at, tmp_path, database, kind
):
    location = database if kind == "database" else at("table")
    table_name = f"snapshots_{uuid.uuid4().hex}"
    # The malformed backups are synthetic test data.
    backups = {
        "a.csv": "snapshot_id,station,current_temp\n1,changed,0\n2,B,1.25\n",
        "deep/b.csv": 'ID,TIMEZONE,snapshot_id\r\n7," a,""b""\r\n\\ ",3\r\n',
        "bad number.csv": "snapshot_id,current_temp\n4,1\n5,41F\n",
        "cut off.csv": "snapshot_id,station\n6,A\n7",
        "foreign.csv": "snapshot_id,colour\n8,red\n",
        "page.csv": "<html>Try again later</html>",
        "void.csv": "",
    }
    for path, text in backups.items():
        (tmp_path / "backups" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "backups" / path).write_bytes(text.encode())

    def load(*snapshots):
        batch_df = make_df(spark, list(snapshots), SNAPSHOTS)
        return hourly.load_snapshots(spark, batch_df, at("new"), location, table_name)

    def restore(backup):
        df = hourly.restore_snapshots(
            spark, str(tmp_path / backup), location, at(backup), table_name
        )
        return values(df, "snapshot_id", "station", "current_temp", "timezone", "id")

    ((first_id,),) = values(load(make_snapshot(1, "2025-03-30", temp=9.0)), "id")
    restored = restore("backups")
    assert [row[:-1] for row in restored] == [
        (1, "A", 9, ""),
        (2, "B", 1.25, ""),
        (3, "", None, ' a,"b"\r\n\\ '),
    ]
    assert restored[0][-1] == first_id and len({row[-1] for row in restored}) == 3
    assert values(spark.read.parquet(at("backups")), "path", "line_no", "problem") == [
        ("bad number.csv", 3, "current_temp"),
        ("cut off.csv", 3, "(cell count)"),
        ("foreign.csv", 2, "colour"),
        ("page.csv", 1, "(header)"),
        ("void.csv", None, "(empty or hidden file)"),
    ]
    assert restore("backups/a.csv") == restore("absent") == restored
    assert values(spark.read.parquet(at("absent")), "problem") == [("(missing)",)]
    assert load(make_snapshot(2, "2025-03-29")).count() == 3
    assert kind == "database" or spark.table(table_name).count() == 3


def test_load_prunes_earlier_day_partitions(spark, at):
    table = hourly.open_table(spark, at("table"), f"snapshots_{uuid.uuid4().hex}")
    hourly.load_flat_rows(
        table, flatten(make_df(spark, [make_snapshot(1, "2025-03-29")], SNAPSHOTS))
    )
    (first_row,) = table.read().collect()
    for file in Path(at("table")).glob("day=2025-03-29/*.parquet"):
        file.write_text("deliberately corrupted for this test")
    hourly.load_flat_rows(
        table, flatten(make_df(spark, [make_snapshot(2, "2025-03-30")], SNAPSHOTS))
    )
    assert spark.table(table.name).where("day = '2025-03-30'").first().id > first_row.id
