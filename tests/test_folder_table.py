"""Test that writes to partitioned tables are idempotent and recover from interruption."""

from pathlib import Path

import pytest

from skyledger.schemas import SERIES, STATION_DAY
from skyledger.sources import outputs, storage, tables
from skyledger.sources.folder_table import PartitionedTable
from tests.builders import day, make_df, values


@pytest.fixture
def points(spark):
    def build(**temperatures):
        rows = [
            {
                "station": "A",
                "date": day(name.removeprefix("on")),
                "temperature": temperature,
            }
            for name, temperature in temperatures.items()
        ]
        return make_df(spark, rows, SERIES)

    return build


@pytest.fixture
def table(spark, at, points):
    table = tables.monthly_table(spark, at("table"), SERIES)
    table.append(points(on20250101=1, on20250102=2, on20250201=3))
    return table


def read_temperatures(table):
    return [row.temperature for row in table.read().orderBy("date").collect()]


def list_data_files(table, pattern="year=*/month=*"):
    return set(Path(table.location).glob(f"{pattern}/*.parquet"))


def test_missing_table_reads_as_empty(spark, at):
    assert tables.daily_table(spark, at("nothing")).read().count() == 0


def test_append_missing_does_not_rewrite_existing_files(table, points):
    original_files = list_data_files(table)
    added_df = table.append_missing(points(on20250102=9, on20250103=4), STATION_DAY)
    assert values(added_df, "temperature") == [(4,)]
    assert read_temperatures(table) == [
        1,
        2,
        4,
        3,
    ] and original_files < list_data_files(table)


def test_upsert_rewrites_only_partitions_with_replaced_rows(table, points):
    february_files = list_data_files(table, "*/month=2")
    table.upsert(points(on20250102=9, on20250202=4), STATION_DAY)
    assert read_temperatures(table) == [
        1,
        9,
        3,
        4,
    ] and february_files < list_data_files(table)


def test_upsert_can_empty_a_partition(table, points):
    table.upsert(points(), STATION_DAY, outdated=points(on20250101=0, on20250201=0))
    assert read_temperatures(table) == [2]


def test_upsert_newer_ignores_older_versions(table, points):
    updates_df = points(on20250101=0, on20250102=5, on20250301=0)
    table.upsert_newer(updates_df, STATION_DAY, version=["temperature"])
    assert read_temperatures(table) == [1, 5, 3, 0]


def test_interrupted_partition_swap_recovers_without_data_loss(
    table, points, monkeypatch
):
    def fail_mid_swap(self, df):
        self._overwrite_folder("year=2025/month=1", df.limit(0))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_swap_in", fail_mid_swap)
        table.upsert(points(on20250102=9), STATION_DAY)
    assert read_temperatures(table) == [3]

    table.upsert(points(on20250102=8), STATION_DAY)
    table.append(points(on20250301=4))
    assert read_temperatures(table) == [1, 8, 3, 4]


def test_overwrite_refuses_folder_not_written_by_a_job(spark, tmp_path, points):
    (tmp_path / "notes.txt").write_text("")
    with pytest.raises(FileExistsError):
        tables.monthly_table(spark, str(tmp_path), SERIES).overwrite(points())
    assert (tmp_path / "notes.txt").exists()


def test_write_rejects_preserves_rows_from_earlier_runs(spark, at, points):
    outputs.write_rejects(points(on20250101=1), at("rejects"))
    outputs.write_rejects(points(), at("rejects"))
    assert spark.read.parquet(at("rejects")).count() == 1


def test_scratch_folder_cleanup_preserves_parent_contents(spark, tmp_path):
    (tmp_path / "keep").write_text("")
    with storage.scratch_folder(spark, str(tmp_path)) as scratch_dir:
        Path(scratch_dir, "file").write_text("")
    assert [path.name for path in tmp_path.iterdir()] == ["keep"]


def test_new_unique_path_is_under_session_checkpoint_dir(spark):
    assert storage.new_unique_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
