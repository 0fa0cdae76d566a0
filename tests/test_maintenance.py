"""Tests for maintenance jobs over Parquet folders on disk. All corrupt files are synthetic."""

import itertools
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from skyledger.operators import routing
from skyledger.plans import maintenance
from skyledger.queries.maintenance import scan_parquet_files
from skyledger.schemas import DAILY, DOUBLE, LONG, STORED_FILES, TEXT, struct
from skyledger.session import clone_session
from skyledger.sources import catalog, outputs, parquet_files, tables
from tests.builders import day, make_df, parse_datetime, stored, make_stored_row, values
from tests.shuffles import measure_shuffles

WRITTEN_SCHEMA = struct(date=TEXT, uv_index=DOUBLE)


def write(path: Path, options: dict | None = None, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, **(options or {}))


def read_file_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture
def messy(at):
    root = Path(at("source"))
    timestamps = [parse_datetime("2025-03-07"), parse_datetime("1948-01-02"), None]
    write(
        root / "one day.parquet",
        date=["20250307", "2025-03-07", "NaT"],
        UV_index=[1, 2, 3],
    )
    timestamps_ns = pa.array(timestamps, pa.timestamp("ns"))
    write(
        root / "März/nanos.parquet",
        {"row_group_size": 1},
        date=timestamps_ns,
        uv_index=[4.5, 5.0, 6.0],
    )
    int96_options = {"use_deprecated_int96_timestamps": True}
    write(
        root / "März/a=b/int96.parquet",
        int96_options,
        date=timestamps[:1],
        uv_index=[7.0],
    )
    write(root / "undated.parquet", uv_index=[8.0])
    write(root / "_temporary/hidden.parquet", date=["20250307"], uv_index=[99.0])
    write(root / "other.PARQUET", date=["20250307"], uv_index=[99.0])
    write(root / "torn.parquet", date=["20250307"], uv_index=[99.0])
    valid_bytes = (root / "torn.parquet").read_bytes()
    (root / "torn.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 20 + valid_bytes[24:]
    )
    (root / "empty.parquet").write_bytes(b"")
    (root / "_SUCCESS").write_bytes(b"")
    return str(root)


def test_repair_unifies_schema_and_preserves_folder_layout(spark, at, messy):
    contents_before = read_file_contents(messy)
    report_df = maintenance.repair_folder(spark, messy, at("once"))
    assert values(report_df, "path", "date_type") == [
        ("März/a=b/int96.parquet", "timestamp"),
        ("März/nanos.parquet", "timestamp"),
        ("empty.parquet", None),
        ("one day.parquet", "string"),
        ("torn.parquet", None),
        ("undated.parquet", "absent"),
    ]
    repaired_rows = values(
        parquet_files.read_with_folder(spark, at("once"), WRITTEN_SCHEMA)
    )
    assert sorted(repaired_rows, key=lambda row: row[2]) == [
        ("", "20250307", 1),
        ("", "2025-03-07", 2),
        ("", "NaT", 3),
        ("März", "2025-03-07", 4.5),
        ("März", "1948-01-02", 5),
        ("März", None, 6),
        ("März/a=b", "2025-03-07", 7),
        ("", None, 8),
    ]
    maintenance.repair_folder(spark, at("once"), at("twice"))
    assert (
        values(parquet_files.read_with_folder(spark, at("twice"), WRITTEN_SCHEMA))
        == repaired_rows
    )
    assert read_file_contents(messy) == contents_before


def test_partitioning_routes_whole_files_and_splits_small_ones(spark, at, messy):
    n_rows = 5000
    large_columns = {
        "date": ["20240101", "20240102"] * (n_rows // 2),
        "uv_index": range(100, 100 + n_rows),
    }
    write(Path(messy, "large.parquet"), **large_columns)
    for _ in range(2):
        routes_df = maintenance.partition_folder(spark, messy, at("target"))
    assert dict(values(routes_df, "file_name", "route")) == {
        "one day.parquet": "day",
        "int96.parquet": "day",
        "nanos.parquet": "split",
        "large.parquet": "historical",
        "undated.parquet": "error",
        "torn.parquet": "error",
        "empty.parquet": "error",
    }
    written_df = parquet_files.read_with_folder(spark, at("target"), WRITTEN_SCHEMA)
    assert dict(values(written_df.groupBy("folder").count())) == {
        "year=2025/month=03/day=07": 5,
        "year=1948/month=01/day=02": 1,
        "historical": n_rows + 1,
    }


def listed(file_id, size_bytes, date_type="string"):
    return dict(
        file_id=file_id, path="a.parquet", size_bytes=size_bytes, date_type=date_type
    )


@pytest.mark.parametrize("max_routes, n_shuffles", [(10, 0), (1, 1)])
def test_historical_rows_are_shuffled_at_most_once(
    spark, at, monkeypatch, max_routes, n_shuffles
):
    monkeypatch.setattr(routing, "MAX_BROADCAST_ROUTES", max_routes)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    files_df = make_df(session, [listed(1, 50_000), listed(2, 100)], STORED_FILES)
    historical_rows = [make_stored_row("20240101"), make_stored_row("20240102")] * 500
    stored_df = stored(
        session, *historical_rows, make_stored_row("20250307", file_id=2)
    )
    shuffles = measure_shuffles(
        session, lambda: maintenance.partition_rows(files_df, stored_df, at("days"))
    )
    assert (
        sum(shuffle.n_rows >= len(historical_rows) for shuffle in shuffles)
        == n_shuffles
    )
    assert spark.read.parquet(at("days/historical")).count() == len(historical_rows)


@pytest.mark.parametrize("max_routes", [1, 4, 100])
def test_edge_case_routing_is_independent_of_broadcast_limit(
    spark, at, monkeypatch, max_routes
):
    monkeypatch.setattr(routing, "MAX_BROADCAST_ROUTES", max_routes)
    valid_files = [
        listed(1, 100),
        listed(2, None),
        listed(3, 50_000),
        listed(3, 50_000),
        listed(4, 0),
    ]
    files_df = make_df(
        spark, [*valid_files, listed(5, 100, None), listed(None, 100)], STORED_FILES
    )
    dates_by_file = {
        1: ["20250307", "20250307", "2025-03-08", "", None],
        2: ["20250307", "20250308"],
        3: ["20250307", None],
        **dict.fromkeys([5, 6, None], ["20250307"]),
    }
    rows = [
        make_stored_row(date, file_id=file_id)
        for file_id in dates_by_file
        for date in dates_by_file[file_id]
    ]
    maintenance.partition_rows(files_df, stored(spark, *rows), at("days"))
    written_df = parquet_files.read_with_folder(
        spark, at("days"), struct(file_id=LONG, date=TEXT)
    )
    assert values(written_df.groupBy(written_df.columns).count()) == [
        ("historical", 1, "", 1),
        ("historical", 1, None, 1),
        ("historical", 2, "20250307", 1),
        ("historical", 2, "20250308", 1),
        ("year=2025/month=03/day=07", 1, "20250307", 2),
        ("year=2025/month=03/day=07", 3, "20250307", 2),
        ("year=2025/month=03/day=07", 3, None, 2),
        ("year=2025/month=03/day=08", 1, "2025-03-08", 1),
    ]


def test_partitioning_empty_input_writes_success_marker_and_no_rows(spark, at):
    maintenance.partition_rows(
        make_df(spark, [], STORED_FILES), stored(spark), at("days")
    )
    assert Path(at("days"), outputs.SUCCESS).exists()
    assert parquet_files.read_with_folder(spark, at("days"), WRITTEN_SCHEMA).isEmpty()


def test_hidden_files_are_included_and_schema_conflicts_reported(spark, at):
    root = Path(at("source"))
    write(root / "a.parquet", date=["20250307"], uv=["Low"])
    write(root / "_old/b.parquet", Date=["20250307"], uv=["High"])
    write(root / "copy [1] 5%/_c.parquet", date=[20250307], uv=["Extreme"])
    write(root / "clashing.parquet", date=["20250307"], uv=[1.5])
    for index in range(4):
        write(root / f"dateless{index}.parquet", uv=[2.5])

    routes_df = maintenance.partition_folder(spark, str(root), at("days"))
    assert values(routes_df.where("route = 'day'"), "file_name") == [
        ("_c.parquet",),
        ("a.parquet",),
        ("b.parquet",),
    ]
    written_df = spark.read.parquet(at("days/year=2025/month=03/day=07"))
    assert values(written_df) == [("20250307", uv) for uv in ("Extreme", "High", "Low")]
    failures_df = spark.read.parquet(at(f"days/{outputs.FAILURES}"))
    assert set(values(failures_df, "error")) == {
        ("no date column",),
        ('uv is "double"',),
    }

    report_df = maintenance.repair_folder(spark, str(root), at("repaired"))
    assert report_df.where("error IS NULL").count() == 3
    (file,) = Path(at("repaired"), "_old").glob("*.parquet")
    assert pq.read_table(file).to_pylist() == [{"date": "20250307", "uv": "High"}]


def test_unusual_columns_pass_scan_and_are_preserved_or_reported(spark, at):
    root = Path(at("source"))
    timestamps = [parse_datetime("2025-03-07 23:30")]
    utc_timestamps = pa.array(timestamps, pa.timestamp("ms", "UTC"))
    unusual_columns = {
        "a.b": pa.array([7], pa.uint8()),
        "list": [[1.5]],
        "none": [None],
        "seen": timestamps,
    }
    write(
        root / "odd.parquet",
        date=utc_timestamps,
        label=pa.array(["x"]).dictionary_encode(),
        **unusual_columns,
    )
    write(root / "clock.parquet", date=[day("20250307")], at=[timestamps[0].time()])
    write(root / "twice.parquet", date=["20250307"], DATE=["20250308"])
    write(root / "reserved.parquet", folder=["mine"])
    assert set(values(maintenance.scan_folder(spark, str(root)), "state")) == {("ok",)}
    report_df = maintenance.repair_folder(spark, str(root), at("target"))
    assert values(report_df.where("error IS NULL"), "path") == [("odd.parquet",)]
    repaired_df = spark.read.parquet(at("target"))
    assert repaired_df.collect() == [("2025-03-07", "x", 7, [1.5], timestamps[0])]


def test_many_column_orders_and_folders_use_single_native_scan(spark, at):
    column_orders = itertools.islice(itertools.permutations(["date", *"abcdef"]), 1001)
    for index, names in enumerate(column_orders):
        columns = {name: ["20250307" if name == "date" else index] for name in names}
        write(Path(at("source"), f"in {index % 7}", f"{index}.parquet"), **columns)
    with parquet_files.open_folder(spark, at("source")) as folder:
        plan = folder.read()[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Arrow" not in plan
    maintenance.repair_folder(spark, at("source"), at("target"))
    written_df = parquet_files.read_with_folder(spark, at("target"), struct(a=LONG))
    assert set(values(written_df)) == {
        (f"in {index % 7}", index) for index in range(1001)
    }


def test_interrupted_run_leaves_no_success_marker(spark, at, messy, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(outputs, "LAYOUTS_WRITTEN_IN_PLACE", 1)
        patch.setattr(outputs, "_write_and_move", None)
        maintenance.repair_folder(spark, messy, at("target"))
    assert not Path(at("target"), outputs.SUCCESS).exists()
    maintenance.repair_folder(spark, messy, at("target"))
    assert Path(at("target"), outputs.SUCCESS).exists()


def test_scan_folder_reports_file_inventory(spark, messy):
    assert values(maintenance.scan_folder(spark, messy).drop("size_bytes")) == [
        ("März/a=b/int96.parquet", "ok", 1, "timestamp", "int96"),
        ("März/nanos.parquet", "ok", 3, "timestamp", "ns"),
        ("empty.parquet", "empty", None, None, None),
        ("one day.parquet", "ok", 3, "string", None),
        ("torn.parquet", "damaged", 1, "string", None),
        ("undated.parquet", "ok", 1, "absent", None),
    ]


def test_inventory_of_files_stored_in_table_matches_folder_scan(spark, at, awkward_dir):
    entries = pq.read_table(Path(awkward_dir, "parquet_folder.parquet")).to_pylist()
    for entry in entries:
        (path := Path(at("real"), entry["path"])).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_bytes(entry["content"])
    inventory = values(scan_parquet_files(spark, awkward_dir))
    assert inventory == values(maintenance.scan_folder(spark, at("real")))
    sizes = {entry["path"]: len(entry["content"]) for entry in entries}
    assert [row[:2] for row in sorted(inventory)] == [
        item for item in sorted(sizes.items()) if item[0].endswith(".parquet")
    ]
    assert {row[2] for row in inventory} == {"ok", "empty", "unreadable", "damaged"}


def test_spark_scans_every_file_stored_in_table(spark, tmp_path, monkeypatch):
    write(tmp_path / "day.parquet", date=["20250330"])
    paths = [".a.parquet", "_temporary/b.parquet", "f/f.parquet"]
    content = [(tmp_path / "day.parquet").read_bytes()] * 3
    files_table = pa.table({"entry_id": [1, 2, 3], "path": paths, "content": content})
    pq.write_table(files_table, tmp_path / "parquet_folder.parquet")
    scanned_paths = []
    original_read = DataFrameReader.parquet

    def spy_read(reader, *locations, **options):
        scanned_paths.extend(
            location for location in locations if str(tmp_path) not in location
        )
        return original_read(reader, *locations, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_read)
    inventory = values(
        scan_parquet_files(spark, str(tmp_path)), "path", "state", "n_rows"
    )
    assert inventory == [(path, "ok", 1) for path in paths]
    assert len(scanned_paths) == len(paths)


@pytest.mark.parametrize(
    "job", [maintenance.repair_folder, maintenance.partition_folder]
)
def test_rejects_target_that_overlaps_source(spark, messy, job):
    for target in (messy, f"{messy}/fixed", str(Path(messy).parent)):
        with pytest.raises(ValueError, match="overlaps"):
            job(spark, messy, target)


def test_create_daily_table_preserves_existing_rows(spark, at):
    table_name = catalog.derive_table_name(spark, "daily", at("daily"))
    stored_df = stored(
        spark,
        make_stored_row("20250101"),
        make_stored_row("20250101"),
        make_stored_row("20250230"),
    )
    maintenance.create_daily_table(
        spark, stored_df, at("daily"), at("rejects"), table_name
    )
    maintenance.create_daily_table(
        spark, stored(spark), at("daily"), at("rejects"), table_name
    )
    result_df = maintenance.query_daily_table(
        spark, at("daily"), f"SELECT year FROM {table_name}", table_name
    )
    assert values(result_df) == [(2025,), (2025,)]
    assert values(spark.read.parquet(at("rejects")), "date") == [("20250230",)]
    with pytest.raises(ValueError, match="already declared"):
        maintenance.query_daily_table(spark, at("elsewhere"), "SELECT 1", table_name)


def test_compacts_daily_table_in_place(spark, at):
    rows = [
        make_stored_row("20250101", temperature=degrees) for degrees in (1, 2, 2, None)
    ]
    maintenance.load_daily_table(
        spark, stored(spark, *rows), at("daily"), at("rejects")
    )
    table = tables.daily_table(spark, at("daily"))
    table.append(table.read())
    compacted_df = maintenance.compact_daily_table(
        spark, table.read(), at("daily"), at("rejects")
    )
    assert values(compacted_df, "temperature", "n_copies", "n_variants") == [(2, 8, 3)]
    assert len(list(Path(at("daily")).rglob("*.parquet"))) == 1


def test_compaction_quarantines_null_date_rows_idempotently(spark, at):
    table = tables.daily_table(spark, at("daily"))
    table.overwrite(
        make_df(spark, [{"date": day("20250101")}, {"temperature": 9}], DAILY)
    )
    for _ in range(2):
        compacted_df = maintenance.compact_daily_table(
            spark, table.read(), at("daily"), at("rejects")
        )
        assert values(compacted_df, "date", "n_copies") == [(day("20250101"), 1)]
        assert values(spark.read.parquet(at("rejects")), "temperature") == [(9,)]
