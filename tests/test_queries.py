"""Check each query that has a reference SQL statement against it, on typical and edge-case rows."""

import inspect
import os

import pyarrow.parquet as pq
import pytest

from skyledger import queries
from skyledger.queries import hourly
from skyledger.sources.dataset import TABLES
from tests.compare import assert_matches_sql

QUERIES = queries.get_queries_by_name()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), SQL_STATEMENTS[name], awkward_dir
    )


def test_snapshot_table_contains_flattened_snapshots_with_unique_ids(
    spark, awkward_dir
):
    snapshots_df = hourly.load_snapshot_table(spark, awkward_dir)
    assert_matches_sql(snapshots_df.drop("id"), hourly.FLAT_SNAPSHOTS_SQL, awkward_dir)
    assert snapshots_df.select("id").dropna().distinct().count() == snapshots_df.count()


@pytest.mark.parametrize("name", ["import_saved_files", "export_typed_extract"])
def test_file_round_trip_jobs_handle_empty_tables(spark, sample_dir, tmp_path, name):
    for table in TABLES:
        schema = pq.read_schema(os.path.join(sample_dir, f"{table}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert QUERIES[name](spark, str(tmp_path)).isEmpty()
