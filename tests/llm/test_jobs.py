"""Test the query plans and Spark job behavior shared by all operators."""

import re
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.llm import __main__ as command_line
from skyledger.llm import queries, tables, tasks
from skyledger.sources import storage


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [queries.license_notices, queries.unigram_token_counts, queries.piece_round_trip],
)
def test_per_document_queries_prune_columns_and_avoid_shuffles(
    spark, sample_dir, capsys, query
):
    plan = get_query_plan(query(spark, sample_dir), capsys)
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]
    assert "Exchange" not in plan


def test_exact_search_avoids_joins_and_broadcasts(spark, sample_dir, capsys):
    plan = get_query_plan(queries.exact_neighbours(spark, sample_dir), capsys)
    assert not re.search("Join|Cartesian|Broadcast|SinglePartition", plan)


def test_workspace_uses_shared_folder_and_cleans_up_intermediate_data(spark):
    shared_dir = Path(storage.get_shared_folder(spark))
    paths_before = set(shared_dir.glob("skyledger-*"))
    with tables.workspace(spark) as materialize:
        result = tables.stored(
            materialize(spark.range(5).repartition(2)).groupBy().sum()
        )
    assert (
        len(set(shared_dir.glob("skyledger-*")) - paths_before) == 1
        and result.first()[0] == 10
    )


def test_broadcasts_only_within_row_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 2)
    for count, expected in ((2, True), (3, False)):
        df = spark.createDataFrame([(n,) for n in range(count)], "id long")
        plan = get_query_plan(df.join(tables.broadcast_if_small(df), "id"), capsys)
        assert ("Broadcast" in plan) == expected


def test_passthrough_preserves_columns_of_any_type(spark):
    df = spark.sql(
        "SELECT 'ab' AS text, map('k', array(1)) AS `a.b`, TIMESTAMP '2025-03-30 01:02' AS row,"
        " named_struct('x', 1.50) AS value, NULL AS nothing, DATE '1947-01-01' AS day"
    )
    mapped = tasks.map_with_passthrough(
        df, F.col("*"), [F.col("text")], pc.utf8_length, LongType()
    )
    assert mapped.collect() == [(df.first(), 2)]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    df = (
        spark.range(1)
        .select("id", F.lit(b"a\xffb").cast("string"))
        .toDF("doc_id", "text")
    )
    assert tasks.select_texts(df).toArrow()["text"].to_pylist() == ["a\ufffdb"]


def test_cli_writes_output_and_prints_help(spark, sample_dir, at, capsys):
    command_line.main(
        ["exact-neighbours", "--data-dir", sample_dir, "--output", at("found")]
    )
    assert spark.read.parquet(at("found")).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
    for arguments in ([], ["near-duplicates"]):
        with pytest.raises(SystemExit, match="0"):
            command_line.main([*arguments, "--help"])
        assert "near-duplicates" in capsys.readouterr().out
