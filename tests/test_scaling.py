"""Test that query plans scale to a large station network with heavy skew toward one station."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger import frames
from skyledger.operators import (
    archives,
    cards,
    days,
    gaps,
    lookup,
    quality,
    rollup,
    runs,
    snapshots,
)
from skyledger.queries import dashboard
from skyledger.sources import files, storage, tables
from skyledger.sources.dataset import TABLES, read_table
from tests.builders import (
    day,
    document,
    make_df,
    parse_datetime,
    make_snapshot,
    stored,
    make_stored_row,
    values,
)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def lines(plan_text, label):
    return re.findall(rf"^{label}: (.*)$", plan_text, re.MULTILINE)


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_single_day_card_scans_once_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, plan
):
    plan_text = plan(dashboard.yesterday_humidity(spark, sample_dir))
    assert lines(plan_text, "PushedFilters") == ["[In(date, [2025-03-29,20250329])]"]
    (read_schema,) = lines(plan_text, "ReadSchema")
    assert read_schema == "struct<station:string,date:string,relative_humidity:float>"
    assert "Exchange" not in plan_text


def test_trailing_window_card_pushes_down_lower_bound_in_both_date_formats(
    spark, sample_dir, plan
):
    (pushed_filters,) = lines(
        plan(dashboard.conditions_past_week(spark, sample_dir)), "PushedFilters"
    )
    assert "GreaterThanOrEqual(date,20250324)" in pushed_filters
    assert "GreaterThanOrEqual(date,2025-03-24)" in pushed_filters


def test_cards_prune_daily_table_partitions(spark, at, plan):
    table = tables.daily_table(spark, at("daily"))
    table.overwrite(days.filter_valid_dates(stored(spark, make_stored_row("20250330"))))
    (partition_filters,) = lines(
        plan(cards.day_weather(table.read(), day("20250330"))), "PartitionFilters"
    )
    assert "year" in partition_filters and "month" in partition_filters


COMPARISONS = {
    "lookup_requests": [lookup.answer_requests, lookup.unmet_demand],
    "raw_days": [quality.reconcile],
    "forecast_runs": [runs.accuracy],
    "hourly_snapshots": [snapshots.feed_agreement],
}
MARCH_ROWS = {
    "lookup_requests": {
        "station": "A",
        "date": "20250330",
        "requested_at": parse_datetime("2025-03-31"),
    },
    "raw_days": document(1, "20250330", [{"temp": 1}]),
    "forecast_runs": {"station": "A", "ds": day("20250330"), "yhat": 1.0},
    "hourly_snapshots": make_snapshot(1, "2025-03-30", dt=1743300000, temp=1.0)
    | {"timezone_offset": 0},
}


@pytest.mark.parametrize("name", COMPARISONS)
def test_comparison_with_few_days_reads_only_matching_months(spark, at, plan, name):
    daily_df = stored(
        spark,
        *[make_stored_row(date, temperature=1) for date in ("19480101", "20250330")],
    )
    daily_df.write.parquet(at("text"))
    table = tables.daily_table(spark, at("daily"))
    table.overwrite(days.filter_valid_dates(daily_df))
    march_df = make_df(spark, [MARCH_ROWS[name]], TABLES[name])
    for compare in COMPARISONS[name]:
        (partition_filters,) = lines(
            plan(compare(march_df, table.read())), "PartitionFilters"
        )
        assert "year" in partition_filters and str(2025 * 12 + 3) in partition_filters
        (pushed_filters,) = lines(
            plan(compare(march_df, spark.read.parquet(at("text")))), "PushedFilters"
        )
        assert (
            "(date,20250330)" in pushed_filters
            and "(date,2025-03-30)" in pushed_filters
        )


def test_pruning_to_many_noncontiguous_days_retains_all_requested_days(spark):
    dates = [
        f"{year}{month:02d}15" for year in range(1990, 2020, 3) for month in (1, 7)
    ]
    daily_df = stored(
        spark,
        *[
            make_stored_row(str(convert(date)))
            for date in dates
            for convert in (str, day)
        ],
    )
    requested_df = days.filter_valid_dates(
        daily_df.where(F.col("date").isin(dates[::2]))
    )
    assert set(values(days.prune_to_days(daily_df, requested_df), "date")) >= set(
        values(requested_df, "date")
    )
    assert days.prune_to_days(daily_df, requested_df.limit(0)).isEmpty()


def test_daily_rollup_prunes_nested_fields_and_does_not_shuffle_readings(
    spark, sample_dir, plan
):
    plan_text = plan(
        rollup.daily_rollup(read_table(spark, sample_dir, "raw_days"), ["temperature"])
    )
    (read_schema,) = lines(plan_text, "ReadSchema")
    assert "array<struct<valid_time_gmt:bigint,date:string,temp:double>>" in read_schema
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_text)
    assert len(shuffle_inputs) == 2
    assert not any(
        re.search(r"\b(observations|readings)#", columns) for columns in shuffle_inputs
    )


def test_historical_rollup_has_no_shuffle_or_python_udf(spark, sample_dir, plan):
    plan_text = plan(
        archives.historical_rollup(read_table(spark, sample_dir, "raw_months"))
    )
    assert not re.search("Exchange|Python|Arrow", plan_text)


def test_duplicate_days_are_dropped_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(
        days.deduplicate_station_days(read_table(spark, sample_dir, "daily_weather"))
    )
    assert "row_number(), 1, Partial" in plan_text


def test_generated_rows_are_not_broadcast_based_on_source_size_estimate(
    spark, sample_dir, plan
):
    stations_df = read_table(spark, sample_dir, "stations")
    date_spine_df = gaps.build_date_spine(stations_df, day("20240101"), day("20250330"))
    files_df = files.read_files(spark, sample_dir, ".json")
    for df in (storage.checkpoint(date_spine_df), files_df):
        assert "Broadcast" not in plan(df.join(df.distinct(), df.columns))


def test_small_files_are_partitioned_by_size_not_count(spark, tmp_path):
    for i in range(3000):
        (tmp_path / f"{i}.json").write_text(str(i))
    files_df = files.read_files(spark, str(tmp_path), ".json")
    assert (
        len(count_rows_per_partition(files_df)) == spark.sparkContext.defaultParallelism
    )
    contents = sorted((row.path, row.content) for row in files_df.collect())
    assert contents == sorted((f"{i}.json", b"%d" % i) for i in range(3000))
    single_file_df = files.read_files(spark, str(tmp_path / "7.json"), ".json")
    assert single_file_df.select("path", "content").collect() == [("7.json", b"7")]


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame (half the rows share one key) with kilobyte-scale AQE thresholds."""
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
        "adaptive.advisoryPartitionSizeInBytes": "32k",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).otherwise(row_id % 5000).alias("key")
    return session.range(100_000, numPartitions=16).select(
        key, F.xxhash64(row_id).alias("value")
    )


def test_lookup_join_splits_skewed_key(crowded):
    min_values_df = crowded.groupBy("key").agg(F.min("value").alias("lowest"))
    joined_df = frames.join_lookup(crowded, min_values_df, ["key"], "inner")
    partition_sizes = count_rows_per_partition(joined_df.where("value >= lowest"))
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 15_000


def test_sort_splits_skewed_key(crowded):
    partition_sizes = (
        frames.sort_with_tiebreaker(crowded, "key").rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 15_000


def test_write_rebalance_splits_highly_compressible_duplicate_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = session.range(64_000, numPartitions=64).select(
        (F.col("id") % 1).alias("month")
    )
    assert (
        max(
            frames.rebalance_for_write(duplicates_df, "month")
            .rdd.glom()
            .map(len)
            .collect()
        )
        <= 32_000
    )
