"""Test sketches, sampling, clustering and sigma clipping against brute-force results."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest

from skyledger.operators import clusters, outliers, quality, scatter
from skyledger.plans import climates
from skyledger.queries import climate, maintenance, sql
from skyledger.sources.dataset import read_table
from tests.builders import stored, make_stored_row, values
from tests.compare import assert_same_rows, connect


@pytest.fixture(scope="module")
def exact(network_dir):
    with connect(network_dir) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def test_coverage_estimates_are_within_five_percent(spark, network_dir, exact):
    expected = exact(f"""
        SELECT coalesce(year(date)::VARCHAR, 'all'), count(*), count(DISTINCT station),
            count(DISTINCT (station, date))
        FROM {sql.VALID_DATE_ROWS} GROUP BY ROLLUP (year(date)) ORDER BY 1""")
    estimates = values(maintenance.approx_network_coverage(spark, network_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    assert [row[2:] for row in estimates] == [
        pytest.approx(row[2:], rel=0.05) for row in expected
    ]


def test_coverage_estimates_ignore_duplicates_and_row_order(spark, network_dir):
    daily_df = read_table(spark, network_dir, "daily_weather")
    base_df = daily_df.coalesce(1)
    doubled_df = daily_df.union(daily_df).repartition(7)
    estimates = [
        values(quality.approx_coverage(df).drop("n_rows"))
        for df in (base_df, doubled_df)
    ]
    assert estimates[0] == estimates[1]


def test_quantile_rank_error_is_within_one_percent(spark, network_dir, exact):
    temps_by_year = dict(
        exact(
            f"SELECT year(date), list(temperature) FROM {sql.TEMPERATURES} GROUP BY 1"
        )
    )
    rows = climate.yearly_temperature_quantiles(spark, network_dir).collect()
    assert {row.year: row.n_values for row in rows} == {
        y: len(ts) for y, ts in temps_by_year.items()
    }
    for row in rows:
        temperatures = np.array(temps_by_year[row.year])
        for probability, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert value in temperatures
            assert (temperatures < value).mean() - 0.01 <= probability
            assert probability <= (temperatures <= value).mean() + 0.01


def test_sample_is_subset_of_input_and_independent_of_partitioning(spark, awkward_dir):
    daily_df = read_table(spark, awkward_dir, "daily_weather")
    sample_df = climate.scatter_sample(spark, awkward_dir)
    columns = "station", *scatter.SAMPLE_COLUMNS
    assert Counter(values(sample_df, *columns)) <= Counter(values(daily_df, *columns))
    assert set(values(sample_df, "station", "n_source", "sample_no")) == {
        (station, n_rows, i + 1)
        for station, n_rows in values(daily_df.groupBy("station").count())
        for i in range(min(n_rows, 200))
    }
    assert values(scatter.sample(daily_df.repartition(7))) == values(sample_df)


def test_sampling_is_uniform_with_duplicate_rows(spark):
    # Each station has 300 duplicate hot rows and 700 distinct cold rows, so expect 30% hot.
    rows = [
        make_stored_row(None, str(station), temperature=90 if i < 300 else -i)
        for station in range(100)
        for i in range(1000)
    ]
    sample_df = scatter.sample(stored(spark, *rows), size=50)
    assert sample_df.where("temperature = 90").count() / 5000 == pytest.approx(
        0.3, abs=0.02
    )


def test_stations_are_assigned_to_nearest_centroid(spark, at, network_dir, exact):
    profiles = dict(exact(f"""
            SELECT station, list(mean ORDER BY month) FROM (
                SELECT station, month(date) AS month, avg(temperature) AS mean
                FROM {sql.TEMPERATURES} GROUP BY ALL)
            GROUP BY station HAVING count(*) = 12"""))
    daily_df = read_table(spark, network_dir, "daily_weather")
    members = climates.cluster_climates(daily_df, at("centres")).toPandas()
    assert sorted(members.station) == sorted(profiles)
    points = np.array([profiles[station] for station in members.station])
    centroids = np.array(
        [points[members.cluster == label].mean(axis=0) for label in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(members.annual_mean, points.mean(axis=1))
    assert np.allclose(
        members.distance, distances[members.index, members.cluster], atol=0.002
    )
    assert np.allclose(members.distance, distances.min(axis=1), atol=0.004)
    assert (np.diff(centroids.mean(axis=1)) > 0).all()
    assert np.allclose(
        [row[1] for row in values(spark.read.parquet(at("centres")))], centroids
    )


@pytest.mark.parametrize(
    ("levels", "expected"),
    [
        ([], []),
        ([70, 30, 70], [1, 0, 1]),
        ([0, 0, 20, 40, 60, 80, 81], [0, 0, 1, 2, 3, 4, 4]),
    ],
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, levels, expected):
    rows = [
        make_stored_row(f"2024{month:02d}01", str(station), temperature=level)
        for station, level in enumerate(levels)
        for month in range(1, 13)
    ]
    daily_df = stored(
        spark, *rows, make_stored_row("20240101", "one month only", temperature=5)
    )
    members_df = clusters.cluster_stations(daily_df).members
    assert [
        cluster for _, cluster in values(members_df, "station", "cluster")
    ] == expected


def clip(samples):
    inliers, n_passes = samples, 0
    while len(inliers) > 1:
        mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
        remaining = [x for x in inliers if abs(x - mean) <= 3 * stddev]
        if len(remaining) == len(inliers):
            break
        inliers, n_passes = remaining, n_passes + 1
    return (
        len(samples),
        len(inliers),
        n_passes,
        statistics.mean(inliers),
        min(inliers),
        max(inliers),
    )


@pytest.mark.parametrize("max_bins_in_row", [0, 50, outliers.MAX_BINS_PER_ROW])
def test_single_row_and_distributed_clipping_match_reference(spark, max_bins_in_row):
    rng = random.Random(1)
    groups = {
        "layers": [float(np.float32(rng.gauss(30, 0.2))) for _ in range(300)]
        + [0.0, 25.0, 9e6],
        "single": [4.0],
        "equal": [float(np.float32(29.92))] * 7,
        "on the limit": [-1.0, 1.0] + [0.0] * 17,
    }
    rows = [
        make_stored_row(None, name, pressure=x)
        for name, xs in groups.items()
        for x in [*xs, None]
    ]
    ranges_df = outliers.compute_clipped_ranges(
        stored(spark, *rows), max_bins_in_row=max_bins_in_row
    )
    expected = [(name, "pressure", *clip(samples)) for name, samples in groups.items()]
    assert_same_rows(ranges_df.collect(), expected)
