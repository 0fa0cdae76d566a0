"""Test the temperature model on synthetic series and on held-out days from a station network."""

import datetime

import numpy as np
import pandas as pd
import pytest

from skyledger.operators import forecasts
from skyledger.plans import forecasting
from skyledger.queries import forecasting as queries
from skyledger.queries import sql
from skyledger.queries.common import TODAY
from skyledger.schemas import FORECAST_RUNS, SERIES
from skyledger.sources import catalog, tables
from tests.builders import day, make_df, values
from tests.compare import assert_matches_sql, connect

LONG_HISTORY_DAYS = 730


def series(spark, last_day=TODAY, **temperatures):
    rows = [
        {
            "station": station,
            "date": last_day - datetime.timedelta(days_ago),
            "temperature": round(value),
        }
        for station, history in temperatures.items()
        for days_ago, value in enumerate(reversed(history))
    ]
    return make_df(spark, rows, SERIES)


def assert_forecast_within_bounds(pdf: pd.DataFrame):
    assert np.isfinite(pdf[["yhat", "yhat_lower", "yhat_upper"]]).all(axis=None)
    assert pdf.yhat.between(pdf.yhat_lower, pdf.yhat_upper).all()


@pytest.fixture(scope="module")
def history(network_dir):
    with connect(network_dir) as connection:
        pdf = connection.sql(
            f"SELECT station, date, temperature FROM {sql.TEMPERATURES}"
        ).df()
    return pdf.assign(
        month=pdf.date.dt.month, n_days=pdf.groupby("station").date.transform("nunique")
    )


def test_recovers_trend_and_yearly_and_weekly_seasonality(spark):
    days = np.arange(1500 + 7)
    signal = (
        40
        + 2 * days / 365.25
        + 25 * np.sin(2 * np.pi * days / 365.25)
        + 4 * (days % 7 == 0)
    )
    daily_df = series(spark, A=signal[:-7])
    assert forecasts.fit_station_models(
        daily_df
    ).first().trend_per_year == pytest.approx(2, abs=0.1)
    forecast_pdf = forecasts.forecast(daily_df, TODAY).orderBy("ds").toPandas()
    assert forecast_pdf.yhat.to_numpy() == pytest.approx(signal[-8:], abs=0.3)


@pytest.mark.parametrize(
    ("days_ago", "n_rows"), [(-1, 9), (0, 8), (1, 7), (7, 1), (8, 0)]
)
def test_forecast_ends_one_week_after_last_observation(spark, days_ago, n_rows):
    daily_df = series(
        spark, TODAY - datetime.timedelta(days=days_ago), A=[30, 50], SHORT=[40]
    )
    forecast_pdf = forecasts.forecast(daily_df, TODAY).toPandas()
    assert list(forecast_pdf.station) == ["A"] * n_rows
    assert forecast_pdf.yhat.between(30, 50).all()


def test_stations_are_forecast_independently(spark):
    single_df = forecasts.forecast(series(spark, A=range(100)), TODAY)
    combined_df = forecasts.forecast(
        series(spark, A=range(100), B=[90, -90] * 200), TODAY
    )
    assert values(combined_df.where("station = 'A'")) == values(single_df)


def test_rerun_overwrites_same_day_run_and_preserves_older_runs(spark, at):
    yesterday = day("20250329")
    forecasting.publish_forecast(
        spark, series(spark, A=[1, 1], B=[1, 1]), at("runs"), yesterday
    )
    forecasting.publish_forecast(
        spark, series(spark, A=[2, 2], B=[2, 2]), at("runs"), TODAY
    )
    forecasting.publish_forecast(spark, series(spark, A=[3, 3]), at("runs"), TODAY)
    published_df = tables.forecast_table(spark, at("runs")).read()
    assert set(values(published_df, "station", "yhat")) == {
        ("A", 1),
        ("B", 1),
        ("A", 3),
    }


def test_publish_runs_upserts_by_station_and_run_date(spark, at):
    table_name = catalog.derive_table_name(spark, "forecast", at("runs"))

    def publish(*runs):
        rows = [
            {
                "run_id": run_id,
                "station": station,
                "run_date": day(run_date),
                "ds": day(ds),
                "yhat": run_id,
            }
            for run_id, station, run_date, forecast_dates in runs
            for ds in forecast_dates
        ]
        published_df = forecasting.publish_runs(
            spark, make_df(spark, rows, FORECAST_RUNS), at("runs"), table_name
        )
        return values(published_df, "station", "yhat")

    publish(
        (1, "A", "20250329", ["20250330", "20250331"]),
        (2, "B", "20250329", ["20250330"]),
    )
    new_runs = (3, "A", "20250329", ["20250330"]), (4, "A", "20250330", ["20250330"])
    assert publish(*new_runs) == publish(*new_runs) == [("A", 3), ("A", 4), ("B", 2)]


def test_model_training_statistics_match_sql(spark, awkward_dir):
    models_df = queries.forecast_fit(spark, awkward_dir)
    expected_sql = f"""
        SELECT station, count(*) AS n_rows, count(DISTINCT date) AS n_days, min(date) AS first_day,
            max(date) AS last_day, stddev_pop(temperature) AS spread
        FROM {sql.TEMPERATURES} GROUP BY station HAVING n_days >= 2"""
    assert_matches_sql(
        models_df.drop("rmse", "trend_per_year"), expected_sql, awkward_dir
    )
    assert all(0 <= row.rmse <= row.spread + 1e-6 for row in models_df.collect())


def test_models_outperform_monthly_mean_baseline(spark, network_dir, history):
    models_pdf = queries.forecast_fit(spark, network_dir).toPandas()
    pdf = history[history.n_days >= LONG_HISTORY_DAYS]
    errors = pdf.temperature - pdf.groupby(["station", "month"]).temperature.transform(
        "mean"
    )
    baseline_rmse = np.sqrt((errors**2).groupby(pdf.station).mean())
    assert (
        models_pdf[models_pdf.n_days >= LONG_HISTORY_DAYS].rmse.mean()
        < baseline_rmse.mean()
    )


def test_prediction_interval_covers_80_percent_of_history(spark, network_dir):
    pdf = queries.forecast_predict(spark, network_dir).toPandas()
    assert_forecast_within_bounds(pdf)
    assert np.allclose(pdf.yhat, pdf.trend + pdf.seasonal)
    assert (pdf.y.isna().groupby(pdf.station).sum() == 7).all()
    observed = pdf.dropna()
    observed = observed[
        observed.groupby("station").y.transform("size") >= LONG_HISTORY_DAYS
    ]
    assert (
        0.75
        < observed.y.between(observed.yhat_lower, observed.yhat_upper).mean()
        < 0.85
    )
    monthly_means = observed.groupby(
        ["station", pd.to_datetime(observed.ds).dt.month]
    ).y.transform("mean")
    assert (observed.y - observed.yhat).abs().mean() < (
        observed.y - monthly_means
    ).abs().mean()


def test_forecasts_are_close_to_seasonal_or_recent_mean(spark, network_dir, history):
    forecast_pdf = queries.forecast_temperature(spark, network_dir).toPandas()
    assert_forecast_within_bounds(forecast_pdf)
    history_by_station = dict(list(history.groupby("station")))
    long_history_errors, short_history_errors = [], []
    for row in forecast_pdf.itertuples():
        station_pdf = history_by_station[row.station]
        if station_pdf.n_days.iloc[0] >= LONG_HISTORY_DAYS:
            season_pdf = station_pdf[
                (station_pdf.date.dt.dayofyear - row.ds.timetuple().tm_yday).abs() <= 7
            ]
            long_history_errors.append(abs(row.yhat - season_pdf.temperature.mean()))
        else:
            short_history_errors.append(
                abs(
                    row.yhat
                    - station_pdf.groupby("date").temperature.mean()[-14:].mean()
                )
            )
    assert np.mean(long_history_errors) < 2 and np.mean(short_history_errors) < 5


def test_backtest_trains_only_on_data_up_to_each_cutoff(spark, awkward_dir):
    expected_sql = f"""
        WITH known AS {sql.DAY_TEMPERATURES}
        SELECT station, cutoff, date AS ds, n_train, temperature AS actual, naive
        FROM known JOIN (
            SELECT station, cutoff, count(*) AS n_train, arg_max(temperature, date) AS naive
            FROM known, (SELECT DATE '2025-03-02' + unnest([0, 7, 14, 21]) AS cutoff)
            WHERE date <= cutoff GROUP BY ALL) USING (station)
        WHERE n_train >= 2 AND date - cutoff BETWEEN 1 AND 7"""
    backtest_df = queries.forecast_backtest(spark, awkward_dir)
    assert_matches_sql(
        backtest_df.drop(*forecasts.PREDICTION_COLUMNS), expected_sql, awkward_dir
    )
    assert_forecast_within_bounds(backtest_df.toPandas())


def test_backtest_outperforms_naive_baseline(spark, network_dir):
    backtest_pdf = queries.forecast_backtest(spark, network_dir).toPandas()
    for _, group in backtest_pdf.groupby(backtest_pdf.n_train >= LONG_HISTORY_DAYS):
        assert (group.actual - group.yhat).abs().mean() < (
            group.actual - group.naive
        ).abs().mean()
        assert (
            0.7 < group.actual.between(group.yhat_lower, group.yhat_upper).mean() < 0.9
        )


def test_imputed_series_has_no_gaps(spark, awkward_dir):
    expected_sql = f"""
        WITH known AS {sql.DAY_TEMPERATURES}
        SELECT station, date, CASE WHEN temperature IS NULL THEN 'missing'
            WHEN day(date) IN (10, 20) THEN 'check' ELSE 'known' END AS kind,
            temperature AS observed
        FROM (SELECT station, min(date) AS low, max(date) AS high FROM known GROUP BY station)
        JOIN {sql.date_spine("2025-01-01", "2025-03-30")} ON date BETWEEN low AND high
        LEFT JOIN known USING (station, date)"""
    imputed_df = queries.impute_missing_temperatures(spark, awkward_dir)
    assert_matches_sql(imputed_df.drop("estimate"), expected_sql, awkward_dir)
    assert imputed_df.where(
        "estimate IS NULL OR kind = 'known' AND estimate <> observed"
    ).isEmpty()


def test_holdout_day_does_not_leak_into_its_estimate(spark):
    daily_df = series(spark, day("20250112"), A=[40, 41, 42, 99, 44, 45], LONE=[0])
    holdout_only_df = series(spark, day("20250110"), HIDDEN=[7])
    imputed_df = forecasts.impute(
        daily_df.union(holdout_only_df), day("20250101"), TODAY
    )
    assert values(imputed_df.where("kind = 'check'"), "station", "estimate") == [
        ("A", pytest.approx(43, abs=1)),
        ("HIDDEN", None),
    ]


def test_imputation_outperforms_monthly_mean_baseline_on_holdout_days(
    spark, network_dir, history
):
    imputed_df = queries.impute_missing_temperatures(spark, network_dir)
    holdout_pdf = imputed_df.where("kind = 'check'").toPandas()
    in_range = history.date.between("2025-01-01", str(TODAY))
    train_pdf = history[~(in_range & history.date.dt.day.isin(forecasts.CHECK_DAYS))]
    monthly_means = (
        train_pdf.groupby(["station", "month"]).temperature.mean().reset_index()
    )
    holdout_pdf = holdout_pdf.assign(
        month=pd.to_datetime(holdout_pdf.date).dt.month
    ).merge(monthly_means)
    baseline_mae = (holdout_pdf.observed - holdout_pdf.temperature).abs().mean()
    assert (
        holdout_pdf.observed - holdout_pdf.estimate
    ).abs().mean() < 0.9 * baseline_mae


def test_daily_refresh_trains_on_stored_and_fetched_days(spark, awkward_dir):
    provider_sql = f"""
        SELECT station, request_date AS date,
            round(avg({sql.json_number("r", "temp")})) AS temperature
        FROM (SELECT *, unnest(readings) AS r FROM {sql.LATEST_USABLE_RESPONSES})
        WHERE request_date = '2025-03-30' GROUP BY ALL"""
    expected_sql = f"""
        WITH history AS (
            SELECT station, date, temperature FROM {sql.TEMPERATURES}
            UNION ALL SELECT * FROM ({provider_sql}) ANTI JOIN {sql.VALID_DATE_ROWS} USING (station, date)
            WHERE temperature IS NOT NULL)
        SELECT * FROM (
            SELECT station,
                unnest(list(DISTINCT date) || [max(date) + n::INT FOR n IN range(1, 8)]) AS ds,
                DATE '2025-03-30' AS run_date, count(DISTINCT date) AS history_days,
                avg(temperature) FILTER (date = '2025-03-30') AS today_temperature
            FROM history GROUP BY station)
        WHERE history_days >= 2 AND ds >= run_date"""
    forecast_df = queries.daily_refresh(spark, awkward_dir)
    assert_matches_sql(
        forecast_df.drop(*forecasts.PREDICTION_COLUMNS), expected_sql, awkward_dir
    )
    assert_forecast_within_bounds(forecast_df.toPandas())
