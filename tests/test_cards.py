"""Tests for dashboard cards on a fixed date and for the job that writes them."""

import pytest

from skyledger.operators import cards, days
from skyledger.plans.dashboard import refresh_dashboard
from skyledger.sources import tables
from tests.builders import day, stored, make_stored_row, values

TODAY = day("2025-01-05")
COLD_DAY = make_stored_row(
    "20250104",
    temperature=-6,
    relative_humidity=77.2,
    total_precipitation=0,
    total_snow=0,
)
ALL_CARDS = cards.RECENT_CARDS | cards.HISTORY_CARDS


def test_cards_when_only_yesterday_is_stored(spark):
    def collect_card(name):
        return values(ALL_CARDS[name](stored(spark, COLD_DAY), TODAY).drop("station"))

    humidity = ("Humidity", pytest.approx(77.2))
    assert collect_card("yesterday_humidity") == [
        humidity,
        ("Remaining", pytest.approx(22.8)),
    ]
    assert collect_card("today_humidity") == [humidity]
    assert collect_card("yesterday_temp_gauge") == [(-6, 106, 14, -20)]
    assert collect_card("yesterday_rain_snow") == [("Rain", 0), ("Snow", 0)]
    assert (
        collect_card("today_raw")
        == collect_card("today_temp_vs_record")
        == collect_card("today_rain_snow")
        == []
    )


@pytest.mark.parametrize(
    ("today", "start"),
    [("20240330", "20240229"), ("20250331", "20250301"), ("20250114", "20241215")],
)
def test_past_month_starts_one_month_before_tomorrow(today, start):
    assert cards.past_month_start(day(today)) == day(start)


def test_cards_match_for_date_and_string_columns(spark, at):
    dates = [
        "20241205",
        "2024-12-06",
        "20241230",
        "2025-01-04",
        "20250105",
        "2025-02-01",
    ]
    df = stored(spark, *[COLD_DAY | {"date": date, "wind_speed": 3} for date in dates])
    table = tables.daily_table(spark, at("daily"))
    table.overwrite(days.filter_valid_dates(df))
    for name, card in ALL_CARDS.items():
        assert values(card(table.read(), TODAY)) == values(card(df, TODAY)), name


def test_refresh_overwrites_all_cards_even_with_empty_results(spark, at):
    daily_df = stored(spark, COLD_DAY, COLD_DAY)
    first_run = values(refresh_dashboard(spark, daily_df, at("cards"), TODAY))
    assert len(first_run) == 18 and ("yesterday_humidity", 4, 1) in first_run
    second_run = values(
        refresh_dashboard(spark, daily_df, at("cards"), day("2025-06-01"))
    )
    assert {("yesterday_humidity", 0, 0), ("temperature_vs_uv", 2, 1)} <= set(
        second_run
    )
