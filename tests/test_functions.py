"""Unit tests for column functions. All malformed inputs are synthetic."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from skyledger import clock
from skyledger.functions import arrays, bodies, cells, conditions, dates
from tests.builders import day


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected) pairs."""

    def assert_cases(function, cases, data_type="string"):
        inputs = [F.lit(value).cast(data_type) for value, _ in cases]
        df = spark.range(1).select(F.explode(F.array(*inputs)).alias("x"))
        results = [value for (value,) in df.select(function(F.col("x"))).collect()]
        assert [(value, result) for (value, _), result in zip(cases, results)] == list(
            cases
        )

    return assert_cases


def test_parse_day_accepts_only_valid_calendar_dates(spark):
    date_strings = [
        separator.join([year, f"{month:02d}", f"{day_of_month:02d}"])
        for separator in ("", "-")
        for year in ("1900", "2000", "2023", "2024")
        for month in range(14)
        for day_of_month in range(33)
    ]
    df = spark.range(1).select(
        F.explode(F.split(F.lit(" ".join(date_strings)), " ")).alias("text")
    )
    for text, parsed in df.select("text", dates.parse_day(F.col("text"))).collect():
        try:
            expected = day(text)
        except ValueError:
            expected = None
        assert parsed == expected, text


def test_date_parsing_requires_exact_format(check):
    invalid_dates = [
        None,
        "",
        "NaT",
        " 2025033",
        "2025033 ",
        "-2025033",
        "2025-3-7",
        "2025-03-3T",
    ]
    check(
        dates.parse_day,
        [(text, None) for text in [*invalid_dates, "00000101", "2025-0--07"]],
    )
    check(
        dates.parse_compact_day, [("20250330", day("2025-03-30")), ("2025-03-30", None)]
    )


def test_dashed_text_inserts_dashes_without_validation(check):
    cases = [
        ("20250330", "2025-03-30"),
        ("2025-99-99", "2025-99-99"),
        ("NaT", "NaT--"),
        ("", None),
    ]
    check(dates.dashed_text, cases)


def test_date_range_is_null_when_start_is_after_end(check):
    end = day("2024-03-01")
    cases = [
        ("2024-02-29", [day("20240229"), end]),
        ("2024-03-01", [end]),
        ("2024-03-02", None),
    ]
    check(lambda start: dates.date_range(start, F.lit(end)), cases, "date")


def test_run_day_defaults_to_today_and_rejects_invalid_dates():
    assert clock.run_day("20250330") == clock.run_day("2025-03-30") == day("2025-03-30")
    assert abs(clock.run_day(None) - datetime.date.today()).days <= 1
    for text in ("20250230", "2025W131", " 20250330", ""):
        with pytest.raises(ValueError):
            clock.run_day(text)


@pytest.mark.parametrize(
    ("fold", "of_full", "of_gappy", "of_empty"),
    [
        (arrays.strict_sum, -1.5, None, 0.0),
        (arrays.strict_mean, -0.75, None, None),
        (arrays.present_mean, -0.75, -0.75, None),
        (arrays.zero_filled_mean, -0.75, -0.5, None),
        (arrays.zero_filled_max, -0.5, 0.0, None),
        (arrays.whole_number_sum, -1.0, -1.0, 0.0),
    ],
)
def test_array_aggregates_handle_nulls_and_empty_arrays(
    check, fold, of_full, of_gappy, of_empty
):
    cases = [([-1.0, -0.5], of_full), ([-1.0, None, -0.5], of_gappy), ([], of_empty)]
    check(fold, cases, "array<double>")


def test_most_frequent_counts_nulls_but_prefers_non_null_on_ties(check):
    cases = [
        (["b", "a", "b"], "b"),
        (["b", "a"], "a"),
        ([None, "z"], "z"),
        ([None, "z", None], None),
        (["a", "B"], "B"),
    ]
    check(arrays.most_frequent, cases, "array<string>")


def test_condition_label_uses_highest_precedence_keyword(check):
    cases = [
        ("Cloudy / Windy", "Windy"),
        ("Rain and Snow", "Snowy"),
        ("snowstorm", "Stormy"),
        ("Unknown Precipitation", "Rainy"),
        ("Grainy Haze", "Rainy"),
        ("Mostly Fair", "Mostly Fair"),
        ("", ""),
        (None, "Fair"),
    ]
    check(conditions.condition_label, cases)
    icon_cases = [("Mostly Fair", "Fair ☀️"), (None, "Fair ☀️"), ("Fog", "Fog")]
    check(conditions.condition_with_icon, icon_cases)


def test_icons_have_expected_code_points():
    code_points = [
        " ".join(f"{ord(char):X}" for char in icon)
        for icon in conditions.ICONS.values()
    ]
    assert code_points == [
        "26C8",
        "2744 FE0F",
        "1F327",
        "1F4A8",
        "2601 FE0F",
        "2600 FE0F",
    ]


def test_parses_numeric_cells(check):
    check(
        cells.parse_integer,
        [(" +7 ", 7), ("12.0", None), ("2147483648", None), ("7\n", None)],
    )
    check(
        cells.parse_decimal,
        [(".5", 0.5), ("1e2", 100.0), ("41F", None), ("1e400", None)],
    )
    check(cells.parse_digits, [("007", 7), ("-6", None), ("9" * 19, None)])


def test_csv_records_use_minimal_quoting_and_split_on_unquoted_newlines(check):
    cases = [
        (["a", None, " b"], "a,, b"),
        (['"', "x,y", "\r"], '"""","x,y","\r"'),
        ([""], ""),
    ]
    check(cells.csv_record, cases, "array<string>")
    check(cells.csv_records, [('a\r\n"x\r\n""y",z\r\n\r\n', ["a", '"x\r\n""y",z', ""])])


def test_classifies_response_bodies(check):
    cases = [
        ("\t\n", ("empty", None)),
        ('{"observations": [{}]', ("malformed", None)),
        ('{"observations": [{}]} {}', ("malformed", None)),
        ('{"observations": [{},]}', ("malformed", None)),
        ('{"observations": [{"a": NaN}]}', ("malformed", None)),
        ('{"observations": [{"a": 01}]}', ("malformed", None)),
        ('{"observations": [{"a": "\\x"}]}', ("malformed", None)),
        ('{"observations": [{"a": "raw\ttab"}]}', ("malformed", None)),
        ('{"observations": [{}]},{"seal":"0"}]', ("malformed", None)),
        ("null", ("not_object", None)),
        ("12", ("not_object", None)),
        ('{"observations": ""}', ("no_list", None)),
        ('{"observations": []}', ("empty_list", 0)),
        ('{"observations": [{}, ""]}', ("bad_element", 2)),
        ('{"observations": [{"a": 1, "a": 2}, {}]}', ("ok", 2)),
    ]
    check(bodies.judge_body, cases)


def test_readings_as_text_preserves_number_formatting(check):
    body = (
        '{"metadata": {"v": 1.50}, "observations": [{"a": 1.10, "b": -1E+2, "c": -0, "d": 12,'
        ' "e": "say \\"1.50\\"", "f": [0.5, {"g": "1"}], "h": false, "i": null, "j": 0.00001}]}'
    )
    expected = [
        "1.10",
        "-1E+2",
        "-0",
        "12",
        'say "1.50"',
        '[0.5,{"g":"1"}]',
        "false",
        None,
        "0.00001",
    ]
    check(lambda x: F.map_values(bodies.readings_as_text(x)[0]), [(body, expected)])


def test_infers_json_value_types(check):
    cases = {
        "10": "whole",
        "10.0": "whole",
        "1e2": "whole",
        "1e-2": "fraction",
        "0.5": "fraction",
    }
    cases |= {
        '"1"': "string",
        "true": "boolean",
        "[]": "list",
        "{}": "object",
        "null": "null",
    }
    cases |= {'"[\\":"': "string", '{"a": 1, "a": 2}': "object", "1.5e30": "whole"}

    def infer_type(text):
        body = F.concat(
            F.lit('{"observations": [{"w": "a", "x" : '), text, F.lit("}]}")
        )
        return bodies.json_value_type(bodies.readings_with_blank_strings(body)[0]["x"])

    check(infer_type, list(cases.items()))


def test_enrich_body_sets_reading_dates_and_preserves_other_fields(spark):
    readings = [
        {"date": "old", "n": {"date": 1}},
        {},
        {"text": 'é "date":', "list": [1, None]},
    ]
    document = {
        "note": "5",
        "observations": readings,
        "metadata": {"code": 200},
        "empty": None,
    }
    body = F.lit(json.dumps(document, indent=2))
    (line,) = (
        spark.range(1)
        .select(bodies.enrich_body(body, F.lit("D"), {"id": F.lit(7)}))
        .first()
    )
    assert "\n" not in line and line.count('"date":"D"') == 3 and "old" not in line
    expected_readings = [reading | {"date": "D"} for reading in readings]
    assert json.loads(line) == document | {"id": 7, "observations": expected_readings}
