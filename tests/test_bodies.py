"""Test that Spark's handling of JSON bodies matches Python's JSON parser.

The bodies are synthetic: randomly generated documents, most of which are then randomly corrupted.
"""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.functions.bodies import readings_as_text, enrich_body
from skyledger.operators import documents
from skyledger.plans import ingest
from skyledger.schemas import DOCUMENT_KEY, RESPONSES
from skyledger.sources import tables
from tests.builders import make_df, make_response, values

FIELD_NAMES = ["observations", "temp", "date", "seal", 'a"b', "é", ""]
SCALARS = [
    None,
    True,
    0,
    -7,
    2.5,
    "",
    "M",
    "12",
    "NaN",
    "a,b",
    "s",
    "#1",
    '{"x": 1.0}',
    "\n\\",
]


def random_value(rng, depth):
    kind = rng.randrange(5 if depth else 3)
    if kind < 3:
        return rng.choice(SCALARS)
    if kind == 3:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return random_object(rng, depth - 1)


def random_object(rng, depth):
    return {
        name: random_value(rng, depth)
        for name in rng.sample(FIELD_NAMES, rng.randrange(4))
    }


def random_body(rng):
    readings = [random_object(rng, 2) for _ in range(rng.randrange(4))]
    if rng.random() < 0.15:
        readings.insert(rng.randint(0, len(readings)), random_value(rng, 1))
    fields = random_object(rng, 2) | (
        {"observations": readings} if rng.random() < 0.9 else {}
    )
    text = json.dumps(
        fields if rng.random() < 0.95 else [fields], indent=rng.choice([None, 1])
    )
    for _ in range(rng.choice([0, 1, 1, 2])):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *'{}[],:" x']) + text[pos + rng.randrange(2) :]
        )
    return text


def refuse(_):
    raise ValueError


def unique_fields(pairs):
    if len(dict(pairs)) < len(pairs):
        raise LookupError("JSON does not say which of two equal names wins")
    return dict(pairs)


def expected_verdict(body):
    try:
        document = json.loads(
            body, parse_constant=refuse, object_pairs_hook=unique_fields
        )
    except ValueError:
        return "malformed" if body.strip() else "empty"
    except LookupError:
        return None
    if not isinstance(document, dict):
        return "not_object"
    readings = document.get("observations")
    if not isinstance(readings, list):
        return "no_list"
    if not readings:
        return "empty_list"
    return (
        "ok"
        if all(isinstance(reading, dict) for reading in readings)
        else "bad_element"
    )


@pytest.fixture(scope="module")
def answers(spark):
    rng = random.Random(0)
    bodies = filter(expected_verdict, (random_body(rng) for _ in range(5000)))
    rows = [
        make_response(n, "20250330", body, station=str(n))
        for n, body in enumerate(bodies)
    ]
    return make_df(spark, rows, RESPONSES).repartition(4)


def test_verdicts_match_python_parser(answers):
    for row in documents.with_verdict(answers).collect():
        assert row.verdict == expected_verdict(row.body), row.body


def test_discovered_fields_match_python_parser(answers):
    kinds = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "list",
        dict: "object",
    }
    expected = Counter(
        (field, kinds.get(type(value)) or ("fraction" if value % 1 else "whole"))
        for row in answers.collect()
        if expected_verdict(row.body) == "ok"
        for reading in json.loads(row.body)["observations"]
        for field, value in reading.items()
    )
    actual = documents.discover_fields(
        answers.withColumnRenamed("response_id", "path")
    ).collect()
    assert {(row.field, row.kind): row.n_values for row in actual} == expected


def cell(value):
    if not isinstance(value, str):
        value = (
            ""
            if value is None
            else json.dumps(value, separators=",:", ensure_ascii=False)
        )
    return '"' + value.replace('"', '""') + '"' if set(value) & set(',"\r\n') else value


def test_csv_records_match_python_parser(answers):
    for row in documents.with_csv(answers).where(documents.is_accepted()).collect():
        readings = json.loads(row.body)["observations"]
        table = [
            list(readings[0]),
            *[map(reading.get, readings[0]) for reading in readings],
        ]
        assert row.records == [
            ",".join(map(cell, record)) for record in table
        ], row.body


def test_flat_readings_convert_without_value_marking(spark, monkeypatch):
    monkeypatch.setattr(
        "skyledger.functions.bodies._marked",
        lambda body: F.raise_error(body).cast("string"),
    )
    body = """{"metadata": {"tags": [1.0]}, "corrupt": 1, "observations" : [
        {"a" : 1.10, "b":-1E+2, "c": -0, "at": "12:30", "name": "\\"Old\\", 2", "e": true},
        {"e": null, "a": 12345678901234567890123, "at": ""}, {}]}"""
    converted = documents.with_csv(
        spark.createDataFrame([(body,)], "body string")
    ).first()
    assert converted.records == [
        "a,b,c,at,name,e",
        '1.10,-1E+2,-0,12:30,"""Old"", 2",true',
        "12345678901234567890123,,,,,",
        ",,,,,",
    ]
    assert (converted.n_records, converted.n_filled) == (3, 7)


def test_json_like_strings_are_preserved_in_any_position(spark):
    texts = [
        ":1",
        " : -1.50,",
        '":2',
        'a" : 1.0, "b',
        "\\",
        '\\":3}',
        "[1.0]",
        "{",
        "#1",
        "s",
        "",
    ]
    readings = [{name: value, "n": "1"} for name in texts for value in [*texts, None]]
    docs = [
        {"observations": [*prefix, obs]}
        for obs in readings
        for prefix in ([], [{"a": "b"}])
    ]
    docs += [{"metadata": obs, "observations": [{"a": "b"}]} for obs in readings]
    df = spark.createDataFrame([(json.dumps(doc),) for doc in docs], "body string")
    for body, actual in df.select("body", readings_as_text(F.col("body"))).collect():
        assert actual == json.loads(body)["observations"], body


def test_with_csv_preserves_empty_duplicate_and_nested_documents(spark):
    nested = '{"observations": [{"a": 1.10}, {"a": {"b": 1.10}}, {"a": [1e2, "1"]}]}'
    duplicate_keys = '{"observations": [{"a": 1.0, "a": 2}]}'
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_keys),
        (3, duplicate_keys),
        (None, nested),
    ]
    converted_df = documents.with_csv(
        spark.createDataFrame(rows, "id int, body string")
    )
    assert values(converted_df, "id", "verdict", "records") == [
        (1, "empty", None),
        (2, "empty", None),
        *[(3, "ok", ["a", "1.0"])] * 2,
        (None, "ok", ["a", "1.10", '"{""b"":1.10}"', '"[1e2,""1""]"']),
    ]


def test_landing_preserves_numeric_values_regardless_of_other_fields(
    spark, at, answers
):
    ingest.land_responses(spark, answers.select(*DOCUMENT_KEY), [answers], at("raw"))
    landed = tables.raw_documents_table(spark, at("raw")).read().collect()
    assert {
        row.doc_id: [(obs.date, obs.temp) for obs in row.observations] for row in landed
    } == {
        row.response_id: [
            ("20250330", obs["temp"] if type(obs.get("temp")) in (int, float) else None)
            for obs in json.loads(row.body)["observations"]
        ]
        for row in answers.collect()
        if expected_verdict(row.body) == "ok"
    }


def test_enrich_body_only_sets_dates_and_extra_fields(answers):
    valid_df = documents.with_verdict(answers).where(documents.is_accepted())
    enriched_col = enrich_body(F.col("body"), F.lit("D"), {"id": F.lit(7)})
    for body, enriched_body in valid_df.select("body", enriched_col).collect():
        document = json.loads(body)
        expected_readings = [
            reading | {"date": "D"} for reading in document["observations"]
        ]
        actual = json.loads(enriched_body, object_pairs_hook=unique_fields)
        assert actual == document | {"id": 7, "observations": expected_readings}
