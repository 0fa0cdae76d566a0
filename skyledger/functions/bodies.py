"""Inspect and edit the provider's JSON response bodies without requiring a schema for readings.

A valid body is an object whose `observations` is a non-empty array of objects. All functions except
`is_single_json_value`, `count_valid_readings` and `judge_body` expect a valid body.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.arrays import let
from skyledger.functions.cells import is_blank, quote_cell, strip
from skyledger.schemas import JSON_READINGS

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_MAP_TYPE = "map<string, string>"

# Each pattern resumes at the end of its previous match. Group 1 captures the text before the target.
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_STRING = f'"{_REST_OF_STRING}'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+)'
# Matches the next string value, skipping field names. Group 2 is the text after its opening quote.
_NEXT_STRING_VALUE = f'{_UP_TO_STRING_VALUE}"({_REST_OF_STRING})'
# Group 2 is the next number that a parser might reformat, i.e. anything but a plain integer.
_NEXT_FRACTION = (
    rf'\G((?:[^"0-9-]++|{_STRING}|(?!-0)-?[0-9]++(?![.eE]))*+)([0-9-][0-9.eE+-]*+)'
)
# Matches the next value tagged by `_marked`: a number in group 2, or a string in groups 3 and 4.
_NEXT_TAGGED_VALUE = f'{_UP_TO_STRING_VALUE}(?:"#([^"]*+)"|(")s({_REST_OF_STRING}))'

# These two patterns are much cheaper because they do not track string boundaries.
_FLAT_FIRST_READING = r'"observations"\s*+:\s*+\[\s*+\{[^\[{}]*+\}'
_NUMBER_AFTER_NAME = r'"\s*:\s*([0-9-][0-9.eE+-]*)'


def _marked(json_text: Column) -> Column:
    """Add type tags: prefix string values with `s`, and quote non-integers with a `#` prefix.

    Spark can then parse the JSON values as strings without reformatting numbers such as 1.10 or
    1e2, and a string cannot be mistaken for the array or number that it contains.
    """
    with_tagged_strings = F.regexp_replace(json_text, _NEXT_STRING_VALUE, '$1"s$2')
    return F.regexp_replace(with_tagged_strings, _NEXT_FRACTION, '$1"#$2"')


def _strip_type_tags(json_text: Column) -> Column:
    return F.regexp_replace(json_text, _NEXT_TAGGED_VALUE, "$1$2$3$4")


def _has_type_tag(value: Column) -> Column:
    return value.startswith("s") | value.startswith("#")


def _parse_observations(body: Column, element_type: str) -> Column:
    return F.from_json(
        body, f"observations array<{element_type}>", STRICT_JSON_OPTIONS
    )["observations"]


def _parse_single_value(
    body: Column, value_type: str, get_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse the body into a one-element array, or null unless it is one UTF-8 value of that type.

    Spark stops parsing after the first value and ignores trailing content. To detect that, the
    body is wrapped in an array and followed by a sentinel (`seal`) holding its hash. The sentinel
    is parsed as the second element only if there is no trailing content.
    """
    sentinel = F.when(F.is_valid_utf8(body), F.xxhash64(body).cast("string"))
    wrapped = F.concat(
        F.lit('{"items":['), body, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (
            get_sentinel(F.get(parsed["items"], 1)) == sentinel
        )
        return F.when(is_valid, F.slice(parsed["items"], 1, 1))

    return let(
        F.from_json(wrapped, f"items array<{value_type}>, corrupt string", options),
        extract_if_valid,
    )


def is_single_json_value(body: Column) -> Column:
    """Check whether arbitrary text is exactly one well-formed JSON value in valid UTF-8."""
    return _parse_single_value(
        body, "string", lambda item: F.get_json_object(item, "$.seal")
    ).isNotNull()


def count_valid_readings(body: Column) -> Column:
    """Count the readings in a body, or return null if it is invalid. Parses the body once."""
    schema = "struct<observations: array<struct<>>, seal: string>"
    readings = _parse_single_value(body, schema, lambda item: item["seal"])[0][
        "observations"
    ]
    return let(
        readings,
        lambda items: F.when(
            (F.array_size(items) > 0) & F.forall(items, F.isnotnull),
            F.array_size(items),
        ),
    )


def judge_body(body: Column) -> Column:
    """Validate a body, returning a struct of `verdict` and, if it has a readings array, `n_elements`.

    The verdict is the first match among empty, malformed, not_object, no_list, empty_list,
    bad_element and ok. Only invalid bodies are parsed more than once.
    """

    def build_verdict(name: str, n_elements: Column | None = None) -> Column:
        return F.struct(
            F.lit(name).alias("verdict"),
            F.lit(n_elements).cast("int").alias("n_elements"),
        )

    def classify_invalid_array(length: Column) -> Column:
        return (
            F.when(length.isNull(), build_verdict("no_list"))
            .when(length == 0, build_verdict("empty_list", length))
            .otherwise(build_verdict("bad_element", length))
        )

    return let(
        count_valid_readings(body),
        lambda n_valid: F.when(n_valid.isNotNull(), build_verdict("ok", n_valid))
        .when(is_blank(body), build_verdict("empty"))
        .when(~is_single_json_value(body), build_verdict("malformed"))
        .when(~strip(body).startswith("{"), build_verdict("not_object"))
        .otherwise(
            let(
                F.array_size(_parse_observations(body, "string")),
                classify_invalid_array,
            )
        ),
    )


def readings_with_blank_strings(body: Column) -> Column:
    """Parse each reading into a map of field name to JSON text, with all string values emptied.

    This prevents a string from being mistaken for the number or array that it contains.
    """
    return _parse_observations(
        F.regexp_replace(body, _NEXT_STRING_VALUE, '$1""'), _STRING_MAP_TYPE
    )


def json_value_type(text: Column) -> Column:
    """Infer the type of a value from `readings_with_blank_strings`. 10.0 is a whole number."""
    return (
        F.when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("["), "list")
        .when(text.startswith("{"), "object")
        .when(text.contains(".") & (text.try_cast("double") % 1 != 0), "fraction")
        .otherwise("whole")
    )


def _flat_readings_as_text(body: Column) -> Column:
    """Fast path of `readings_as_text` for flat readings, which need no type tags; otherwise null.

    Numbers are quoted so that the parser preserves their formatting. If a string contains text
    like `":1`, the inserted quote terminates it just before the number. The JSON is then
    malformed, which also returns null.
    """
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    with_quoted_numbers = F.regexp_replace(body, _NUMBER_AFTER_NAME, '":"$1"')
    parsed = F.from_json(
        with_quoted_numbers,
        f"observations array<{_STRING_MAP_TYPE}>, corrupt string",
        options,
    )

    def has_brackets(reading: Column) -> Column:
        joined_values = F.array_join(F.map_values(reading), "")
        return let(joined_values, lambda text: text.contains("{") | text.contains("["))

    def extract_if_flat(result: Column) -> Column:
        readings = result["observations"]
        return F.when(
            result["corrupt"].isNull() & ~F.exists(readings, has_brackets), readings
        )

    # Check the first reading up front to avoid a wasted parse on feeds with nested readings.
    return F.when(body.rlike(_FLAT_FIRST_READING), let(parsed, extract_if_flat))


def readings_as_text(body: Column) -> Column:
    """Parse each reading into a map of field name to string, preserving field order.

    Strings are decoded. Other values keep their formatting at any depth, apart from whitespace.
    """

    def untag_value(_: Column, value: Column) -> Column:
        is_nested = value.startswith("{") | value.startswith("[")
        scalar = F.when(_has_type_tag(value), F.substr(value, F.lit(2)))
        return scalar.when(is_nested, _strip_type_tags(value)).otherwise(value)

    readings = _parse_observations(_marked(body), _STRING_MAP_TYPE)
    nested_fallback = F.transform(
        readings, lambda reading: F.transform_values(reading, untag_value)
    )
    return F.coalesce(_flat_readings_as_text(body), nested_fallback)


def _strip_brackets(json_text: Column) -> Column:
    """Strip the outer brackets of a compact JSON array or object. An empty object returns null."""
    return let(
        json_text,
        lambda text: F.when(text != "{}", text.substr(F.lit(2), F.length(text) - 2)),
    )


def _build_json_object(*members: Column) -> Column:
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def _object_members(tagged_object: Column, excluded_keys: list[str]) -> Column:
    """Return an object's `"name":value` members, minus `excluded_keys`. The last duplicate wins."""

    def to_json_string(text: Column) -> Column:
        is_plain = text.rlike(r'\A[^"\\\x00-\x1f]*+\z')
        return F.when(is_plain, quote_cell(text)).otherwise(
            _strip_brackets(F.to_json(F.array(text)))
        )

    def serialize_entry(entry: Column) -> Column:
        value = entry["value"]
        serialized = F.coalesce(
            F.when(_has_type_tag(value), to_json_string(value)), value, F.lit("null")
        )
        return F.concat_ws(":", to_json_string(entry["key"]), serialized)

    def serialize_unique_entries(fields: Column) -> Column:
        def should_keep(entry: Column, index: Column) -> Column:
            later_keys = F.slice(F.map_keys(fields), index + 2, F.size(fields))
            return ~entry["key"].isin(excluded_keys) & ~F.array_contains(
                later_keys, entry["key"]
            )

        return F.transform(
            F.filter(F.map_entries(fields), should_keep), serialize_entry
        )

    return let(
        F.from_json(tagged_object, _STRING_MAP_TYPE, STRICT_JSON_OPTIONS),
        serialize_unique_entries,
    )


def _has_duplicates(names: Column) -> Column:
    return F.array_size(F.array_distinct(names)) < F.array_size(names)


def deduplicate_json_keys(json_object: Column) -> Column:
    """Deduplicate the top-level keys of a JSON object, keeping the last occurrence of each."""
    has_duplicate_keys = let(F.json_object_keys(json_object), _has_duplicates)
    deduplicated = _strip_type_tags(
        _build_json_object(_object_members(_marked(json_object), []))
    )
    return F.when(has_duplicate_keys, deduplicated).otherwise(json_object)


def parse_typed_readings(body: Column) -> Column:
    """Parse each reading with the declared schema. Non-numbers in numeric fields become null."""

    def parse(reading: Column) -> Column:
        return F.from_json(
            deduplicate_json_keys(reading),
            JSON_READINGS.elementType,
            STRICT_JSON_OPTIONS,
        )

    return F.transform(_parse_observations(body, "string"), parse)


def enrich_body(
    body: Column, date_str: Column, extra_fields: dict[str, Column]
) -> Column:
    """Set `date` on every reading, add top-level `extra_fields`, and return single-line JSON.

    All other values keep their formatting. For duplicate keys, the last occurrence is kept.
    """
    date_member = F.concat(F.lit('"date":"s'), date_str, F.lit('"'))

    def set_reading_date(reading: Column) -> Column:
        has_conflict = let(
            F.array_append(F.json_object_keys(reading), "date"), _has_duplicates
        )
        members = F.when(has_conflict, _object_members(reading, ["date"])).otherwise(
            F.array(_strip_brackets(reading))
        )
        return _build_json_object(members, date_member)

    def build_body_members(tagged_body: Column) -> Column:
        readings = F.array_join(
            F.transform(_parse_observations(tagged_body, "string"), set_reading_date),
            ",",
        )
        observations_member = F.concat(F.lit('"observations":['), readings, F.lit("]"))
        return F.concat_ws(
            ",",
            _object_members(tagged_body, [*extra_fields, "observations"]),
            observations_member,
        )

    extra_json = F.to_json(
        F.struct(*[value.alias(name) for name, value in extra_fields.items()])
    )
    return _build_json_object(
        _strip_brackets(extra_json),
        _strip_type_tags(let(_marked(body), build_body_members)),
    )
