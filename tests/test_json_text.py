"""Test the JSON functions against Python's parser using synthetic valid and malformed input."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from platelot.functions.json_text import (
    extract_array_objects,
    infer_field_types,
    is_json,
    extract_object_fields,
)
from tests.support import make_df

INVALID = object()
FIELD_NAMES = ["a", "b"]
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}

VALID_JSON_TEXTS = [
    "{}",
    ' \n{"a" : "x", "A": "upper", "b": null}\t',
    '{"a": 1, "a": "last", "b": 2, "b": null}',
    '{"a": 1.50, "b": 9007199254740993.000000001, "c": -1E+400}',
    '{"a": 1e400, "b": 12.49999999999999999999}',
    '{"a": {"b": [1.10, "2.20", {"a": 1, "a": 2}]}, "b": true}',
    '{"a": "say \\"x\\": 1.5, \\\\", "b": "\\u00e9\\n\\ud83c\\udf5c", "": ""}',
    '{"a": "12.5", "b": "[not an array", "_seal": "0"}',
    "[]",
    '[{"a": 0.10}, 5, null, "text", [{"a": 1}], {}, true]',
    '["{\\"a\\": 1}", "\\u007B}", {"a": "{"}]',
    '"{}"',
    "5",
    "null",
]
MALFORMED_JSON_TEXTS = [
    None,
    "",
    " ",
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}] x',
    '{"a": 1},{"_seal": 0}]',
    '{}],"sealed":[{},{"a": 1}',
    '{"a": "cut off\n}',
    '{"a": {"b": [{"a": 2,}, "b": true}',
    "[1],[2]",
    '{"a": NaN}',
    '{"c": -Infinity}',
    '{"a": 01.5}',
    '{1.5: "a"}',
    '{"c": "raw\ttab"}',
    '{"a": 1 /* note */}',
    '\ufeff{"a": 1}',
    '[{"a": 1}, {"a"',
]


def generate_mutated_json(count):
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(VALID_JSON_TEXTS)
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", *'{}[]",:.\\ 01e-'])
            + text[pos + rng.randrange(3) :]
        )
        # Skip unpaired surrogates: they are invalid Unicode and have no well-defined decoding.
        if "\\ud83c\\udf5c" in text or "\\ud" not in text:
            yield text


def reference_parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


@pytest.fixture(scope="module")
def results(spark):
    input_df = make_df(
        spark,
        "text string",
        zip([*VALID_JSON_TEXTS, *MALFORMED_JSON_TEXTS, *generate_mutated_json(3000)]),
    )
    text = col("text")
    result_df = input_df.select(
        text,
        is_json(text).alias("valid"),
        extract_object_fields(text, FIELD_NAMES).alias("fields"),
        extract_array_objects(text).alias("objects"),
        infer_field_types(text).alias("types"),
    )
    return [(reference_parse(row.text), row) for row in result_df.collect()]


def test_is_json_requires_single_strictly_valid_value(results):
    assert all(reference_parse(text) is INVALID for text in MALFORMED_JSON_TEXTS)
    for value, row in results:
        assert row.valid == (value is not INVALID), row.text


def test_extract_object_fields_returns_strings_or_lossless_json(results):
    for value, row in results:
        assert (row.fields is not None) == isinstance(value, dict), row.text
        for name, actual in zip(FIELD_NAMES, row.fields or []):
            expected = value.get(name)
            is_null_or_string = expected is None or isinstance(expected, str)
            assert (
                actual if is_null_or_string else reference_parse(actual)
            ) == expected, row.text


def test_extract_object_fields_preserves_numeric_literals(results):
    assert ["1.50", "9007199254740993.000000001"] in [row.fields for _, row in results]


def test_extract_array_objects_nulls_non_object_elements(results):
    for value, row in results:
        assert (row.objects is not None) == isinstance(value, list), row.text
        if row.objects is not None:
            expected = [
                element if isinstance(element, dict) else None for element in value
            ]
            assert [
                actual and reference_parse(actual) for actual in row.objects
            ] == expected, row.text


def test_infer_field_types_covers_top_level_fields(results):
    for value, row in results:
        assert (row.types is not None) == isinstance(value, dict), row.text
        if row.types is not None:
            expected = [
                (name, TYPE_NAMES.get(type(v), "number")) for name, v in value.items()
            ]
            assert sorted(map(tuple, row.types)) == sorted(expected), row.text


def test_large_payloads_are_fully_parsed(spark):
    records = [{"a": '\\"' * 100_000}] + [{"a": n, "b": "x" * 500} for n in range(5000)]
    body = json.dumps([*records, "{", {"a": 0.5}])
    complete, truncated = (
        make_df(spark, "text string", [(body,), (body[:150_000],)])
        .select(extract_array_objects(col("text")))
        .collect()
    )
    assert [actual and json.loads(actual) for actual in complete[0]] == [
        *records,
        None,
        {"a": 0.5},
    ]
    assert truncated[0] is None
