"""Strict, lossless JSON parsing built on ``from_json``.

This module works around three ``from_json`` behaviours that are unsafe for feed data:

* It ignores content after the first value and tolerates some syntax errors. The input is therefore
  parsed as an array element between two sentinels, and any parse error rejects it. The sentinel is
  a hash of the input, so both appear at the expected indexes only if it was exactly one value.
* It converts unquoted floats to doubles, which changes their digits. They are therefore parsed as
  strings prefixed with a marker that is removed afterwards. The marker is the input's SHA-256, so
  it cannot collide with the input's content.
* It does not distinguish a string from the JSON text of another type. Where the type matters, the
  input is parsed with its string values replaced by empty strings.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    encode,
    exists,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    sha2,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from platelot.schemas import TEXT, build_schema

Transform = Callable[[Column], Column]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_SENTINEL_FIELD = "_seal"

# Possessive quantifiers keep matching linear and avoid stack overflows on long inputs.
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_KEY_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_NEXT_FLOAT = rf'(?:"{_STRING_BODY}"|[^"\d-]++|-?\d++(?![.eE]))*+'
_UNQUOTED_FLOAT = rf"\G({_UP_TO_NEXT_FLOAT})({_NUMBER})(?=\s*+[,}}\]])"
# Matches a Java-formatted double, an infinity, or a nested array or object.
_MAY_HOLD_DOUBLE = r'\A(?:-?\d{1,7}\.(?:0|\d*[1-9])(?:E-?\d+)?\z|"-?Infinity|[\[{])'


def decode_utf8(payload: Column) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one strictly valid JSON value. False for null."""
    return _parse_strict(
        text, TEXT, "%s", lambda sentinel: sentinel, lambda _: lit(True)
    ).isNotNull()


def extract_object_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Extract top-level fields as a string array, or null if ``text`` is not a single JSON object.

    Field names are case-sensitive, and duplicate keys use the last value. Missing fields and JSON
    nulls become null. Other non-string values are returned as JSON text.
    """
    record_schema = build_schema(**dict.fromkeys([*field_names, _SENTINEL_FIELD], TEXT))

    def get_values(record: Column) -> Column:
        return when(record.isNotNull(), array(*(record[name] for name in field_names)))

    def parse_with_marker(marker: Column) -> Column:
        marked_values = _eval_once(
            from_json(_mark_floats(text, marker), record_schema), get_values
        )
        return F.transform(marked_values, lambda value: _remove_markers(value, marker))

    def restore_float_digits(values: Column) -> Column:
        # Marking floats costs as much as parsing, so only do it for the few records that need it.
        needs_reparse = exists(values, lambda value: value.rlike(_MAY_HOLD_DOUBLE))
        return when(
            needs_reparse, _eval_once(_make_marker(text), parse_with_marker)
        ).otherwise(values)

    sentinel_template = f'{{"{_SENTINEL_FIELD}":%s}}'
    values = _parse_strict(
        text,
        record_schema,
        sentinel_template,
        lambda record: record[_SENTINEL_FIELD],
        get_values,
    )
    return _eval_once(values, restore_float_digits)


def extract_array_objects(text: Column) -> Column:
    """Extract the elements of a JSON array, or null if ``text`` is not a single JSON array.

    Objects are returned as JSON text, and all other elements become null.
    """
    array_type = ArrayType(TEXT)

    def parse_with_marker(marker: Column) -> Column:
        def keep_if_object(element: Column, shape: Column) -> Column:
            return when(shape.startswith("{"), _remove_markers(element, marker))

        def extract_objects(elements: Column) -> Column:
            # Only a string starting with a (possibly escaped) brace can be mistaken for an object.
            is_ambiguous = text.contains('"{') | text.contains('"\\u007')
            shapes = when(
                is_ambiguous, from_json(_clear_string_values(text), array_type)
            ).otherwise(elements)
            return zip_with(elements, shapes, keep_if_object)

        def parse(marked_text: Column) -> Column:
            return _parse_strict(
                marked_text,
                array_type,
                "[%s]",
                lambda arr: get(arr, 0),
                extract_objects,
            )

        return _eval_once(_mark_floats(text, marker), parse)

    return _eval_once(_make_marker(text), parse_with_marker)


def infer_field_types(text: Column) -> Column:
    """Return an array of ``(field_name, json_type)``, or null if ``text`` is not a single object.

    Only top-level fields are included. Duplicate keys use the last value.
    """

    def describe_field(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return struct(entry["key"].alias("field_name"), json_type.alias("json_type"))

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )
        return when(size(array_distinct(keys)) < size(entries), deduplicated).otherwise(
            entries
        )

    fields = from_json(_clear_string_values(text), MapType(TEXT, TEXT))
    entries = _eval_once(reverse(map_entries(fields)), deduplicate_keys)
    return when(
        text.rlike(r"\A\s*\{") & is_json(text), F.transform(entries, describe_field)
    )


def encode_record(*columns: Column | str) -> Column:
    """Serialise the given columns as a UTF-8 JSON object, omitting null values."""
    return encode(to_json(struct(*columns)), "UTF-8")


def _parse_strict(
    text: Column,
    data_type: DataType,
    sentinel_template: str,
    get_sentinel: Transform,
    transform: Transform,
) -> Column:
    """Parse exactly one ``data_type`` value and apply ``transform``. Return null if invalid.

    ``sentinel_template`` wraps the sentinel in a JSON value of that type, and ``get_sentinel``
    extracts it from the parsed value.
    """
    sentinel = xxhash64(text).cast("string")
    prefix, suffix = sentinel_template.split("%s")
    sentinel_json = concat(lit(prefix), sentinel, lit(suffix))
    envelope = concat(
        lit('{"sealed":['), sentinel_json, lit(","), text, lit(","), sentinel_json
    )
    envelope_schema = build_schema(sealed=ArrayType(data_type), damage=TEXT)

    def unwrap(parsed: Column) -> Column:
        first, value, last = (get(parsed["sealed"], i) for i in range(3))
        is_valid = (
            parsed["damage"].isNull()
            & (get_sentinel(first) == sentinel)
            & (get_sentinel(last) == sentinel)
        )
        return when(is_valid, transform(value))

    return _eval_once(
        from_json(concat(envelope, lit("]}")), envelope_schema, _STRICT_JSON_OPTIONS),
        unwrap,
    )


def _make_marker(text: Column) -> Column:
    return sha2(text, 256)


def _mark_floats(text: Column, marker: Column) -> Column:
    return regexp_replace(text, lit(_UNQUOTED_FLOAT), format_string('$1"%s$2"', marker))


def _remove_markers(text: Column, marker: Column) -> Column:
    marker_pattern = format_string(rf'"%s({_NUMBER})"|\A%s', marker, marker)
    restored = regexp_replace(text, marker_pattern, lit("$1"))
    return when(text.contains(marker), restored).otherwise(text)


def _clear_string_values(text: Column) -> Column:
    return regexp_replace(text, _KEY_OR_STRING, "$1$2$3")


def _eval_once(value: Column, transform: Transform) -> Column:
    """Return ``transform(value)``, evaluating ``value`` once however often it is referenced."""
    return get(F.transform(array(value), transform), 0)
