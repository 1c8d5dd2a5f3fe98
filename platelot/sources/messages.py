"""Validation and decoding of topic messages, for both batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType

from platelot.functions.casts import convert
from platelot.functions.json_text import (
    encode_record,
    infer_field_types,
    is_json,
    extract_object_fields,
    decode_utf8,
)
from platelot.schemas import BYTES, QUARANTINE_SCHEMA, TEXT, Feed

INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"


def decode(
    messages: DataFrame, feed: Feed, extra_fields: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Add the feed's typed columns to every message, and a ``reason`` to rejected messages.

    A valid message is a single strict JSON object in UTF-8 whose typed fields are all missing,
    null or convertible. ``bad_field`` names the first field that fails conversion.
    ``extra_fields`` are parsed in the same pass but never cause a rejection.
    """
    field_types = {field.name: field.dataType for field in feed.schema} | dict(
        extra_fields or {}
    )
    bad_field = coalesce(*_conversion_failures(feed))
    parse_error = when(is_json(col("_text")), NOT_OBJECT).otherwise(INVALID_JSON)
    reason = when(col("_fields").isNull(), parse_error).when(
        bad_field.isNotNull(), BAD_FIELD
    )
    error_cols = [reason.alias("reason"), bad_field.alias("bad_field")]
    return _convert_fields(messages, field_types).select(
        *messages.columns, *field_types, *error_cols
    )


def repair_quarantined_messages(quarantine: DataFrame, feed: Feed) -> DataFrame:
    """Decode messages rejected only for conversion failures, setting the invalid values to null.

    Returns ``msg_offset``, the comma-separated ``blanked_fields``, and the feed's columns.
    """
    repairable = quarantine.where(col("reason") == BAD_FIELD)
    converted = _convert_fields(
        repairable, {field.name: field.dataType for field in feed.schema}
    )
    blanked_fields = concat_ws(",", *_conversion_failures(feed)).alias("blanked_fields")
    return converted.select("msg_offset", blanked_fields, *feed.schema.names)


def is_accepted() -> Column:
    """Return a predicate that is true for decoded messages that passed validation."""
    return col("reason").isNull()


def select_accepted_rows(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return ``msg_offset`` and the feed's columns for the accepted messages."""
    return decoded.where(is_accepted()).select("msg_offset", *feed.schema.names)


def select_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw rejected messages with their rejection reasons."""
    return decoded.where(~is_accepted()).select(*QUARANTINE_SCHEMA.names)


def drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the raw key and value of accepted messages to avoid storing or shuffling them."""
    return decoded.withColumns(
        {name: when(~is_accepted(), col(name)) for name in ("msg_key", "msg_value")}
    )


def message_key(key_col: Column | None) -> Column:
    """Return the UTF-8 message key: empty if the record has none, null for an unkeyed topic."""
    if key_col is None:
        return lit(None).cast(BYTES)
    return coalesce(key_col, lit("")).cast(BYTES)


def encode(df: DataFrame, feed: Feed) -> DataFrame:
    """Serialize the feed's columns to ``msg_key`` and ``msg_value``, keeping any other columns."""
    key = message_key(col(feed.key_field) if feed.key_field else None)
    encoded = df.withColumns(
        {"msg_key": key, "msg_value": encode_record(*feed.schema.names)}
    )
    return encoded.drop(*feed.schema.names)


def profile_message_fields(messages: DataFrame, feed: Feed) -> DataFrame:
    """Count messages by top-level field and JSON type to detect schema drift."""
    return (
        messages.withColumn("text", decode_utf8(col("msg_value")))
        .select("msg_offset", inline(infer_field_types(col("text"))))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("num_messages"), F.min("msg_offset").alias("first_offset")
        )
        .withColumn("is_column", col("field_name").isin(feed.schema.names))
    )


def _convert_fields(
    messages: DataFrame, field_types: Mapping[str, DataType]
) -> DataFrame:
    """Add the payload's ``_text`` and ``_fields``, plus each field's raw and converted values."""
    text, fields = col("_text"), col("_fields")
    raw_names = {
        name: f"_raw_{name}" for name in field_types if field_types[name] != TEXT
    }
    typed_struct = struct(
        *(
            convert(col(raw_names[name]), field_types[name]).alias(name)
            for name in raw_names
        )
    )
    # Predicate pushdown through a projection inlines its expressions, which would reparse each
    # message for every field in the filter. Generators (explode, inline) block that pushdown.
    return (
        messages.withColumn("_text", decode_utf8(col("msg_value")))
        .withColumn(
            "_fields", explode(array(extract_object_fields(text, list(field_types))))
        )
        .withColumns(
            {
                raw_names.get(name, name): get(fields, i)
                for i, name in enumerate(field_types)
            }
        )
        .select("*", inline(array(typed_struct)))
    )


def _conversion_failures(feed: Feed) -> list[Column]:
    """Return one expression per typed column, in order: its name if conversion failed, else null."""
    typed_names = (field.name for field in feed.schema if field.dataType != TEXT)
    return [
        when(col(f"_raw_{n}").isNotNull() & col(n).isNull(), n) for n in typed_names
    ]
