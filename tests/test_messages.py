"""Test message encoding and decoding. Payloads are synthetic, some intentionally malformed."""

from datetime import date

import pytest
from pyspark.sql.functions import coalesce, col, lit

from platelot.queries.snapshot import Snapshot
from platelot.schemas import INSPECTION_FEED, LOT_FEED, MESSAGE_SCHEMA
from platelot.sources.messages import (
    select_accepted_rows,
    decode,
    encode,
    profile_message_fields,
    select_rejected_messages,
)
from platelot.sources.topics import KafkaTopic, from_kafka_records
from tests.support import SENT_AT, make_df, messages, sample_folder, collect_tuples


def test_decode_validates_each_message_independently(spark):
    cases = [
        ({"camis": "1", "score": "12"}, None, None),
        ("{}", None, None),
        ({"score": None, "Score": "n/a", "nested": {"score": "n/a"}}, None, None),
        (None, "invalid_json", None),
        (b"", "invalid_json", None),
        (b'{"note": "caf\xe9"}', "invalid_json", None),
        ('{"camis": "1"} x', "invalid_json", None),
        ('[{"camis": "1"}]', "not_object", None),
        ("null", "not_object", None),
        ('"{}"', "not_object", None),
        ({"score": ""}, "bad_field", "score"),
        ({"score": True}, "bad_field", "score"),
        ({"bbl": [1]}, "bad_field", "bbl"),
        (
            {"bbl": "none", "score": "n/a", "grade_date": "2024-02-30"},
            "bad_field",
            "score",
        ),
    ]
    decoded_df = decode(
        messages(spark, [payload for payload, *_ in cases]), INSPECTION_FEED
    )
    expected = [
        (offset, *error_details) for offset, (_, *error_details) in enumerate(cases)
    ]
    assert collect_tuples(decoded_df, "msg_offset", "reason", "bad_field") == expected
    assert select_accepted_rows(decoded_df, INSPECTION_FEED).count() == 3
    rejected = collect_tuples(
        select_rejected_messages(decoded_df), "msg_offset", "msg_value"
    )
    assert (5, b'{"note": "caf\xe9"}') in rejected


def test_decode_casts_values_without_cleaning(spark):
    payload = (
        '{"camis": 60001234, "dba": " Caf\\u00e9 ", "boro": ["a", 1], "zipcode": "00100",'
        ' "inspection_date": "2024-01-15T00:00:00.000", "score": -2.5, "bbl": "4.00001001E+9"}'
    )
    columns = [
        "camis",
        "dba",
        "boro",
        "zipcode",
        "inspection_date",
        "score",
        "grade",
        "bbl",
    ]
    assert collect_tuples(
        decode(messages(spark, [payload]), INSPECTION_FEED), *columns
    ) == [
        (
            "60001234",
            " Café ",
            '["a",1]',
            "00100",
            date(2024, 1, 15),
            -3,
            None,
            4000010010,
        )
    ]


@pytest.mark.parametrize(
    "feed", [INSPECTION_FEED, LOT_FEED], ids=lambda feed: feed.name
)
def test_encode_decode_round_trip(spark, feed):
    inspections_df, lots_df = Snapshot(spark, sample_folder("sf0.001")).landed()
    input_df = inspections_df if feed is INSPECTION_FEED else lots_df
    decoded_df = decode(encode(input_df, feed), feed)
    assert collect_tuples(decoded_df, *input_df.columns) == collect_tuples(input_df)
    expected_key = coalesce("camis", lit("")) if feed.key_field else lit(None)
    assert decoded_df.where(
        ~col("msg_key").cast("string").eqNullSafe(expected_key)
    ).isEmpty()


def test_filtering_does_not_reparse_json(spark):
    def count_json_parses(df):
        return df._jdf.queryExecution().optimizedPlan().toJSON().count("JsonToStructs")

    decoded_df = decode(
        Snapshot(spark, sample_folder("sf0.001")).messages(LOT_FEED), LOT_FEED
    )
    assert (
        0
        < count_json_parses(select_accepted_rows(decoded_df, LOT_FEED).where("bbl > 0"))
        <= count_json_parses(decoded_df)
    )


def test_field_profile_includes_objects_that_fail_casting(spark):
    payloads = [
        '{"bbl": "1", "bbl": 1}',
        '{"bbl": "x", "BBL": {"a": 1}}',
        '{"bbl": 2.5}',
        "[]",
    ]
    assert collect_tuples(
        profile_message_fields(messages(spark, payloads), LOT_FEED)
    ) == [
        ("BBL", "object", 1, 1, False),
        ("bbl", "number", 2, 0, True),
        ("bbl", "string", 1, 1, True),
    ]


def test_kafka_records_get_unique_offsets_in_partition_order(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records = [(b"k", b"%d:%d" % (p, o), p, o, SENT_AT) for o in (0, 1) for p in (0, 1)]
    messages_df = from_kafka_records(make_df(spark, schema, records))
    assert messages_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in MESSAGE_SCHEMA
    ]
    assert len(dict(collect_tuples(messages_df, "msg_offset", "msg_value"))) == 4
    assert [row[3] for row in collect_tuples(messages_df)] == [
        b"0:0",
        b"1:0",
        b"0:1",
        b"1:1",
    ]


def test_kafka_read_options_set_earliest_offset_and_batch_size():
    assert KafkaTopic("broker.example:9092", "lots").read_options(batch_size=500) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "lots",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
