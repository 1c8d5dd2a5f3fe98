"""Test paginated feeds. Inline response bodies are synthetic, some intentionally malformed."""

import json
import random
from io import BytesIO

import pyarrow.parquet as pq
import pytest
from platelot.queries import feeds
from platelot.schemas import RESPONSE_SCHEMA
from tests.support import SENT_AT, make_df, sample_folder, collect_tuples

PULLS = [
    (1, 0, '{"error": "slow down"}'),
    (1, 0, '[{"n": 0}, 7, {"n": 2}]'),
    (1, 0, '[{"n": "a later answer"}]'),
    (1, 1, '[{"n": "never asked for"}]'),
    (1, 3, '[{"n": 3}, {"n": 4}]'),
    (1, 5, "[]"),
    (1, 6, '[{"n": "past the end"}]'),
    (2, 0, '[{"n": 0}]'),
    (2, 1, '[{"n": "cut o'),
    (2, 2, '[{"n": "past a gap"}]'),
    (3, 0, None),
]


@pytest.fixture
def responses(spark):
    rows = [
        (fetch_id, pull_id, offset, SENT_AT, body)
        for fetch_id, (pull_id, offset, body) in enumerate(PULLS)
    ]
    return make_df(spark, RESPONSE_SCHEMA, rows)


def collect_record_numbers(records_df):
    rows = collect_tuples(records_df, "pull_id", "record_offset", "record_json")
    return [
        (pull_id, offset, json.loads(record_json)["n"])
        for pull_id, offset, record_json in rows
    ]


def sample_pages(table):
    """Yield a sample table's valid pages in ``fetch_id`` order, with their parsed elements."""
    responses = pq.read_table(f"{sample_folder('sf0.01')}/{table}.parquet").sort_by(
        "fetch_id"
    )
    for response in responses.to_pylist():
        try:
            elements = json.loads(response["body"] or "")
        except ValueError:
            continue
        if isinstance(elements, list):
            yield response | {"elements": elements}


def test_read_paged_feed_matches_sequential_pagination(spark):
    pages = {}
    for page in sample_pages("inspection_pages"):
        pages.setdefault((page["pull_id"], page["page_offset"]), page)
    expected = []
    for pull_id in sorted({pull_id for pull_id, _ in pages}):
        offset = 0
        while (page := pages.get((pull_id, offset))) and page["elements"]:
            for element in page["elements"]:
                if isinstance(element, dict):
                    camis = (
                        None if element.get("camis") is None else str(element["camis"])
                    )
                    expected.append((pull_id, offset, page["fetch_id"], camis, element))
                offset += 1
    actual = collect_tuples(feeds.read_paged_feed(spark, sample_folder("sf0.01")))
    assert [(*row[:-1], json.loads(row[-1])) for row in actual] == expected


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (feeds.publish_inspection_feed, "inspection_pages"),
        (feeds.publish_lot_feed, "lot_pages"),
    ],
)
def test_every_record_of_every_page_is_published(spark, query, table):
    def get_message_key(record):
        return None if table == "lot_pages" else str(record.get("camis") or "")

    expected = [
        (page["fetch_id"], position, get_message_key(element), element)
        for page in sample_pages(table)
        for position, element in enumerate(page["elements"])
        if isinstance(element, dict)
    ]
    actual = collect_tuples(query(spark, sample_folder("sf0.01")))
    assert [(*row[:-1], json.loads(row[-1])) for row in actual] == expected


def make_fake_feed(num_records, max_page_size=None, fail_from_offset=None):
    """Return a page fetcher for ``num_records`` records, with optional page cap and failure offset."""

    def get_page(offset, limit):
        if fail_from_offset is not None and offset >= fail_from_offset:
            raise OSError("service unavailable")
        end_offset = min(num_records, offset + min(limit, max_page_size or limit))
        return json.dumps([{"n": n} for n in range(offset, end_offset)])

    return get_page


def test_relay_feeds_to_topics_matches_sequential_pagination(spark):
    expected = {}
    for feed, table in (("inspections", "inspection_pages"), ("lots", "lot_pages")):
        elements_by_page = {}
        for page in sample_pages(table):
            elements_by_page.setdefault(
                (page["pull_id"], page["page_offset"]), page["elements"]
            )
        for pull_id in {pull_id for pull_id, _ in elements_by_page}:
            offset, page_no = 0, 1
            while elements := elements_by_page.get((pull_id, offset)):
                for record_offset, record in enumerate(elements, offset):
                    if isinstance(record, dict):
                        key = (
                            str(record.get("camis") or "")
                            if feed == "inspections"
                            else None
                        )
                        expected[feed, pull_id, record_offset] = page_no, key, record
                offset = offset + len(elements)
                page_no = page_no + 1
    published = feeds.relay_feeds_to_topics(spark, sample_folder("sf0.01")).collect()
    assert len(published) == len(expected)
    assert {
        row[:3]: (*row[3:5], json.loads(row.msg_value)) for row in published
    } == expected
