"""Distinct rows must never be treated as duplicates, even with adversarial string values."""

import hashlib
import json

from pyspark.sql.functions import lit

from platelot.functions.json_text import extract_array_objects, extract_object_fields
from platelot.operators.rows import deduplicate_by_digest
from platelot.queries import quality, tables
from platelot.session import map_concurrently
from tests.odd_tables import write_tables
from tests.support import (
    make_df,
    make_inspection,
    make_lot,
    make_message,
    collect_tuples,
)

# Two strings crafted for this test to produce an xxhash64 collision with any seed.
FILLER = "x" * 24
HASH_COLLISION_TEXTS = [
    f"00000009{FILLER}v0M0jM00{FILLER}",
    f"0000D0r0{FILLER}0G0900Ok{FILLER}",
]
ROWS = [make_inspection(violation_description=text) for text in HASH_COLLISION_TEXTS]


def test_deduplication_keeps_distinct_rows_with_colliding_hashes(spark, tmp_path):
    data_dir = write_tables(tmp_path, inspections=ROWS * 2, tax_lots=[make_lot()])
    queries = [tables.clean_inspections, tables.analysis_data, quality.table_summary]
    queries += [quality.cleaning_funnel, quality.join_coverage]
    cleaned, analysis, summary, funnel, coverage = map_concurrently(
        spark, lambda query: query(spark, data_dir).collect(), queries
    )
    assert len(cleaned) == len(analysis) == dict(summary)["inspections"] == 2
    assert ("inspections", "repeated", 2) in funnel and (
        "inspections",
        "kept",
        2,
    ) in funnel
    assert [row.num_rows for row in coverage] == [2]


def test_merge_inserts_new_row_despite_hash_collision(spark, tmp_path):
    new_messages = [make_message(0, ROWS[1])]
    data_dir = write_tables(
        tmp_path, inspections=ROWS[:1], inspection_messages=new_messages
    )
    assert collect_tuples(tables.merge_new_inspections(spark, data_dir), "origin") == [
        ("new",),
        ("stored",),
    ]
    assert collect_tuples(
        tables.refresh_monthly_trends(spark, data_dir), "rows_added"
    ) == [(1,)]


def test_deduplication_handles_embedded_delimiters_and_signed_zeros(spark):
    texts = [None, "", ",", "a,", ",a", "a", "null"]
    rows = [(a, b, x) for a in texts for b in texts for x in (0.0, -0.0, None)]
    df = make_df(spark, "a string, b string, x double", rows)
    assert (
        deduplicate_by_digest(df).count()
        == df.distinct().count()
        == 2 * len(texts) ** 2
    )


def test_json_extraction_preserves_strings_resembling_number_markers(spark):
    for marker in ("~bare-number-5f1c9e~", hashlib.sha256(b"").hexdigest()):
        record = f'{{"dba": "{marker}1.5", "x": 2.50}}'
        fields, [element] = (
            spark.range(1)
            .select(
                extract_object_fields(lit(record), ["dba", "x"]),
                extract_array_objects(lit(f"[{record}]")),
            )
            .first()
        )
        assert fields == [f"{marker}1.5", "2.50"] and json.loads(element) == json.loads(
            record
        )
