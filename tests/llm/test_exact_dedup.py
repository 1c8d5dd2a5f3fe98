import hashlib
import random

from pyspark.sql.functions import col

from platelot.llm.exact_dedup import (
    drop_exact_duplicates,
    fold_case_and_spacing,
    group_exact_duplicates,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import LARGE_DATA_SETTINGS, make_df, settings, collect_tuples

# Force runs of duplicate texts to span both range partitions and Arrow batches within a partition.
SMALL_BATCH_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7"
}
# Two distinct texts constructed to produce an xxhash64 collision.
FILLER = "x" * 24
HASH_COLLISION_TEXTS = [
    f"00000009{FILLER}v0M0jM00{FILLER}",
    f"0000D0r0{FILLER}0G0900Ok{FILLER}",
]


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(0)
    prefix = "the same thirty-two first bytes "
    prefixed_texts = [
        prefix + suffix for suffix in (*HASH_COLLISION_TEXTS, "a", "b", "A")
    ]
    texts = (
        EDGE_CASE_TEXTS * 2
        + ["hot"] * 120
        + rng.choices(prefixed_texts, k=60)
        + list(map(str, range(90)))
    )
    rng.shuffle(texts)
    expected = []
    for doc_id, text in enumerate(texts):
        matching_ids = [
            n for n, other in enumerate(texts) if (other or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (
                doc_id,
                max(matching_ids),
                len(matching_ids),
                doc_id == max(matching_ids),
                digest,
            )
        )
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert (
            collect_tuples(
                group_exact_duplicates(documents(spark, texts), keep="largest")
            )
            == expected
        )


def test_keeps_one_full_row_per_group_with_duplicates_nulls_and_conflicting_columns(
    spark,
):
    schema = "doc_id long, text string, place string, row int, `a.b` int"
    expected_rows = [
        (2, "A  b", "p", 1, 1),
        (None, "only", None, None, 2),
        (3, None, "q", 3, 3),
    ]
    duplicate_rows = [
        (5, " a\nB", "r", 4, 4),
        (None, "a b", "s", 5, 5),
        (4, "", "t", 6, 6),
    ]
    docs_df = make_df(spark, schema, (expected_rows + duplicate_rows) * 9)
    with settings(spark, SMALL_BATCH_SETTINGS):
        deduplicated_df = drop_exact_duplicates(
            docs_df, normalise=fold_case_and_spacing
        )
        assert deduplicated_df.columns == docs_df.columns
        assert collect_tuples(deduplicated_df) == collect_tuples(
            make_df(spark, schema, expected_rows)
        )


def test_invalid_utf8_is_compared_as_raw_bytes(spark):
    binary_df = make_df(
        spark, "doc_id long, text binary", enumerate([b"\xff", b"\xfe", b"\xff"])
    )
    groups_df = group_exact_duplicates(
        binary_df.withColumn("text", col("text").cast("string"))
    )
    assert collect_tuples(groups_df, "doc_id", "keep_id") == [(0, 0), (1, 1), (2, 0)]
