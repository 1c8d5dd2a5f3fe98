import random
import re

import pytest

from platelot.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    random_text,
    shingle_set,
)
from tests.support import make_df, collect_tuples

ITEM_SCHEMA = "item_id long, text string"


def brute_force_leaks(text, items, percent):
    def get_shingles(raw_text):
        return shingle_set(re.sub(r"[\W_]+", " ", (raw_text or "").lower()))

    doc_shingles = get_shingles(text)
    counts = (
        (n, len(get_shingles(item) & doc_shingles), len(get_shingles(item)))
        for n, item in items
    )
    return [
        (n, overlap / size)
        for n, overlap, size in counts
        if overlap and 100 * overlap >= percent * size
    ]


@pytest.mark.parametrize(
    "rule", [ContainmentConfig(), ContainmentConfig(percent=40, block_bytes=50_000)]
)
def test_leaks_match_brute_force(spark, rule):
    rng = random.Random(0)
    questions = [
        random_text(rng, size) for size in (5, 6, 9, 14, 25, 40, 70, 150, 600) * 3
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Yes, sir!",
        "he said yes sir to all of it",
        random_text(rng, 30_000),
    ]
    for question in questions:
        words = question.split()
        fragmented = (
            f"{' '.join(words[20:])} {random_text(rng, 300)} {' '.join(words[:20])}"
        )
        uppercased = ",\n".join(words).upper()
        truncated = " ".join(words[: len(words) // 2])
        for variant in (
            question,
            apply_random_edits(rng, question, 2),
            fragmented,
            uppercased,
            truncated,
        ):
            padding = (random_text(rng, rng.choice([0, 3, 900])) for _ in range(2))
            texts.append(f" {variant} ".join(padding))
    texts.append(f"{random_text(rng, 30_000)} {questions[0]}. {questions[3]}")
    items = list(enumerate([*questions, "yes sir", "", None, "?!"]))
    result_df = find_leaks(
        documents(spark, texts), make_df(spark, ITEM_SCHEMA, items + items[:2]), rule
    )
    leaks = [list(map(tuple, row)) for row in collect_by_doc_id(result_df, "leaks")]
    assert leaks == [brute_force_leaks(text, items, rule.percent) for text in texts]
    assert leaks[-1] == [(0, 1.0), (3, 1.0)]


def test_drop_contaminated_preserves_clean_rows(spark):
    item = "what is the capital of the moon"
    schema = "doc_id long, text string, leaks int, row int"
    clean_rows = [(1, "what is the capital", 7, 8), (None, None, None, None)] * 2
    docs_df = make_df(spark, schema, [*clean_rows, (2, f"Quiz: {item}?", 0, 0)])
    decontaminated_df = drop_contaminated(
        docs_df, make_df(spark, ITEM_SCHEMA, [(None, item)])
    )
    assert collect_tuples(decontaminated_df) == collect_tuples(
        make_df(spark, schema, clean_rows)
    )
    for empty_items in ([], [(1, None)]):
        assert collect_tuples(
            drop_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, empty_items))
        ) == collect_tuples(docs_df)
