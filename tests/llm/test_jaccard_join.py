import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from platelot.llm.cells import SimilarityConfig, assign_cells
from platelot.llm.count_tree import CountTree
from platelot.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from platelot.llm.words import shingle_hashes, shingle_numbers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_near_duplicate_pairs,
    random_text,
    shingle_set,
)
from tests.support import make_df, settings, stages_run, collect_tuples


def make_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Mix near-duplicates around the threshold, a chain, truncations, boilerplate and edge cases."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "two words",
        "TWO\twords",
        "Élan vital",
        "élan vital",
        None,
        "",
    ]
    for size, num_variants in ((12, 10), (60, 50), (200, 20), (700, 6)):
        base = random_text(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randrange(size // 20 + 2))
            for _ in range(num_variants)
        ]
    chain = random_text(rng, 300).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 10)]
    for prefix_length in (304, 303):
        full_text = random_text(rng, 404)
        texts += [full_text, " ".join(full_text.split()[:prefix_length])]
    boilerplate = random_text(rng, 40)
    texts += [
        f"{random_text(rng, num_words)} {boilerplate}" for num_words in range(1, 30)
    ]
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(texts, width=5, percent=75) -> list[tuple]:
    sets = [shingle_set(text, width) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    )
    return [edge for edge in overlaps if edge[2] and 100 * edge[2] >= percent * edge[3]]


def brute_force_clusters(texts) -> list[tuple]:
    labels = list(range(len(texts)))
    for a, b, *_ in brute_force_similar_pairs(texts):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [(n, len(shingle_set(text)), labels[n]) for n, text in enumerate(texts)]


@pytest.mark.parametrize("shingles", [shingle_hashes, shingle_numbers])
def test_distinct_shingle_counts_match_reference(shingles):
    texts = [
        (text or "").encode().lower().decode() for text in make_near_duplicate_corpus(0)
    ]
    actual = shingles(pa.array(texts), 5).distinct()
    assert actual.sizes.tolist() == [len(shingle_set(text)) for text in texts]
    assert len(set(actual.values)) == len(set().union(*map(shingle_set, texts)))


def test_count_tree_prunes_most_pairs_without_false_negatives():
    texts = [
        (text or "x").encode().lower().decode()
        for text in make_near_duplicate_corpus(1) + make_near_duplicate_corpus(2)
    ]
    sets = shingle_numbers(pa.array(texts), 5).distinct()
    blocks = CountTree(sets, sets.sizes).candidates(75)
    candidates = [
        tuple(sorted(pair)) for block in blocks for pair in np.transpose(block).tolist()
    ]
    assert len(candidates) == len(set(candidates)) < 0.05 * len(texts) ** 2
    assert set(candidates) >= {edge[:2] for edge in brute_force_similar_pairs(texts)}


@pytest.mark.parametrize(
    ("sample", "slice_load"), [(10_000, 500_000), (0, 15_000), (40, 9_000)]
)
def test_clusters_match_brute_force_for_any_sample_size_and_slice_load(
    spark, sample, slice_load
):
    texts = make_near_duplicate_corpus(sample)
    config = SimilarityConfig(sample_documents=sample)
    clusters_df = cluster_near_duplicates(documents(spark, texts), config, slice_load)
    assert collect_tuples(clusters_df) == brute_force_clusters(texts)


def test_similar_pairs_match_brute_force(spark):
    texts = make_near_duplicate_corpus(3)
    config = SimilarityConfig(width=3, percent=60, sample_documents=30)
    pairs_df = find_similar_pairs(documents(spark, texts), config, slice_load=40_000)
    assert collect_tuples(pairs_df) == brute_force_similar_pairs(texts, 3, 60)


def test_shared_boilerplate_produces_no_cell_assignments(spark):
    rng = random.Random(4)
    boilerplate = random_text(rng, 60)
    docs_df = documents(
        spark, [f"{random_text(rng, 60)} {boilerplate}" for _ in range(200)]
    )
    sizes_df, assignments_df = assign_cells(
        docs_df.toDF("id", "text"), SimilarityConfig()
    )
    assert sizes_df.count() == 200 and assignments_df.isEmpty()


def test_assigns_cells_only_to_near_duplicates_when_phrases_recur_outside_sample(spark):
    rng = random.Random(6)
    phrases = [random_text(rng, 10) for _ in range(1500)]
    texts = [" ".join(rng.sample(phrases, 30)) for _ in range(200)]
    docs_df = documents(spark, [*texts, apply_random_edits(rng, texts[7], 2)])
    _, assignments_df = assign_cells(
        docs_df.toDF("id", "text"), SimilarityConfig(sample_documents=5)
    )
    assert {row.id for row in assignments_df.collect()} == {7, 200}


def test_shuffle_records_per_document_do_not_grow_with_corpus_size(spark):
    def count_shuffle_records_per_pair(num_pairs: int, num_partitions: int) -> float:
        docs_df = documents(
            spark, make_near_duplicate_pairs(random.Random(9), num_pairs)
        ).toDF("id", "text")
        conf = {"spark.sql.shuffle.partitions": str(num_partitions)}
        with settings(spark, conf), stages_run(spark) as stages:
            _, assignments_df = assign_cells(
                docs_df, SimilarityConfig(sample_documents=0)
            )
        assert collect_tuples(assignments_df, "id", "cell") == [
            (n, n - n % 2) for n in range(2 * num_pairs)
        ]
        return sum(stage.shuffleWriteRecords() for stage in stages) / num_pairs

    assert count_shuffle_records_per_pair(
        1000, num_partitions=10
    ) < 1.1 * count_shuffle_records_per_pair(200, num_partitions=2)


def test_clustering_handles_64_bit_ids_and_duplicate_rows(spark):
    texts = make_near_duplicate_corpus(7)
    rng = random.Random(7)
    ids = sorted(rng.randrange(-(2**63), 2**63) for _ in texts)
    rows = [*zip(ids, texts), *zip(ids[:40], texts)]
    rng.shuffle(rows)
    expected = [
        (ids[n], size, ids[label]) for n, size, label in brute_force_clusters(texts)
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    clusters_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(sample_documents=20)
    )
    assert collect_tuples(clusters_df) == sorted(expected + expected[:40])


def test_keeps_one_full_row_per_cluster(spark):
    text = random_text(random.Random(5), 50)
    schema = "doc_id long, text string, row int, id string"
    expected_rows = [
        (3, text, 1, "a"),
        (4, None, 2, None),
        (5, "", 3, "c"),
        (None, text, 4, "d"),
    ]
    duplicate_rows = [
        (3, text, 1, "a"),
        (7, f"{text} more", 5, "e"),
        (9, text.upper(), None, "f"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, schema, expected_rows + duplicate_rows)
    )
    assert collect_tuples(deduplicated_df) == collect_tuples(
        make_df(spark, schema, expected_rows)
    )


def test_texts_without_near_duplicates_are_not_shuffled(spark):
    rng = random.Random(8)
    texts = [rng.randbytes(10_000).hex() for _ in range(200)]
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), stages_run(spark) as stages:
        actual = collect_tuples(
            drop_near_duplicates(documents(spark, [*texts, texts[0].upper()]))
        )
    assert actual == list(enumerate(texts))
    assert sum(stage.shuffleWriteBytes() for stage in stages) < sum(map(len, texts)) / 4
