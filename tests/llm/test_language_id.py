import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from platelot.llm.corpus import Corpus
from platelot.llm.language_id import (
    SuffixAutomaton,
    fit_language_models,
    identify_languages,
)
from platelot.llm.queries import document_languages
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text
from tests.support import make_df, sample_folder, collect_tuples


def greedy_phrase_starts(data: bytes, reference: bytes) -> list[int]:
    starts = [0]
    for end in range(1, len(data)):
        if data[starts[-1] : end + 1] not in reference:
            starts.append(end)
    return starts


@pytest.mark.parametrize("seed", range(4))
def test_suffix_automaton_matches_naive_substring_search(seed):
    rng = random.Random(seed)
    reference = (random_text(rng, 200, "abcé") + "ab" * 37).encode()
    data = (
        "\n" + random_text(rng, 300, "abcdé") + "ab" * 900 + random_text(rng, 50, "ab")
    ).encode()
    starts = SuffixAutomaton.of(reference).phrase_starts(np.frombuffer(data, np.uint8))
    assert np.flatnonzero(starts).tolist() == greedy_phrase_starts(data, reference)


def test_identifies_language_of_held_out_documents(spark):
    folder = sample_folder("sf0.01")
    predictions_df = document_languages(spark, folder).join(
        Corpus(spark, folder).documents(), "doc_id"
    )
    held_out = predictions_df.where("held_out").collect()
    assert len(held_out) > 200 and all(0 <= row.score <= 1 for row in held_out)
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out)


def test_prediction_uses_full_text_without_bias_towards_small_references(spark):
    rng = random.Random(1)
    training_rows = [
        ("big", random_text(rng, 3000, "abcde")),
        ("tiny", "xyz zyx ab"),
        (None, "q"),
        ("n", "1"),
    ]
    models = fit_language_models(
        make_df(spark, "lang string, text string", training_rows * 2)
    )
    assert sorted(models) == ["big", "tiny"]
    texts = [
        random_text(rng, 30, "abcde"),
        "zyx xyz",
        "xyz " * 500 + random_text(rng, 5000, "abcde"),
    ]
    predictions_df = identify_languages(documents(spark, texts), models)
    assert collect_by_doc_id(predictions_df, "lang_pred") == ["big", "tiny", "big"]


def test_handles_edge_case_texts_ties_and_conflicting_columns(spark):
    identical_models = dict.fromkeys(["b", "a"], SuffixAutomaton.of(b"some words"))
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumn("score", lit("replaced"))
    has_letters = [any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS]
    expected = [
        (n, "a", 0.5) if flag else (n, "und", 0.0) for n, flag in enumerate(has_letters)
    ]
    assert (
        collect_tuples(
            identify_languages(docs_df, identical_models),
            "doc_id",
            "lang_pred",
            "score",
        )
        == expected
    )
    assert set(collect_by_doc_id(identify_languages(docs_df, {}), "lang_pred")) == {
        "und"
    }
