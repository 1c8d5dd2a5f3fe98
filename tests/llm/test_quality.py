import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from platelot.llm.corpus import Corpus
from platelot.llm.quality import (
    drop_low_quality,
    fit_quality_rules,
    fit_lasso_logistic,
    score_quality,
)
from platelot.llm.queries import quality_scores
from platelot.llm.text_statistics import measure_texts
from platelot.llm.trees import (
    tree_to_column,
    fit_boosted_trees,
    predict,
    log_odds_to_probability,
    sigmoid,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text
from tests.support import collect_column, make_df, sample_folder

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_known_values():
    empty_stats, text_stats = measure_texts(
        pa.array(["", "Go go go 12!!\n\nGo go go 12!!"])
    ).to_pylist()
    assert set(empty_stats.values()) == {0.0}
    expected = {
        "words": 8,
        "mean_word_length": 2.5,
        "words_per_line": 4,
        "stutter_share": 2 / 8,
    }
    expected |= {
        "distinct_word_share": 3 / 8,
        "distinct_line_share": 0.5,
        "digit_share": 0.2,
    }
    expected |= {
        "upper_case_share": 0.1,
        "letterless_word_share": 0.25,
        "symbol_share": 0,
    }
    assert text_stats.items() >= expected.items()


def test_compiled_trees_match_numpy_predictions(spark):
    features = np.random.default_rng(0).random((2, 300))
    labels = ((features[0] > 0.3) & (features[1] < 0.6)).astype(float)
    trees = fit_boosted_trees(features, labels, rounds=8, depth=2, rate=0.5)
    expected = sigmoid(predict(trees, features))
    assert ((expected > 0.5) == labels).all()
    score = log_odds_to_probability(
        [tree_to_column(tree, [col("a"), col("b")]) for tree in trees]
    )
    scored_df = make_df(spark, "a double, b double", features.T.tolist()).withColumn(
        "score", score
    )
    assert collect_column(scored_df, "score") == pytest.approx(expected)


def test_lasso_converges_and_drops_noise_features():
    rng = np.random.default_rng(1)
    design_matrix = np.column_stack([np.ones(2000, bool), rng.random((2000, 12)) < 0.4])
    labels = (
        rng.random(2000)
        < sigmoid(3.0 * design_matrix[:, 1] - 2.0 * design_matrix[:, 2])
    ).astype(float)
    weights = fit_lasso_logistic(design_matrix, labels, penalty=30)
    assert np.flatnonzero(weights[1:]).tolist() == [0, 1]
    gradient = design_matrix.T @ (labels - sigmoid(design_matrix @ weights))
    assert (
        gradient[:3] == pytest.approx([0, 30, -30], abs=0.5)
        and (abs(gradient[3:]) <= 30).all()
    )


def test_accuracy_on_held_out_documents(spark):
    data_dir = sample_folder("sf0.01")
    labeled_df = quality_scores(spark, data_dir).join(
        Corpus(spark, data_dir).labels(), "doc_id"
    )
    held_out = labeled_df.where("held_out").collect()
    assert sum(row.quality == 0 for row in held_out) >= 10
    assert sum(row.quality == row.predicted for row in held_out) >= 0.97 * len(held_out)


def test_rule_set_is_small_and_handles_edge_case_rows(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 40, "abc#$%" if n % 2 else "abcdef") for n in range(80)]
    docs = documents(spark, texts + EDGE_CASE_TEXTS).withColumn(
        "score", lit("replaced")
    )
    labels = [(n, 1 - n % 2) for n in range(60)] * 2 + [
        (None, 1),
        (61, None),
        (0, 0),
        (999, 1),
    ]
    rules = fit_quality_rules(docs.union(docs), make_df(spark, LABEL_SCHEMA, labels))
    assert 0 < len(rules.describe()) < 15
    scored_df = score_quality(docs, rules)
    assert collect_by_doc_id(scored_df, "predicted")[60:80] == [1, 0] * 10
    assert all(0 <= score <= 1 for score in collect_column(scored_df, "score"))
    filtered_df = drop_low_quality(docs.where(col("doc_id").between(60, 79)), rules)
    assert collect_column(filtered_df, "score") == ["replaced"] * 10


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs = documents(spark, ["some text", None])
    rules = fit_quality_rules(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert collect_by_doc_id(score_quality(docs, rules), "predicted") == [predicted] * 2
