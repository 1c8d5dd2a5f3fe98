"""PII detection and redaction using only built-in Spark functions.

Strict patterns with validators find definite matches. Loose patterns generate overlapping
candidates for the rest: obfuscated addresses, local phone numbers, account numbers and secrets.
Boosted trees, compiled into ``CASE`` expressions, score each candidate on its format and context,
and a threshold calibrated per kind is applied. It all runs as one projection, without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    exists,
    inline,
    lit,
    make_valid_utf8,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from platelot.llm.batches import sanitize_text
from platelot.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_strict_spans,
)
from platelot.llm.spans import eval_once, redact_spans, with_running_max_end
from platelot.llm.trees import (
    Tree,
    tree_to_column,
    fit_boosted_trees,
    predict,
    log_odds_to_probability,
    sigmoid,
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees over candidate features, with the minimum score for redacting each kind."""

    trees: list[Tree]
    n_features: int
    thresholds: dict[str, float]

    def accepted(self, candidates: Column) -> Column:
        """Return the candidates that meet their threshold, replacing features with a ``score``."""

        def score_candidate(candidate: Column) -> Column:
            features = [candidate["features"][i] for i in range(self.n_features)]
            score = log_odds_to_probability(
                [tree_to_column(tree, features) for tree in self.trees]
            )
            return _with_score(candidate, score, certain=False)

        thresholds = map_from_arrays(
            lit(PII_KINDS), lit([self.thresholds[k] for k in PII_KINDS])
        )
        spans = transform(candidates, score_candidate)
        return F.filter(spans, lambda span: span["score"] >= thresholds[span["kind"]])


def fit_span_model(
    annotated_docs: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> SpanModel:
    """Fit a span classifier on ``text`` and its annotated ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it overlaps a span of the same kind; null spans count as empty. At
    most ``max_candidates`` are sampled by hash. The trees are trained on 75% of them, and the rest
    calibrate each kind's threshold to the lowest value that meets ``min_precision``, at least 0.5.
    """

    def matches_candidate(span: Column) -> Column:
        overlaps = (span["start"] < col("end")) & (col("start") < span["end"])
        return overlaps & (span["kind"] == col("kind"))

    sample = (
        annotated_docs.select(sanitize_text("text").alias("text"), "spans")
        .select("*", inline(find_candidate_spans(col("text"))))
        .select(
            xxhash64("text", "kind", "start").alias("draw"),
            exists("spans", matches_candidate).eqNullSafe(True).alias("right"),
            "kind",
            "features",
        )
        .orderBy("draw", "right")
        .take(max_candidates)
    )
    if len(sample) < 2:
        return SpanModel([0.0], 0, dict.fromkeys(PII_KINDS, np.inf))
    _, labels, kinds, features = map(np.array, zip(*sample))
    n_train = len(sample) * 3 // 4
    trees = fit_boosted_trees(
        features[:n_train].T,
        labels[:n_train].astype(float),
        rounds=30,
        depth=4,
        rate=0.4,
    )
    scores, labels, kinds = (
        sigmoid(predict(trees, features[n_train:].T)),
        labels[n_train:],
        kinds[n_train:],
    )
    thresholds = {
        k: _select_threshold(scores[kinds == k], labels[kinds == k], min_precision)
        for k in PII_KINDS
    }
    return SpanModel(trees, features.shape[1], thresholds)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the ``pii_spans`` found in the full ``text``, sorted by start, then ``PII_KINDS`` order.

    Each span has a ``kind``, a zero-based ``start`` and exclusive ``end`` in code points, a
    ``score`` and a ``certain`` flag for strict matches. Strict matches are always kept, even where
    kinds overlap. Any other span is dropped if a single span already contains it. Null or empty
    text has no spans.
    """

    def find_spans(text: Column) -> Column:
        strict_spans = transform(
            find_strict_spans(text), lambda s: _with_score(s, lit(1.0), True)
        )
        spans = _drop_contained_spans(
            concat(strict_spans, model.accepted(find_candidate_spans(text)))
        )
        return when(
            text.rlike(PREFILTER_PATTERN), _sort_spans_by(spans, _span_sort_keys)
        ).otherwise(array())

    return docs.withColumn("pii_spans", eval_once(sanitize_text("text"), find_spans))


def redact_pii_text(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Run ``detect_pii`` and replace PII in ``text`` with tags like ``[EMAIL]``, preserving nulls."""
    docs_with_spans = detect_pii(docs, model)
    return docs_with_spans.withColumn(
        "text", redact_spans(make_valid_utf8("text"), col("pii_spans"))
    )


def _with_score(span: Column, score: Column, certain: bool) -> Column:
    fields = (span[name].alias(name) for name in ("kind", "start", "end"))
    return struct(*fields, score.alias("score"), lit(certain).alias("certain"))


def _span_sort_keys(span: Column) -> list[Column]:
    return [span["start"], array_position(lit(PII_KINDS), span["kind"])]


def _sort_spans_by(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    return sort_array(transform(spans, lambda s: struct(*key_fn(s), s.alias("span"))))[
        "span"
    ]


def _drop_contained_spans(spans: Column) -> Column:
    def filter_spans(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
        )

    sorted_spans = _sort_spans_by(
        spans, lambda s: [s["start"], -s["end"], ~s["certain"], -s["score"]]
    )
    return with_running_max_end(sorted_spans, filter_spans)


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets ``min_precision`` on the held-out candidates."""
    thresholds = [
        0.5,
        *np.nextafter(np.sort(scores[~labels & (scores >= 0.5)]), 2).tolist(),
    ]
    return next(
        t for t in thresholds if (labels[scores >= t] - min_precision).sum() >= 0
    )
