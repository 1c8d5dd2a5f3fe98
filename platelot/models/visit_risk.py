"""Predict poor scores from features known before each visit, to prioritise inspections."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    lag,
    lit,
    log,
    log1p,
    pmod,
    try_divide,
)

from platelot.functions.casts import is_finite
from platelot.functions.categories import SCORE_CATEGORIES
from platelot.operators.skew import skew_aware_join
from platelot.sources.scratch import materialize

# The lowest score of the worst category.
POOR_SCORE_THRESHOLD = SCORE_CATEGORIES[-2][1]

# Pseudo-count of visits used to shrink each cuisine's poor-score rate towards the overall rate.
_CUISINE_SMOOTHING = 50
_NUM_FOLDS = 10
_RISK_BINS = 1_000


@dataclass(frozen=True)
class RiskMetrics:
    """Evaluation metrics for risk predictions. A metric is None if undefined for the data."""

    visits: int
    poor_share: float | None
    mean_risk: float | None
    area_under_roc: float | None


def predict_visit_risk(
    visits: DataFrame, cleaned_lots: DataFrame, cutoff_date: date
) -> DataFrame:
    """Predict the ``risk`` of a poor score for each repeat visit on or after ``cutoff_date``.

    Trains a logistic regression on visits before the cutoff. Features cover the restaurant's prior
    scores, the time since its last visit, its cuisine's pre-cutoff results and its lot's value.
    """
    is_train = col("inspection_date") < cutoff_date
    examples = materialize(_with_lot_value(_with_history(visits), cleaned_lots))
    num_train, num_poor = (
        examples.where(is_train).agg(count("*"), count_if("is_poor")).first()
    )
    output_cols = ["camis", "inspection_date", "is_poor", "prior_avg_score"]
    if num_poor in (0, num_train):
        # Training needs both classes, so fall back to the restaurant's prior poor-score rate.
        return examples.where(~is_train).select(
            *output_cols, col("prior_poor_share").alias("risk")
        )

    features_df = _with_cuisine_target_encoding(
        examples, is_train, num_poor / num_train
    )
    features_df = features_df.withColumn("features", _build_features())
    train_df = features_df.where(is_train).select(
        array_to_vector("features"), col("is_poor").cast("int")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        train_df.toDF("features", "label")
    )
    # Score manually: ``model.transform`` would serialize the session held by the model's summary,
    # which fails once the session has observed metrics.
    terms = (
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray())
    )
    risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return features_df.where(~is_train).select(*output_cols, risk.alias("risk"))


def _with_history(visits: DataFrame) -> DataFrame:
    """Return repeat visits with history features. A restaurant's window has at most one row a day."""
    visit_window = Window.partitionBy("camis").orderBy("inspection_date")
    prior_window = visit_window.rowsBetween(Window.unboundedPreceding, -1)
    is_poor = col("score") >= POOR_SCORE_THRESHOLD
    prior_count = count("*").over(prior_window)
    return visits.select(
        "camis",
        "inspection_date",
        "cuisine_description",
        "bbl",
        is_poor.alias("is_poor"),
        prior_count.alias("prior_visits"),
        avg("score").over(prior_window).alias("prior_avg_score"),
        ((count_if(is_poor).over(prior_window) + 0.5) / (prior_count + 1)).alias(
            "prior_poor_share"
        ),
        lag("score").over(visit_window).alias("previous_score"),
        datediff("inspection_date", lag("inspection_date").over(visit_window)).alias(
            "days_since"
        ),
    ).where(col("prior_visits") > 0)


def _with_lot_value(examples: DataFrame, cleaned_lots: DataFrame) -> DataFrame:
    assessed_lots = cleaned_lots.where(is_finite("assesstot"))
    lot_values = assessed_lots.groupBy("bbl").agg(
        log(F.max("assesstot")).alias("log_value")
    )
    return skew_aware_join(examples, lot_values, ["bbl"], "left")


def _with_cuisine_target_encoding(
    examples: DataFrame, is_train: Column, base_rate: float
) -> DataFrame:
    """Add the cuisine's smoothed poor-score rate in the training data, minus ``base_rate``.

    The encoding is out-of-fold, with folds assigned by restaurant. Otherwise a restaurant's own
    labels would leak into the feature, and the model would overfit to it.
    """
    with_folds = examples.withColumn("fold", pmod(F.hash("camis"), lit(_NUM_FOLDS)))
    keys = ["cuisine_description", "fold"]
    cuisine_window = Window.partitionBy("cuisine_description")
    num_visits, num_poor = (
        F.sum(fold_count).over(cuisine_window) - fold_count
        for fold_count in (count_if(is_train), count_if(is_train & col("is_poor")))
    )
    excess_rate = (num_poor - num_visits * base_rate) / (
        num_visits + _CUISINE_SMOOTHING
    )
    encodings = materialize(
        with_folds.groupBy(*keys).agg(excess_rate.alias("cuisine_excess"))
    )
    return skew_aware_join(with_folds, encodings, keys, "left")


def _build_features() -> Column:
    log_prior_avg = log1p("prior_avg_score")
    # An average over fewer visits is less reliable.
    uncertainty = 1 / (col("prior_visits") + 1)
    features = [
        log_prior_avg,
        uncertainty,
        log_prior_avg * uncertainty,
        col("prior_poor_share"),
        log1p("previous_score"),
        log1p("days_since"),
        coalesce("cuisine_excess", lit(0.0)),
        coalesce("log_value", lit(0.0)),
        col("log_value").isNull().cast("double"),
    ]
    return array(*features)


def evaluate_risk_predictions(predictions: DataFrame) -> RiskMetrics:
    """Evaluate predictions against their labels. ROC AUC uses binned risks to avoid a full sort."""
    bins = predictions.groupBy(floor(col("risk") * _RISK_BINS).alias("bin")).agg(
        count_if("is_poor").cast("double").alias("poor"),
        count_if(~col("is_poor")).cast("double").alias("fine"),
        F.sum("risk").alias("risk"),
    )
    negatives_below = F.sum("fine").over(Window.orderBy("bin")) - col("fine") / 2
    positives = F.sum("poor")
    negatives = F.sum("fine")
    metrics = bins.withColumn("fine_below", negatives_below).agg(
        coalesce(positives + negatives, lit(0)).cast("long"),
        positives / (positives + negatives),
        F.sum("risk") / (positives + negatives),
        try_divide(F.sum(col("poor") * col("fine_below")), positives * negatives),
    )
    return RiskMetrics(*metrics.first())
