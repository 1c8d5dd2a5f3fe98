"""Estimate missing assessed lot values from building features."""

from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from platelot.functions.casts import is_finite
from platelot.sources.scratch import materialize

# One lot in this many is held out of training for evaluation.
HOLDOUT_MODULUS = 5

_SIZE_COLUMNS = ["comarea", "retailarea", "unitstotal"]
_BOROUGH_BUCKETS = 64


@dataclass(frozen=True)
class ValueEstimates:
    """The ``bbl``, known ``assesstot`` and ``estimated_value`` of every lot.

    ``held_out_error`` is the RMSE on the log scale, or None if there are too few known values.
    """

    lots: DataFrame
    held_out_error: float | None


def estimate_lot_values(cleaned_lots: DataFrame) -> ValueEstimates:
    """Regress log assessed value on size, year built and borough.

    The error is measured with a model trained without the holdout set. The estimates come from a
    model refit on all known values and go in a separate column, leaving known values unchanged.
    """
    numeric_cols = {
        name: col(name).cast("double")
        for name in ["assesstot", "yearbuilt", *_SIZE_COLUMNS]
    }
    max_aggs = [
        F.max(when(is_finite(x), x)).alias(name) for name, x in numeric_cols.items()
    ]
    borough = F.max("borough").alias("borough")
    lots_df = materialize(cleaned_lots.groupBy("bbl").agg(*max_aggs, borough))
    features_df = _with_features(lots_df).withColumn("label", log("assesstot"))
    labeled_df = features_df.where(col("label").isNotNull())
    is_holdout = pmod(xxhash64("bbl"), lit(HOLDOUT_MODULUS)) == 0
    test_count, train_count, min_label, max_label = labeled_df.agg(
        count_if(is_holdout), count_if(~is_holdout), F.min("label"), F.max("label")
    ).first()

    def fit_and_predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
        if min_label == max_label:
            return scoring_df.withColumn("prediction", lit(min_label or 0.0))
        model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        # Clip to the observed label range so extreme features cannot produce implausible estimates.
        clipped = least(greatest("prediction", lit(min_label)), lit(max_label))
        return model.transform(scoring_df).withColumn("prediction", clipped)

    rmse = None
    if test_count and train_count:
        predictions_df = fit_and_predict(
            labeled_df.where(~is_holdout), labeled_df.where(is_holdout)
        )
        rmse = predictions_df.agg(
            sqrt(avg((col("prediction") - col("label")) ** 2))
        ).first()[0]
    estimate = exp("prediction").alias("estimated_value")
    return ValueEstimates(
        fit_and_predict(labeled_df, features_df).select("bbl", "assesstot", estimate),
        rmse,
    )


def _with_features(lots_df: DataFrame) -> DataFrame:
    """Add the feature vector. Missing and negative values become zero, with an indicator flag."""
    imputed = {name: greatest(name, lit(0)) for name in ["yearbuilt", *_SIZE_COLUMNS]}
    features = {f"log_{name}": log1p(imputed[name]) for name in _SIZE_COLUMNS}
    features["year"] = imputed["yearbuilt"]
    features |= {
        f"no_{name}": (value == 0).cast("int") for name, value in imputed.items()
    }
    hasher = FeatureHasher(
        inputCols=["borough"], outputCol="place", numFeatures=_BOROUGH_BUCKETS
    )
    assembler = VectorAssembler(inputCols=[*features, "place"], outputCol="features")
    return assembler.transform(hasher.transform(lots_df.withColumns(features)))
