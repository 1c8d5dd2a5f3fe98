"""Statistical models of the finding that higher-value buildings house cleaner restaurants."""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    log1p,
    sequence,
    split,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from platelot.analytics.buildings import aggregate_low_high_value_scores
from platelot.functions.casts import is_finite
from platelot.functions.categories import value_band
from platelot.operators.linear import Moments, invert_covariance, solve_sparse_system
from platelot.schemas import DOUBLE, LONG, TEXT, build_schema
from platelot.sources.scratch import materialize, create_local_df

NUM_RESAMPLES = 500
# L2 (ridge) penalty on the effects, relative to the sum of squared errors.
EFFECT_PENALTY = 1.0

_INTERCEPT = "constant:"
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def bootstrap_value_gap(
    analysis: DataFrame, num_resamples: int = NUM_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Estimate the score gap between low- and high-value buildings, with its standard error.

    Uses a Poisson bootstrap clustered by restaurant. Each restaurant's weight in a resample is
    derived from a hash of its id, so resampling needs no coordination and is reproducible.
    """
    is_original_sample = col("resample") == 0
    poisson_weight = sum((col("uniform") > bound).cast("int") for bound in _POISSON_CDF)
    num_partitions = int(analysis.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def weighted_mean(band: str) -> Column:
        weighted_sums = (
            F.sum(col("weight") * col(f"{band}_{stat}")) for stat in ("sum", "rows")
        )
        return try_divide(*weighted_sums)

    gaps = (
        aggregate_low_high_value_scores(analysis, ["camis"])
        # The aggregates are small but expensive to resample, so prevent partition coalescing.
        .repartition(num_partitions, xxhash64("camis"))
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("uniform", xxhash64("camis", "resample", lit(seed)) / 2.0**64 + 0.5)
        .withColumn("weight", when(is_original_sample, 1).otherwise(poisson_weight))
        .groupBy("resample")
        .agg(
            (weighted_mean("low") - weighted_mean("high")).alias("gap"),
            count("*").alias("restaurants"),
        )
    )
    # One row per resample remains. Sorting makes the floating-point sums deterministic.
    sorted_gaps = gaps.orderBy("resample").limit(num_resamples + 1)
    return sorted_gaps.agg(
        F.max(when(is_original_sample, col("gap"))).alias("score_gap"),
        F.max("restaurants").alias("num_restaurants"),
        coalesce(stddev_samp(when(~is_original_sample, col("gap"))), lit(0.0)).alias(
            "std_error"
        ),
    ).where(col("score_gap").isNotNull())


def estimate_adjusted_effects(
    analysis: DataFrame, penalty: float = EFFECT_PENALTY
) -> DataFrame:
    """Estimate mean scores by value band, cuisine, zip code and year, each adjusted for the rest.

    Fits a ridge regression with an intercept and one effect per factor level. The normal equations
    are built from level co-occurrence counts, so the input is scanned only once.
    """
    factors = {
        "value_band": value_band(col("property_value")),
        "cuisine": col("cuisine_description"),
        "zipcode": col("zipcode"),
        "year": col("inspection_year").cast("string"),
    }
    valid_df = analysis
    for name in ("score", "property_value", "cuisine_description", "zipcode"):
        valid_df = valid_df.where(col(name).isNotNull())
    terms = array(lit(_INTERCEPT), *(concat(lit(f"{name}:"), name) for name in factors))
    cooccurrences = materialize(
        valid_df.groupBy(*(level.alias(name) for name, level in factors.items()))
        .agg(count("*").alias("num_rows"), F.sum("score").alias("score_sum"))
        .withColumn("row", explode(terms))
        .withColumn("column", explode(terms))
        .groupBy("row", "column")
        .agg(F.sum("num_rows").alias("num_rows"), F.sum("score_sum").alias("target"))
    )
    on_diagonal = col("row") == col("column")
    is_effect = col("row") != _INTERCEPT
    entry = col("num_rows") + when(on_diagonal & is_effect, penalty).otherwise(0.0)
    levels = cooccurrences.where(on_diagonal)
    effects = solve_sparse_system(
        cooccurrences.select("row", "column", entry.alias("entry")), levels
    )

    name_parts = split("row", ":", 2)
    fitted = (
        levels.where(is_effect).join(effects, "row").withColumn("factor", name_parts[0])
    )
    offset = F.sum(col("target") - col("num_rows") * col("solution")) / F.sum(
        "num_rows"
    )
    factor_offsets = fitted.groupBy("factor").agg(offset.alias("shift"))
    return fitted.join(broadcast(factor_offsets), "factor").select(
        "factor",
        name_parts[1].alias("factor_level"),
        "num_rows",
        (col("target") / col("num_rows")).alias("avg_score"),
        (col("solution") + col("shift")).alias("adjusted_score"),
    )


def score_regression(analysis: DataFrame) -> DataFrame:
    """Fit an OLS regression of the score on building value, age and retail area.

    Coefficients and standard errors are null if the data does not determine a unique fit.
    """
    features = {
        "log_value": log("property_value"),
        "building_age": col("building_age_at_inspection"),
        "log_retail_area": log1p("retailarea"),
    }
    valid_df = analysis.where(col("retailarea") >= 0).withColumns(features)
    for name in [*features, "score"]:
        valid_df = valid_df.where(is_finite(name))
    moments = Moments.of(valid_df, [*features, "score"])
    estimates = _solve_least_squares(moments) or [(None, None)] * (len(features) + 1)
    return create_local_df(
        analysis.sparkSession,
        [
            (term, *estimate, moments.count)
            for term, estimate in zip(["intercept", *features], estimates)
        ],
        build_schema(term=TEXT, coefficient=DOUBLE, std_error=DOUBLE, num_rows=LONG),
    )


def _solve_least_squares(moments: Moments) -> list[tuple[float, float]] | None:
    """Regress the last column on the rest; return the intercept and slopes with standard errors."""
    num_rows = moments.count
    residual_dof = moments.count - len(moments.mean)
    inv_cov = invert_covariance(moments.covariance[:-1, :-1])
    if residual_dof < 1 or inv_cov is None:
        return None
    x_mean = moments.mean[:-1]
    cov_xy = moments.covariance[:-1, -1]
    slopes = inv_cov @ cov_xy
    residual_var = max(moments.covariance[-1, -1] - slopes @ cov_xy, 0.0)
    var_factors = np.array(
        [(num_rows - 1) / num_rows + x_mean @ inv_cov @ x_mean, *np.diag(inv_cov)]
    )
    coefficients = np.array([moments.mean[-1] - slopes @ x_mean, *slopes])
    return list(
        zip(
            coefficients.tolist(),
            np.sqrt(residual_var / residual_dof * var_factors).tolist(),
        )
    )
