"""Restaurant segmentation and outlier detection, fitted to the data instead of fixed thresholds."""

from itertools import product

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, avg, col, count, lit

from platelot.functions.measures import critical_rate, exact_std_dev
from platelot.operators.linear import Moments, invert_covariance
from platelot.sources.scratch import materialize

METRIC_COLUMNS = ["avg_score", "score_std_dev", "critical_rate"]
MIN_SCORES = 5
NUM_SEGMENTS = 5
# Chi-squared critical value for three degrees of freedom at p = 0.001.
OUTLIER_THRESHOLD = 16.27

_FIT_ATTEMPTS = 20


def compute_restaurant_metrics(
    analysis_df: DataFrame, min_scores: int = MIN_SCORES
) -> DataFrame:
    """Compute ``METRIC_COLUMNS`` for each restaurant with at least ``min_scores`` scores."""
    return (
        analysis_df.groupBy("camis")
        .agg(
            count("score").alias("scores"),
            avg("score").alias("avg_score"),
            exact_std_dev("score").alias("score_std_dev"),
            critical_rate().alias("critical_rate"),
        )
        .where(col("scores") >= min_scores)
        .drop("scores")
    )


def compute_outlier_scores(
    metrics_df: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Add each restaurant's squared Mahalanobis distance from the mean, or null if undefined."""
    metrics_df = materialize(metrics_df)
    moments = Moments.of(metrics_df, METRIC_COLUMNS)
    inv_cov = (
        invert_covariance(moments.covariance)
        if moments.count > len(METRIC_COLUMNS)
        else None
    )
    if inv_cov is None:
        distance = lit(None).cast("double")
    else:
        deviations = [
            col(name) - float(mean) for name, mean in zip(METRIC_COLUMNS, moments.mean)
        ]
        index_pairs = product(range(len(METRIC_COLUMNS)), repeat=2)
        distance = sum(
            deviations[i] * float(inv_cov[i, j]) * deviations[j] for i, j in index_pairs
        )
    scored_df = metrics_df.withColumn("outlier_score", distance)
    return scored_df.withColumn("is_outlier", col("outlier_score") > threshold)


def segment_restaurants(
    metrics_df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` from k-means on the standardized metrics, numbered best mean score first.

    No segment is empty. There are fewer than requested only if there are too few distinct points.
    """
    metrics_df = materialize(metrics_df)
    moments = Moments.of(metrics_df, METRIC_COLUMNS)
    z_scores = [
        (col(name) - float(mean)) / float(std_dev) if std_dev else lit(0.0)
        for name, mean, std_dev in zip(
            METRIC_COLUMNS, moments.mean, np.sqrt(np.diag(moments.covariance))
        )
    ]
    distinct_df = metrics_df.groupBy(*METRIC_COLUMNS).count()
    k = min(num_segments, distinct_df.count())
    if k < 2:
        return metrics_df.withColumn("segment", lit(1))

    train_df = distinct_df.withColumn("features", array_to_vector(array(*z_scores)))
    for attempt in range(_FIT_ATTEMPTS):
        init_params = {
            "seed": seed + attempt,
            "initMode": "random" if attempt else "k-means||",
        }
        model = KMeans(
            k=k, weightCol="count", maxIter=200, tol=0.005, **init_params
        ).fit(train_df)
        cluster = _nearest_centroid(z_scores, model.clusterCenters())
        means = metrics_df.groupBy(cluster).agg(avg("avg_score")).collect()
        if len(means) == k:
            ranked_ids = [
                cluster_id for cluster_id, _ in sorted(means, key=lambda row: row[::-1])
            ]
            segment = array_position(lit(ranked_ids), cluster)
            return metrics_df.withColumn("segment", segment.cast("int"))
    raise RuntimeError(
        f"k-means left a segment empty in each of {_FIT_ATTEMPTS} attempts"
    )


def _nearest_centroid(features: list[Column], centroids: list[np.ndarray]) -> Column:
    distances = array(
        *(
            sum((x - float(c)) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return array_position(distances, array_min(distances))


def summarize_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the restaurant count and mean metrics for each segment."""
    means = [avg(name).alias(name) for name in METRIC_COLUMNS]
    summary_df = segmented_df.groupBy("segment").agg(
        count("*").alias("num_restaurants"), *means
    )
    return summary_df.orderBy("segment")
