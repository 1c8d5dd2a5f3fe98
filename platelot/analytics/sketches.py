"""Approximate quantiles and distinct counts computed from small, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    least,
    lit,
    map_from_arrays,
    month,
    nanvl,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from platelot.analytics.preparation import in_period, is_complete
from platelot.functions.dates import month_label

QUANTILE_PERCENTS = (1, 10, 25, 50, 75, 90, 99)
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A HyperLogLog sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_value_quantiles(
    cleaned_lots: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute approximate quantiles of the assessed values in each borough."""
    value = col("assesstot")
    # NaN sorts above every number, but the quantile sketch cannot compare it, so use infinity.
    sortable_value = nanvl(value, lit(float("inf")))
    fractions = [percent / 100 for percent in percents]
    borough_stats = (
        cleaned_lots.where(col("borough").isNotNull() & value.isNotNull())
        .groupBy("borough")
        .agg(
            count("*").alias("num_rows"),
            count_if(~isnan(value)).alias("numbers"),
            F.max(when(~isnan(value), value)).alias("largest_number"),
            percentile_approx(sortable_value, fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_map = map_from_arrays(lit(list(percents)), "quantiles")
    is_number = col("quantile_pct") * col("num_rows") <= 100 * col("numbers")
    estimate = when(is_number, least("quantile", "largest_number")).otherwise(
        float("nan")
    )
    return borough_stats.select(
        "*", explode(quantile_map).alias("quantile_pct", "quantile")
    ).select("borough", "quantile_pct", "num_rows", estimate.alias("approx_value"))


def build_monthly_restaurant_sketches(inspections: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the inspected restaurants per borough and month."""
    inspection_date = col("inspection_date")
    return (
        inspections.where(is_complete() & in_period() & col("boro").isNotNull())
        .groupBy(
            "boro",
            year(inspection_date).alias("year"),
            month(inspection_date).alias("month"),
        )
        .agg(hll_sketch_agg(xxhash64("camis"), HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_distinct_restaurants(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct restaurants per borough by month, by year and overall."""
    periods = array(
        month_label("year", "month"), col("year").cast("string"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("boro", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_restaurants"))
    )
