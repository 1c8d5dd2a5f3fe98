"""Inspection metrics by building feature and district."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    floor,
    grouping,
    rank,
    sqrt,
    try_divide,
    when,
)

from platelot.analytics.reports import core_metrics
from platelot.functions.casts import is_finite
from platelot.functions.categories import (
    LOWEST_VALUE_BAND,
    HIGHEST_VALUE_BAND,
    value_band,
)
from platelot.functions.measures import critical_rate, grade_rate, restaurant_count
from platelot.operators.ordered import compute_exact_medians, with_rank_ranges
from platelot.operators.skew import skew_aware_join
from platelot.schemas import TEXT, build_schema
from platelot.sources.scratch import materialize, create_local_df

AGE_BAND_YEARS = 25
BUILDING_FEATURES = (
    "property_value",
    "year_built",
    "retailarea",
    "building_age_at_inspection",
)


def _partial_aggregates() -> list[Column]:
    """Return counts and sums that can be rolled up into the standard metrics at a coarser grain."""
    return [
        count("*").alias("rows"),
        count("score").alias("scores"),
        F.sum("score").alias("score_sum"),
        count_if(col("is_critical") == 1).alias("critical"),
    ]


def _metrics_from_partial_aggregates() -> list[Column]:
    return [
        F.sum("rows").alias("total_inspections"),
        try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_score"),
        (F.sum("critical") / F.sum("rows")).alias("critical_rate"),
    ]


def building_age_bands(
    analysis: DataFrame, band_years: int = AGE_BAND_YEARS
) -> DataFrame:
    """Aggregate results by building age band at inspection time. Null ages form their own band."""
    age_from = (
        floor(col("building_age_at_inspection") / band_years) * band_years
    ).cast("int")
    return analysis.groupBy(age_from.alias("age_from")).agg(
        *core_metrics(),
        critical_rate().alias("critical_rate"),
        grade_rate("A").alias("grade_a_rate"),
    )


def precinct_comparison(analysis: DataFrame) -> DataFrame:
    """Compute metrics and median property value per police precinct, ranked within its borough."""
    precinct_keys = ["borough", "policeprct"]
    restaurant_keys = [*precinct_keys, "camis"]
    value_keys = [*precinct_keys, "property_value"]
    partial_aggs = materialize(
        analysis.where(col("borough").isNotNull() & col("policeprct").isNotNull())
        .groupingSets([restaurant_keys, value_keys], *restaurant_keys, "property_value")
        .agg((grouping("camis") == 0).alias("by_restaurant"), *_partial_aggregates())
    )
    histogram = partial_aggs.where(col("property_value").isNotNull()).select(
        *value_keys, "rows"
    )
    medians = compute_exact_medians(histogram, precinct_keys, "property_value", "rows")
    precinct_metrics = (
        partial_aggs.where("by_restaurant")
        .groupBy(*precinct_keys)
        .agg(
            count("camis").alias("num_restaurants"),
            *_metrics_from_partial_aggregates(),
            F.sum("scores").alias("scores"),
            F.sum("score_sum").alias("score_sum"),
        )
    )
    window = Window.partitionBy("borough")
    borough_mean = try_divide(
        F.sum("score_sum").over(window), F.sum("scores").over(window)
    )
    score_rank = rank().over(window.orderBy(desc_nulls_last("avg_score")))
    return (
        precinct_metrics.join(medians, precinct_keys, "left")
        .withColumnRenamed("median", "median_property_value")
        .withColumn("borough_avg_score", borough_mean)
        .withColumn("place", when(col("avg_score").isNotNull(), score_rank))
        .drop("scores", "score_sum")
    )


def borough_cuisine_year_totals(analysis: DataFrame) -> DataFrame:
    """Build a drill-down cube of the core metrics over borough, cuisine and year.

    ``grouped_by`` holds the initials of the dimensions in each grouping set. Rows are
    pre-aggregated per restaurant, so the cube expands partial aggregates instead of raw rows.
    """
    dim_codes = {"borough": "b", "cuisine": "c", "inspection_year": "y"}
    label = concat_ws(
        "", *(when(grouping(d) == 0, code) for d, code in dim_codes.items())
    )
    cube = (
        analysis.withColumnRenamed("cuisine_description", "cuisine")
        .groupBy(*dim_codes, "camis")
        .agg(*_partial_aggregates())
        .cube(*dim_codes)
        .agg(
            when(label == "", "all").otherwise(label).alias("grouped_by"),
            restaurant_count().alias("num_restaurants"),
            *_metrics_from_partial_aggregates(),
        )
    )
    return cube.select("grouped_by", *cube.drop("grouped_by").columns)


def aggregate_low_high_value_scores(
    analysis: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count and sum each group's scores in the lowest and highest property value bands."""
    band = value_band(col("property_value"))
    score = col("score")
    low = when(band == LOWEST_VALUE_BAND, score)
    high = when(band == HIGHEST_VALUE_BAND, score)
    return (
        analysis.where(score.isNotNull() & col("property_value").isNotNull())
        .where(band.isin(LOWEST_VALUE_BAND, HIGHEST_VALUE_BAND))
        .groupBy(*keys)
        .agg(
            count(low).alias("low_rows"),
            F.sum(low).alias("low_sum"),
            count(high).alias("high_rows"),
            F.sum(high).alias("high_sum"),
        )
    )


def value_gap_by_stratum(analysis: DataFrame) -> DataFrame:
    """Compute the low vs. high value band score gap per borough and cuisine that has both bands."""
    stratum = ["borough", "cuisine"]
    valid_rows = analysis.withColumnRenamed("cuisine_description", "cuisine").dropna(
        subset=stratum
    )
    bands = ("low", "high")
    return (
        aggregate_low_high_value_scores(valid_rows, [*stratum, "camis"])
        .groupBy(*stratum)
        .agg(
            *(F.sum(f"{band}_rows").alias(f"{band}_rows") for band in bands),
            *(
                count_if(col(f"{band}_rows") > 0).alias(f"{band}_restaurants")
                for band in bands
            ),
            *(
                try_divide(F.sum(f"{band}_sum"), F.sum(f"{band}_rows")).alias(
                    f"{band}_avg_score"
                )
                for band in bands
            ),
        )
        .withColumn("score_gap", col("low_avg_score") - col("high_avg_score"))
        .where(col("score_gap").isNotNull())
    )


def building_score_correlations(
    analysis: DataFrame, features: Sequence[str] = BUILDING_FEATURES
) -> DataFrame:
    """Compute the Pearson and Spearman correlations between each building feature and the score.

    Rows are pre-aggregated to counts per feature, value and score. Exact ranks come from each
    variable's histogram, which avoids sorting raw rows or sending an entire feature to one task.
    """
    joint_counts = materialize(
        analysis.where(col("score").isNotNull())
        .select(*(col(name).cast("double") for name in ["score", *features]))
        .unpivot("score", list(features), "trait", "value")
        .where(is_finite("value"))
        .groupBy("trait", "value", "score")
        .count()
    )
    unpivoted = joint_counts.unpivot(
        ["trait", "count"], ["value", "score"], "side", "number"
    )
    histogram = unpivoted.groupBy("trait", "side", "number").agg(
        F.sum("count").alias("count")
    )
    mean_rank = (col("first_rank") + col("last_rank")) / 2
    ranks = materialize(
        with_rank_ranges(histogram, ["trait", "side"], "number", "count").withColumn(
            "rank", mean_rank - (col("group_rows") + 1) / 2
        )
    )
    means = joint_counts.groupBy("trait").agg(
        *(
            (_weighted_sum(col(c)) / F.sum("count")).alias(f"mean_{c}")
            for c in ("value", "score")
        )
    )
    # The means are safe to broadcast: there is only one row per feature.
    ranked = joint_counts.join(broadcast(means), "trait")
    for variable in ("value", "score"):
        rank_lookup = ranks.where(col("side") == variable).select(
            "trait", "number", "rank"
        )
        rank_lookup = rank_lookup.toDF("trait", variable, f"{variable}_rank")
        ranked = skew_aware_join(
            ranked, rank_lookup, ["trait", variable], left_keys=joint_counts
        )

    has_variance = (F.min("value") < F.max("value")) & (F.min("score") < F.max("score"))
    centred = [
        col(variable) - col(f"mean_{variable}") for variable in ("value", "score")
    ]
    correlations = ranked.groupBy("trait").agg(
        F.sum("count").alias("num_rows"),
        when(has_variance, _cosine_similarity(*centred)).alias("pearson"),
        when(
            has_variance, _cosine_similarity(col("value_rank"), col("score_rank"))
        ).alias("spearman"),
    )
    all_features = create_local_df(
        analysis.sparkSession, zip(features), build_schema(trait=TEXT)
    )
    return all_features.join(correlations, "trait", "left").fillna(0, "num_rows")


def _weighted_sum(value: Column) -> Column:
    return F.sum(col("count") * value)


def _cosine_similarity(x: Column, y: Column) -> Column:
    """Return the count-weighted cosine similarity, equal to correlation for zero-mean columns."""
    norm_product = sqrt(_weighted_sum(x * x)) * sqrt(_weighted_sum(y * y))
    return try_divide(_weighted_sum(x * y), norm_product)
