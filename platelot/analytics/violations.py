"""Violation analytics: streaks, frequent itemsets, cuisine rankings and description clustering."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    product,
    row_number,
    size,
    try_divide,
    when,
)

from platelot.analytics.preparation import VISIT, in_period
from platelot.analytics.reports import MIN_CUISINE_RESTAURANTS
from platelot.functions.measures import label_of_max
from platelot.functions.text import word_set
from platelot.operators.itemsets import find_frequent_itemsets
from platelot.operators.rows import top_k_per_key
from platelot.operators.similarity import group_similar_sets
from platelot.operators.skew import skew_aware_join
from platelot.sources.scratch import materialize

MIN_STREAK_VISITS = 3
VIOLATIONS_PER_CUISINE = 10
MIN_ITEMSET_SUPPORT = Fraction(2, 1000)
MIN_ITEMSET_VISITS = 5
MIN_DESCRIPTION_SIMILARITY = Fraction(9, 10)

_CODE_COLUMN = "violation_code"
_DESCRIPTION_COLUMN = "violation_description"


def _materialize_citations(inspections: DataFrame) -> DataFrame:
    """Materialize one row per visit and code. A visit with no violations has a null code."""
    valid_inspections = inspections.where(col("camis").isNotNull() & in_period())
    return materialize(valid_inspections.select(*VISIT, _CODE_COLUMN).distinct())


def persistent_violations(
    inspections: DataFrame, min_visits: int = MIN_STREAK_VISITS
) -> DataFrame:
    """Find streaks of consecutive visits at which a restaurant was cited for the same code.

    Partitions of both windows have at most one row per day, so the date range bounds their size.
    """
    citations = _materialize_citations(inspections)
    latest_first = Window.partitionBy("camis").orderBy(desc("inspection_date"))
    visits = citations.select(*VISIT).distinct()
    visits = visits.withColumn("visits_ago", row_number().over(latest_first) - 1)
    violations = skew_aware_join(
        citations.where(col(_CODE_COLUMN).isNotNull()), visits, VISIT
    )
    # Gaps and islands: the visit number minus the citation number is constant within a streak.
    citation_no = row_number().over(
        Window.partitionBy("camis", _CODE_COLUMN).orderBy("visits_ago")
    )
    return (
        violations.withColumn("streak", col("visits_ago") - citation_no)
        .groupBy("camis", _CODE_COLUMN, "streak")
        .agg(
            F.min("inspection_date").alias("first_date"),
            F.max("inspection_date").alias("last_date"),
            count("*").alias("num_visits"),
            (F.min("visits_ago") == 0).alias("ongoing"),
        )
        .where(col("num_visits") >= min_visits)
        .drop("streak")
    )


def frequent_violation_sets(
    inspections: DataFrame,
    min_support: Fraction = MIN_ITEMSET_SUPPORT,
    min_visits: int = MIN_ITEMSET_VISITS,
) -> DataFrame:
    """Find sets of codes that often co-occur in a visit, with their ``lift`` over independence."""
    citations = _materialize_citations(inspections)
    num_visits = citations.select(*VISIT).distinct().count()
    min_count = max(min_visits, math.ceil(min_support * num_visits))
    itemsets = find_frequent_itemsets(
        citations.where(col(_CODE_COLUMN).isNotNull()), VISIT, _CODE_COLUMN, min_count
    )
    itemset_shares = itemsets.withColumn(
        "share", try_divide("support", lit(num_visits))
    )
    code_shares = itemset_shares.where(size("itemset") == 1).select(
        get("itemset", 0).alias(_CODE_COLUMN), col("share").alias("own_share")
    )
    return (
        itemset_shares.where(size("itemset") > 1)
        .withColumn(_CODE_COLUMN, explode("itemset"))
        .join(code_shares, _CODE_COLUMN)
        .groupBy("itemset", "support", "share")
        .agg(product("own_share").alias("expected_share"))
        .select(
            array_join("itemset", ",").alias("violation_codes"),
            size("itemset").alias("set_size"),
            col("support").alias("num_visits"),
            (col("share") / col("expected_share")).alias("lift"),
        )
    )


def top_violations_by_cuisine(
    analysis: DataFrame,
    k: int = VIOLATIONS_PER_CUISINE,
    min_restaurants: int = MIN_CUISINE_RESTAURANTS,
) -> DataFrame:
    """Return each cuisine's top ``k`` violations, with their ``lift`` over their overall share."""
    counts = materialize(
        analysis.select(
            col("cuisine_description").alias("cuisine"), "camis", _DESCRIPTION_COLUMN
        )
        .where(col("cuisine").isNotNull())
        .groupingSets(
            [["cuisine", "camis"], ["cuisine", _DESCRIPTION_COLUMN]],
            "cuisine",
            "camis",
            _DESCRIPTION_COLUMN,
        )
        .agg(count("*").alias("frequency"))
    )
    has_violation = col(_DESCRIPTION_COLUMN).isNotNull()
    violation_counts = counts.where(has_violation).drop("camis")
    total_violations = violation_counts.agg(F.sum("frequency")).first()[0]
    overall_shares = violation_counts.groupBy(_DESCRIPTION_COLUMN).agg(
        (F.sum("frequency") / total_violations).alias("overall_share")
    )
    cuisines = (
        counts.groupBy("cuisine")
        .agg(
            count("camis").alias("restaurants"),
            F.sum(when(has_violation, col("frequency"))).alias("cuisine_rows"),
        )
        .where(col("restaurants") >= min_restaurants)
    )
    share = col("frequency") / col("cuisine_rows")
    return (
        top_k_per_key(
            violation_counts, ["cuisine"], [desc("frequency"), _DESCRIPTION_COLUMN], k
        )
        .join(cuisines, "cuisine")
        .join(overall_shares, _DESCRIPTION_COLUMN)
        .select(
            "cuisine",
            "place",
            _DESCRIPTION_COLUMN,
            "frequency",
            share.alias("cuisine_share"),
            (share / col("overall_share")).alias("lift"),
        )
    )


def cluster_violation_descriptions(
    cleaned_inspections: DataFrame,
    min_similarity: Fraction = MIN_DESCRIPTION_SIMILARITY,
) -> DataFrame:
    """Cluster near-duplicate descriptions and label each cluster with its most frequent one."""
    descriptions = materialize(
        cleaned_inspections.where(col(_DESCRIPTION_COLUMN).isNotNull())
        .groupBy(_DESCRIPTION_COLUMN)
        .agg(count("*").alias("frequency"))
        .withColumn("words", word_set(_DESCRIPTION_COLUMN))
    )
    cluster_ids = materialize(group_similar_sets(descriptions, min_similarity))
    clustered = materialize(
        skew_aware_join(descriptions, cluster_ids, ["words"], "left").drop("words")
    )
    cluster_stats = clustered.groupBy("group").agg(
        label_of_max(_DESCRIPTION_COLUMN, "frequency").alias("group_text"),
        F.sum("frequency").alias("group_frequency"),
    )
    # A description with no words has no cluster ID, so it is unmatched and forms its own cluster.
    return skew_aware_join(clustered, cluster_stats, ["group"], "left").select(
        _DESCRIPTION_COLUMN,
        "frequency",
        coalesce("group_text", _DESCRIPTION_COLUMN).alias("group_text"),
        coalesce("group_frequency", "frequency").alias("group_frequency"),
    )
