"""The six reports built from the analysis table.

The ``total_inspections`` and ``num_inspections`` columns are row counts, so they count violations
or visits depending on the table's grain. A lower score is better.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    grouping,
    percentile,
    substring,
    when,
)

from platelot.functions.categories import value_band, value_band_number
from platelot.functions.measures import (
    critical_rate,
    exact_std_dev,
    grade_rate,
    restaurant_count,
    std_dev_exceeds,
)
from platelot.operators.rows import ascending_nulls_last, top_k
from platelot.sources.scratch import materialize

GRADES = ("A", "B", "C")

MIN_CUISINE_RESTAURANTS = 20
MIN_PROFILE_ROWS = 5
MAX_LISTED_ANOMALIES = 500
MAX_LISTED_VIOLATIONS = 30
VIOLATION_LABEL_LENGTH = 100

# Anomaly types in evaluation order, each with the threshold that must be exceeded.
VOLATILE = "High Score Volatility"
MAX_STD_DEV = 10
OFTEN_CRITICAL = "Frequent Critical Violations"
MAX_CRITICAL_RATE = 0.5
POOR = "Consistently Poor Scores"
MAX_AVG_SCORE = 50
SWINGING = "Extreme Score Swings"
MAX_SCORE_RANGE = 40
NORMAL = "Normal"

PROFILE_KEYS = ["camis", "restaurant_name", "borough", "cuisine_description"]

# All analysis table columns read by at least one of the six reports.
REPORT_INPUT_COLUMNS = [
    *PROFILE_KEYS,
    "property_value",
    "inspection_date",
    "inspection_year",
    "inspection_month",
    "is_critical",
    "score",
    "grade",
    "violation_description",
]


def core_metrics() -> list[Column]:
    """Return the common report aggregates: restaurant count, row count and mean score."""
    return [
        restaurant_count().alias("num_restaurants"),
        count("*").alias("total_inspections"),
        avg("score").alias("avg_score"),
    ]


def cuisine_performance(
    analysis: DataFrame, min_restaurants: int = MIN_CUISINE_RESTAURANTS
) -> DataFrame:
    """Report scores, critical rate and grades per cuisine with enough restaurants, worst first."""
    return (
        analysis.where(col("cuisine_description").isNotNull())
        .groupBy(col("cuisine_description").alias("cuisine"))
        .agg(
            *core_metrics(),
            critical_rate().alias("critical_violation_rate"),
            *(
                grade_rate(grade).alias(f"grade_{grade.lower()}_rate")
                for grade in GRADES
            ),
            exact_std_dev("score").alias("score_std_dev"),
        )
        .where(col("num_restaurants") >= min_restaurants)
        .orderBy(desc_nulls_last("avg_score"), "cuisine")
    )


def borough_comparison(analysis: DataFrame) -> DataFrame:
    """Report scores, critical violations and grades per borough, highest critical rate first.

    The ``_pct`` columns are fractions of all rows, graded or not. Grouping sets count rows by
    restaurant and by score in one pass: the first set gives the restaurant counts, and the second
    is a histogram that gives the exact median without collecting a borough's rows.
    """
    counts = (
        analysis.where(col("borough").isNotNull())
        .groupingSets(
            [["borough", "camis"], ["borough", "score"]], "borough", "camis", "score"
        )
        .agg(
            (grouping("score") == 0).alias("by_score"),
            count("*").alias("rows"),
            count_if(col("is_critical") == 1).alias("critical"),
            *(count_if(col("grade") == grade).alias(grade) for grade in GRADES),
        )
    )

    def total(count_column: str) -> Column:
        return F.sum(when(col("by_score"), col(count_column)))

    scored_rows = F.sum(when(col("score").isNotNull(), col("rows")))
    return (
        counts.groupBy("borough")
        .agg(
            count("camis").alias("num_restaurants"),
            total("rows").alias("total_inspections"),
            (F.sum(col("score") * col("rows").cast("double")) / scored_rows).alias(
                "avg_score"
            ),
            percentile("score", 0.5, col("rows")).alias("median_score"),
            (total("critical") / total("rows")).alias("critical_violation_rate"),
            *(
                (total(g) / total("rows")).alias(f"grade_{g.lower()}_pct")
                for g in GRADES
            ),
            count(when(col("critical") > 0, col("camis"))).alias(
                "restaurants_with_critical_violations"
            ),
        )
        .orderBy(desc("critical_violation_rate"), "borough")
    )


def monthly_trends(analysis: DataFrame) -> DataFrame:
    """Report volume, mean score and critical rate for each month with data, oldest first."""
    return (
        analysis.groupBy("inspection_year", "inspection_month")
        .agg(
            count("*").alias("num_inspections"),
            avg("score").alias("avg_score"),
            critical_rate().alias("critical_rate"),
            restaurant_count().alias("num_restaurants_inspected"),
        )
        .orderBy("inspection_year", "inspection_month")
    )


def build_restaurant_profiles(
    analysis: DataFrame, min_rows: int = MIN_PROFILE_ROWS
) -> DataFrame:
    """Profile each restaurant with enough rows and label it with the first matching anomaly type.

    A restaurant that changed its name, borough or cuisine has one profile per combination. This is
    a single aggregation, so it also works on streaming DataFrames.
    """
    score_range = F.max("score") - F.min("score")
    anomaly_type = (
        when(std_dev_exceeds("score", MAX_STD_DEV), VOLATILE)
        .when(critical_rate() > MAX_CRITICAL_RATE, OFTEN_CRITICAL)
        .when(avg("score") > MAX_AVG_SCORE, POOR)
        .when(score_range > MAX_SCORE_RANGE, SWINGING)
        .otherwise(NORMAL)
    )
    return (
        analysis.groupBy(*PROFILE_KEYS)
        .agg(
            count("*").alias("num_inspections"),
            avg("score").alias("avg_score"),
            exact_std_dev("score").alias("score_std_dev"),
            score_range.alias("score_range"),
            critical_rate().alias("critical_rate"),
            F.min("inspection_date").alias("first_inspection"),
            F.max("inspection_date").alias("last_inspection"),
            anomaly_type.alias("anomaly_type"),
        )
        .where(col("num_inspections") >= min_rows)
    )


def get_top_anomalies(
    profiles: DataFrame, limit: int = MAX_LISTED_ANOMALIES
) -> DataFrame:
    """Return the top anomalous profiles by critical rate, breaking ties by mean score."""
    order = [
        desc("critical_rate"),
        desc_nulls_last("avg_score"),
        *ascending_nulls_last(*PROFILE_KEYS),
    ]
    return profiles.where(col("anomaly_type") != NORMAL).orderBy(*order).limit(limit)


def restaurant_anomalies(
    analysis: DataFrame,
    min_rows: int = MIN_PROFILE_ROWS,
    limit: int = MAX_LISTED_ANOMALIES,
) -> DataFrame:
    """Return the worst-performing restaurants among those flagged with any anomaly type."""
    return get_top_anomalies(build_restaurant_profiles(analysis, min_rows), limit)


def anomaly_type_counts(
    profiles: DataFrame, limit: int = MAX_LISTED_ANOMALIES
) -> DataFrame:
    """Count profiles, restaurants and entries in the top ``limit`` for each anomaly type."""
    profiles = materialize(profiles)
    totals = profiles.groupBy("anomaly_type").agg(
        count("*").alias("num_profiles"), restaurant_count().alias("num_restaurants")
    )
    top_by_type = get_top_anomalies(profiles, limit).groupBy("anomaly_type")
    top_by_type = top_by_type.agg(count("*").alias("num_listed"))
    return totals.join(top_by_type, "anomaly_type", "left").fillna(0)


def property_value_bands(analysis: DataFrame) -> DataFrame:
    """Report inspection results by assessed property value band, lowest band first."""
    value = col("property_value")
    return (
        analysis.where(value.isNotNull())
        .groupBy(value_band(value).alias("property_value_range"))
        .agg(
            *core_metrics(),
            critical_rate().alias("critical_rate"),
            grade_rate("A").alias("grade_a_rate"),
            exact_std_dev("score").alias("score_volatility"),
        )
        .orderBy(value_band_number("property_value_range"))
    )


def build_summary_reports(analysis: DataFrame) -> dict[str, DataFrame]:
    """Build the borough, month and value band reports with only the metrics used by findings.

    Omitting restaurant counts lets all three share one pass that shuffles a row per group and task.
    """
    grouping_sets = {
        "borough": ["borough"],
        "temporal": ["inspection_year", "inspection_month"],
        "property": ["property_value_range"],
    }
    value = col("property_value")
    metrics = materialize(
        analysis.withColumn(
            "property_value_range", when(value.isNotNull(), value_band(value))
        )
        .groupingSets(list(grouping_sets.values()), *chain(*grouping_sets.values()))
        .agg(
            count("*").alias("num_inspections"),
            avg("score").alias("avg_score"),
            critical_rate().alias("critical_rate"),
            critical_rate().alias("critical_violation_rate"),
        )
    )
    return {
        name: metrics.where(col(keys[0]).isNotNull())
        for name, keys in grouping_sets.items()
    }


def rank_violations(
    analysis: DataFrame, limit: int = MAX_LISTED_VIOLATIONS
) -> DataFrame:
    """Return the ``violation_frequency`` report with a leading ``row_no`` rank column.

    The rank cannot be reconstructed from the truncated labels.
    """
    description = col("violation_description")
    stats = (
        analysis.where(description.isNotNull())
        .groupBy(description)
        .agg(
            count("*").alias("frequency"),
            restaurant_count().alias("restaurants_affected"),
            critical_rate().alias("is_critical_rate"),
        )
    )
    label = substring(description, 1, VIOLATION_LABEL_LENGTH).alias(
        "violation_category"
    )
    ranked = top_k(stats, [desc("frequency"), description], limit, "row_no")
    return ranked.orderBy("row_no").select("row_no", label, *stats.columns[1:])


def rank_materialized_violations(
    analysis: DataFrame, limit: int = MAX_LISTED_VIOLATIONS
) -> DataFrame:
    """Rank violations like ``rank_violations``, for a table that is cheap to scan twice.

    Restaurants are counted only for the top violations, grouped by rank. This avoids shuffling a
    description once for every restaurant cited for it.
    """
    description = "violation_description"
    stats = (
        analysis.where(col(description).isNotNull())
        .groupBy(description)
        .agg(count("*").alias("frequency"), critical_rate().alias("is_critical_rate"))
    )
    top_violations = broadcast(
        materialize(top_k(stats, [desc("frequency"), description], limit, "row_no"))
    )
    citations = analysis.join(top_violations, description).select("row_no", "camis")
    restaurant_counts = citations.groupBy("row_no").agg(
        restaurant_count().alias("restaurants_affected")
    )
    label = substring(description, 1, VIOLATION_LABEL_LENGTH).alias(
        "violation_category"
    )
    # The limit drops no rows; it avoids the sampling pass of a global sort.
    ranked = (
        restaurant_counts.join(top_violations, "row_no").orderBy("row_no").limit(limit)
    )
    return ranked.select(
        "row_no", label, "frequency", "restaurants_affected", "is_critical_rate"
    )


def violation_frequency(
    analysis: DataFrame, limit: int = MAX_LISTED_VIOLATIONS
) -> DataFrame:
    """Return the most frequent violations by full description; only the label is truncated."""
    return rank_violations(analysis, limit).drop("row_no")
