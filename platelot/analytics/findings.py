"""Six findings that condense the reports. Each is one row, or none if its report cannot say."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    max_by,
    min_by,
    printf,
    substring,
    upper,
    when,
)

from platelot.analytics.charts import IMPROVING, compute_yearly_scores
from platelot.analytics.reports import VOLATILE
from platelot.functions.categories import LOWEST_VALUE_BAND, HIGHEST_VALUE_BAND
from platelot.functions.measures import label_of_max, label_of_min
from platelot.functions.text import one_decimal, format_thousands
from platelot.operators.rows import union_all

WORSENING = "WORSENING"
QUOTED_VIOLATION_LENGTH = 60


def compute_value_gap(bands: DataFrame) -> DataFrame:
    """Mean scores in the cheapest and the dearest buildings. A positive gap favours the dear."""
    band = col("property_value_range")
    low = F.max(when(band == LOWEST_VALUE_BAND, col("avg_score")))
    high = F.max(when(band == HIGHEST_VALUE_BAND, col("avg_score")))
    return _aggregate_if(
        bands,
        count_if(band.isin(LOWEST_VALUE_BAND, HIGHEST_VALUE_BAND)) == 2,
        low_avg_score=low,
        high_avg_score=high,
        score_gap=low - high,
    )


def borough_gap(boroughs: DataFrame) -> DataFrame:
    """The boroughs with the highest and lowest critical rate, and the percentage points between."""
    rate = "critical_violation_rate"
    return _aggregate_if(
        boroughs,
        count(rate) > 0,
        worst_borough=upper(label_of_max("borough", rate)),
        best_borough=upper(label_of_min("borough", rate)),
        worst_rate=F.max(rate),
        best_rate=F.min(rate),
        gap_points=100 * F.max(rate) - 100 * F.min(rate),
    )


def cuisine_gap(cuisines: DataFrame) -> DataFrame:
    """The cuisines with the worst and the best mean score, and the gap between them."""
    return _aggregate_if(
        cuisines,
        count("avg_score") > 0,
        riskiest_cuisine=upper(label_of_max("cuisine", "avg_score")),
        safest_cuisine=upper(label_of_min("cuisine", "avg_score")),
        riskiest_score=F.max("avg_score"),
        safest_score=F.min("avg_score"),
        score_gap=F.max("avg_score") - F.min("avg_score"),
    )


def compute_long_term_trend(monthly: DataFrame) -> DataFrame:
    """How the mean score moved from the first year to the last. It takes two years to say."""
    year = "inspection_year"
    first = min_by("avg_score", year)
    last = max_by("avg_score", year)
    return _aggregate_if(
        compute_yearly_scores(monthly),
        count("*") > 1,
        first_year=F.min(year),
        last_year=F.max(year),
        first_score=first,
        last_score=last,
        trend=when(last < first, IMPROVING).otherwise(WORSENING),
        score_change=F.abs(last - first),
    )


def volatile_count(anomalies: DataFrame) -> DataFrame:
    """How many of the listed anomalies are volatile records, if any are."""
    volatile = count_if(col("anomaly_type") == VOLATILE)
    return _aggregate_if(anomalies, volatile > 0, num_volatile=volatile)


def top_violation(violations: DataFrame) -> DataFrame:
    """The first row of a violation report that has ``row_no``, its label cut short for quoting."""
    return violations.where(col("row_no") == 1).select(
        substring("violation_category", 1, QUOTED_VIOLATION_LENGTH).alias("violation"),
        "frequency",
        "restaurants_affected",
    )


def key_findings(reports: Mapping[str, DataFrame]) -> DataFrame:
    """All findings as a numbered list, each with its figures and a sentence.

    A finding that is missing leaves the others and their numbers alone.
    """
    findings = [
        compute_value_gap(reports["property"]).select(
            _finding_columns(
                1, lit(LOWEST_VALUE_BAND), lit(HIGHEST_VALUE_BAND), "score_gap"
            )
        ),
        borough_gap(reports["borough"]).select(
            _finding_columns(2, col("worst_borough"), col("best_borough"), "gap_points")
        ),
        cuisine_gap(reports["cuisine"]).select(
            _finding_columns(
                3, col("riskiest_cuisine"), col("safest_cuisine"), "score_gap"
            )
        ),
        compute_long_term_trend(reports["temporal"]).select(
            _finding_columns(4, col("trend"), col("first_year"), "score_change")
        ),
        volatile_count(reports["anomalies"]).select(
            _finding_columns(5, lit(VOLATILE), lit(None), "num_volatile")
        ),
        top_violation(reports["violations"]).select(
            _finding_columns(
                6, col("violation"), lit(None), "frequency", "restaurants_affected"
            )
        ),
    ]
    listed = union_all(findings).withColumn("statement", _format_statement())
    # The limit cuts nothing. It spares the sampling pass of a full sort.
    return listed.orderBy("finding_no").limit(len(findings))


def _aggregate_if(report: DataFrame, only_if: Column, **measures: Column) -> DataFrame:
    named = [measure.alias(name) for name, measure in measures.items()]
    return report.agg(only_if.alias("_stated"), *named).where("_stated").drop("_stated")


def _finding_columns(
    number: int,
    subject: Column,
    compared_with: Column,
    amount: str,
    restaurants: str | None = None,
) -> list[Column]:
    return [
        lit(number).alias("finding_no"),
        subject.alias("subject"),
        compared_with.cast("string").alias("compared_with"),
        col(amount).cast("double").alias("amount"),
        (col(restaurants) if restaurants else lit(None))
        .cast("long")
        .alias("restaurants"),
    ]


# The sentence of each finding. It can use the subject (1), what that is compared with (2), the
# amount with one decimal (3) or as a count (4), and the number of restaurants (5).
_STATEMENT_TEMPLATES = [
    "The mean score in buildings worth %1$s minus that in buildings worth %2$s is %3$s; "
    "lower scores are better.",
    "The critical violation rate of %1$s is %3$s percentage points above that of %2$s.",
    "%1$s restaurants score %3$s points worse on average than %2$s restaurants.",
    "Scores are %1$s: the change in the yearly mean since %2$s is %3$s.",
    "%4$s of the listed anomalous restaurants show %1$s.",
    'The most common violation, "%1$s", was cited %4$s times in %5$s restaurants.',
]


def _format_statement() -> Column:
    return printf(
        element_at(lit(_STATEMENT_TEMPLATES), col("finding_no")),
        "subject",
        "compared_with",
        coalesce(one_decimal("amount"), lit("unknown")),
        format_thousands("amount"),
        "restaurants",
    )
