"""Data for five charts, independent of any plotting library.

The inputs are aggregated reports with one row per bar or point, so unpartitioned windows are safe
here. They should not be used on the large tables.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    format_string,
    inline,
    lit,
    max_by,
    median,
    min_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from platelot.functions.categories import value_band_number
from platelot.functions.text import one_decimal, title_case, format_thousands
from platelot.operators.rows import top_k, union_all

CHARTED_CUISINES = 15
CHARTED_VIOLATIONS = 10

IMPROVING = "IMPROVING"
DECLINING = "DECLINING"

_GRADE_PCT_COLUMNS = ["grade_a_pct", "grade_b_pct", "grade_c_pct"]

# Chart name -> (label column, {series column: sort column}).
_CHART_SPECS = {
    "cuisine": ("cuisine_label", {"avg_score": "place"}),
    "borough": (
        "borough_label",
        {
            "avg_score": "score_place",
            **dict.fromkeys(["critical_pct", *_GRADE_PCT_COLUMNS], "critical_place"),
            "num_restaurants": "size_place",
        },
    ),
    "temporal": (
        "inspection_year",
        dict.fromkeys(["avg_score", "critical_pct"], "inspection_year"),
    ),
    "property": (
        "property_value_range",
        dict.fromkeys(["avg_score", "critical_pct"], "band_no"),
    ),
    "violations": ("violation_category", {"frequency": "place"}),
}


def over_global_window(agg_expr: Column) -> Column:
    """Evaluate an aggregate over an unpartitioned window spanning the whole report."""
    return agg_expr.over(Window.partitionBy())


def min_max_scale(col_name: str) -> Column:
    """Min-max scale a report column to [0, 1]. Return null if all values are equal."""
    min_value = over_global_window(F.min(col_name))
    max_value = over_global_window(F.max(col_name))
    return try_divide(col(col_name) - min_value, max_value - min_value)


def compute_yearly_scores(monthly: DataFrame) -> DataFrame:
    """Roll up months to years, weighting months equally except in ``weighted_avg_score``."""
    score = col("avg_score")
    row_count = col("num_inspections")
    scored_row_count = F.sum(when(score.isNotNull(), row_count))
    return monthly.groupBy("inspection_year").agg(
        try_divide(_deterministic_sum(score), count(score)).alias("avg_score"),
        (_deterministic_sum(score * row_count) / scored_row_count).alias(
            "weighted_avg_score"
        ),
        (100 * (_deterministic_sum(col("critical_rate")) / count("*"))).alias(
            "critical_pct"
        ),
        F.sum(row_count).alias("num_inspections"),
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum at most twelve values in sorted order, so rounding never breaks a tie between years."""
    return aggregate(sort_array(collect_list(value)), lit(0.0), lambda acc, x: acc + x)


def compute_yearly_trends(monthly: DataFrame) -> DataFrame:
    """Return yearly scores with a ``trend``: improving if the last year scores below the first."""
    first_score = over_global_window(min_by("avg_score", "inspection_year"))
    last_score = over_global_window(max_by("avg_score", "inspection_year"))
    trend = when(last_score < first_score, IMPROVING).otherwise(DECLINING)
    return (
        compute_yearly_scores(monthly)
        .withColumn("trend", trend)
        .orderBy("inspection_year")
    )


def worst_cuisines(cuisines: DataFrame, k: int = CHARTED_CUISINES) -> DataFrame:
    """Return the ``k`` cuisines with the highest (worst) mean scores."""
    scored = cuisines.where(col("avg_score").isNotNull())
    return top_k(scored, [desc("avg_score"), "cuisine"], k).select(
        "place",
        "cuisine",
        title_case("cuisine").alias("cuisine_label"),
        "avg_score",
        min_max_scale("avg_score").alias("scaled_score"),
        one_decimal("avg_score").alias("score_label"),
    )


def borough_panels(boroughs: DataFrame) -> DataFrame:
    """Return mean score, critical and grade percentages, restaurant count and ranks per borough."""

    def rank_by(sort_order: Column) -> Column:
        return row_number().over(Window.orderBy(sort_order, "borough"))

    return boroughs.select(
        "borough",
        title_case("borough").alias("borough_label"),
        "avg_score",
        min_max_scale("avg_score").alias("scaled_score"),
        (100 * col("critical_violation_rate")).alias("critical_pct"),
        *_GRADE_PCT_COLUMNS,
        "num_restaurants",
        rank_by(asc_nulls_last("avg_score")).alias("score_place"),
        rank_by(desc("critical_violation_rate")).alias("critical_place"),
        rank_by(desc("num_restaurants")).alias("size_place"),
    ).orderBy("critical_place")


def value_band_panels(bands: DataFrame) -> DataFrame:
    """Return mean score and critical percentage per value band, flagging rates above the median."""
    rate = col("critical_rate")
    return bands.select(
        value_band_number("property_value_range").alias("band_no"),
        "property_value_range",
        "avg_score",
        min_max_scale("avg_score").alias("scaled_score"),
        (100 * rate).alias("critical_pct"),
        (rate > over_global_window(median(rate))).alias("above_median"),
    ).orderBy("band_no")


def top_violations(violations: DataFrame, k: int = CHARTED_VIOLATIONS) -> DataFrame:
    """Return the first ``k`` rows of a violation report by ``row_no``, with a label per bar."""
    label = format_string(
        "%s violations\n(%s restaurants)",
        format_thousands("frequency"),
        "restaurants_affected",
    )
    return violations.where(col("row_no") <= k).select(
        col("row_no").alias("place"),
        "violation_category",
        "frequency",
        "restaurants_affected",
        label.alias("count_label"),
    )


def build_chart_tables(reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the table for each chart, keyed by the name of its source report."""
    return {
        "cuisine": worst_cuisines(reports["cuisine"]),
        "borough": borough_panels(reports["borough"]),
        "temporal": compute_yearly_trends(reports["temporal"]),
        "property": value_band_panels(reports["property"]),
        "violations": top_violations(reports["violations"]),
    }


def unpivot_chart_tables(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all chart tables to long format: one row per point, numbered within its series."""
    long_tables = []
    for chart, (label_col, sort_cols) in _CHART_SPECS.items():
        points = [
            struct(
                lit(series).alias("series"),
                col(sort_col).cast("long").alias("position"),
                col(series).cast("double").alias("point_value"),
            )
            for series, sort_col in sort_cols.items()
        ]
        id_cols = [
            lit(chart).alias("chart"),
            col(label_col).cast("string").alias("label"),
        ]
        long_tables.append(charts[chart].select(*id_cols, inline(array(*points))))
    point_no = row_number().over(
        Window.partitionBy("chart", "series").orderBy("position")
    )
    return union_all(long_tables).select(
        "chart", "series", point_no.alias("point_no"), "label", "point_value"
    )
