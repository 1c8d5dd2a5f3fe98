"""Reports on scored visits: trends over time, neighbor comparisons and restaurant chains.

A restaurant has at most one visit per day, so a window partition over its visits is bounded by the
date range, regardless of how many rows it has in the ingested table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    grouping,
    lag,
    last_day,
    lead,
    least,
    lit,
    make_date,
    median,
    sequence,
    try_divide,
    when,
    year,
)

from platelot.analytics.charts import DECLINING, IMPROVING
from platelot.analytics.preparation import ANALYSIS_START_DATE, has_valid_bbl
from platelot.analytics.reports import GRADES, MAX_SCORE_RANGE
from platelot.functions.categories import score_category
from platelot.functions.dates import DAYS_PER_YEAR
from platelot.functions.measures import exact_sum, label_of_max, restaurant_count
from platelot.functions.text import trimmed_lower
from platelot.operators.ordered import SlicedRows

MIN_NEIGHBORHOOD_VISITS = 5


def compare_consecutive_visits(visits: DataFrame) -> DataFrame:
    """Compare each visit with the restaurant's previous visit, excluding first visits."""
    visit_window = Window.partitionBy("camis").orderBy("inspection_date")
    return (
        visits.select(
            "camis",
            "inspection_date",
            "score",
            lag("inspection_date").over(visit_window).alias("previous_date"),
            lag("score").over(visit_window).alias("previous_score"),
        )
        .where(col("previous_date").isNotNull())
        .withColumn("score_change", col("score") - col("previous_score"))
        .withColumn("days_between", datediff("inspection_date", "previous_date"))
    )


def sudden_score_changes(
    visits: DataFrame, threshold: int = MAX_SCORE_RANGE
) -> DataFrame:
    """Find visits where the score rose or fell by more than ``threshold`` points."""
    return compare_consecutive_visits(visits).where(F.abs("score_change") > threshold)


def score_category_transitions(visits: DataFrame) -> DataFrame:
    """Compute score category transition frequencies and the median days between visits."""
    num_pairs = F.count("*")
    return (
        compare_consecutive_visits(visits)
        .withColumn("from_category", score_category(col("previous_score")))
        .withColumn("to_category", score_category(col("score")))
        .groupBy("from_category", "to_category")
        .agg(
            num_pairs.alias("num_pairs"),
            (
                num_pairs / F.sum(num_pairs).over(Window.partitionBy("from_category"))
            ).alias("from_share"),
            avg("score_change").alias("avg_score_change"),
            # Spark's median keeps one counter per distinct value, here a number of days.
            median("days_between").alias("median_days"),
        )
    )


def compute_neighborhood_trends(
    visits: DataFrame, min_visits: int = MIN_NEIGHBORHOOD_VISITS
) -> DataFrame:
    """Compute the least-squares slope of scores over time in each zip code.

    The sums are exact, so rounding error cannot label a flat trend as improving.
    """
    day = datediff("inspection_date", lit(ANALYSIS_START_DATE)).cast("long")
    score = col("score").cast("long")
    count = F.count("*")
    numerator = count * exact_sum(day * score) - exact_sum(day) * exact_sum(score)
    denominator = count * exact_sum(day * day) - exact_sum(day) * exact_sum(day)
    slope = try_divide(numerator.cast("double"), denominator.cast("double"))
    return (
        visits.where(col("zipcode").isNotNull())
        .groupBy("zipcode")
        .agg(
            count.alias("num_visits"),
            restaurant_count().alias("num_restaurants"),
            avg("score").alias("avg_score"),
            (DAYS_PER_YEAR * slope).alias("points_per_year"),
            when(numerator < 0, IMPROVING).otherwise(DECLINING).alias("trend"),
        )
        .where((col("num_visits") >= min_visits) & col("points_per_year").isNotNull())
    )


def lot_neighbor_comparison(visits: DataFrame) -> DataFrame:
    """Compare each restaurant with the others on its lot to separate building and kitchen issues.

    The neighbors' mean is derived from the lot totals minus the restaurant's own, which avoids a
    self-join. A lot with very many restaurants is ranked across multiple tasks.
    """
    restaurants = (
        visits.where(has_valid_bbl())
        .groupBy("bbl", "camis")
        .agg(F.count("*").alias("num_visits"), F.sum("score").alias("score_sum"))
        .withColumn("avg_score", col("score_sum") / col("num_visits"))
    )
    one = lit(1)
    num_visits = col("num_visits")
    score_sum = col("score_sum")
    ranked = (
        SlicedRows.sort(restaurants, "bbl", desc("avg_score"), "camis")
        .group_sums(
            ["bbl"], lot_restaurants=one, lot_visits=num_visits, lot_sum=score_sum
        )
        .running_sums(["bbl"], position=one)
        .running_sums(["bbl", "avg_score"], position_in_tie=one)
        .rows()
    )
    neighbor_avg = try_divide(
        col("lot_sum") - score_sum, col("lot_visits") - num_visits
    )
    return ranked.where(col("lot_restaurants") > 1).select(
        "bbl",
        "camis",
        "lot_restaurants",
        "num_visits",
        "avg_score",
        neighbor_avg.alias("neighbor_avg_score"),
        (col("position") - col("position_in_tie") + 1).alias("place"),
    )


def chain_report(visits: DataFrame) -> DataFrame:
    """Summarize chains (restaurants sharing a name), with their best and worst branch scores."""
    branch_keys = ["chain_name", "camis"]
    borough_keys = ["chain_name", "boro"]
    is_branch = grouping("camis") == 0
    subtotals = (
        visits.withColumn("chain_name", trimmed_lower("dba"))
        .where(col("chain_name") != "")
        .groupingSets([branch_keys, borough_keys], *branch_keys, "boro")
        .agg(
            when(is_branch, F.count("*")).alias("visits"),
            when(is_branch, F.sum("score")).alias("score_sum"),
        )
        .withColumn("branch_score", col("score_sum") / col("visits"))
    )
    chains = subtotals.groupBy("chain_name").agg(
        F.count("camis").alias("num_restaurants"),
        F.count("boro").alias("num_boroughs"),
        F.sum("visits").alias("num_visits"),
        (F.sum("score_sum") / F.sum("visits")).alias("avg_score"),
        F.min("branch_score").alias("best_branch_score"),
        F.max("branch_score").alias("worst_branch_score"),
        label_of_max("camis", "branch_score").alias("worst_camis"),
    )
    return chains.where(col("num_restaurants") > 1)


def grades_in_force(visits: DataFrame, as_of_year: int) -> DataFrame:
    """Count restaurants by borough and active grade at each month end through ``as_of_year``.

    A letter grade takes effect on the later of its inspection and grade dates, and stays active
    until a later visit's grade takes effect. Counts are running sums of +1/-1 deltas, which avoids
    generating a row per restaurant per month.
    """
    effective_date = greatest("inspection_date", "grade_date")
    latest_first = Window.partitionBy("camis").orderBy(desc("inspection_date"))
    later_visits = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    cutoff_month = lit((as_of_year + 1) * 12)
    grade_intervals = (
        visits.where(col("grade").isin(*GRADES))
        .withColumn("gained", year(effective_date) * 12 + F.month(effective_date) - 1)
        .withColumn("lost", least(F.min("gained").over(later_visits), cutoff_month))
        .where(col("gained") < col("lost"))
    )
    month = col("month")
    num_restaurants = col("num_restaurants")
    grade_window = Window.partitionBy("boro", "grade").orderBy(month)
    net_change = F.sum(when(col("event") == "gained", 1).otherwise(-1))
    month_start = make_date(floor(month / 12).cast("int"), month % 12 + 1, lit(1))
    borough_total = F.sum(num_restaurants).over(Window.partitionBy("month_end", "boro"))
    return (
        grade_intervals.unpivot(["boro", "grade"], ["gained", "lost"], "event", "month")
        .groupBy("boro", "grade", "month")
        .agg(F.sum(net_change).over(grade_window).alias("num_restaurants"))
        .withColumn("next_change", lead(month).over(grade_window))
        .where(num_restaurants > 0)
        .withColumn("month", explode(sequence(month, col("next_change") - 1)))
        .select(
            last_day(month_start).alias("month_end"), "boro", "grade", num_restaurants
        )
        .withColumn("borough_share", num_restaurants / borough_total)
    )
