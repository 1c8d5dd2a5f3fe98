"""Aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)


def rate(condition: Column) -> Column:
    """Return the fraction of rows matching ``condition``. Nulls count towards the denominator."""
    return try_divide(count_if(condition), F.count("*"))


def critical_rate() -> Column:
    """Return the fraction of rows with a critical violation."""
    return rate(col("is_critical") == 1)


def grade_rate(grade: str) -> Column:
    """Return the fraction of rows with the given grade."""
    return rate(col("grade") == grade)


def restaurant_count() -> Column:
    """Count distinct restaurants exactly. Spark shuffles by restaurant first, which avoids skew."""
    return count_distinct("camis")


def exact_sum(column: Column) -> Column:
    """Sum 64-bit integers as decimals so that rounding errors cannot affect comparisons."""
    return F.sum(column.cast("decimal(20,0)"))


def exact_std_dev(col_name: str) -> Column:
    """Return the sample standard deviation of 32-bit integers, independent of row order."""
    numerator, denominator = _variance_fraction(col_name)
    return sqrt(try_divide(numerator.cast("double"), denominator.cast("double")))


def std_dev_exceeds(col_name: str, threshold: int) -> Column:
    """Check whether the sample standard deviation exceeds ``threshold``, using exact arithmetic."""
    numerator, denominator = _variance_fraction(col_name)
    return numerator > denominator * threshold**2


def _variance_fraction(col_name: str) -> tuple[Column, Column]:
    value = col(col_name).cast("long")
    count, total = (agg.cast("decimal(19,0)") for agg in (F.count(value), F.sum(value)))
    return count * exact_sum(value * value) - total * total, count * (count - 1)


def label_of_min(label_col: str, metric_col: str) -> Column:
    """Return the label with the lowest non-null metric, breaking ties by the lowest label."""
    return _first_by(label_col, col(metric_col))


def label_of_max(label_col: str, metric_col: str) -> Column:
    """Return the label with the highest non-null metric, breaking ties by the lowest label."""
    return _first_by(label_col, -col(metric_col))


def _first_by(label_col: str, sort_key: Column) -> Column:
    return min_by(label_col, when(sort_key.isNotNull(), struct(sort_key, label_col)))
