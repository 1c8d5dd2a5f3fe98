"""Shared definitions of the category labels and bands used in the analysis."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when

Bands = Sequence[tuple[str, float | None]]

# (label, exclusive upper bound) pairs in ascending order.
SCORE_CATEGORIES: Bands = (("A (0-13)", 14), ("B (14-27)", 28), ("C (28+)", None))
VALUE_BANDS: Bands = (
    ("$0-100K", 100_000),
    ("$100K-500K", 500_000),
    ("$500K-1M", 1_000_000),
    ("$1M-5M", 5_000_000),
    ("$5M+", None),
)
UNKNOWN_SCORE = "UNKNOWN"
UNKNOWN_VALUE = "Unknown"

LOWEST_VALUE_BAND = VALUE_BANDS[0][0]
HIGHEST_VALUE_BAND = VALUE_BANDS[-1][0]


def band_label(value: Column, bands: Bands, null_label: str) -> Column:
    """Return the label of the band containing ``value``. Upper bounds are exclusive."""
    label = when(value.isNull(), null_label)
    for name, upper_bound in bands[:-1]:
        label = label.when(value < upper_bound, name)
    return label.otherwise(bands[-1][0])


def score_category(score: Column) -> Column:
    """Return the grade category implied by a score, regardless of the recorded grade."""
    return band_label(score, SCORE_CATEGORIES, UNKNOWN_SCORE)


def value_band(value: Column) -> Column:
    """Return the band label for an assessed property value."""
    return band_label(value, VALUE_BANDS, UNKNOWN_VALUE)


def value_band_number(label: Column | str) -> Column:
    """Return the 1-based sort order of a value band, lowest first and the unknown band last."""
    labels = [name for name, _ in VALUE_BANDS] + [UNKNOWN_VALUE]
    return call_function("array_position", lit(labels), label).cast("int")


def critical_indicator(flag: Column) -> Column:
    """Map exact matches of ``Critical`` to 1 and ``Not Critical`` to 0, otherwise null."""
    return when(flag == "Critical", 1).when(flag == "Not Critical", 0)
