"""Strict casts from strings. Invalid values become null instead of raising an error.

Spark's built-in casts are both too lenient for feed data (they accept ``NaN``, ``1d``, padded
strings and the date ``2024``) and too strict (they reject ``12.0`` as an integer), so values are
validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring, when
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIME_OF_DAY = (
    r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
)
_DAY_WITH_OPTIONAL_TIME = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:T{_TIME_OF_DAY})?\z"


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite: false for NaN and infinity, null for null input."""
    return F.abs(number) < float("inf")


def to_double(text: Column) -> Column:
    """Cast a decimal string to a finite double. Scientific notation is allowed."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & is_finite(number), number)


def to_integer(text: Column, data_type: IntegralType) -> Column:
    """Cast a decimal string to ``data_type``, rounding half away from zero. Null on overflow.

    Rounding uses decimals because a double cannot represent every 64-bit key. Near-zero values are
    handled first, because rescaling a decimal such as ``1e-999999999`` would stall the task.
    """
    rounded = when(
        F.abs(text.try_cast("double")) < 0.25, lit(0).cast(data_type)
    ).otherwise(text.try_cast("decimal(38,0)").try_cast(data_type))
    return when(text.rlike(_DECIMAL_NUMBER), rounded)


def to_day(text: Column) -> Column:
    """Cast a valid ``yyyy-MM-dd`` string to a date, dropping an optional time after ``T``."""
    return when(
        text.rlike(_DAY_WITH_OPTIONAL_TIME), substring(text, 1, 10).try_cast("date")
    )


def convert(text: Column, data_type: DataType) -> Column:
    """Cast a string column to any of the data types used by the feeds."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return to_double(text)
    if isinstance(data_type, DateType):
        return to_day(text)
    raise TypeError(f"no conversion from text to {data_type.simpleString()}")
