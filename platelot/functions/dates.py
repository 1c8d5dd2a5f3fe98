"""Date arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    format_string,
    greatest,
    lit,
    make_date,
    unix_seconds,
    weekday,
    when,
)

DAYS_PER_YEAR = 365
_SECONDS_PER_DAY = 86_400


def building_age(year_built: Column, as_of_date: Column) -> Column:
    """Return fractional years from 1 January of ``year_built`` to ``as_of_date``, floored at 0."""
    age_days = datediff(as_of_date, make_date(year_built, lit(1), lit(1)))
    return when(year_built.isNotNull(), greatest(age_days, lit(0)) / DAYS_PER_YEAR)


def month_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as ``yyyy-MM``."""
    return format_string("%04d-%02d", year, month)


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def sliding_window_starts(date: Column | str, weeks: int) -> Column:
    """Return the Monday start dates of all windows of ``weeks`` weeks that contain ``date``."""
    return array(
        *(date_sub(date, weekday(date) + 7 * offset) for offset in range(weeks))
    )
