"""Text normalisation and number formatting for labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    format_number,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    upper,
)


def trimmed_lower(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to lower case. Tabs and inner spaces are preserved."""
    return lower(trim(text))


def trim_and_upper(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to upper case. Tabs and inner spaces are preserved."""
    return upper(trim(text))


def title_case(text: Column | str) -> Column:
    """Capitalise each run of letters: ``Coffee/Tea``, where ``initcap`` gives ``Coffee/tea``."""
    segments = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def word_set(text: Column | str) -> Column:
    """Return the sorted distinct words, where a word is a run of letters and decimal digits."""
    return sort_array(
        array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0))
    )


def one_decimal(number: Column | str) -> Column:
    """Format a number to one decimal place, rounding half to even, without thousands separators."""
    return replace(format_number(number, 1), lit(","), lit(""))


def format_thousands(number: Column | str) -> Column:
    """Format a whole number with commas as thousands separators."""
    return format_number(number, 0)


def fingerprint(*columns: Column | str) -> Column:
    """Return a SHA-256 digest of the given columns. Nulls and empty strings hash differently."""
    return unhex(sha2(to_json(struct(*columns)), 256))
