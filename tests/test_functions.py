import math
import statistics
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from platelot.functions import casts, categories, dates, measures, text
from platelot.schemas import BYTES, INT, LONG
from tests.support import collect_column, make_df


def assert_function_outputs(spark, data_type, function, cases):
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in cases])
    assert (
        dict(
            zip(
                cases,
                collect_column(input_df.select(function(col("x")).alias("y")), "y"),
            )
        )
        == cases
    )


def test_to_integer_rounds_half_away_from_zero_and_nulls_invalid_input(spark):
    valid = {
        "12": 12,
        "12.5": 13,
        "-12.5": -13,
        "12.4999999999999999999": 12,
        "1.2e1": 12,
        "-0": 0,
    }
    edge_cases = {
        "2147483647.4": 2**31 - 1,
        "1e-999999999": 0,
        "0e999999999": 0,
        "0.5": 1,
        "007": 7,
    }
    invalid = [
        "2147483647.5",
        "1e999999999",
        "",
        " 1",
        "1\n",
        "1,000",
        "1d",
        "0x1",
        "NaN",
        "١",
        None,
    ]
    assert_function_outputs(
        spark,
        "string",
        lambda x: casts.to_integer(x, INT),
        valid | edge_cases | dict.fromkeys(invalid),
    )


def test_to_integer_preserves_long_precision(spark):
    cases = {
        "4000010010.00000000": 4000010010,
        "4.00001001E+9": 4000010010,
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    }
    assert_function_outputs(spark, "string", lambda x: casts.to_integer(x, LONG), cases)


def test_to_double_accepts_only_finite_decimal_numbers(spark):
    invalid = dict.fromkeys(["1e400", "Infinity", "NaN", "1f", "1,250", "", "."])
    assert_function_outputs(
        spark,
        "string",
        casts.to_double,
        {"450000.00000": 450000.0, "-1.5E3": -1500.0} | invalid,
    )


def test_to_day_validates_dates_and_drops_time(spark):
    valid = ["2024-02-29", "2024-02-29T23:59:59.999", "2024-02-29T23:59:59-05:00"]
    invalid = [
        "2023-02-29",
        "2024",
        "2024-2-9",
        "02/29/2024",
        "2024-02-29T",
        "2024-02-29T25:00",
        "",
    ]
    cases = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(
        [*invalid, "0000-01-01"]
    )
    assert_function_outputs(spark, "string", casts.to_day, cases)


def test_convert_raises_on_unsupported_type(spark):
    with pytest.raises(TypeError, match="binary"):
        casts.convert(lit("1"), BYTES)


def test_trimming_removes_spaces_only(spark):
    cases = {" CAFÉ  Ø ": "café  ø", "\tA\n": "\ta\n", " ": "", None: None}
    assert_function_outputs(spark, "string", text.trimmed_lower, cases)


def test_title_case_capitalizes_after_any_non_letter(spark):
    cases = {
        "coffee/tea": "Coffee/Tea",
        "TEX-MEX": "Tex-Mex",
        "o'élan 2go": "O'Élan 2Go",
        "": "",
    }
    assert_function_outputs(
        spark, "string", text.title_case, cases | {"食堂cafe": "食堂cafe", None: None}
    )


def test_one_decimal_matches_python_float_formatting(spark):
    numbers = [n / 20 for n in range(1, 400)] + [1234.56, 20.25, -4.35, 0.0]
    assert_function_outputs(
        spark,
        "double",
        text.one_decimal,
        {number: f"{number:.1f}" for number in numbers},
    )


def test_word_set_extracts_distinct_alphanumeric_tokens(spark):
    cases = {
        "past 6 °c, past_due": ["6", "c", "due", "past"],
        "½ - ²": [],
        "sauté": ["sauté"],
    }
    assert_function_outputs(spark, "string", text.word_set, cases)


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("null", None),
    ]
    fingerprints_df = make_df(spark, "a string, b string", rows * 2).select(
        text.fingerprint("a", "b")
    )
    assert fingerprints_df.distinct().count() == len(rows)


def test_band_lower_bounds_are_inclusive(spark):
    scores = {
        13: "A (0-13)",
        14: "B (14-27)",
        27: "B (14-27)",
        28: "C (28+)",
        None: "UNKNOWN",
    }
    assert_function_outputs(spark, "int", categories.score_category, scores)
    values = {
        99_999.9: "$0-100K",
        1e5: "$100K-500K",
        5e5: "$500K-1M",
        1e6: "$1M-5M",
        5e6: "$5M+",
    }
    assert_function_outputs(
        spark,
        "double",
        categories.value_band,
        values | {None: "Unknown", math.nan: "$5M+"},
    )
    assert_function_outputs(
        spark,
        "string",
        categories.value_band_number,
        {"$0-100K": 1, "$5M+": 5, "Unknown": 6},
    )


def test_critical_flag_must_match_exactly(spark):
    cases = {"Critical": 1, "Not Critical": 0} | dict.fromkeys(
        ["critical", "Critical ", "", None]
    )
    assert_function_outputs(spark, "string", categories.critical_indicator, cases)


def test_building_age(spark):
    def compute_age(year_built):
        return dates.building_age(year_built, lit(date(2020, 1, 1)))

    assert_function_outputs(
        spark, "int", compute_age, {1920: 36525 / 365, 2021: 0.0, None: None}
    )


def test_date_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 10, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    assert_function_outputs(
        spark, "timestamp", dates.utc_day, {ts: ts.date() for ts in timestamps}
    )
    mondays = [date(2024, 1, 8), date(2024, 1, 1)]
    cases = {date(2024, 1, 8): mondays, date(2024, 1, 14): mondays}
    assert_function_outputs(
        spark, "date", lambda day: dates.sliding_window_starts(day, 2), cases
    )


def test_critical_rate_includes_nulls_in_denominator(spark):
    flags_df = make_df(spark, "is_critical int", [(1,), (0,), (None,)])
    assert flags_df.agg(measures.critical_rate()).first()[0] == 1 / 3


def test_standard_deviation_is_exact(spark):
    groups = [
        [3, 13, 23],
        [2**31 - 1, 2**31 - 11, 2**31 - 21],
        [0, 2**31 - 1] * 3,
        [5],
        [],
    ]
    rows = [(n, score) for n, scores in enumerate(groups) for score in [*scores, None]]
    result = make_df(spark, "n int, score int", rows).groupBy("n")
    result = result.agg(
        measures.exact_std_dev("score"), measures.std_dev_exceeds("score", 10)
    )
    assert [row[1:] for row in result.orderBy("n").collect()] == [
        (10.0, False),
        (10.0, False),
        (pytest.approx(statistics.stdev(groups[2])), True),
        (None, False),
        (None, None),
    ]


def test_min_max_labels_ignore_nulls_and_break_ties_by_lowest_label(spark):
    df = make_df(
        spark,
        "name string, x int",
        [("d", 1), ("c", 1), ("f", 9), ("e", 9), ("a", None)],
    )
    result_df = df.agg(
        measures.label_of_min("name", "x"), measures.label_of_max("name", "x")
    )
    assert result_df.first() == ("c", "e")
