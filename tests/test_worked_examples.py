"""Test queries on synthetic rows against hand-computed results for ties, nulls and boundaries."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import pytest

from platelot.cli import get_builtin_queries
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, make_inspection, make_lot

A, B, C = "A (0-13)", "B (14-27)", "C (28+)"
CRITICAL = {"critical_flag": "Critical"}


@dataclass(frozen=True)
class Example:
    """Input rows and the expected result after filtering by ``where`` and selecting ``columns``."""

    inspections: Sequence[dict]
    expected: Sequence[tuple]
    lots: Sequence[dict] = ()
    columns: Sequence[str] = ("*",)
    where: str = "true"


def make_date(day, month=1, year=2020):
    return date(year, month, day)


def visits(camis, *scores, **overrides):
    """Build one inspection per score for a single restaurant, on consecutive days."""
    daily_scores = enumerate(scores, start=1)
    return [
        make_inspection(camis=camis, inspection_date=make_date(d), score=s, **overrides)
        for d, s in daily_scores
    ]


def make_cuisine_inspections(cuisine, score, restaurants=20, **overrides):
    shared_fields = {"cuisine_description": cuisine, "score": score} | overrides
    return [
        make_inspection(camis=f"{cuisine} {i}", **shared_fields)
        for i in range(restaurants)
    ]


def make_lots_with_assessed_values(*values):
    return [
        make_lot(bbl=bbl, assesstot=value) for bbl, value in enumerate(values, start=1)
    ]


def make_graded_inspection(
    camis, grade, inspection_month, grade_month=None, **overrides
):
    """Build a 2025 inspection with a grade date in ``grade_month``, or null if omitted."""
    dates = {"inspection_date": make_date(15, inspection_month, 2025)}
    dates["grade_date"] = grade_month and make_date(30, grade_month, 2025)
    return make_inspection(camis=camis, grade=grade, **dates, **overrides)


CUISINE_INSPECTIONS = [
    *make_cuisine_inspections("tea/café", 30),
    *make_cuisine_inspections("zest", 30),
    *make_cuisine_inspections("soup", 10),
]
CUISINE_INSPECTIONS += [
    *make_cuisine_inspections("rare", 99, restaurants=19),
    *make_cuisine_inspections("unscored", -1),
]
BOROUGH_INSPECTIONS = [
    *visits("1", 10, boro="b side", **CRITICAL),
    *visits("2", -1, boro="a", **CRITICAL),
]
BOROUGH_INSPECTIONS += [
    *visits("3", 20, boro="c"),
    *visits("4", 20, boro="c"),
    *visits("5", 9, boro=None),
]
# Restaurant 2 has a standard deviation of exactly 10; restaurant 3 is one row below the minimum.
SCORE_HISTORY_INSPECTIONS = [
    *visits("1", 0, 0, 20, 30, 30),
    *visits("2", 0, 0, 10, 20, 20),
    *visits("3", 0, 0, 9, 90),
]
PARTIALLY_MATCHED_INSPECTIONS = [
    *visits("1", 5, 6) * 2,
    *visits("2", 5, bbl=2),
    *visits("3", 5, dba=None),
]
DUPLICATE_KEY_LOTS = [make_lot(), make_lot(), make_lot(assesstot=None)]

EXAMPLES = {
    "chain_report": Example(
        [*visits("2", 30, dba=" Hut"), *visits("10", 20, 40, dba="HUT", boro=None)]
        + [
            *visits("3", 10, -1, dba="hut"),
            *visits("4", 1, dba=" "),
            *visits("5", 1, dba=""),
        ],
        [("hut", 3, 1, 4, 25.0, 10.0, 30.0, "10")],
    ),
    "lot_neighbor_comparison": Example(
        [
            *visits("1", 10, 30),
            *visits("2", 20),
            *visits("3", 5),
            *visits("4", 9, bbl=2),
        ]
        + [*visits("5", 9, bbl=0), *visits("6", 9, bbl=0)],
        [
            (1, "1", 3, 2, 20.0, 12.5, 1),
            (1, "2", 3, 1, 20.0, 15.0, 1),
            (1, "3", 3, 1, 5.0, 20.0, 3),
        ],
    ),
    "precinct_comparison": Example(
        [*visits("1", 10, **CRITICAL), *visits("2", 30, bbl=2), *visits("3", 20, bbl=3)]
        + visits("4", -1, bbl=4),
        [
            ("North", 1, 2, 2, 20.0, 0.5, 150.0, 20.0, 1),
            ("North", 2, 1, 1, 20.0, 0.0, None, 20.0, 1),
            ("North", 3, 1, 1, None, 0.0, 7.0, 20.0, None),
        ],
        [
            make_lot(bbl=bbl, policeprct=precinct, assesstot=value)
            for bbl, precinct, value in [
                (1, 1, 100.0),
                (2, 1, 200.0),
                (3, 2, 0.0),
                (4, 3, 7.0),
            ]
        ],
    ),
    "building_score_correlations": Example(
        [
            *visits("1", 1),
            *visits("2", 2, bbl=2),
            *visits("3", 3, bbl=3),
            *visits("4", -1),
        ],
        [
            ("property_value", 3, 0.75**0.5, 0.75**0.5),
            ("year_built", 3, None, None),
            ("retailarea", 0, None, None),
            ("building_age_at_inspection", 3, None, None),
        ],
        make_lots_with_assessed_values(1.0, 1.0, 4.0),
    ),
    "borough_cuisine_year_totals": Example(
        [*visits("1", 10, 20), *visits("1", -1, -1, boro=None, **CRITICAL)],
        [
            ("all", None, None, None, 1, 4, 15.0, 0.5),
            ("b", None, None, None, 1, 2, None, 1.0),
            ("b", "North", None, None, 1, 2, 15.0, 0.0),
        ],
        where="grouped_by in ('all', 'b')",
    ),
    "building_age_bands": Example(
        [
            *visits("1", 10, grade=" a"),
            *visits("2", 20, bbl=2),
            *visits("3", -1, bbl=3),
        ],
        [
            (25, 1, 1, 10.0, 0.0, 1.0),
            (0, 1, 1, 20.0, 0.0, 0.0),
            (None, 1, 1, None, 0.0, 0.0),
        ],
        [
            make_lot(yearbuilt=1995),
            make_lot(bbl=2, yearbuilt=1996),
            make_lot(bbl=3, yearbuilt=0),
        ],
    ),
    "value_gap_by_stratum": Example(
        [*visits("1", 10, 20, -1), *visits("2", 99, bbl=2), *visits("3", 40, bbl=3)]
        + visits("4", 5, boro="South"),
        [("North", "soup", 2, 1, 1, 1, 15.0, 40.0, -25.0)],
        make_lots_with_assessed_values(99_999.0, 100_000.0, 5_000_000.0),
    ),
    "join_coverage": Example(
        [*visits("1", 5) * 2, *visits(None, 5, bbl=None), *visits("3", 5, bbl=0)]
        + visits("4", 5, bbl=9),
        [("joined", 1, 1, 0.25), ("no_bbl", 1, 0, 0.25), ("no_value", 1, 1, 0.25)]
        + [("no_lot", 1, 1, 0.25)],
        [*DUPLICATE_KEY_LOTS, make_lot(bbl=0, assesstot=None)],
        ["outcome", "num_rows", "num_restaurants", "row_share"],
    ),
    "join_success": Example(
        PARTIALLY_MATCHED_INSPECTIONS,
        [("restaurant_lots", 2, 2), ("analysis_data", 2, 5)],
        DUPLICATE_KEY_LOTS,
    ),
    "table_summary": Example(
        PARTIALLY_MATCHED_INSPECTIONS,
        [("inspections", 4), ("tax_lots", 3), ("restaurant_lots", 2)]
        + [("clean_inspections", 3), ("clean_lots", 2), ("analysis_data", 5)],
        [*DUPLICATE_KEY_LOTS, make_lot(bbl=0)],
    ),
    "cleaning_funnel": Example(
        [*visits(None, None) * 3, *visits("", 0, -1)]
        + [
            make_inspection(inspection_date=d)
            for d in (date(2014, 12, 31), date(2015, 1, 1))
        ],
        [
            ("repeated", 2),
            ("no_camis", 1),
            ("before_2015", 1),
            ("kept_blanked", 1),
            ("kept", 2),
        ]
        + [("bad_bbl", 1)],
        [make_lot(bbl=0, assesstot=0.0)],
        ["outcome", "num_rows"],
        "num_rows > 0",
    ),
    "column_profile": Example(
        [make_inspection(dba=name) for name in ("", "", "é😀", None, None, None)],
        [
            ("dba", 6, 3, 2, 2, 2),
            ("grade", 6, 6, 0, 0, None),
            ("score", 6, 0, 1, 6, None),
        ],
        columns=[
            "column_name",
            "num_rows",
            "num_nulls",
            "num_distinct",
            "top_count",
            "max_length",
        ],
        where="column_name in ('dba', 'grade', 'score')",
    ),
    "conflicting_lots": Example(
        PARTIALLY_MATCHED_INSPECTIONS,
        [(1, 3, 250_000.0, 250_000.0, 2, 4), (3, 2, None, None, 0, 0)],
        [*DUPLICATE_KEY_LOTS, make_lot(borough="no"), make_lot(bbl=2), make_lot(bbl=2)]
        + [make_lot(bbl=3, assesstot=0.0), make_lot(bbl=3, assesstot=-1.0)],
    ),
    "approx_heavy_keys": Example(
        [make_inspection(dba=None, bbl=bbl) for bbl in [7, 7, 7, *range(100, 397)]],
        [("bbl", "7", 3)],
    ),
    "grade_by_score_category": Example(
        [*visits("1", 13, 14, -1, grade="a "), *visits("2", 0, grade="Z")],
        [
            (A, "A", 1, 1, 0.5, True),
            (A, "Z", 1, 1, 0.5, None),
            (B, "A", 1, 1, 1.0, False),
        ]
        + [("UNKNOWN", "A", 1, 1, 1.0, None)],
    ),
    "top_violations_by_cuisine": Example(
        [
            row
            for text in "abcdefghijk"
            for row in make_cuisine_inspections("soup", 1, violation_description=text)
        ]
        + make_cuisine_inspections(
            "rare", 1, restaurants=10, violation_description="J"
        ),
        [("soup", 10, "j", 20, 1 / 11, (1 / 11) / (30 / 230))],
        where="place >= 10 or cuisine = 'rare'",
    ),
    "sudden_score_changes": Example(
        [*visits("1", 10, 50, -1, 9), *visits("2", 99)],
        [("1", make_date(4), 9, make_date(2), 50, -41, 2)],
    ),
    "score_category_transitions": Example(
        [*visits("1", 13, 14), *visits("2", 0, -1, 27, 28), *visits("3", 5, 5)],
        [
            (A, B, 2, 2 / 3, 14.0, 1.5),
            (A, A, 1, 1 / 3, 0.0, 1.0),
            (B, C, 1, 1.0, 1.0, 1.0),
        ],
    ),
    "grades_in_force": Example(
        # Restaurant 1's C is never active: a later visit's grade supersedes it before its grade date.
        [
            make_graded_inspection("1", "C", 9, 12),
            make_graded_inspection("1", "A", 11),
            make_graded_inspection("1", "Z", 12),
        ]
        + [
            make_graded_inspection("2", "B", 10, 9),
            make_graded_inspection("2", "b ", 12, boro=None),
        ],
        [
            (make_date(31, 10, 2025), "North", "B", 1, 1.0),
            (make_date(30, 11, 2025), "North", "A", 1, 0.5),
            (make_date(30, 11, 2025), "North", "B", 1, 0.5),
            (make_date(31, 12, 2025), "North", "A", 1, 1.0),
            (make_date(31, 12, 2025), None, "B", 1, 1.0),
        ],
    ),
    "anomaly_type_counts": Example(
        SCORE_HISTORY_INSPECTIONS,
        [("High Score Volatility", 1, 1, 1), ("Normal", 1, 1, 0)],
    ),
    "volatile_count": Example(SCORE_HISTORY_INSPECTIONS, [(1,)]),
    "worst_cuisines": Example(
        CUISINE_INSPECTIONS,
        [
            (1, "tea/café", "Tea/Café", 30.0, 1.0, "30.0"),
            (2, "zest", "Zest", 30.0, 1.0, "30.0"),
        ]
        + [(3, "soup", "Soup", 10.0, 0.0, "10.0")],
    ),
    "cuisine_gap": Example(
        CUISINE_INSPECTIONS, [("TEA/CAFÉ", "SOUP", 30.0, 10.0, 20.0)]
    ),
    "borough_panels": Example(
        BOROUGH_INSPECTIONS,
        [("A", None, 3, 1, 2), ("B Side", 0.0, 1, 2, 3), ("C", 1.0, 2, 3, 1)],
        columns=[
            "borough_label",
            "scaled_score",
            "score_place",
            "critical_place",
            "size_place",
        ],
    ),
    "borough_gap": Example(BOROUGH_INSPECTIONS, [("A", "C", 1.0, 0.0, 100.0)]),
    "value_band_panels": Example(
        [*visits("1", 10), *visits("2", 20, bbl=2), *visits("3", 40, bbl=2, **CRITICAL)]
        + visits("4", -1, bbl=3, **CRITICAL),
        [
            (2, "$100K-500K", 10.0, 0.0, 0.0, False),
            (4, "$1M-5M", 30.0, 1.0, 50.0, False),
        ]
        + [(5, "$5M+", None, None, 100.0, True)],
        make_lots_with_assessed_values(100_000.0, 1_000_000.0, 5_000_000.0),
    ),
    "top_violation": Example(
        [*visits("1", 1, 2, violation_description="a" * 61), *visits("2", 1, 2, 3)]
        + make_cuisine_inspections("soup", 1, restaurants=2, violation_description="B"),
        [("a" * 60, 2, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per example, run concurrently because one small query leaves cores idle."""

    def run_example(name, folder):
        example = EXAMPLES[name]
        tables_dir = write_tables(
            folder, inspections=example.inspections, tax_lots=list(example.lots)
        )
        result_df = get_builtin_queries()[name](spark, tables_dir)
        return result_df.where(example.where).select(*example.columns).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
