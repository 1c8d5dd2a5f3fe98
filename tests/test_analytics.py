"""Test each analytics business rule against a few hand-written rows."""

from datetime import date

import pytest

from platelot.analytics import (
    charts,
    findings,
    linkage,
    preparation,
    reports,
    violations,
    visits,
)
from platelot.analytics.preparation import Grain
from platelot.queries import sql, tables
from platelot.schemas import INSPECTION_SCHEMA, LOT_SCHEMA, MONTHLY_REPORT_SCHEMA
from tests.support import (
    assert_matches_sql,
    collect_column,
    make_df,
    make_inspection,
    make_lot,
    sample_folder,
    collect_tuples,
)


@pytest.fixture
def landed(spark):
    return lambda rows: make_df(spark, INSPECTION_SCHEMA, rows)


@pytest.fixture
def analyse(spark, landed):
    def build_analysis(inspections, lots=(), grain=Grain.VIOLATION):
        return preparation.analysis_data(
            landed(inspections), make_df(spark, LOT_SCHEMA, lots), grain, 2025
        )

    return build_analysis


def make_visit_history(scores, **overrides):
    """Build inspection rows for one restaurant on consecutive days, one per score."""
    daily_scores = enumerate(scores, start=1)
    return [
        make_inspection(inspection_date=date(2020, 1, d), score=s, **overrides)
        for d, s in daily_scores
    ]


def test_drops_rows_with_null_scores_and_nullifies_negative_scores(landed):
    rows = make_visit_history([None, -1, 0])
    rows += [
        make_inspection(dba=""),
        make_inspection(dba=None),
        make_inspection(camis=None),
    ]
    assert collect_tuples(preparation.clean_inspections(landed(rows)), "score") == [
        (0,),
        (10,),
        (None,),
    ]


def test_validates_year_built_against_given_or_current_year(spark):
    lots_df = make_df(
        spark,
        LOT_SCHEMA,
        [make_lot(yearbuilt=year) for year in (1800, 1801, 2000, 2001, 2999)],
    )
    assert collect_column(preparation.clean_lots(lots_df, 2000), "yearbuilt") == [
        None,
        1801,
        2000,
        None,
        None,
    ]
    assert collect_column(preparation.clean_lots(lots_df), "yearbuilt") == [
        None,
        1801,
        2000,
        2001,
        None,
    ]


def test_drops_exact_duplicate_inspections_and_joins_every_lot_row(analyse):
    rows = [
        make_inspection(),
        make_inspection(),
        make_inspection(violation_code="K1"),
        make_inspection(bbl=None),
    ]
    rows.append(make_inspection(inspection_date=date(2014, 12, 31)))
    lots = [make_lot(), make_lot(), make_lot(assesstot=0.0)]
    expected = [(250_000.0,)] * 2 + [(None,)] * 3
    assert collect_tuples(analyse(rows, lots), "property_value") == expected
    assert analyse(rows, lots, Grain.VISIT).count() == 2


def test_visit_keeps_latest_graded_row_and_prefers_critical_on_ties(landed):
    grade_dates = [None, date(2020, 1, 1), date(2020, 1, 2)]
    regraded_rows = [
        make_inspection(score=n, grade_date=day) for n, day in enumerate(grade_dates)
    ]
    flags = ["Not Critical", "Critical", None]
    tied_rows = [make_inspection(camis="2", critical_flag=flag) for flag in flags]
    visits_df = preparation.clean_visits(landed(regraded_rows + tied_rows))
    assert collect_tuples(visits_df, "camis", "score", "is_critical") == [
        ("1", 2, None),
        ("2", 10, 1),
    ]


def test_ranks_visit_rows_by_grade_date_descending(spark):
    data_dir = sample_folder("sf0.01")
    cleaned_sql = sql.statement("clean_inspections")
    ranked_df = tables.ranked_visit_rows(spark, data_dir)
    assert_matches_sql(ranked_df.drop("record_rank"), cleaned_sql, data_dir)
    ranks_sql = f"""
        SELECT camis, inspection_date, grade_date, row_number() OVER latest_first AS record_rank
        FROM ({cleaned_sql})
        WINDOW latest_first AS (PARTITION BY camis, inspection_date ORDER BY grade_date DESC)
    """
    result_df = ranked_df.select(*preparation.VISIT, "grade_date", "record_rank")
    assert_matches_sql(result_df, ranks_sql, data_dir)


def test_keeps_latest_row_with_assessed_lot_per_restaurant_name(spark, landed):
    rows = [
        *make_visit_history([1, 2], bbl=0),
        make_inspection(camis="2", bbl=0),
        *make_visit_history([3, 4, 5], bbl=2),
    ]
    rows += make_visit_history([6, 7], dba=None, bbl=0)
    lots_df = make_df(
        spark,
        LOT_SCHEMA,
        [make_lot(bbl=0, assesstot=0.0), make_lot(bbl=2, assesstot=None)],
    )
    latest_df = preparation.restaurant_lots(landed(rows), lots_df)
    assert collect_tuples(latest_df, "dba", "score") == [("CAFE", 2), (None, 7)]


def test_cuisine_report_requires_at_least_twenty_restaurants(analyse):
    counts = {"Few": 19, " Enough ": 20}
    rows = [
        make_inspection(camis=str(n), cuisine_description=c)
        for c in counts
        for n in range(counts[c])
    ]
    assert collect_column(reports.cuisine_performance(analyse(rows)), "cuisine") == [
        "enough"
    ]


def test_median_averages_middle_values_for_even_count(analyse):
    report_df = reports.borough_comparison(
        analyse(make_visit_history([1, 1, 2, 90, -1]))
    )
    assert collect_tuples(
        report_df, "total_inspections", "avg_score", "median_score"
    ) == [(5, 23.5, 1.5)]


def test_anomaly_thresholds_are_exclusive_and_first_matching_rule_applies(analyse):
    cases = {
        "High Score Volatility": ([0, 0, 10, 20, 21], "Critical"),
        "Frequent Critical Violations": ([60] * 5, "Critical"),
        "Consistently Poor Scores": ([50, 50, 50, 50, 51], None),
        "Extreme Score Swings": ([0] * 20 + [41], None),
        "deviation of ten": ([40, 40, 50, 60, 60], None),
        "range of forty": ([0] * 20 + [40], None),
        "four rows": ([0, 99] * 2, "Critical"),
    }
    rows = []
    for name, (scores, flag) in cases.items():
        rows += make_visit_history(scores, camis=name, critical_flag=flag)
    actual = collect_tuples(
        reports.restaurant_anomalies(analyse(rows)), "camis", "anomaly_type"
    )
    assert actual == sorted((name, name) for name in list(cases)[:4])


def test_violation_frequency_groups_and_breaks_ties_by_full_description(analyse):
    rows = make_visit_history([1, 2], violation_description="é" * 100 + "a")
    rows += [
        make_inspection(camis=camis, violation_description="é" * 100 + "b")
        for camis in "23"
    ]
    actual = reports.violation_frequency(analyse(rows)).collect()
    assert [row[:3] for row in actual] == [("é" * 100, 2, 1), ("é" * 100, 2, 2)]


@pytest.mark.parametrize(
    ("later", "direction", "finding"),
    [
        ([], "DECLINING", []),
        ([15.0], "DECLINING", ["WORSENING"]),
        ([14.0], "IMPROVING", ["IMPROVING"]),
    ],
)
def test_yearly_trend_averages_months_and_tie_is_not_improving(
    spark, later, direction, finding
):
    months = [
        (2020, 1, 1, 10.0, 0.5, 1),
        (2020, 2, 9, 20.0, 0.0, 1),
        (2020, 3, 5, None, 1.0, 1),
    ]
    monthly_df = make_df(
        spark, MONTHLY_REPORT_SCHEMA, months + [(2021, 1, 1, s, 0.0, 1) for s in later]
    )
    assert tuple(charts.compute_yearly_trends(monthly_df).first()) == (
        2020,
        15.0,
        19.0,
        50.0,
        15,
        direction,
    )
    assert (
        collect_column(findings.compute_long_term_trend(monthly_df), "trend") == finding
    )


def test_value_gap_is_signed_and_requires_both_bands(analyse):
    rows = [make_inspection(bbl=1, score=10), make_inspection(bbl=2, score=14)]
    lots = [make_lot(bbl=1, assesstot=99_999.0), make_lot(bbl=2, assesstot=5e6)]
    for input_lots, expected in ((lots, [(10.0, 14.0, -4.0)]), (lots[:1], [])):
        bands_df = reports.property_value_bands(analyse(rows, input_lots))
        assert collect_tuples(findings.compute_value_gap(bands_df)) == expected


def test_zero_slope_trend_is_not_improving(landed):
    rows = make_visit_history([1, 7, 3, 7, 1]) + make_visit_history(
        [9, 8, 7, 6, 5], camis="2", zipcode="00200"
    )
    trends_df = visits.compute_neighborhood_trends(
        preparation.scored_visits(landed(rows))
    )
    assert collect_tuples(trends_df, "trend", "points_per_year") == [
        ("DECLINING", 0),
        ("IMPROVING", -365),
    ]


def test_visit_without_matching_violation_code_ends_streak(landed):
    codes = ["K", "K", "K", None, "K", "K", "M", "K", "K", "K", "K"]
    rows = [
        row | {"violation_code": code}
        for row, code in zip(make_visit_history([None] * 11), codes)
    ]
    streaks_df = violations.persistent_violations(landed(rows * 2))
    expected = [(date(2020, 1, 1), 3, False), (date(2020, 1, 8), 4, True)]
    assert collect_tuples(streaks_df, "first_date", "num_visits", "ongoing") == expected


def test_ids_sharing_name_and_lot_resolve_to_one_entity(landed):
    tenancies = [("3", "Old", 1), ("2", " OLD", 1), ("2", "New", 2), ("1", "new", 2)]
    tenancies += [
        ("4", "Old", 2),
        ("5", " ", 1),
        ("6", " ", 1),
        ("5", "Cart", 0),
        ("6", "Cart", 0),
    ]
    df = landed(
        [
            make_inspection(camis=camis, dba=name, bbl=bbl)
            for camis, name, bbl in tenancies
        ]
    )
    expected = [(camis, "1", 3) for camis in "123"] + [
        (camis, camis, 1) for camis in "456"
    ]
    assert collect_tuples(linkage.restaurant_identity_groups(df)) == expected


@pytest.mark.usefixtures("any_size")
def test_reverting_to_earlier_value_creates_new_version(spark):
    values = [None] * 7 + [5.0] * 9 + [None] * 4
    rows = [(1, 10 * n, value) for n, value in enumerate(values)]
    updates_df = make_df(spark, "bbl long, msg_offset long, assesstot double", rows)
    history_df = linkage.build_lot_value_history(updates_df)
    expected = [
        (1, 1, None, 0, 70, 7),
        (1, 2, 5.0, 70, 160, 9),
        (1, 3, None, 160, None, 4),
    ]
    assert collect_tuples(history_df) == expected
