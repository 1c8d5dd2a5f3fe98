"""Test the Spark query plan properties that the library relies on for performance at scale."""

import re

import pytest

from platelot.analytics.preparation import clean_visits
from platelot.queries import reports, studies
from platelot.queries.snapshot import Snapshot
from tests.support import sample_folder

REPORTS = [
    reports.cuisine_performance,
    reports.borough_comparison,
    reports.monthly_trends,
    reports.restaurant_anomalies,
    reports.property_value_bands,
    reports.violation_frequency,
    studies.chain_report,
]


def explain_plan(df):
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@pytest.mark.parametrize("query", REPORTS)
def test_reports_avoid_python_udfs_and_push_down_filters(spark, query):
    plan = explain_plan(query(spark, sample_folder("sf0.001")))
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoopJoin", plan)
    assert "GreaterThanOrEqual(inspection_date,2015-01-01)" in plan


@pytest.mark.usefixtures("any_size")
def test_report_prunes_unused_text_column_before_shuffle(spark):
    plan = explain_plan(reports.property_value_bands(spark, sample_folder("sf0.001")))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "violation_description" in columns for columns in shuffle_inputs
    )


def test_window_and_top_n_limits_apply_before_shuffle(spark):
    snapshot = Snapshot(spark, sample_folder("sf0.001"))
    for df in (snapshot.analysis(), clean_visits(snapshot.inspections())):
        assert "row_number(), 1, Partial" in explain_plan(df)
    for top_n_query in (reports.restaurant_anomalies, reports.violation_frequency):
        assert "TakeOrderedAndProject" in explain_plan(
            top_n_query(spark, snapshot.folder)
        )


@pytest.mark.usefixtures("as_if_large")
def test_lots_are_not_broadcast_above_threshold(spark):
    analysis_df = Snapshot(spark, sample_folder("sf0.001")).analysis()
    assert "SortMergeJoin LeftOuter" in explain_plan(analysis_df)
