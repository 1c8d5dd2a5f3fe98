"""Test built-in queries against their reference SQL, if any, on sample, edge-case and empty tables."""

import pytest

from platelot.cli import get_builtin_queries
from platelot.queries import sql
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import sample_folder

QUERIES = get_builtin_queries()
ORDERED = {
    "borough_comparison",
    "cuisine_performance",
    "key_findings",
    "monthly_trends",
    "property_value_bands",
    "restaurant_anomalies",
    "violation_frequency",
}
OTHER_JOINS = {
    "analysis_data",
    "assessed_inspections",
    "building_score_correlations",
    "frequent_violation_sets",
    "join_coverage",
    "persistent_violations",
    "prepare_restaurant_lots",
    "propagate_lot_changes",
    "reconcile_inspection_feed",
    "refresh_monthly_trends",
    "restaurant_identity_groups",
    "table_summary",
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        "sample": sample_folder("sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - sql.names() - {"score_regression"})
)
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, folders, name
):
    assert QUERIES[name](spark, folders["empty"]).collect() == []
