"""Test shuffle volume and rows per task for queries that shuffle full inspection rows."""

import random
import re
from datetime import date

import pytest

from platelot.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    TASK_ROWS_SETTING,
    skew_aware_join,
    deduplicate_rows,
)
from platelot.plans.stages import store_table
from platelot.queries import reports, sql, tables
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    make_df,
    make_inspection,
    make_lot,
    make_message,
    settings,
    stages_run,
    collect_tuples,
)
from tests.test_query_plans import explain_plan

NUM_ROWS, TEXT_BYTES, TASK_ROWS = 800, 4_000, 50
SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "50",
    TASK_ROWS_SETTING: str(TASK_ROWS),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write synthetic tables in which incompressible violation text dominates the row size."""
    rng = random.Random(0)
    rows = [
        make_inspection(
            camis=str(n % 200),
            bbl=max(n % 200, 30),
            inspection_date=date(2020 + n % 3, 1, 1),
            violation_description=rng.randbytes(TEXT_BYTES // 2).hex(),
        )
        for n in range(NUM_ROWS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long_texts"),
        inspections=rows + rows[25:35],
        tax_lots=[make_lot(bbl=n) for n in range(1, 190)],
        lot_messages=[
            make_message(0, make_lot(bbl=33, yearbuilt=2000)),
            make_message(1, make_lot(bbl=195)),
        ],
        inspection_messages=[
            make_message(0, rows[0]),
            make_message(1, make_inspection()),
        ],
    )


def measure_text_shuffle_ratio(spark, query, folder) -> float:
    """Validate the query result and return shuffle write bytes divided by total text bytes."""
    with settings(spark, SHUFFLE_SETTINGS), stages_run(spark) as stages:
        assert_matches_sql(query(spark, folder), sql.statement(query.__name__), folder)
    return sum(stage.shuffleWriteBytes() for stage in stages) / (NUM_ROWS * TEXT_BYTES)


def measure_rows_per_task(spark, query, folder) -> float:
    """Return the highest mean shuffle records read per task among stages that read full rows."""
    with settings(spark, SHUFFLE_SETTINGS), stages_run(spark) as stages:
        assert len(query(spark, folder).collect()) == NUM_ROWS
    full_row_stages = [
        stage
        for stage in stages
        if stage.shuffleReadBytes() > NUM_ROWS * TEXT_BYTES / 2
    ]
    return max(
        stage.shuffleReadRecords() / stage.numTasks() for stage in full_row_stages
    )


@pytest.mark.usefixtures("any_size")
def test_distinct_left_join_deduplicates_only_left_side(spark):
    values = [(key, n) for key in (1, 2, 3, None) for n in (*range(6), None)]
    left_df = make_df(spark, "key int, a int", values * 2 + [(1, 0)] * 40)
    right_df = make_df(
        spark, "key int, b int", [(1, n % 5) for n in range(9)] + [(2, 0), (None, 0)]
    )
    with settings(spark, {TASK_ROWS_SETTING: "20"}):
        joined_df = skew_aware_join(
            left_df, right_df, ["key"], "left", distinct_left=True
        )
    assert collect_tuples(joined_df) == collect_tuples(
        left_df.distinct().join(right_df, "key", "left")
    )


def test_lot_changes_do_not_reshuffle_unaffected_rows(spark, folder):
    assert measure_text_shuffle_ratio(spark, tables.propagate_lot_changes, folder) < 1.8


def test_write_partitioned_by_year_avoids_full_shuffle(spark, tmp_path):
    df = spark.range(NUM_ROWS).selectExpr("id", "2020 + id % 3 as year")
    with stages_run(spark) as stages:
        stored = store_table(df, str(tmp_path), "by_year", ["year"])
    assert collect_tuples(stored.rows) == collect_tuples(df)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < NUM_ROWS


def test_monthly_refresh_shuffles_text_only_for_join_and_write(spark, folder):
    assert (
        measure_text_shuffle_ratio(spark, tables.refresh_monthly_trends, folder) < 2.5
    )


def test_cleaning_scales_task_count_with_row_count(spark, folder):
    assert measure_rows_per_task(spark, tables.clean_inspections, folder) <= TASK_ROWS


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    df = spark.range(0, 2000, 1, 4).selectExpr("least(id, 100) as n")
    with settings(spark, {TASK_ROWS_SETTING: "200"}), stages_run(spark) as stages:
        assert collect_tuples(deduplicate_rows(df)) == [(n,) for n in range(101)]
    assert max(stage.shuffleReadRecords() for stage in stages) < 200


def test_ranking_scales_task_count_with_row_count(spark, folder):
    assert measure_rows_per_task(spark, tables.ranked_visit_rows, folder) <= TASK_ROWS


def test_csv_export_shuffles_text_once(spark, folder):
    assert (
        measure_text_shuffle_ratio(spark, tables.analysis_csv_round_trip, folder) < 1.5
    )


def test_findings_do_not_group_by_text_and_restaurant(spark, folder):
    with settings(spark, SHUFFLE_SETTINGS):
        findings_df = reports.key_findings(spark, folder)
        assert not re.search(
            r"Keys .*violation_description.*camis", explain_plan(findings_df)
        )
        assert_matches_sql(findings_df, sql.statement("key_findings"), folder)
