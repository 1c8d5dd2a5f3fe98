"""Test multi-stage pipelines: persisted outputs, reruns and recovery from interruptions."""

import csv
import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from platelot.operators.rows import unseen_rows
from platelot.plans.analysis import (
    REPORTS,
    Exports,
    get_exports_folder,
    run_analysis,
    read_analysis_table,
)
from platelot.plans.end_to_end import Workspace
from platelot.plans.incremental import MergedInspections, MonthlyAnalysis, UpsertedLots
from platelot.plans.insights import run_insights
from platelot.plans.load import FeedLoader
from platelot.plans.prepare import deduplicate_table, get_deduplicated_tables, prepare
from platelot.plans.stages import StageFailed
from platelot.queries import sql
from platelot.queries.snapshot import AS_OF_YEAR, Snapshot
from platelot.schemas import INSPECTION_SCHEMA, LOT_FEED, LOT_SCHEMA, RESPONSE_SCHEMA
from platelot.sources.tables import Table
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    SENT_AT,
    assert_matches_sql,
    make_df,
    make_inspection,
    make_lot,
    messages,
    collect_tuples,
)
from tests.test_query_plans import explain_plan


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return Snapshot(
        spark,
        write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)),
    )


@pytest.fixture(scope="module")
def analysed(spark, odd, tmp_path_factory):
    """Run the analysis on minimal data, then on the edge-case tables, and return the shared folder."""
    folder = str(tmp_path_factory.mktemp("analysis"))
    first_run = run_analysis(
        make_df(spark, INSPECTION_SCHEMA, [make_inspection()] * 2),
        odd.lots().limit(0),
        folder,
    )
    assert list(first_run.row_counts.values()) == [2, 0, 1, 0, 1]
    run_analysis(*odd.landed(), folder, AS_OF_YEAR)
    return folder


def test_incremental_load_processes_only_new_pages(spark, tmp_path):
    def load_page(fetch_id, body):
        page_df = make_df(spark, RESPONSE_SCHEMA, [(fetch_id, 1, 0, SENT_AT, body)])
        page_df.write.mode("append").parquet(f"{tmp_path}/pages")
        loader = FeedLoader(spark, LOT_FEED, f"{tmp_path}/lots")
        counts = loader.load(f"{tmp_path}/pages")
        stored_count = loader.table.rows().count()
        return counts["sent"], counts["accepted"], counts["quarantined"], stored_count

    assert load_page(1, '[{"bbl": 1}, {"bbl": "tbd"}, {}]') == (3, 2, 1, 2)
    assert load_page(2, '[{"bbl": 1}]') == (1, 1, 0, 3)


def test_prepare_writes_deduplicated_tables_and_previews_join(spark, odd, tmp_path):
    result = prepare(*odd.landed(), str(tmp_path))
    assert len(result.preview) == 5
    assert result.assessed_rows == result.num_rows == result.restaurant_lots.count()
    for table, raw_df in zip(
        get_deduplicated_tables(spark, str(tmp_path)), odd.landed()
    ):
        assert deduplicate_table(table) == (raw_df.distinct().count(),) * 2


@pytest.mark.parametrize("report", REPORTS)
def test_rerun_overwrites_each_report_with_all_columns_in_order(
    spark, odd, analysed, report
):
    exported_df = Exports.open(spark, get_exports_folder(analysed)).reports()[report]
    statement = sql.statement(REPORTS[report].compute.__name__)
    assert_matches_sql(
        exported_df.orderBy("row_no").drop("row_no"), statement, odd.folder, True
    )


@pytest.mark.parametrize("table", ["clean_inspections", "clean_lots"])
def test_rerun_overwrites_each_table(spark, odd, analysed, table):
    assert_matches_sql(
        Table(spark, f"{analysed}/{table}").read(), sql.statement(table), odd.folder
    )


def test_analysis_table_is_overwritten_on_rerun_and_prunes_year_partitions(
    spark, odd, analysed
):
    analysis_df = read_analysis_table(spark, analysed)
    assert_matches_sql(analysis_df, sql.statement("analysis_data"), odd.folder)
    plan = explain_plan(analysis_df.where(col("inspection_year") == 2020))
    assert re.search(r"PartitionFilters: .*inspection_year#\w+ = 2020", plan)


def test_stage_failure_aborts_run_without_exports(spark, odd, tmp_path):
    failing_lots_df = odd.lots().withColumn(
        "address", raise_error(lit("unreadable")).cast("string")
    )
    with pytest.raises(StageFailed, match="store clean_lots"):
        run_analysis(odd.inspections(), failing_lots_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Exports.open(spark, get_exports_folder(str(tmp_path)))


def test_run_insights_reads_plain_csv_files_and_requires_all_exports(
    spark, odd, analysed, tmp_path
):
    exports = sorted(
        Path(Exports.open(spark, get_exports_folder(analysed)).folder).glob("*.csv")
    )
    for export in exports:
        with pytest.raises(FileNotFoundError, match=export.name):
            run_insights(spark, str(tmp_path))
        shutil.copy(next(export.glob("*.csv")), tmp_path / export.name)
    with (tmp_path / "borough_analysis.csv").open() as csv_file:
        assert next(csv.reader(csv_file)) == REPORTS["borough"].schema.names
    insights = run_insights(spark, str(tmp_path))
    assert_matches_sql(insights.findings, sql.statement("key_findings"), odd.folder)
    assert_matches_sql(
        insights.charts["violations"], sql.statement("top_violations"), odd.folder
    )


def test_stage_requires_upstream_outputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Workspace(spark, str(tmp_path)).feeds_to_findings(
            "unread", "unread", start_at="analyse"
        )


def test_merge_is_idempotent(spark, tmp_path):
    merged = MergedInspections(spark, str(tmp_path))
    merged.start_from(make_df(spark, INSPECTION_SCHEMA, [make_inspection()] * 2))
    batch_df = messages(
        spark,
        [make_inspection(), make_inspection(score=20), make_inspection(score=20), None],
    )
    for _ in range(2):
        assert collect_tuples(merged.merge(batch_df), "score", "origin") == [
            (10, "stored"),
            (20, "new"),
        ]
        assert collect_tuples(merged.quarantine.read(), "msg_offset") == [(3,)]


def test_batch_deduplication_scans_only_matching_month_partitions(
    spark, tmp_path, monkeypatch
):
    inspection_dates = [date(2020, 1, 9), date(2020, 2, 9), date(2021, 2, 9), None]
    rows = [make_inspection(inspection_date=day) for day in inspection_dates]
    raw_df = make_df(spark, INSPECTION_SCHEMA, rows)
    batch_df = messages(
        spark, [rows[1], rows[1] | {"score": 1}, rows[3], rows[3] | {"score": 2}]
    )
    partitions_scanned = []

    def spy_unseen_rows(incoming_df, existing_df):
        existing_df.collect()
        scan = existing_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        partitions_scanned.append(scan.metrics().apply("numPartitions").value())
        return unseen_rows(incoming_df, existing_df)

    monkeypatch.setattr("platelot.plans.incremental.unseen_rows", spy_unseen_rows)
    merged = MergedInspections(spark, f"{tmp_path}/merged")
    merged.start_from(raw_df)
    assert collect_tuples(merged.merge(batch_df).where("origin = 'new'"), "score") == [
        (1,),
        (2,),
    ]
    monthly = MonthlyAnalysis(
        raw_df, make_df(spark, LOT_SCHEMA, [make_lot()]), f"{tmp_path}/monthly"
    )
    monthly.build()
    assert collect_tuples(monthly.refresh(batch_df), "rows_added") == [(0,), (0,), (1,)]
    assert partitions_scanned == [2, 1]


def test_upserts_are_order_independent(spark, tmp_path):
    lots = UpsertedLots(spark, str(tmp_path))
    existing_rows = [
        make_lot(bbl=bbl, yearbuilt=year) for bbl in (0, 1, 2) for year in (1901, 1902)
    ]
    lots.start_from(make_df(spark, LOT_SCHEMA, existing_rows))
    earlier_df = messages(
        spark, [make_lot(bbl=1), make_lot(bbl=3), make_lot(bbl=2, yearbuilt="unknown")]
    )
    later_df = messages(
        spark, [make_lot(bbl=1, yearbuilt=None), make_lot(bbl=3, yearbuilt=2000)], 10
    )
    for batch_df in (later_df, earlier_df, later_df):
        assert collect_tuples(
            lots.apply(batch_df), "bbl", "yearbuilt", "change_type"
        ) == [
            (1, None, "replaced"),
            (2, 1901, "kept"),
            (2, 1902, "kept"),
            (3, 2000, "inserted"),
        ]


def test_refresh_is_atomic_and_writes_only_partitions_with_new_rows(
    spark, tmp_path, monkeypatch
):
    january, february, march = (
        make_inspection(inspection_date=date(2020, m, 9)) for m in (1, 2, 3)
    )
    raw_dfs = make_df(spark, INSPECTION_SCHEMA, [january, february]), make_df(
        spark, LOT_SCHEMA, [make_lot()]
    )
    monthly = MonthlyAnalysis(*raw_dfs, str(tmp_path))
    monthly.build()
    initial_files = set(monthly.analysis().inputFiles())
    batch_df = messages(spark, [january, february | {"score": 30}, march, march])

    def raise_interrupted(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("platelot.plans.incremental.monthly_trends", raise_interrupted)
        monthly.refresh(batch_df)
    assert set(monthly.analysis().inputFiles()) == initial_files

    columns = ["inspection_month", "num_inspections", "rows_added"]
    assert collect_tuples(monthly.refresh(batch_df), *columns) == [
        (1, 1, 0),
        (2, 2, 1),
        (3, 1, 1),
    ]
    refreshed_files = set(monthly.analysis().inputFiles())
    written_partitions = {
        Path(file).parent.name for file in refreshed_files ^ initial_files
    }
    assert written_partitions == {"inspection_month=2", "inspection_month=3"}

    assert collect_tuples(monthly.refresh(batch_df), *columns) == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 1, 0),
    ]
    assert (set(monthly.analysis().inputFiles()), monthly.analysis().count()) == (
        refreshed_files,
        4,
    )
