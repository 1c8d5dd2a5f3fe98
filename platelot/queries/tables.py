"""Queries that build or update the intermediate tables between the landed data and the reports."""

from pyspark.sql import DataFrame, SparkSession

from platelot.analytics import linkage, preparation
from platelot.analytics.preparation import Grain
from platelot.operators.skew import deduplicate_rows, repartition_if_small
from platelot.plans.incremental import MergedInspections, MonthlyAnalysis, UpsertedLots
from platelot.plans.lot_changes import RevisedAnalysis
from platelot.plans.prepare import deduplicate_table, prepare
from platelot.plans.stages import store_table
from platelot.queries.snapshot import AS_OF_YEAR, Snapshot
from platelot.schemas import (
    ANALYSIS_SCHEMA,
    INSPECTION_FEED,
    LONG,
    LOT_FEED,
    TEXT,
    build_schema,
)
from platelot.session import map_concurrently
from platelot.sources.csv_files import read_csv, write_csv
from platelot.sources.messages import select_accepted_rows, decode
from platelot.sources.scratch import create_scratch_folder, create_local_df
from platelot.sources.tables import Table


def deduplicate_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from a working copy of each landed table and return row counts."""
    landed_dfs = dict(
        zip(("inspections", "tax_lots"), Snapshot(spark, data_dir).landed())
    )

    def deduplicate(name: str) -> tuple[str, int, int, int]:
        table = Table(spark, create_scratch_folder(spark, name))
        table.replace(landed_dfs[name])
        count_before, count_after = deduplicate_table(table)
        return name, count_before, count_after, count_before - count_after

    schema = build_schema(
        table_name=TEXT, rows_before=LONG, rows_after=LONG, rows_removed=LONG
    )
    return create_local_df(
        spark, map_concurrently(spark, deduplicate, landed_dfs), schema
    )


def prepare_restaurant_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest inspection for each restaurant name, joined to its assessed lot."""
    folder = create_scratch_folder(spark, "prepared")
    return prepare(*Snapshot(spark, data_dir).landed(), folder).restaurant_lots


def assessed_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join assessed lot data to every distinct raw inspection row."""
    inspections, lots = Snapshot(spark, data_dir).landed()
    joined = preparation.assessed_inspections(
        inspections.distinct(), lots.distinct(), inspections
    )
    return _stored(joined, "assessed_inspections")


def clean_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the inspections, keeping one row per violation."""
    deduplicated = deduplicate_rows(Snapshot(spark, data_dir).inspections())
    return _stored(preparation.clean_inspections(deduplicated), "clean_inspections")


def ranked_visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cleaned rows within each visit, most recently graded first."""
    return preparation.rank_visit_rows(Snapshot(spark, data_dir).inspections())


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the inspections, keeping one row per visit."""
    visits = preparation.clean_visits(Snapshot(spark, data_dir).inspections())
    return _stored(visits, "clean_visits")


def clean_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the tax lots."""
    return _stored(Snapshot(spark, data_dir).cleaned_lots(), "clean_lots")


def analysis_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table used by all reports, with one row per violation and lot row."""
    return _stored(Snapshot(spark, data_dir).analysis(whole_rows=True), "analysis_data")


def analysis_data_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table with one row per visit and lot row."""
    return _stored(Snapshot(spark, data_dir).analysis(Grain.VISIT), "analysis_data")


def analysis_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the analysis table as CSV and load it back."""
    path = f"{create_scratch_folder(spark, 'csv')}/analysis_data.csv"
    write_csv(Snapshot(spark, data_dir).analysis(whole_rows=True), path)
    return read_csv(spark, path, ANALYSIS_SCHEMA)


def merge_new_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the inspection messages into the landed table, inserting only new rows."""
    snapshot = Snapshot(spark, data_dir)
    table = MergedInspections(spark, create_scratch_folder(spark, "merge"))
    table.start_from(snapshot.inspections())
    return table.merge(snapshot.messages(INSPECTION_FEED))


def upsert_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest message for each lot into the landed table."""
    snapshot = Snapshot(spark, data_dir)
    table = UpsertedLots(spark, create_scratch_folder(spark, "upsert"))
    table.start_from(snapshot.lots())
    return table.apply(snapshot.messages(LOT_FEED)).drop("msg_offset")


def propagate_lot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the lot messages to the stored analysis table and return the changed rows."""
    snapshot = Snapshot(spark, data_dir)
    analysis = RevisedAnalysis(
        snapshot.inspections(), create_scratch_folder(spark, "revised"), AS_OF_YEAR
    )
    analysis.build(snapshot.lots())
    return analysis.apply(snapshot.messages(LOT_FEED))


def refresh_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly analysis, then rewrite only the months with new inspection rows."""
    snapshot = Snapshot(spark, data_dir)
    monthly = MonthlyAnalysis(
        *snapshot.landed(), create_scratch_folder(spark, "monthly"), AS_OF_YEAR
    )
    monthly.build()
    return monthly.refresh(snapshot.messages(INSPECTION_FEED))


def lot_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lot's history of assessed values from its messages."""
    messages = repartition_if_small(
        Snapshot(spark, data_dir).messages(LOT_FEED), "msg_offset"
    )
    history = linkage.build_lot_value_history(
        select_accepted_rows(decode(messages, LOT_FEED), LOT_FEED)
    )
    return _stored(history, "lot_value_history")


def _stored(df: DataFrame, name: str) -> DataFrame:
    return store_table(df, create_scratch_folder(df.sparkSession, "table"), name).rows
