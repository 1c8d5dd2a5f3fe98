"""Queries that process all available data in a stream and return the persisted output table."""

from pyspark.sql import DataFrame, SparkSession

from platelot.queries.snapshot import AS_OF_YEAR, Snapshot
from platelot.schemas import FEEDS, INSPECTION_FEED, INSPECTION_SCHEMA
from platelot.sources.scratch import create_scratch_folder
from platelot.sources.topics import stream_parquet
from platelot.streaming import live_tables
from platelot.streaming.consumer import LandedTable, consume
from platelot.streaming.live_analysis import LiveAnalysis


def stream_distinct_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records during ingestion so the table never needs a rewrite."""
    table = LandedTable(
        spark, create_scratch_folder(spark, "distinct"), INSPECTION_FEED
    )
    consume(Snapshot(spark, data_dir).topic(INSPECTION_FEED), table, distinct=True)
    return table.rows()


def stream_analysis_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming inspection messages and enrich them with building data."""
    snapshot = Snapshot(spark, data_dir)
    table = LiveAnalysis(
        snapshot.lots(), create_scratch_folder(spark, "analysis"), AS_OF_YEAR
    )
    table.follow(snapshot.topic(INSPECTION_FEED))
    return table.rows()


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly report, updating past months with late-arriving data."""
    stream_df = Snapshot(spark, data_dir).arriving_rows(INSPECTION_FEED)
    return live_tables.track_monthly_trends(
        stream_df, create_scratch_folder(spark, "months")
    )


def stream_rolling_borough_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each borough's mean score and critical rate over four-week sliding windows."""
    stream_df = Snapshot(spark, data_dir).arriving_rows(INSPECTION_FEED)
    return live_tables.track_rolling_borough_scores(
        stream_df, create_scratch_folder(spark, "windows")
    )


def stream_restaurant_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed table and track all restaurants with anomalous inspection histories."""
    stream_df = stream_parquet(
        spark, Snapshot(spark, data_dir).path("inspections"), INSPECTION_SCHEMA
    )
    return live_tables.track_anomalies(
        stream_df, create_scratch_folder(spark, "anomalies")
    )


def stream_join_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the inspection stream to the stream of assessed lots, regardless of arrival order."""
    snapshot = Snapshot(spark, data_dir)
    inspections, lots = map(snapshot.arriving_rows, FEEDS)
    return live_tables.join_topics(
        inspections, lots, create_scratch_folder(spark, "pairs")
    )


def stream_current_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each restaurant's latest grade. Older records that arrive late never overwrite it."""
    stream_df = Snapshot(spark, data_dir).arriving_rows(INSPECTION_FEED)
    return live_tables.track_current_grades(
        stream_df, create_scratch_folder(spark, "grades")
    )
