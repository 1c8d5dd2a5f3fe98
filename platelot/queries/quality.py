"""Data quality queries for the landed data."""

from pyspark.sql import DataFrame, SparkSession

from platelot.analytics import linkage, preparation, quality, reconciliation, violations
from platelot.operators.rows import union_with_source
from platelot.operators.skew import repartition_if_small
from platelot.queries.snapshot import AS_OF_YEAR, Snapshot
from platelot.schemas import FEEDS, INSPECTION_FEED
from platelot.sources.messages import select_accepted_rows, decode
from platelot.sources.pages import page_messages, split_pages


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the deduplicated, joined, cleaned and analysis tables."""
    return quality.table_summary(*Snapshot(spark, data_dir).landed())


def join_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with an assessed value and total rows in both joined tables."""
    snapshot = Snapshot(spark, data_dir)
    counts = {
        "restaurant_lots": quality.join_success(
            preparation.restaurant_lots(*snapshot.landed())
        ),
        "analysis_data": quality.join_success(snapshot.analysis(), "property_value"),
    }
    return union_with_source("table_name", counts)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per borough how many inspection rows match an assessed lot, and why others do not."""
    return quality.join_coverage(*Snapshot(spark, data_dir).landed())


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all landed rows by the cleaning rule that drops them or nulls their values."""
    return quality.cleaning_funnel(*Snapshot(spark, data_dir).landed(), AS_OF_YEAR)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both landed tables for missing values, cardinality and skew."""
    profiles = map(quality.column_profile, Snapshot(spark, data_dir).landed())
    return union_with_source(
        "table_name", dict(zip(("inspections", "tax_lots"), profiles))
    )


def conflicting_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots with conflicting rows and the join fan-out they cause in the analysis table."""
    return quality.conflicting_lots(*Snapshot(spark, data_dir).landed())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lots and restaurant names that account for at least 1% of all inspection rows."""
    return quality.find_heavy_hitters(
        Snapshot(spark, data_dir).inspections(), ["bbl", "dba"]
    )


def grade_by_score_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate recorded grades against the categories derived from scores."""
    return quality.grade_by_score_category(Snapshot(spark, data_dir).analysis())


def nearest_lot_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match restaurants to the nearest lot by coordinates, to fill in or validate the recorded lot."""
    snapshot = Snapshot(spark, data_dir)
    messages = (
        repartition_if_small(snapshot.messages(feed), "msg_offset") for feed in FEEDS
    )
    return linkage.match_nearest_lot(*messages)


def restaurant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link restaurant IDs that belong to one business, re-registered or renamed on the same lot."""
    return linkage.restaurant_identity_groups(Snapshot(spark, data_dir).inspections())


def violation_wording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster variant descriptions of a violation, which the frequency report counts separately."""
    return violations.cluster_violation_descriptions(
        Snapshot(spark, data_dir).cleaned_inspections()
    )


def reconcile_inspection_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per visit what reloading the table from the feed would insert, update or delete."""
    snapshot = Snapshot(spark, data_dir)
    feed = INSPECTION_FEED
    pages = split_pages(repartition_if_small(snapshot.pages(feed), "fetch_id"))
    fetched_df = select_accepted_rows(decode(page_messages(pages, feed), feed), feed)
    return reconciliation.reconcile_visits(snapshot.inspections(), fetched_df)
