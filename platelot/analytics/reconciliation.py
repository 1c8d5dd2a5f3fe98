"""Reconcile a fetched feed with the ingested table to show what a reload would change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from platelot.analytics.preparation import VISIT
from platelot.operators.rows import union_all
from platelot.operators.skew import skew_aware_join
from platelot.schemas import INSPECTION_SCHEMA
from platelot.sources.scratch import materialize

_SOURCE_FLAGS = ["in_table", "in_feed"]
_NON_KEY_COLUMNS = [name for name in INSPECTION_SCHEMA.names if name not in VISIT]


def reconcile_visits(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each visit's ``status`` and its distinct row counts in the table, the feed and both.

    No cleaning is applied, and comparisons are null-safe, including on the visit key. A ``changed``
    visit lists the columns whose value sets differ. The list is empty if both sources have the
    same values but combine them into different rows.
    """
    combined = union_all(
        df.select(
            *INSPECTION_SCHEMA.names,
            *(lit(flag == source_flag).alias(flag) for flag in _SOURCE_FLAGS)
        )
        for source_flag, df in zip(_SOURCE_FLAGS, (table, feed))
    )
    deduplicated = combined.groupBy(*INSPECTION_SCHEMA.names).agg(
        *_aggregate_source_flags()
    )
    df = materialize(deduplicated).select(
        struct(*VISIT).alias("visit"), *_NON_KEY_COLUMNS, *_SOURCE_FLAGS
    )

    table_count, feed_count = map(count_if, _SOURCE_FLAGS)
    shared_count = count_if(col("in_table") & col("in_feed"))
    status = (
        when(feed_count == 0, "table_only")
        .when(table_count == 0, "feed_only")
        .when(shared_count == count("*"), "same")
        .otherwise("changed")
    )
    visit_counts = df.groupBy("visit").agg(
        status, table_count, feed_count, shared_count
    )
    visits = materialize(
        visit_counts.toDF("visit", "status", "table_rows", "feed_rows", "shared_rows")
    )

    is_changed = col("status") == "changed"
    changed_visits = materialize(visits.where(is_changed).select("visit"))
    mismatches = _flag_mismatched_columns(
        skew_aware_join(df, changed_visits, ["visit"], "left_semi")
    )
    changed_columns = concat_ws(
        ",", *(when(col(name), name) for name in _NON_KEY_COLUMNS)
    )
    return visits.join(mismatches, "visit", "left").select(
        "visit.*",
        *visits.columns[1:],
        when(is_changed, changed_columns).alias("changed_columns")
    )


def _flag_mismatched_columns(df: DataFrame) -> DataFrame:
    """For each visit, flag the columns that contain a value found in only one source.

    Values are grouped rather than collected into sets, so a visit may have any number of rows.
    """
    values = posexplode(array(*(col(name).cast("string") for name in _NON_KEY_COLUMNS)))
    flags = (
        bool_or(col("place") == i).alias(name)
        for i, name in enumerate(_NON_KEY_COLUMNS)
    )
    return (
        df.select("visit", *_SOURCE_FLAGS, values.alias("place", "value"))
        .groupBy("visit", "place", "value")
        .agg(*_aggregate_source_flags())
        .where(col("in_table") != col("in_feed"))
        .groupBy("visit")
        .agg(*flags)
    )


def _aggregate_source_flags() -> list[Column]:
    return [bool_or(flag).alias(flag) for flag in _SOURCE_FLAGS]
