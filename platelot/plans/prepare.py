"""Prepare the landed tables by dropping exact duplicates and joining restaurants to their lots."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from platelot.analytics.preparation import restaurant_lots
from platelot.analytics.quality import join_success
from platelot.plans.stages import stage
from platelot.schemas import INSPECTION_SCHEMA, LOT_SCHEMA
from platelot.session import map_concurrently
from platelot.sources.tables import Table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class PreparationResult:
    """The persisted joined table, a preview, and row counts (with an assessed value, and total)."""

    restaurant_lots: DataFrame
    preview: list[Row]
    assessed_rows: int
    num_rows: int


def deduplicate_table(table: Table) -> tuple[int, int]:
    """Drop exact duplicates from a table in place and return its row counts before and after."""
    original_df = table.read()
    return original_df.count(), table.replace(original_df.distinct()).count()


def get_deduplicated_tables(spark: SparkSession, folder: str) -> tuple[Table, Table]:
    """Return the inspection and lot tables that ``prepare`` writes to ``folder``."""
    return Table(spark, f"{folder}/inspections", INSPECTION_SCHEMA), Table(
        spark, f"{folder}/lots", LOT_SCHEMA
    )


def prepare(inspections: DataFrame, lots: DataFrame, folder: str) -> PreparationResult:
    """Write both deduplicated tables and the latest joined row for each restaurant name."""
    spark = inspections.sparkSession
    source_by_target = dict(
        zip(get_deduplicated_tables(spark, folder), (inspections, lots))
    )
    with stage("remove copies"):
        deduplicated_dfs = map_concurrently(
            spark,
            lambda target: target.replace(source_by_target[target].distinct()),
            source_by_target,
        )
    with stage("join restaurants to lots"):
        joined_df = Table(spark, f"{folder}/restaurant_lots").replace(
            restaurant_lots(*deduplicated_dfs)
        )
    result = PreparationResult(
        joined_df, joined_df.take(PREVIEW_ROWS), *join_success(joined_df).first()
    )
    log.info("preview of the joined table:\n%s", "\n".join(map(str, result.preview)))
    log.info(
        "%d of %d joined rows have an assessed value",
        result.assessed_rows,
        result.num_rows,
    )
    return result
