"""Incremental updates of stored tables from a batch of messages.

Every job here is idempotent: rerunning it with the same messages, after it finishes or is
interrupted at any point, produces the same tables.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, desc, lit, when, year

from platelot.analytics.preparation import (
    build_analysis_from_landed,
    clean_lots,
    has_valid_bbl,
    in_period,
    is_complete,
    get_referenced_lots,
)
from platelot.analytics.reports import monthly_trends
from platelot.functions.dates import month_label
from platelot.operators.rows import DIGEST, first_per_key, union_all, unseen_rows
from platelot.operators.skew import (
    skew_aware_join,
    deduplicate_rows,
    repartition_if_small,
)
from platelot.schemas import (
    ANALYSIS_SCHEMA,
    BYTES,
    INSPECTION_FEED,
    INSPECTION_SCHEMA,
    LONG,
    LOT_FEED,
    LOT_SCHEMA,
    MONTHLY_REPORT_SCHEMA,
    QUARANTINE_SCHEMA,
    TEXT,
    Feed,
    build_schema,
)
from platelot.sources.folders import VersionedFolder
from platelot.sources.messages import (
    select_accepted_rows,
    decode,
    drop_accepted_payloads,
    select_rejected_messages,
)
from platelot.sources.scratch import materialize, release
from platelot.sources.tables import Table

log = logging.getLogger(__name__)

KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"

_MONTH_COLUMNS = ["inspection_year", "inspection_month"]


def decode_and_quarantine(
    messages: DataFrame, feed: Feed, quarantine: Table
) -> DataFrame:
    """Decode messages once, append new rejects to ``quarantine``, and return the accepted rows."""
    decoded = decode(repartition_if_small(messages, "msg_offset"), feed)
    decoded = materialize(drop_accepted_payloads(decoded))
    rejected = select_rejected_messages(decoded)
    quarantine.append(
        unseen_rows(rejected, quarantine.read()) if quarantine.exists() else rejected
    )
    return select_accepted_rows(decoded, feed)


def _collect_months(rows: DataFrame, month: Column) -> list[str]:
    """Collect distinct months as literals for partition pruning. The calendar bounds the list."""
    return sorted(rows.agg(collect_set(month)).first()[0])


def _visit_month() -> Column:
    visit_date = col("inspection_date")
    return when(visit_date.isNull(), "undated").otherwise(
        month_label(year(visit_date), F.month(visit_date))
    )


class MergedInspections:
    """Distinct inspection rows, each with an ``origin`` of ``stored`` (initial load) or ``new``.

    The table is partitioned by month, and a merge reads only the partitions its messages affect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = build_schema(INSPECTION_SCHEMA, origin=TEXT, month=TEXT)
        self.table = Table(spark, f"{folder}/table", schema, partition_by=["month"])
        self.quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def start_from(self, inspections: DataFrame) -> None:
        """Overwrite the table with the distinct rows of ``inspections``."""
        self.table.replace(self._filed(inspections.distinct(), "stored"))

    def merge(self, messages: DataFrame) -> DataFrame:
        """Append the rows that are not already in the table, and return the table."""
        incoming = decode_and_quarantine(
            messages, INSPECTION_FEED, self.quarantine
        ).drop("msg_offset")
        in_batch_months = col("month").isin(_collect_months(incoming, _visit_month()))
        new_rows = unseen_rows(incoming, self.table.read().where(in_batch_months))
        self.table.append(self._filed(new_rows, "new"))
        return self.table.read().drop("month")

    @staticmethod
    def _filed(rows: DataFrame, origin: str) -> DataFrame:
        return rows.withColumns({"origin": lit(origin), "month": _visit_month()})


class UpsertedLots:
    """Lots with their ``change_type`` and the ``msg_offset`` of their latest upsert."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = build_schema(LOT_SCHEMA, change_type=TEXT, msg_offset=LONG)
        self.table = Table(spark, f"{folder}/table", schema)
        self.quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def start_from(self, lots: DataFrame) -> None:
        """Overwrite the table with the distinct rows of ``lots`` that have a valid BBL."""
        initial_metadata = {
            "change_type": lit(KEPT),
            "msg_offset": lit(None).cast(LONG),
        }
        self.table.replace(
            lots.where(has_valid_bbl()).distinct().withColumns(initial_metadata)
        )

    def apply(self, messages: DataFrame) -> DataFrame:
        """Upsert the latest message per lot, replacing all of its rows, and return the table.

        Offsets are stored, so a stale message that arrives out of order has no effect.
        """
        existing = self.table.read()
        change_type = col("change_type")
        incoming = decode_and_quarantine(messages, LOT_FEED, self.quarantine).where(
            has_valid_bbl()
        )
        updates = incoming.unionByName(
            existing.where(change_type != KEPT).drop("change_type")
        )
        initial_keys = existing.where(change_type != INSERTED).select("bbl").distinct()
        upserted = (
            first_per_key(updates, ["bbl"], [desc("msg_offset")])
            .join(initial_keys.withColumn("change_type", lit(REPLACED)), "bbl", "left")
            .fillna(INSERTED, "change_type")
        )
        unchanged = skew_aware_join(
            existing.where(change_type == KEPT),
            updates.select("bbl"),
            ["bbl"],
            "left_anti",
        )
        return self.table.replace(unchanged.unionByName(upserted))


class MonthlyAnalysis:
    """The month-partitioned analysis table and its monthly report, refreshed incrementally.

    ``inspections`` and ``lots`` are the landed source tables. Each stored row keeps the digest of
    its raw row, so a refresh reads only the months of its messages and never the landed
    inspections. New rows and the new report are committed as one version, so they stay consistent.
    """

    def __init__(
        self,
        inspections: DataFrame,
        lots: DataFrame,
        folder: str,
        as_of_year: int | None = None,
    ):
        self.spark = inspections.sparkSession
        self.inspections = inspections
        self.lots = lots
        self.as_of_year = as_of_year
        self.versions = VersionedFolder(self.spark, folder)

    def analysis(self) -> DataFrame:
        """Read the stored analysis table. Filtering on year and month prunes partitions."""
        return self._stored().drop(DIGEST)

    def report(self) -> DataFrame:
        """Read the latest monthly report."""
        latest_version = self.versions.required()[-1]
        return self.spark.read.schema(MONTHLY_REPORT_SCHEMA).parquet(
            f"{latest_version}/monthly_trends"
        )

    def build(self) -> None:
        """Rebuild every month and the report from the landed tables alone."""
        with self.versions.next_version() as version_path:
            analysis = self._store_analysis(self.inspections, self.lots, version_path)
            monthly_trends(analysis).write.parquet(f"{version_path}/monthly_trends")

    def refresh(self, messages: DataFrame) -> DataFrame:
        """Ingest inspection messages, and return the report with each month's ``rows_added``."""
        previous_report = self.report()
        quarantine = Table(
            self.spark, f"{self.versions.path}/quarantine", QUARANTINE_SCHEMA
        )
        incoming = decode_and_quarantine(messages, INSPECTION_FEED, quarantine).drop(
            "msg_offset"
        )
        valid_rows = incoming.where(is_complete() & in_period())
        in_batch_months = month_label(*_MONTH_COLUMNS).isin(
            _collect_months(valid_rows, _visit_month())
        )
        new_rows = materialize(
            unseen_rows(valid_rows, self._stored().where(in_batch_months))
        )
        if not new_rows.isEmpty():
            with self.versions.next_version(delta=True) as version_path:
                analysis_delta = self._store_analysis(
                    new_rows, get_referenced_lots(self.lots, new_rows), version_path
                )
                changed_months = _collect_months(
                    analysis_delta, month_label(*_MONTH_COLUMNS)
                )
                log.info("months that gain rows: %s", ", ".join(changed_months))
                in_changed_months = month_label(*_MONTH_COLUMNS).isin(changed_months)
                recomputed = monthly_trends(
                    self.analysis().where(in_changed_months).unionByName(analysis_delta)
                )
                previous_report.where(~in_changed_months).union(
                    recomputed
                ).write.parquet(f"{version_path}/monthly_trends")

        previous_counts = previous_report.select(
            *_MONTH_COLUMNS, col("num_inspections").alias("rows_before")
        )
        rows_added = col("num_inspections") - coalesce("rows_before", lit(0))
        comparison = (
            self.report()
            .join(previous_counts, _MONTH_COLUMNS, "left")
            .withColumn("rows_added", rows_added)
        )
        return comparison.drop("rows_before").orderBy(*_MONTH_COLUMNS)

    def _stored(self) -> DataFrame:
        return union_all(map(self._stored_in, self.versions.required()))

    def _store_analysis(
        self, inspections: DataFrame, lots: DataFrame, version_path: str
    ) -> DataFrame:
        buildings = materialize(clean_lots(deduplicate_rows(lots), self.as_of_year))
        rows = build_analysis_from_landed(inspections, buildings, keep=[DIGEST])
        # Rebalancing gives a small month one file and splits a large one between tasks.
        rows.hint("rebalance", *_MONTH_COLUMNS).write.partitionBy(
            *_MONTH_COLUMNS
        ).parquet(f"{version_path}/analysis")
        release(buildings)
        return self._stored_in(version_path).drop(DIGEST)

    def _stored_in(self, version_path: str) -> DataFrame:
        schema = build_schema(ANALYSIS_SCHEMA, **{DIGEST: BYTES})
        return (
            self.spark.read.schema(schema)
            .parquet(f"{version_path}/analysis")
            .select(*schema.names)
        )
