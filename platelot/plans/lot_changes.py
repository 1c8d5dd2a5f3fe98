"""Incrementally apply new and reassessed lots to a persisted analysis table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from platelot.analytics.preparation import (
    VISIT,
    build_analysis_from_landed,
    clean_lots,
    in_period,
)
from platelot.operators.rows import union_with_source
from platelot.operators.sieve import split_by_bloom_filter
from platelot.operators.skew import skew_aware_join, repartition_by_row_count
from platelot.plans.incremental import UpsertedLots
from platelot.schemas import ANALYSIS_SCHEMA, LONG, build_schema
from platelot.sources.folders import VersionedFolder
from platelot.sources.scratch import materialize, create_local_df

_ROWS_SCHEMA = build_schema(ANALYSIS_SCHEMA, bbl=LONG)
_APPLIED_OFFSETS_SCHEMA = build_schema(bbl=LONG, msg_offset=LONG)


class RevisedAnalysis:
    """A lot table and an analysis table of ``inspections``, updated incrementally as lots change.

    The base rows are never rewritten. The latest version is a cumulative delta holding the rows
    of all lots revised since the build, and the message offset applied to each. A lot is
    recomputed when its offset in the lot table differs, so the next update completes an
    interrupted one.
    """

    def __init__(
        self, inspections: DataFrame, folder: str, as_of_year: int | None = None
    ):
        self.spark = inspections.sparkSession
        self.inspections = inspections.where(in_period())
        self.as_of_year = as_of_year
        self.lots = UpsertedLots(self.spark, f"{folder}/lots")
        self.versions = VersionedFolder(self.spark, f"{folder}/analysis")

    def build(self, lots: DataFrame) -> None:
        """Run a full rebuild, writing ``lots`` and the entire analysis table."""
        self.lots.start_from(lots)
        analysis_df = self._derive(self.inspections, self.lots.table.read(), "left")
        self._store(
            analysis_df,
            create_local_df(self.spark, [], _APPLIED_OFFSETS_SCHEMA),
            delta=False,
        )

    def analysis(self) -> DataFrame:
        """Return the current state of the analysis table."""
        return self._stored().select(*ANALYSIS_SCHEMA.names)

    def apply(self, messages: DataFrame) -> DataFrame:
        """Upsert lot messages and return the analysis rows removed or added as a result.

        Each distinct row whose count changes is returned with ``copies_before`` and ``copies_after``.
        """
        base_df, (delta_df, applied_offsets) = self._built(), self._revisions()
        upserted_lots = self.lots.apply(messages).where(col("msg_offset").isNotNull())
        pending_lots = materialize(
            upserted_lots.join(
                applied_offsets, _APPLIED_OFFSETS_SCHEMA.names, "left_anti"
            )
        )
        candidate_inspections, _ = split_by_bloom_filter(
            self.inspections, pending_lots, ["bbl"]
        )
        recomputed_df = materialize(
            self._derive(candidate_inspections, pending_lots, "inner")
        )

        def upsert_recomputed(df: DataFrame) -> DataFrame:
            return _join_on_lot(df, pending_lots, "left_anti").unionByName(
                recomputed_df
            )

        if not pending_lots.isEmpty():
            updated_offsets = applied_offsets.join(
                pending_lots, "bbl", "left_anti"
            ).union(pending_lots.select(*_APPLIED_OFFSETS_SCHEMA.names))
            self._store(upsert_recomputed(delta_df), updated_offsets, delta=True)

        # An unchanged lot can produce an identical row, but only within the same visit. Bloom
        # filter false positives from other visits are the same before and after, so they cancel out.
        visit_keys = materialize(recomputed_df.select(*VISIT).distinct())
        base_df, delta_df = (
            split_by_bloom_filter(df, visit_keys, VISIT)[0]
            for df in (base_df, delta_df)
        )
        affected_df = materialize(
            _join_on_lot(base_df, applied_offsets, "left_anti").unionByName(delta_df)
        )
        return _compute_net_changes(
            affected_df, upsert_recomputed(affected_df), 2 * affected_df.count()
        )

    def _derive(self, inspections: DataFrame, lots: DataFrame, how: str) -> DataFrame:
        return build_analysis_from_landed(
            inspections, clean_lots(lots, self.as_of_year), keep=["bbl"], how=how
        )

    def _store(self, df: DataFrame, applied_offsets: DataFrame, delta: bool) -> None:
        with self.versions.next_version(delta) as version_path:
            df.write.parquet(f"{version_path}/rows")
            applied_offsets.write.parquet(f"{version_path}/applied")

    def _built(self) -> DataFrame:
        return self.spark.read.schema(_ROWS_SCHEMA).parquet(
            f"{self.versions.required()[0]}/rows"
        )

    def _stored(self) -> DataFrame:
        delta_df, applied_offsets = self._revisions()
        return _join_on_lot(self._built(), applied_offsets, "left_anti").unionByName(
            delta_df
        )

    def _revisions(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows recomputed since the last full build, and the applied offset per lot."""
        versions = self.versions.required()
        latest_df = self.spark.read.schema(_ROWS_SCHEMA).parquet(f"{versions[-1]}/rows")
        applied_offsets = self.spark.read.schema(_APPLIED_OFFSETS_SCHEMA).parquet(
            f"{versions[-1]}/applied"
        )
        return latest_df.where(lit(len(versions) > 1)), applied_offsets


def _join_on_lot(df: DataFrame, lots: DataFrame, how: str) -> DataFrame:
    return skew_aware_join(df, lots.select("bbl"), ["bbl"], how)


def _compute_net_changes(
    before_df: DataFrame, after_df: DataFrame, num_rows: int
) -> DataFrame:
    sides = {"copies_before": before_df, "copies_after": after_df}
    count_exprs = (count_if(col("side") == side).alias(side) for side in sides)
    combined_df = repartition_by_row_count(
        union_with_source("side", sides), ANALYSIS_SCHEMA.names, num_rows
    )
    counts_df = combined_df.groupBy(*ANALYSIS_SCHEMA.names).agg(*count_exprs)
    return counts_df.where(col("copies_before") != col("copies_after"))
