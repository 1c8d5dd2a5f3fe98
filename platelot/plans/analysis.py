"""The analysis job: clean, join, report and export."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platelot import schemas
from platelot.analytics import reports
from platelot.analytics.preparation import (
    Grain,
    join_buildings,
    clean_at_grain,
    clean_lots,
)
from platelot.plans.stages import stage, store_table
from platelot.session import map_concurrently
from platelot.sources.csv_files import read_csv, read_report, write_csv
from platelot.sources.folders import VersionedFolder, list_child_names
from platelot.sources.tables import Table

log = logging.getLogger(__name__)

_YEAR_PARTITION_COLUMNS = ["inspection_year"]


@dataclass(frozen=True)
class Export:
    """A CSV export: its file name, schema, and transformation of the analysis table."""

    file_name: str
    schema: StructType
    compute: Callable[[DataFrame], DataFrame]


def violation_frequency(analysis: DataFrame) -> DataFrame:
    """Compute the violation frequency report from a stored analysis table."""
    return reports.rank_materialized_violations(analysis).drop("row_no")


# Reports keyed by short name. Downstream tools depend on these file names.
REPORTS = {
    "cuisine": Export(
        "cuisine_analysis.csv",
        schemas.CUISINE_REPORT_SCHEMA,
        reports.cuisine_performance,
    ),
    "borough": Export(
        "borough_analysis.csv",
        schemas.BOROUGH_REPORT_SCHEMA,
        reports.borough_comparison,
    ),
    "temporal": Export(
        "temporal_trends.csv", schemas.MONTHLY_REPORT_SCHEMA, reports.monthly_trends
    ),
    "anomalies": Export(
        "anomalies_detected.csv", schemas.PROFILE_SCHEMA, reports.restaurant_anomalies
    ),
    "property": Export(
        "property_value_analysis.csv",
        schemas.VALUE_BAND_REPORT_SCHEMA,
        reports.property_value_bands,
    ),
    "violations": Export(
        "violation_frequency.csv", schemas.VIOLATION_REPORT_SCHEMA, violation_frequency
    ),
}
ANALYSIS_EXPORT = Export(
    "analysis_data.csv", schemas.ANALYSIS_SCHEMA, lambda analysis: analysis
)
_ALL_EXPORTS = [ANALYSIS_EXPORT, *REPORTS.values()]


@dataclass(frozen=True)
class Exports:
    """The seven CSV exports of one analysis run. Each is a file or a folder of files."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Exports":
        """Open the exports in ``folder``, or in its latest version. All seven must exist."""
        folder = (VersionedFolder(spark, folder).live() or [folder])[-1]
        missing = []
        for export in _ALL_EXPORTS:
            files = list_child_names(spark, f"{folder}/{export.file_name}")
            if not any(name.endswith(".csv") for name in files):
                missing.append(export.file_name)
        if missing:
            raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")
        return cls(spark, folder)

    def analysis(self) -> DataFrame:
        """Read the exported analysis table."""
        path = f"{self.folder}/{ANALYSIS_EXPORT.file_name}"
        return read_csv(self.spark, path, ANALYSIS_EXPORT.schema)

    def reports(self) -> dict[str, DataFrame]:
        """Read the six reports, each with ``row_no`` as its first column."""
        return {
            name: read_report(
                self.spark, f"{self.folder}/{export.file_name}", export.schema
            )
            for name, export in REPORTS.items()
        }


@dataclass(frozen=True)
class AnalysisRun:
    """The stored analysis table, the exports, and the row counts of the inputs and each stage."""

    analysis: DataFrame
    exports: Exports
    row_counts: dict[str, int]


def run_analysis(
    inspections: DataFrame,
    lots: DataFrame,
    folder: str,
    as_of_year: int | None = None,
    grain: Grain = Grain.VIOLATION,
    deduplicated: bool = False,
) -> AnalysisRun:
    """Write the cleaned tables and the analysis table to ``folder``, and export seven CSVs.

    The exports go to ``folder/exports`` and atomically replace those of an earlier run, so readers
    never see a mix. Set ``deduplicated`` if the inputs are known to have no exact duplicates.
    """
    spark = inspections.sparkSession
    with stage("count inputs"):
        row_counts = {"inspections": inspections.count(), "tax_lots": lots.count()}
    with stage("clean"):
        cleaned_name = "clean_visits" if grain == Grain.VISIT else "clean_inspections"
        cleaned = {
            cleaned_name: clean_at_grain(inspections, grain, deduplicated),
            "clean_lots": clean_lots(
                lots if deduplicated else lots.distinct(), as_of_year
            ),
        }
        stored_tables = map_concurrently(
            spark, lambda name: store_table(cleaned[name], folder, name), cleaned
        )
        row_counts |= {
            name: table.num_rows for name, table in zip(cleaned, stored_tables)
        }
    with stage("join"):
        joined = join_buildings(*(table.rows for table in stored_tables))
        analysis, row_counts["analysis_data"] = store_table(
            joined, folder, "analysis_data", _YEAR_PARTITION_COLUMNS
        )

    with VersionedFolder(
        spark, get_exports_folder(folder)
    ).next_version() as version_path:

        def write_export(export: Export) -> None:
            with stage(f"export {export.file_name}"):
                write_csv(
                    export.compute(analysis), f"{version_path}/{export.file_name}"
                )

        map_concurrently(spark, write_export, _ALL_EXPORTS)
    log.info("exported to %s; row counts: %s", version_path, row_counts)
    return AnalysisRun(analysis, Exports(spark, version_path), row_counts)


def read_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest analysis table in ``folder``. Filtering on year prunes partitions."""
    return Table(
        spark,
        f"{folder}/analysis_data",
        schemas.ANALYSIS_SCHEMA,
        _YEAR_PARTITION_COLUMNS,
    ).read()


def get_exports_folder(folder: str) -> str:
    """Return the exports path for a ``run_analysis`` output folder."""
    return f"{folder}/exports"
