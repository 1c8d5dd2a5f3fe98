"""The insights job: build chart data and findings using only the exported reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platelot.analytics.charts import build_chart_tables
from platelot.analytics.findings import key_findings
from platelot.plans.analysis import Exports
from platelot.plans.stages import stage
from platelot.session import map_concurrently
from platelot.sources.tables import Table


@dataclass(frozen=True)
class Insights:
    """The stored chart tables and key findings."""

    charts: dict[str, DataFrame]
    findings: DataFrame


def run_insights(
    spark: SparkSession, report_folder: str, folder: str | None = None
) -> Insights:
    """Write one table per chart and the key findings, by default to ``report_folder/insights``.

    Nothing is written if any export is missing.
    """
    folder = folder or f"{report_folder}/insights"
    reports = Exports.open(spark, report_folder).reports()
    charts = build_chart_tables(reports)
    tables = {"key_findings": key_findings(reports)}
    tables |= {f"{name}_chart": rows for name, rows in charts.items()}

    def write_table(name: str) -> DataFrame:
        with stage(f"store {name}"):
            return Table(spark, f"{folder}/{name}").replace(tables[name])

    findings, *stored_charts = map_concurrently(spark, write_table, tables)
    return Insights(dict(zip(charts, stored_charts)), findings)
