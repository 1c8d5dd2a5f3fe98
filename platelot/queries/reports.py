"""Queries for the reports, charts and findings, and the jobs that run them all."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platelot.analytics import charts, findings, reports
from platelot.analytics.preparation import Grain
from platelot.functions.dates import month_label
from platelot.operators.rows import union_with_source
from platelot.plans import analysis, end_to_end, insights
from platelot.queries.snapshot import AS_OF_YEAR, Snapshot
from platelot.schemas import FEEDS
from platelot.sources.scratch import materialize, create_scratch_folder


def cuisine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cuisines by score, critical violations and grades."""
    return reports.cuisine_performance(Snapshot(spark, data_dir).analysis())


def borough_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boroughs by score, critical violations, grades and restaurants affected."""
    return reports.borough_comparison(Snapshot(spark, data_dir).analysis())


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inspection volume, scores and critical violations by month."""
    return reports.monthly_trends(Snapshot(spark, data_dir).analysis())


def restaurant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and label the inspection history of each restaurant meeting the minimum row count."""
    return reports.build_restaurant_profiles(Snapshot(spark, data_dir).analysis())


def restaurant_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 worst restaurants among those with anomalous inspection histories."""
    return reports.restaurant_anomalies(Snapshot(spark, data_dir).analysis())


def anomaly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by type, overall and within the 500 worst."""
    return reports.anomaly_type_counts(restaurant_profiles(spark, data_dir))


def property_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inspection results across property value bands."""
    return reports.property_value_bands(Snapshot(spark, data_dir).analysis())


def violation_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 30 most cited violations."""
    return reports.violation_frequency(Snapshot(spark, data_dir).analysis())


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly report by year and label the overall trend."""
    return charts.compute_yearly_trends(monthly_trends(spark, data_dir))


def worst_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the 15 cuisines with the worst mean scores."""
    return charts.worst_cuisines(cuisine_performance(spark, data_dir))


def borough_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for mean score, critical percentage, grade shares and size by borough."""
    return charts.borough_panels(borough_comparison(spark, data_dir))


def value_band_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for mean score and critical percentage by value band."""
    return charts.value_band_panels(property_value_bands(spark, data_dir))


def top_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the ten most cited violations."""
    return charts.top_violations(
        reports.rank_violations(Snapshot(spark, data_dir).analysis())
    )


def value_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in mean score between the lowest and highest property value bands."""
    return findings.compute_value_gap(property_value_bands(spark, data_dir))


def borough_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boroughs with the highest and lowest critical violation rates."""
    return findings.borough_gap(borough_comparison(spark, data_dir))


def cuisine_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cuisines with the worst and best mean scores."""
    return findings.cuisine_gap(cuisine_performance(spark, data_dir))


def long_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether mean scores improved between the first and last year."""
    return findings.compute_long_term_trend(monthly_trends(spark, data_dir))


def volatile_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restaurants with volatile scores in the anomaly report."""
    return findings.volatile_count(restaurant_anomalies(spark, data_dir))


def top_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most cited violation and the restaurants affected."""
    return findings.top_violation(
        reports.rank_violations(Snapshot(spark, data_dir).analysis())
    )


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the six reports as a list of key findings."""
    analysis_df = Snapshot(spark, data_dir).analysis(whole_rows=True)
    input_df = materialize(analysis_df.select(*reports.REPORT_INPUT_COLUMNS))
    restaurant_reports = {
        "cuisine": reports.cuisine_performance(input_df),
        "anomalies": reports.restaurant_anomalies(input_df),
        "violations": reports.rank_materialized_violations(input_df),
    }
    return findings.key_findings(
        reports.build_summary_reports(input_df) | restaurant_reports
    )


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis and return the union of the six exported reports."""
    return _union_reports(_build_exports(spark, data_dir, Grain.VIOLATION))


def run_analysis_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis at visit grain and return the union of the exported reports."""
    return _union_reports(_build_exports(spark, data_dir, Grain.VISIT))


def run_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the charts and findings from exported reports and return all chart data points."""
    exports = _build_exports(spark, data_dir, Grain.VIOLATION)
    result = insights.run_insights(
        spark, exports.folder, create_scratch_folder(spark, "insights")
    )
    return charts.unpivot_chart_tables(result.charts)


def feeds_to_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the fetched pages of both feeds to the findings."""
    page_paths = map(Snapshot(spark, data_dir).pages_path, FEEDS)
    workspace = end_to_end.Workspace(spark, create_scratch_folder(spark, "workspace"))
    return workspace.feeds_to_findings(
        *page_paths, AS_OF_YEAR, batch_size=None
    ).findings


def _build_exports(
    spark: SparkSession, data_dir: str, grain: Grain
) -> analysis.Exports:
    landed_dfs = Snapshot(spark, data_dir).landed()
    folder = create_scratch_folder(spark, "analysis")
    return analysis.run_analysis(*landed_dfs, folder, AS_OF_YEAR, grain).exports


def _union_reports(exports: analysis.Exports) -> DataFrame:
    """Project all reports onto a common schema and union them."""
    common_columns = ["row_no", "label", "row_count", "avg_score", "critical_rate"]
    month = month_label("inspection_year", "inspection_month")
    null_score = lit(None).cast("double")
    columns_by_report = {
        "cuisine": [
            "cuisine",
            "total_inspections",
            "avg_score",
            "critical_violation_rate",
        ],
        "borough": [
            "borough",
            "total_inspections",
            "avg_score",
            "critical_violation_rate",
        ],
        "temporal": [month, "num_inspections", "avg_score", "critical_rate"],
        "anomalies": ["camis", "num_inspections", "avg_score", "critical_rate"],
        "property": [
            "property_value_range",
            "total_inspections",
            "avg_score",
            "critical_rate",
        ],
        "violations": [
            "violation_category",
            "frequency",
            null_score,
            "is_critical_rate",
        ],
    }
    projected_reports = {
        name: report.select("row_no", *columns_by_report[name]).toDF(*common_columns)
        for name, report in exports.reports().items()
    }
    return union_with_source("report", projected_reports)
