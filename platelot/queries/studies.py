"""In-depth analysis queries covering buildings, inspection histories, violations and models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platelot.analytics import buildings, sketches, violations, visits
from platelot.analytics.preparation import Grain, clean_visits, in_period
from platelot.models import lot_values, restaurant_types, value_effects, visit_risk
from platelot.queries.snapshot import AS_OF_YEAR, Snapshot
from platelot.sources.scratch import create_scratch_folder
from platelot.sources.tables import Table

log = logging.getLogger(__name__)

# Train/test cutoff: the risk model is trained on visits before this date and evaluated on the rest.
RISK_CUT = date(2024, 1, 1)


def building_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inspection results by building age band."""
    return buildings.building_age_bands(Snapshot(spark, data_dir).analysis())


def precinct_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each police precinct with its borough on inspection results and property value."""
    return buildings.precinct_comparison(Snapshot(spark, data_dir).analysis())


def building_score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations between each building feature and the score."""
    return buildings.building_score_correlations(Snapshot(spark, data_dir).analysis())


def value_gap_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the value gap persists after stratifying by borough and cuisine."""
    return buildings.value_gap_by_stratum(Snapshot(spark, data_dir).analysis())


def borough_cuisine_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the core metrics by borough, cuisine and year, with all subtotals."""
    return buildings.borough_cuisine_year_totals(Snapshot(spark, data_dir).analysis())


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of assessed value for each borough."""
    return sketches.estimate_value_quantiles(Snapshot(spark, data_dir).cleaned_lots())


def approx_restaurant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct restaurants per borough and period from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_restaurant_sketches(
        Snapshot(spark, data_dir).inspections()
    )
    stored_sketches = Table(spark, create_scratch_folder(spark, "sketches")).replace(
        monthly_sketches
    )
    return sketches.estimate_distinct_restaurants(stored_sketches)


def lot_neighbor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant with the others on its lot."""
    return visits.lot_neighbor_comparison(Snapshot(spark, data_dir).visits())


def neighborhood_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify improving and declining zip codes."""
    return visits.compute_neighborhood_trends(Snapshot(spark, data_dir).visits())


def chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on chains, identified by a name shared across multiple restaurants."""
    return visits.chain_report(Snapshot(spark, data_dir).visits())


def sudden_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits where a restaurant's score rose or fell sharply."""
    return visits.sudden_score_changes(Snapshot(spark, data_dir).visits())


def score_category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score category transitions between each restaurant's consecutive visits."""
    return visits.score_category_transitions(Snapshot(spark, data_dir).visits())


def grades_in_force(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Count restaurants by borough and active grade as of each month end."""
    inspections_in_period = Snapshot(spark, data_dir).inspections().where(in_period())
    return visits.grades_in_force(clean_visits(inspections_in_period), as_of_year)


def persistent_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violation codes cited at three or more consecutive visits to a restaurant."""
    return violations.persistent_violations(Snapshot(spark, data_dir).inspections())


def top_violations_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cuisine's ten most cited violations and compare them with their overall share."""
    return violations.top_violations_by_cuisine(Snapshot(spark, data_dir).analysis())


def frequent_violation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of violations that are cited together."""
    return violations.frequent_violation_sets(Snapshot(spark, data_dir).inspections())


def value_gap_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of the value gap with a bootstrap clustered by restaurant."""
    return value_effects.bootstrap_value_gap(Snapshot(spark, data_dir).analysis())


def adjusted_value_band_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of property value, controlling for cuisine, zip code and year."""
    return value_effects.estimate_adjusted_effects(
        Snapshot(spark, data_dir).analysis(Grain.VISIT)
    )


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress visit scores on building value, age and retail area."""
    return value_effects.score_regression(
        Snapshot(spark, data_dir).analysis(Grain.VISIT)
    )


def next_visit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which restaurants will score poorly at their next visit."""
    snapshot = Snapshot(spark, data_dir)
    predictions = visit_risk.predict_visit_risk(
        snapshot.visits(), snapshot.cleaned_lots(), RISK_CUT
    )
    log.info(
        "from %s on: %s", RISK_CUT, visit_risk.evaluate_risk_predictions(predictions)
    )
    return predictions


def restaurant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into five segments based on their inspection histories."""
    metrics_df = restaurant_types.compute_restaurant_metrics(
        Snapshot(spark, data_dir).analysis()
    )
    segmented_df = restaurant_types.segment_restaurants(metrics_df)
    log.info(
        "segments: %s", restaurant_types.summarize_segments(segmented_df).collect()
    )
    return segmented_df


def restaurant_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each restaurant's inspection history against all restaurants."""
    metrics_df = restaurant_types.compute_restaurant_metrics(
        Snapshot(spark, data_dir).analysis()
    )
    return restaurant_types.compute_outlier_scores(metrics_df)


def impute_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every lot's assessed value from its building features."""
    estimates = lot_values.estimate_lot_values(Snapshot(spark, data_dir).cleaned_lots())
    log.info("error of the log value on held-out lots: %s", estimates.held_out_error)
    return estimates.lots
