"""Test models and sketches against NumPy and pandas reference results or by held-out accuracy."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, when

from platelot.models import lot_values, restaurant_types, value_effects, visit_risk
from platelot.models.restaurant_types import METRIC_COLUMNS
from platelot.queries import sql, studies
from platelot.queries.snapshot import Snapshot
from platelot.schemas import ANALYSIS_SCHEMA, LOT_SCHEMA
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    make_lot,
    sample_folder,
    open_source_database,
    collect_tuples,
)

METRICS_SCHEMA = (
    "camis string, avg_score double, score_std_dev double, critical_rate double"
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return sample_folder("sf0.01")
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


def query_reference_rows(folder, query_name, condition="true"):
    with open_source_database(folder) as database:
        return database.sql(sql.statement(query_name)).filter(condition).df()


def area_under_roc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    lots_pdf = query_reference_rows(
        folder, "clean_lots", "borough IS NOT NULL AND assesstot IS NOT NULL"
    )
    actual = collect_tuples(studies.approx_value_quantiles(spark, folder))
    assert len(actual) == 7 * lots_pdf.borough.nunique()
    for borough, percentile, count, value in actual:
        values = np.sort(lots_pdf.assesstot[lots_pdf.borough == borough])
        lower_rank, upper_rank = (
            np.searchsorted(values, value, side) for side in ("left", "right")
        )
        assert count == len(values) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.001) * count
            and upper_rank >= (percentile / 100 - 0.001) * count
        )


def test_approx_restaurant_counts_are_within_tolerance_for_every_period(spark, folder):
    inspections_pdf = query_reference_rows(
        folder, "clean_inspections", "inspection_date >= '2015-01-01'"
    )
    expected = {}
    for period in ("%Y-%m", "%Y", "all"):
        groups = inspections_pdf.groupby(
            ["boro", inspections_pdf.inspection_date.dt.strftime(period)]
        )
        expected |= groups.camis.nunique().to_dict()
    estimates = collect_tuples(studies.approx_restaurant_counts(spark, folder))
    actual = {(boro, period): count for boro, period, count in estimates}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_bootstrap_approximates_clustered_standard_error_and_is_deterministic(spark):
    folder = sample_folder("sf0.01")
    analysis_pdf = query_reference_rows(folder, "analysis_data", "score IS NOT NULL")
    low_band = analysis_pdf[analysis_pdf.property_value < 1e5]
    high_band = analysis_pdf[analysis_pdf.property_value >= 5e6]
    band_influences = [
        (band.score - band.score.mean()).groupby(band.camis).sum() / len(band)
        for band in (low_band, high_band)
    ]
    influence = band_influences[0].sub(band_influences[1], fill_value=0)
    actual = studies.value_gap_uncertainty(spark, folder).first()
    assert actual.score_gap == pytest.approx(
        low_band.score.mean() - high_band.score.mean()
    )
    assert actual.num_restaurants == len(influence)
    assert actual.std_error == pytest.approx(math.sqrt((influence**2).sum()), rel=0.12)
    repartitioned_df = Snapshot(spark, folder).analysis().repartition(5)
    assert value_effects.bootstrap_value_gap(repartitioned_df).first() == actual


def test_adjusted_effects_match_ridge_regression(spark, folder):
    condition = "COLUMNS(['score', 'property_value', 'cuisine_description', 'zipcode']) IS NOT NULL"
    visits_pdf = query_reference_rows(folder, "analysis_data_by_visit", condition)
    bands = np.array(["$0-100K", "$100K-500K", "$500K-1M", "$1M-5M", "$5M+"])
    band_index = np.searchsorted(
        [1e5, 5e5, 1e6, 5e6], visits_pdf.property_value, "right"
    )
    factors = {
        "value_band": pd.Series(bands[band_index]),
        "cuisine": visits_pdf.cuisine_description,
        "zipcode": visits_pdf.zipcode,
        "year": visits_pdf.inspection_year.astype(str),
    }
    indicators = {
        name: pd.get_dummies(levels, dtype=float) for name, levels in factors.items()
    }
    design = pd.concat(indicators, axis=1)
    centered = (design - design.mean()).to_numpy()
    scores = visits_pdf.score.to_numpy(float)
    regularized_gram = centered.T @ centered + np.eye(design.shape[1])
    effects = pd.Series(
        np.linalg.solve(regularized_gram, centered.T @ scores), design.columns
    )
    adjusted = (
        scores.mean()
        + effects
        - (effects * design.mean()).groupby(level=0).transform("sum")
    )
    expected = [
        (*level, int(indicator.sum()), scores[indicator == 1].mean(), adjusted[level])
        for level, indicator in design.items()
    ]
    assert_same_rows(
        studies.adjusted_value_band_effects(spark, folder).collect(), expected
    )


def test_regression_matches_ordinary_least_squares(spark, folder):
    numeric_columns = [
        "score",
        "property_value",
        "building_age_at_inspection",
        "retailarea",
    ]
    condition = f"retailarea >= 0 AND isfinite({' + '.join(numeric_columns)})"
    visits_pdf = query_reference_rows(folder, "analysis_data_by_visit", condition)
    terms = {
        "intercept": np.ones(len(visits_pdf)),
        "log_value": np.log(visits_pdf.property_value),
        "building_age": visits_pdf.building_age_at_inspection,
        "log_retail_area": np.log1p(visits_pdf.retailarea),
    }
    design = np.column_stack(list(terms.values()))
    coefficients, rss, rank, _ = np.linalg.lstsq(
        design, visits_pdf.score.to_numpy(float)
    )
    if rank == len(terms):
        std_errors = np.sqrt(
            rss / (len(visits_pdf) - rank) * np.diag(np.linalg.inv(design.T @ design))
        )
    else:
        coefficients = std_errors = [None] * len(terms)
    expected = [(*fit, len(visits_pdf)) for fit in zip(terms, coefficients, std_errors)]
    assert_same_rows(studies.score_regression(spark, folder).collect(), expected)


@pytest.mark.parametrize(
    "areas", [[], [0, 1, 5, 30], [7] * 9], ids=["none", "four", "constant"]
)
def test_regression_returns_nulls_for_too_few_rows_or_collinear_features(spark, areas):
    rows = [
        dict(
            score=n,
            property_value=2 + n,
            building_age_at_inspection=n**2,
            retailarea=area,
        )
        for n, area in enumerate(areas)
    ]
    result_df = value_effects.score_regression(make_df(spark, ANALYSIS_SCHEMA, rows))
    assert collect_tuples(result_df.drop("term")) == [(None, None, len(areas))] * 4


def test_outlier_scores_match_squared_mahalanobis_distances(spark, folder):
    analysis_pdf = query_reference_rows(folder, "analysis_data")
    scores = analysis_pdf.score.astype(float).groupby(analysis_pdf.camis)
    critical_rates = (
        (analysis_pdf.is_critical.fillna(0) == 1)
        .astype(float)
        .groupby(analysis_pdf.camis)
        .mean()
    )
    metrics = pd.concat([scores.mean(), scores.std(), critical_rates], axis=1)[
        scores.count() >= 5
    ]
    centered = metrics.to_numpy() - metrics.to_numpy().mean(axis=0)
    squared_distances = np.einsum(
        "ij,jk,ik->i", centered, np.linalg.inv(np.cov(centered.T)), centered
    )
    expected = [
        (*row, d, d > 16.27) for row, d in zip(metrics.itertuples(), squared_distances)
    ]
    assert_same_rows(
        studies.restaurant_outlier_scores(spark, folder).collect(), expected
    )


def test_outlier_scores_are_null_for_singular_covariance(spark):
    constant_rate_df = make_df(
        spark, METRICS_SCHEMA, [(str(n), n, n**2, 0.1) for n in range(9)]
    )
    result_df = restaurant_types.compute_outlier_scores(constant_rate_df)
    assert (
        collect_tuples(result_df, "outlier_score", "is_outlier") == [(None, None)] * 9
    )


def test_segments_are_converged_kmeans_clusters(spark, folder):
    result_pdf = studies.restaurant_segments(spark, folder).toPandas()
    standardized = (
        result_pdf[METRIC_COLUMNS] - result_pdf[METRIC_COLUMNS].mean()
    ) / result_pdf[METRIC_COLUMNS].std()
    centroids = standardized.groupby(result_pdf.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.avg_score.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) + 1 == result_pdf.segment).mean() >= 0.98


@pytest.mark.parametrize("points", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, points):
    rows = [
        (f"{n}-{copy}", n, 2.0, 0.1)
        for n in range(1, points + 1)
        for copy in range(n**3)
    ]
    segments_df = restaurant_types.segment_restaurants(
        make_df(spark, METRICS_SCHEMA, rows)
    )
    summary = [
        row[:3] for row in restaurant_types.summarize_segments(segments_df).collect()
    ]
    assert summary == [(n, n**3, n) for n in range(1, points + 1)]


def test_risk_model_meets_prior_average_baseline_auc_and_is_calibrated(spark):
    folder = sample_folder("sf0.01")
    predictions_df = studies.next_visit_risk(spark, folder)
    result_pdf = predictions_df.orderBy("camis", "inspection_date").toPandas()
    visits_pdf = query_reference_rows(folder, "scored_visits").sort_values(
        ["camis", "inspection_date"]
    )
    scores_by_restaurant = visits_pdf.groupby("camis").score
    visits_pdf["prior"] = scores_by_restaurant.transform(
        lambda scores: scores.expanding().mean().shift()
    )
    holdout_pdf = visits_pdf[
        (visits_pdf.inspection_date >= "2024-01-01") & visits_pdf.prior.notna()
    ]
    assert list(result_pdf.prior_avg_score) == pytest.approx(list(holdout_pdf.prior))
    assert list(result_pdf.is_poor) == list(holdout_pdf.score >= 28)

    model_auc = area_under_roc(result_pdf.risk, result_pdf.is_poor)
    assert (
        model_auc
        >= area_under_roc(result_pdf.prior_avg_score, result_pdf.is_poor) - 0.02
    )
    assert result_pdf.risk.mean() == pytest.approx(result_pdf.is_poor.mean(), abs=0.08)
    metrics = visit_risk.evaluate_risk_predictions(predictions_df)
    assert metrics.area_under_roc == pytest.approx(model_auc, abs=0.002)


def test_risk_model_runs_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    risks = collect_column(
        studies.next_visit_risk(spark, sample_folder("sf0.001")), "risk"
    )
    assert risks and all(0 < risk < 1 for risk in risks)


@pytest.mark.parametrize(
    "cut", [date(2015, 1, 1), date(2024, 1, 1)], ids=["untrained", "trained"]
)
def test_risk_model_has_no_target_leakage(spark, folder, cut):
    snapshot = Snapshot(spark, folder)

    def get_first_predictions(visits_df):
        predictions_df = visit_risk.predict_visit_risk(
            visits_df, snapshot.cleaned_lots(), cut
        )
        return dict(
            collect_tuples(
                predictions_df.groupBy("camis").agg(min_by("risk", "inspection_date"))
            )
        )

    first_visit_date = expr("min(inspection_date) OVER (PARTITION BY camis)")
    visits_df = snapshot.visits().withColumn("first_day", first_visit_date)
    is_holdout = (col("inspection_date") >= cut) & (
        col("inspection_date") > col("first_day")
    )
    risks = get_first_predictions(visits_df)
    assert risks and all(0 < risk < 1 for risk in risks.values())
    perturbed_df = visits_df.withColumn(
        "score", when(is_holdout, 99).otherwise(col("score"))
    )
    assert get_first_predictions(perturbed_df) == pytest.approx(risks)


def test_lot_value_estimates_outperform_area_and_units_baseline(spark):
    folder = sample_folder("sf0.01")
    estimates = lot_values.estimate_lot_values(Snapshot(spark, folder).cleaned_lots())
    result_pdf = estimates.lots.toPandas().set_index("bbl").sort_index()
    columns = ["assesstot", "comarea", "unitstotal"]
    lots_pdf = query_reference_rows(folder, "clean_lots").groupby("bbl")[columns].max()
    pd.testing.assert_series_equal(result_pdf.assesstot, lots_pdf.assesstot)

    labeled_pdf = lots_pdf.dropna(subset="assesstot")
    features = np.log1p(
        labeled_pdf[["comarea", "unitstotal"]].astype(float).fillna(0).clip(lower=0)
    )
    _, (rss,), *_ = np.linalg.lstsq(
        features.assign(constant=1), np.log(labeled_pdf.assesstot)
    )
    baseline_rmse = math.sqrt(rss / len(labeled_pdf))
    assert (
        math.sqrt(
            (np.log(result_pdf.estimated_value / result_pdf.assesstot) ** 2).mean()
        )
        <= baseline_rmse
    )
    assert estimates.held_out_error <= 1.1 * baseline_rmse


@pytest.mark.parametrize(
    "values", [[None], [math.inf, 5.0], [1e-300, 1e300, 7.0, None]]
)
def test_every_lot_gets_a_positive_finite_estimate(spark, values):
    lots = [
        make_lot(bbl=n, assesstot=value, comarea=n) for n, value in enumerate(values)
    ]
    lots += [
        {"bbl": 10, "comarea": 1e308},
        {"bbl": 11, "comarea": math.nan, "unitstotal": -1},
    ]
    estimates = collect_column(
        lot_values.estimate_lot_values(make_df(spark, LOT_SCHEMA, lots)).lots,
        "estimated_value",
    )
    assert len(estimates) == len(lots) and all(
        0 < value < math.inf for value in estimates
    )
