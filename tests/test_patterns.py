"""Test PCA, clustering, silhouette scores and anomaly detection against brute-force reference implementations."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from flightlens.columns import FLIGHT_MEASURES, PROFILE_MEASURES
from flightlens.plans import delays, patterns
from flightlens.plans.features_sql import FLIGHT_MEASURES_SQL
from tests import brute_force
from tests.comparing import run_sql
from tests.rows import from_pandas

MEASURES = list(PROFILE_MEASURES)


def query_flight_measures(data_dir) -> pd.DataFrame:
    return run_sql(FLIGHT_MEASURES_SQL, data_dir).to_pandas().set_index("flight_id")


def make_profiles_df(spark, points: np.ndarray, **extra_columns):
    return from_pandas(
        spark,
        pd.DataFrame(points, columns=MEASURES).assign(
            key=range(len(points)), **extra_columns
        ),
    )


def reference_pca(points: np.ndarray):
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    sign_normalized = [
        row * np.sign(row[np.abs(row).argmax()]) for row in components[:2]
    ]
    return (
        np.array(sign_normalized),
        (singular_values**2 / np.sum(singular_values**2))[:2],
    )


def squared_distances_to_means(points: np.ndarray, clusters: pd.Series) -> np.ndarray:
    centroids = np.array(
        [
            points[clusters == cluster].mean(axis=0)
            for cluster in range(clusters.max() + 1)
        ]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_pca_components_match_svd(spark, data_dir):
    components, variance_ratios = reference_pca(
        brute_force.standardize(query_flight_measures(data_dir))
    )
    actual = patterns.pca_components(spark, data_dir).toPandas()
    assert actual["measure"].tolist() == list(FLIGHT_MEASURES) * 2
    np.testing.assert_allclose(actual["loading"], components.ravel(), atol=1e-9)
    np.testing.assert_allclose(
        actual["explained_variance_ratio"], np.repeat(variance_ratios, 6), atol=1e-9
    )


def test_pca_projection_matches_reference_fitted_on_sample(spark, medium_dir):
    actual = patterns.flight_pca(spark, medium_dir).toArrow().to_pandas()
    sample = query_flight_measures(medium_dir).loc[actual["flight_id"]]
    components, variance_ratios = reference_pca(brute_force.standardize(sample))
    assert actual["flight_id"].nunique() == actual["n_samples"].min() == 25_000
    np.testing.assert_allclose(
        actual[["pc1", "pc2"]],
        brute_force.standardize(sample) @ components.T,
        atol=1e-8,
    )
    np.testing.assert_allclose(actual[["ratio_1", "ratio_2"]].iloc[0], variance_ratios)
    np.testing.assert_array_equal(
        actual["delay_clipped"], sample["departure_delay"].clip(-30, 90)
    )


def test_approx_flight_silhouette_is_close_to_exact(spark, data_dir):
    measures = query_flight_measures(data_dir)
    labels = (measures["departure_delay"] > 15).to_numpy()
    expected = pd.Series(
        brute_force.silhouette_scores(brute_force.standardize(measures), labels)
    ).groupby(labels)
    actual = (
        patterns.approx_flight_silhouette(spark, data_dir).orderBy("label").toPandas()
    )
    assert actual["n"].tolist() == expected.size().tolist()
    np.testing.assert_allclose(actual["mean_silhouette"], expected.mean(), atol=0.005)


def test_cluster_count_search_converges_and_reports_metrics_for_each_k(
    spark, small_dir
):
    actual = patterns.cluster_count_search(spark, small_dir).toPandas()
    actual = actual.merge(delays.airport_delay_profile(spark, small_dir).toPandas())
    assert sorted(actual["k"].unique()) == list(range(2, 9))
    for k, group in actual.groupby("k"):
        points = brute_force.standardize(group[MEASURES])
        distances = squared_distances_to_means(points, group["cluster"])
        assert (
            distances.shape[1] == k
            and distances.argmin(axis=1).tolist() == group["cluster"].tolist()
        )
        np.testing.assert_allclose(group["inertia"], distances.min(axis=1).sum())
        np.testing.assert_allclose(
            group["silhouette"],
            brute_force.silhouette_scores(points, group["cluster"]).mean(),
        )
    assert actual["is_best"].equals(actual["silhouette"] == actual["silhouette"].max())


def test_route_clustering_converges(spark, medium_dir):
    routes = patterns.route_clusters(spark, medium_dir).toPandas()
    points = brute_force.standardize(routes[MEASURES])
    clusters = routes["cluster"]
    assert routes["n_flights"].min() == 8 and clusters.nunique() == routes["best_k"][0]
    assert (
        squared_distances_to_means(points, clusters).argmin(axis=1).tolist()
        == clusters.tolist()
    )
    np.testing.assert_allclose(
        routes["silhouette_best"],
        brute_force.silhouette_scores(points, clusters).mean(),
        atol=0.01,
    )


def assert_scored_and_flagged(actual: pd.DataFrame, measures: pd.DataFrame):
    scores = actual["isolation_score"]
    np.testing.assert_allclose(
        scores, brute_force.isolation_scores(measures.to_numpy(float)), atol=0.05
    )
    assert (
        actual["anomaly_score"].tolist()
        == np.where(scores > scores.quantile(0.98), -1, 1).tolist()
    )


def test_route_anomaly_scores_match_reference_isolation_forest(spark, medium_dir):
    actual = patterns.route_anomalies(spark, medium_dir).toPandas()
    assert_scored_and_flagged(actual, actual[MEASURES])


def test_flight_anomaly_scores_match_reference_isolation_forest(spark, data_dir):
    actual = patterns.flight_anomalies(spark, data_dir).toPandas()
    measures = query_flight_measures(data_dir)
    assert len(actual) == len(measures)
    assert_scored_and_flagged(actual, measures.loc[actual["flight_id"]])
