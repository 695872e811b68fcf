"""Unsupervised learning jobs: PCA, clustering, silhouette analysis and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from flightlens.columns import FLIGHT_MEASURES, PROFILE_MEASURES, ROUTE_COLUMNS, UNKNOWN
from flightlens.functions.delays import delay_label
from flightlens.ml.clustering import search_clusters
from flightlens.ml.features import select_flight_measures
from flightlens.ml.isolation_forest import find_anomalies
from flightlens.ml.pca import fit_components
from flightlens.ml.silhouette import (
    as_points,
    estimate_cluster_silhouettes,
    silhouettes,
)
from flightlens.operators.delay_profiles import (
    SUPPORT_LIMITS,
    delay_frequencies,
    supported_profiles,
)
from flightlens.operators.enrichment import deduplicate_airports
from flightlens.plans.delays import airport_delay_profile
from flightlens.plans.inputs import read_modeling
from flightlens.runtime import checkpoint
from flightlens.sources.reports import OutputFolder
from flightlens.sources.tables import read_master, read_table
from flightlens.study import unsupervised


def _airport_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return unsupervised.airport_frequencies(read_table(spark, data_dir, "flights"))


def _supported_route_profiles(
    spark: SparkSession, data_dir: str, min_routes: int
) -> DataFrame:
    """Profile routes starting at the lowest default support threshold, as they have far fewer flights than airports."""
    frequencies = checkpoint(
        delay_frequencies(read_modeling(spark, data_dir), ROUTE_COLUMNS)
    )
    return supported_profiles(
        frequencies, ROUTE_COLUMNS, min_routes, min_flights=min(SUPPORT_LIMITS)
    )


def flight_pca(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project a sample of 25,000 flights onto two principal components, with clipped delays, for a scatter plot."""
    return unsupervised.project_flights(
        read_table(spark, data_dir, "flights"), OutputFolder.at(spark, output_dir)
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the first two principal components, fitted on all flights."""
    components = fit_components(
        select_flight_measures(read_table(spark, data_dir, "flights")), FLIGHT_MEASURES
    )
    return components.as_table(spark)


def airport_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster origin airports by flight volume and delay profile, selecting k by silhouette score."""
    return unsupervised.cluster_airports(
        _airport_frequencies(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


def cluster_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport cluster assignments, inertia and silhouette score for each candidate k."""
    profiles = supported_profiles(
        _airport_frequencies(spark, data_dir), ["airport"], unsupervised.MIN_TO_CLUSTER
    )
    clusterings = search_clusters(profiles, ["airport"]).all_clusterings()
    return clusterings.select(
        "k", "airport", "cluster", "inertia", "silhouette", "is_best"
    )


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes like airports, but with approximate silhouettes, as all pairwise distances can be too expensive."""
    routes = _supported_route_profiles(spark, data_dir, unsupervised.MIN_TO_CLUSTER)
    return search_clusters(
        routes, ROUTE_COLUMNS, estimate_cluster_silhouettes
    ).best_clustering()


def airport_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores for airport delay profiles, using state as the cluster label."""
    states = deduplicate_airports(read_master(spark, data_dir)).select(
        col("iata_code").alias("airport"), "state"
    )
    profiles = (
        airport_delay_profile(spark, data_dir)
        .join(states, "airport", "left")
        .fillna(UNKNOWN, ["state"])
    )
    scores = checkpoint(
        silhouettes(
            as_points(checkpoint(profiles), "airport", "state", PROFILE_MEASURES)
        )
    )
    mean_silhouette = scores.agg(avg("silhouette")).scalar().alias("mean_silhouette")
    return scores.select(
        col("point").alias("airport"),
        col("cluster").alias("state"),
        "silhouette",
        mean_silhouette,
    )


def approx_flight_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette score per class to measure separation between delayed and on-time flights."""
    flights = select_flight_measures(read_table(spark, data_dir, "flights")).withColumn(
        "label", delay_label()
    )
    scores_by_label = estimate_cluster_silhouettes(
        as_points(flights, "flight_id", "label", FLIGHT_MEASURES)
    )
    return scores_by_label.select(col("cluster").alias("label"), "n", "mean_silhouette")


def airport_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute anomaly scores for origin airport profiles and flag the top 2%."""
    return unsupervised.flag_airports(
        _airport_frequencies(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


def route_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for route profiles and flag the top 2%."""
    return find_anomalies(
        _supported_route_profiles(spark, data_dir, unsupervised.MIN_TO_FLAG),
        ROUTE_COLUMNS,
        PROFILE_MEASURES,
    )


def flight_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score from each modeling flight's six measures and flag the top 2%."""
    scored_df = find_anomalies(
        select_flight_measures(read_table(spark, data_dir, "flights")),
        ["flight_id"],
        FLIGHT_MEASURES,
    )
    return scored_df.select(
        "flight_id", "departure_delay", "isolation_score", "anomaly_score"
    )
