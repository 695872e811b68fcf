"""Jobs for sampling, train/test splits, cross-validation folds, label masking and class weights."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightlens.functions.values import lookup_value
from flightlens.ml.features import with_targets
from flightlens.ml.weights import balanced_weight, positive_weight
from flightlens.operators.populations import has_calendar
from flightlens.operators.sampling import (
    assign_folds,
    compute_test_sizes,
    hide_labels,
    sample_at_most,
    split_rows,
)
from flightlens.plans.inputs import read_modeling
from flightlens.runtime import checkpoint


def _read_eligible_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flights eligible for the feature table. Features are skipped, as splits need only ids and labels."""
    return with_targets(read_modeling(spark, data_dir).filter(has_calendar())).select(
        "flight_id", "label", "target"
    )


def flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of exactly 25,000 modeling flights, or all of them if there are fewer."""
    sample_df = sample_at_most(read_modeling(spark, data_dir))
    return sample_df.select(
        "flight_id", "year", "month", "origin_airport", "departure_delay"
    )


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 80/20 train/test split for classifiers, stratified by label."""
    split_df = split_rows(_read_eligible_flights(spark, data_dir), "label")
    return split_df.select(
        "flight_id", "label", "split", col("n_test").alias("n_test_in_class")
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 80/20 random train/test split for regressors."""
    return split_rows(_read_eligible_flights(spark, data_dir)).select(
        "flight_id", "target", "split", "n_test"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training flight to a stratified cross-validation fold."""
    return assign_folds(split_stratified(spark, data_dir)).select(
        "flight_id", "label", "fold", "n_train"
    )


def mask_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask 55% of each class's training labels for semi-supervised learning."""
    masked_df = hide_labels(split_stratified(spark, data_dir))
    return masked_df.select(
        "flight_id", "label", "given_label", "n_train_labeled", "n_train_unlabeled"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training weights that balance delayed and on-time flights, using only the class counts."""
    counts_df = checkpoint(
        _read_eligible_flights(spark, data_dir).groupBy("label").count()
    )
    class_counts = Counter(dict(counts_df.collect()))
    train_counts = class_counts - Counter(compute_test_sizes(class_counts))
    return counts_df.select(
        "label",
        lookup_value(col("label"), train_counts, "bigint").alias("n_train"),
        balanced_weight(train_counts).alias("row_weight"),
        lit(positive_weight(train_counts)).alias("positive_weight"),
    ).dropna()
