"""Jobs that train, compare, save and apply the delay models."""

from collections.abc import Callable

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.values import long_literal
from flightlens.ml.factors import extract_odds_ratios
from flightlens.ml.learners import classifiers, regressors
from flightlens.ml.scoring import (
    DelayClassificationOutput,
    DelayRegressionOutput,
    score_scheduled_flights,
)
from flightlens.ml.self_training import self_train
from flightlens.ml.training import FeatureSet, cross_validate, fit_models
from flightlens.operators.sampling import (
    assign_folds,
    hide_labels,
    is_train,
    split_rows,
)
from flightlens.runtime import Scratch, checkpoint_and_clean_up
from flightlens.sources.reports import OutputFolder
from flightlens.sources.tables import read_master, read_table
from flightlens.study import supervised

LOGISTIC = "logistic_regression"
MODEL_NAME = "model"


def _load_features(spark: SparkSession, data_dir: str) -> FeatureSet:
    return FeatureSet.of(
        read_table(spark, data_dir, "flights"), read_master(spark, data_dir)
    )


def _fit(
    train_df: DataFrame, estimator: Estimator, output: Transformer
) -> PipelineModel:
    return fit_models(train_df, {MODEL_NAME: estimator}, output)[MODEL_NAME]


def _classify(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    features = _load_features(spark, data_dir)
    split_df = split_rows(features.rows, "label")
    model = _fit(
        split_df.filter(is_train()), classifiers()[name], DelayClassificationOutput()
    )
    OutputFolder.at(spark, output_dir).write_model(
        MODEL_NAME, features.deployable(model)
    )
    return model.transform(split_df).select(
        "flight_id", "label", "split", "probability", "prediction"
    )


def _regress(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    features = _load_features(spark, data_dir)
    split_df = split_rows(features.rows)
    model = _fit(
        split_df.filter(is_train()), regressors()[name], DelayRegressionOutput()
    )
    OutputFolder.at(spark, output_dir).write_model(
        MODEL_NAME, features.deployable(model)
    )
    return model.transform(split_df).select(
        "flight_id", "target", "split", "prediction"
    )


def _run_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    suite_fn: Callable[..., DataFrame],
) -> DataFrame:
    return checkpoint_and_clean_up(
        spark,
        lambda: suite_fn(
            _load_features(spark, data_dir), OutputFolder.at(spark, output_dir)
        ),
    )


def classify_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each flight's delay probability with a class-balanced logistic regression."""
    return _classify(spark, data_dir, output_dir, LOGISTIC)


def classify_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each flight's delay probability with a class-balanced random forest of 200 trees."""
    return _classify(spark, data_dir, output_dir, "random_forest")


def classify_boosted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each flight's delay probability with 100 gradient-boosted trees of depth 3."""
    return _classify(spark, data_dir, output_dir, "gradient_boosting")


def classify_boosted_deep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each flight's delay probability with 300 subsampled gradient-boosted trees of depth 8."""
    return _classify(spark, data_dir, output_dir, "deep_boosting")


def regress_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each flight's delay in minutes with a random forest of 200 trees."""
    return _regress(spark, data_dir, output_dir, "random_forest")


def regress_boosted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each flight's delay in minutes with 100 gradient-boosted trees of depth 3."""
    return _regress(spark, data_dir, output_dir, "gradient_boosting")


def regress_boosted_deep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each flight's delay in minutes with 400 subsampled gradient-boosted trees of depth 8."""
    return _regress(spark, data_dir, output_dir, "deep_boosting")


def cross_validate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic model on three training folds and return per-fold ROC-AUC with its mean and spread."""
    train_df = assign_folds(
        split_rows(_load_features(spark, data_dir).rows, "label")
    ).filter(is_train())
    n_train = long_literal(train_df.count()).alias("n_train")
    fold_metrics = cross_validate(train_df, {LOGISTIC: classifiers()[LOGISTIC]})
    return fold_metrics.select(
        "fold", n_train, "n_held", "roc_auc", *supervised.CROSS_VALIDATION_SCORES
    )


def self_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's final self-training probability, plus any pseudo-label and the round that assigned it."""
    masked_df = hide_labels(split_rows(_load_features(spark, data_dir).rows, "label"))
    result = self_train(masked_df.filter(is_train()))
    return (
        result.model.transform(masked_df)
        .join(result.labels, "flight_id", "left")
        .select(
            "flight_id",
            "label",
            "given_label",
            "final_label",
            "adopted_round",
            "probability",
        )
    )


def classification_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate, train, evaluate and save the four classifiers, and flag the best model."""
    return _run_suite(spark, data_dir, output_dir, supervised.compare_classifiers)


def regression_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save the three regressors, and flag the best model."""
    return _run_suite(spark, data_dir, output_dir, supervised.compare_regressors)


def semi_supervised_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mask most training labels, self-train a logistic classifier and evaluate it on held-out flights."""
    return _run_suite(spark, data_dir, output_dir, supervised.self_train_classifier)


def delay_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay odds ratio for each predictor, airline, airport and state, holding the others constant."""
    return extract_odds_ratios(
        spark,
        _fit(
            _load_features(spark, data_dir).rows,
            classifiers()[LOGISTIC],
            DelayClassificationOutput(),
        ),
    )


def _save_final_model(
    data_dir: str, estimator: Estimator, output: Transformer, folder: OutputFolder
) -> str:
    with Scratch(folder.spark):
        features = _load_features(folder.spark, data_dir)
        folder.write_model(
            MODEL_NAME, features.deployable(_fit(features.rows, estimator, output))
        )
    return folder.path_of(MODEL_NAME)


def _apply_saved_model(data_dir: str, folder: OutputFolder) -> DataFrame:
    schedule = read_table(folder.spark, data_dir, "flight_schedule")
    airports = read_master(folder.spark, data_dir)
    return folder.write_table(
        "scored_schedule",
        score_scheduled_flights(schedule, airports, folder.read_model(MODEL_NAME)),
    )


def save_schedule_model(
    spark: SparkSession, data_dir: str, folder: OutputFolder
) -> str:
    """Fit the logistic classifier on all historical flights, save it with its preprocessing stages, and return its path."""
    return _save_final_model(
        data_dir, classifiers()[LOGISTIC], DelayClassificationOutput(), folder
    )


def score_schedule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a classifier, then write each scheduled flight's delay probability."""
    folder = OutputFolder.at(spark, output_dir)
    save_schedule_model(spark, data_dir, folder)
    return _apply_saved_model(data_dir, folder)


def estimate_schedule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the shallow gradient-boosted regressor, then write each scheduled flight's predicted delay."""
    folder = OutputFolder.at(spark, output_dir)
    _save_final_model(
        data_dir, regressors()["gradient_boosting"], DelayRegressionOutput(), folder
    )
    return _apply_saved_model(data_dir, folder)
