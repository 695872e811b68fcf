"""Jobs that evaluate logged delay forecasts, producing one set of metrics per forecaster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightlens.columns import TARGET_RANGE
from flightlens.functions.delays import clipped_delay, delay_label, predicted_class
from flightlens.functions.values import is_not_null_or_nan
from flightlens.operators import metrics
from flightlens.operators.ranking_metrics import (
    best_f1_cuts,
    estimate_ranking_scores,
    ranking_scores,
)
from flightlens.sources.tables import read_table

FORECASTER = "forecaster"


def _read_valid_forecasts(
    spark: SparkSession, data_dir: str, forecast_col: str
) -> DataFrame:
    df = read_table(spark, data_dir, "delay_forecasts")
    return df.filter(
        col(FORECASTER).isNotNull()
        & is_not_null_or_nan(col(forecast_col))
        & is_not_null_or_nan(col("observed_delay"))
    )


def read_classification_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read binary delay forecasts as ``label``, ``probability`` and ``prediction``."""
    return _read_valid_forecasts(spark, data_dir, "probability").select(
        FORECASTER,
        delay_label("observed_delay").alias("label"),
        "probability",
        predicted_class().alias("prediction"),
    )


def read_regression_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecast delay in minutes as ``prediction`` and the clipped observed delay as ``target``."""
    target = clipped_delay(TARGET_RANGE, "observed_delay").alias("target")
    prediction = col("predicted_delay").alias("prediction")
    return _read_valid_forecasts(spark, data_dir, "predicted_delay").select(
        "forecast_id", FORECASTER, target, prediction
    )


def _count_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.outcome_counts(
        read_classification_forecasts(spark, data_dir), [FORECASTER]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each forecaster's predictions by actual and predicted class."""
    return metrics.confusion_cells(_count_outcomes(spark, data_dir), [FORECASTER])


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's accuracy, precision, recall and F1."""
    return metrics.with_binary_metrics(_count_outcomes(spark, data_dir)).drop(
        *metrics.OUTCOMES
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's per-class metrics, accuracy, and macro and weighted averages."""
    return metrics.class_report(_count_outcomes(spark, data_dir), [FORECASTER])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's exact area under the ROC curve."""
    return ranking_scores(
        read_classification_forecasts(spark, data_dir), [FORECASTER]
    ).drop("pr_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's exact step-wise average precision."""
    scores = ranking_scores(
        read_classification_forecasts(spark, data_dir), [FORECASTER]
    )
    return scores.select(
        FORECASTER,
        (col("n_positive") + col("n_negative")).alias("n"),
        "n_positive",
        "pr_auc",
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC within 0.002 and average precision within 0.005, without shuffling the forecast log."""
    return estimate_ranking_scores(
        read_classification_forecasts(spark, data_dir), FORECASTER
    )


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each forecaster's F1, for comparison with the fixed 0.5 threshold."""
    return best_f1_cuts(read_classification_forecasts(spark, data_dir), [FORECASTER])


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's calibration curve over ten probability bands."""
    return metrics.calibration(
        read_classification_forecasts(spark, data_dir), [FORECASTER]
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's MAE, RMSE and R-squared against the clipped delay."""
    return metrics.compute_regression_metrics(
        read_regression_forecasts(spark, data_dir), [FORECASTER]
    )


def observed_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast with its clipped observed delay and its forecaster's observed min and max."""
    return metrics.observed_and_predicted(
        read_regression_forecasts(spark, data_dir), FORECASTER
    )


def best_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the forecaster with the highest ROC-AUC and the one with the lowest RMSE, breaking ties by name."""
    best_by_auc = metrics.select_best_model(
        roc_auc(spark, data_dir), FORECASTER, "roc_auc", highest_wins=True
    )
    best_by_rmse = metrics.select_best_model(
        regression_metrics(spark, data_dir), FORECASTER, "rmse", highest_wins=False
    )
    return best_by_auc.select(lit("best_by_roc_auc").alias("criterion"), "*").union(
        best_by_rmse.select(lit("best_by_rmse"), "*")
    )
