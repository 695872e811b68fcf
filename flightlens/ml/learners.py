"""Estimators compared in the study, listed in tie-breaking order.

Any ``pyspark.ml`` estimator that outputs ``score`` can be used. Its ``featuresCol`` selects the input format:
``features`` or ``packed_features``. Classifiers train on ``label``, optionally weighted by ``row_weight`` or
``boost_weight``; regressors train on ``target``. No hyperparameter depends on the dataset size.
"""

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from flightlens.columns import SEED
from flightlens.ml.logistic import RidgeLogistic

# Spark's squared error and log loss have twice the usual gradient, so the step size is half the learning rate.
# It applies from the second tree on: Spark gives the first tree weight 1 instead of starting from a constant.
STEP_PER_LEARNING_RATE = 0.5

FOREST_PARAMS = {
    "numTrees": 200,
    "maxDepth": 20,
    "minInstancesPerNode": 50,
    # Cache node IDs to avoid traversing 200 deep trees, which would dominate the cost of every pass.
    "cacheNodeIds": True,
}
SHALLOW_BOOSTING_PARAMS = {
    "maxIter": 100,
    "maxDepth": 3,
    "stepSize": 0.1 * STEP_PER_LEARNING_RATE,
}
DEEP_BOOSTING_PARAMS = {
    "maxDepth": 8,
    "stepSize": 0.05 * STEP_PER_LEARNING_RATE,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "checkpointInterval": 5,
}
DEEP_CLASSIFIER_PARAMS = DEEP_BOOSTING_PARAMS | {"maxIter": 300}
DEEP_REGRESSOR_PARAMS = DEEP_BOOSTING_PARAMS | {"maxIter": 400}


def set_score_only_output(
    classifier: ProbabilisticClassifier,
) -> ProbabilisticClassifier:
    """Configure a classifier to output only class probabilities, as ``score``. A later stage predicts the class."""
    return (
        classifier.setProbabilityCol("score")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )


def classifiers(seed: int = SEED) -> dict[str, Estimator]:
    """Return estimators that predict whether a flight departs over 15 minutes late, keyed by name."""
    forest = RandomForestClassifier(
        featureSubsetStrategy="sqrt", weightCol="row_weight", seed=seed, **FOREST_PARAMS
    )
    return {
        "logistic_regression": RidgeLogistic(maxIter=400),
        "random_forest": set_score_only_output(forest),
        "gradient_boosting": set_score_only_output(
            GBTClassifier(weightCol="row_weight", seed=seed, **SHALLOW_BOOSTING_PARAMS)
        ),
        "deep_boosting": set_score_only_output(
            GBTClassifier(weightCol="boost_weight", seed=seed, **DEEP_CLASSIFIER_PARAMS)
        ),
    }


def regressors(seed: int = SEED) -> dict[str, Estimator]:
    """Return estimators that predict the clipped delay in minutes, keyed by name."""
    common_params = {"seed": seed, "labelCol": "target", "predictionCol": "score"}
    forest = RandomForestRegressor(
        featureSubsetStrategy="all", **FOREST_PARAMS, **common_params
    )
    return {
        "random_forest": forest,
        "gradient_boosting": GBTRegressor(**SHALLOW_BOOSTING_PARAMS, **common_params),
        "deep_boosting": GBTRegressor(**DEEP_REGRESSOR_PARAMS, **common_params),
    }
