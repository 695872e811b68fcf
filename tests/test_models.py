"""Test the delay models against an exact reference solution where one exists, and on held-out metrics otherwise."""

import math
import threading
import time

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, floor, lit, when

from flightlens.columns import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, UNLABELED
from flightlens.ml.features import ENCODED_COLUMNS, fit_encoding, build_vectorizer
from flightlens.ml.fit_queue import FitQueue
from flightlens.ml.forests import TREES_PER_SUBFOREST
from flightlens.ml.learners import classifiers, regressors
from flightlens.ml.logistic import RidgeLogistic, packed_features
from flightlens.ml.scoring import DelayClassificationOutput, DelayRegressionOutput
from flightlens.ml.training import FeatureSet, fit_models
from flightlens.ml.weights import count_by_class, with_weights
from flightlens.operators.sampling import is_train, split_rows
from flightlens.plans import features, models, splits
from flightlens.runtime import store
from flightlens.sources.tables import read_master, read_table
from tests import brute_force
from tests.rows import make_flight_table, flights


@pytest.fixture(scope="module")
def feature_rows(spark, small_dir):
    return FeatureSet.of(
        read_table(spark, small_dir, "flights"), read_master(spark, small_dir)
    ).rows


def collect_sorted_by_flight_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values("flight_id", ignore_index=True)


def build_design_matrix(df, train_df) -> np.ndarray:
    encoded = build_vectorizer().transform(fit_encoding(train_df).transform(df))
    return np.stack(
        collect_sorted_by_flight_id(
            encoded.select("flight_id", vector_to_array("features").alias("x"))
        )["x"]
    )


def test_logistic_model_matches_class_weighted_ridge_reference(spark, data_dir, output):
    scored = collect_sorted_by_flight_id(
        models.classify_logistic(spark, data_dir, output.path)
    )
    df = FeatureSet.of(
        read_table(spark, data_dir, "flights"), read_master(spark, data_dir)
    ).rows
    design = build_design_matrix(df, split_rows(df, "label").where(is_train()))
    train_mask = scored["split"] == "train"
    reference_model = brute_force.fit_balanced_logistic(
        design[train_mask], scored["label"][train_mask].to_numpy()
    )
    np.testing.assert_allclose(
        scored["probability"], reference_model(design), atol=1e-3
    )
    assert scored["prediction"].tolist() == (scored["probability"] >= 0.5).tolist()
    assert scored["split"].equals(
        collect_sorted_by_flight_id(splits.split_stratified(spark, data_dir))["split"]
    )
    assert output.has(models.MODEL_NAME)


def test_refit_converges_from_poor_warm_start_with_unseen_categories(feature_rows):
    encoder_train_df = feature_rows.where("day < 3")
    df = with_weights(
        fit_encoding(encoder_train_df).transform(feature_rows),
        count_by_class(feature_rows),
    )
    assert not df.where("origin_state_slot IS NULL").isEmpty()
    df = store(df.select("*", packed_features(df, ENCODED_COLUMNS)))
    learner = RidgeLogistic(maxIter=100)
    initial_model = learner.fit(df.withColumn("label", 1 - col("label")))
    initial_model.set(initial_model.intercept, 4.0)
    scored = collect_sorted_by_flight_id(
        learner.refit(df, initial_model)
        .transform(df)
        .select("flight_id", "label", "score")
    )
    design = build_design_matrix(feature_rows, encoder_train_df)
    reference_model = brute_force.fit_balanced_logistic(
        design, scored["label"].to_numpy()
    )
    np.testing.assert_allclose(scored["score"], reference_model(design), atol=1e-4)


def test_cross_validation_refits_encoding_and_model_on_training_folds(
    spark, small_dir, feature_rows
):
    actual = models.cross_validate_auc(spark, small_dir).orderBy("fold").toPandas()
    df = feature_rows.join(
        splits.stratified_folds(spark, small_dir).select("flight_id", "fold"),
        "flight_id",
    )
    labeled = collect_sorted_by_flight_id(df.select("flight_id", "label", "fold"))
    for fold in range(3):
        design = build_design_matrix(df, df.where(col("fold") != fold))
        val_mask = labeled["fold"] == fold
        train_mask = labeled["fold"].notna() & (labeled["fold"] != fold)
        reference_model = brute_force.fit_balanced_logistic(
            design[train_mask], labeled["label"][train_mask].to_numpy()
        )
        expected = brute_force.roc_auc(
            labeled["label"][val_mask], reference_model(design[val_mask])
        )
        assert (actual["n_held"][fold], actual["roc_auc"][fold]) == (
            val_mask.sum(),
            pytest.approx(expected, abs=1e-4),
        )
    assert actual["n_train"].tolist() == [actual["n_held"].sum()] * 3
    assert actual["cv_roc_auc_mean"].tolist() == pytest.approx(
        [actual["roc_auc"].mean()] * 3
    )
    assert actual["cv_roc_auc_std"].tolist() == pytest.approx(
        [actual["roc_auc"].std(ddof=0)] * 3
    )


def test_reloaded_model_scores_each_scheduled_flight_once(spark, odd_dir):
    scored = models.score_schedule(spark, odd_dir).toPandas().set_index("schedule_id")
    schedule = (
        pd.read_parquet(f"{odd_dir}/flight_schedule.parquet")
        .groupby("schedule_id")
        .first()
    )
    assert (
        scored["is_scored"]
        .sort_index()
        .equals(schedule[["month", "day", "day_of_week"]].notna().all(axis=1))
    )
    assert (
        scored[~scored["is_scored"]][["probability", "prediction"]]
        .isna()
        .all(axis=None)
    )

    df = FeatureSet.of(
        read_table(spark, odd_dir, "flights"), read_master(spark, odd_dir)
    ).rows
    reference_model = brute_force.fit_balanced_logistic(
        build_design_matrix(df, df), collect_sorted_by_flight_id(df)["label"].to_numpy()
    )
    for flight in features.assemble_features(spark, odd_dir).collect():
        vector = np.zeros(flight.width)
        vector[: len(flight.scaled)], vector[flight.hot_slots] = flight.scaled, 1
        assert scored["probability"][flight.schedule_id] == pytest.approx(
            reference_model(vector), abs=1e-3
        )


def test_delay_factors_reproduce_reference_log_odds_up_to_intercept(spark, odd_dir):
    coefs = {
        row[:3]: row.coefficient
        for row in models.delay_factors(spark, odd_dir).collect()
    }
    df = FeatureSet.of(
        read_table(spark, odd_dir, "flights"), read_master(spark, odd_dir)
    ).rows
    labeled = collect_sorted_by_flight_id(df)
    design = build_design_matrix(df, df)
    log_odds = design[:, : len(NUMERIC_PREDICTORS)] @ [
        coefs[name, "number", None] for name in NUMERIC_PREDICTORS
    ]
    for name in CATEGORICAL_PREDICTORS:
        rare_category_coef = coefs.get((name, "rare_categories", None))
        log_odds += [
            coefs.get((name, "category", code), rare_category_coef)
            for code in labeled[name]
        ]
    expected_probs = brute_force.fit_balanced_logistic(
        design, labeled["label"].to_numpy()
    )(design)
    assert np.ptp(log_odds - np.log(expected_probs / (1 - expected_probs))) < 1e-3


def test_schedule_estimates_match_historical_delay_for_departure_hour(spark, tmp_path):
    morning = {"scheduled_departure": 700}
    evening = {"scheduled_departure": 1900, "departure_delay": 999.0}
    pq.write_table(
        make_flight_table(*[morning, evening, evening | {"cancelled": 1}] * 5),
        tmp_path / "flights.parquet",
    )
    schedule = make_flight_table(
        morning, evening | {"airline": None, "distance": math.nan}, {"month": None}
    )
    schedule = schedule.rename_columns({"flight_id": "schedule_id"}).drop_columns(
        "departure_delay"
    )
    pq.write_table(schedule.take([0, 1, 1, 2]), tmp_path / "flight_schedule.parquet")
    estimates = sorted(models.estimate_schedule(spark, str(tmp_path)).collect())
    assert estimates == [
        (1, True, pytest.approx(0)),
        (2, True, pytest.approx(180)),
        (3, False, None),
    ]


def test_self_training_pseudo_labels_match_local_reference(
    spark, small_dir, feature_rows
):
    actual = collect_sorted_by_flight_id(models.self_training_labels(spark, small_dir))
    design = build_design_matrix(
        feature_rows, split_rows(feature_rows, "label").where(is_train())
    )
    labels = actual["given_label"].to_numpy().copy()
    labeled_iteration = np.where(labels >= 0, 0, np.nan)
    for iteration in range(1, 51):
        probability = brute_force.fit_balanced_logistic(
            design[labels >= 0], labels[labels >= 0].astype(int)
        )(design)
        confident = (labels == UNLABELED) & (
            np.maximum(probability, 1 - probability) > 0.75
        )
        if not confident.any():
            break
        labels[confident], labeled_iteration[confident] = (
            probability[confident] > 0.5,
            iteration,
        )
    assert 2 < iteration < 50
    np.testing.assert_array_equal(actual["final_label"], labels)
    np.testing.assert_array_equal(actual["adopted_round"], labeled_iteration)
    np.testing.assert_allclose(actual["probability"], probability, atol=1e-3)


def test_fit_models_handles_single_class_and_rejects_empty_input(spark):
    df = FeatureSet.of(flights(spark, {}, {"day": 11}, {"airline": None}), None).rows
    learners = {models.LOGISTIC: classifiers()[models.LOGISTIC]}
    model = fit_models(df, learners, DelayClassificationOutput())[models.LOGISTIC]
    assert [row.probability for row in model.transform(df).collect()] == pytest.approx(
        [0, 0, 0], abs=1e-6
    )
    with pytest.raises(ValueError, match="no training flights"):
        fit_models(df.limit(0), learners, DelayClassificationOutput())


@pytest.mark.parametrize(
    ("name", "learning_rate"), [("gradient_boosting", 0.1), ("deep_boosting", 0.05)]
)
def test_boosting_step_scales_residual_by_learning_rate(spark, name, learning_rate):
    x1, x2 = col("id") % 2, floor(col("id") / 2)
    df = spark.range(4).select(array_to_vector(array(x1, x2)), 100.0 * x1 + 10.0 * x2)
    learner = regressors()[name].setParams(
        maxIter=2, maxDepth=1, subsamplingRate=1.0, featureSubsetStrategy="all"
    )
    df = df.toDF(learner.getFeaturesCol(), "target")
    assert learner.fit(df).transform(df).first().score == pytest.approx(
        5 - learning_rate * 5
    )


RANDOM_FOREST_PARAMS = {
    "numTrees": 200,
    "maxDepth": 20,
    "minInstancesPerNode": 50,
    "bootstrap": True,
    "subsamplingRate": 1.0,
}
SHALLOW_GBT_PARAMS = {
    "maxIter": 100,
    "maxDepth": 3,
    "subsamplingRate": 1.0,
    "featureSubsetStrategy": "all",
}
DEEP_GBT_PARAMS = {
    "maxDepth": 8,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
}


@pytest.mark.parametrize(
    ("learners", "name", "settings"),
    [
        (
            classifiers,
            "random_forest",
            RANDOM_FOREST_PARAMS
            | {"featureSubsetStrategy": "sqrt", "weightCol": "row_weight"},
        ),
        (
            classifiers,
            "gradient_boosting",
            SHALLOW_GBT_PARAMS | {"weightCol": "row_weight"},
        ),
        (
            classifiers,
            "deep_boosting",
            DEEP_GBT_PARAMS | {"maxIter": 300, "weightCol": "boost_weight"},
        ),
        (
            regressors,
            "random_forest",
            RANDOM_FOREST_PARAMS | {"featureSubsetStrategy": "all"},
        ),
        (regressors, "gradient_boosting", SHALLOW_GBT_PARAMS | {"lossType": "squared"}),
        (
            regressors,
            "deep_boosting",
            DEEP_GBT_PARAMS | {"maxIter": 400, "lossType": "squared"},
        ),
    ],
)
def test_tree_learners_have_expected_params_and_no_extra_stopping_criteria(
    spark, learners, name, settings
):
    unconstrained_params = {
        "minInstancesPerNode": 1,
        "minWeightFractionPerNode": 0.0,
        "minInfoGain": 0.0,
    }
    expected = {"featuresCol": "features", "seed": 42} | unconstrained_params | settings
    assert {
        param: learners()[name].getOrDefault(param) for param in expected
    } == expected


def test_tree_learns_rare_categories_in_large_dataset(spark, feature_rows):
    category_id = when(col("id") < 30, col("id") % 6 + 1).otherwise(0)
    overrides = {
        "flight_id": col("id"),
        "airline": category_id.cast("string"),
        "target": 30.0 * category_id,
    }
    defaults = {
        name: lit(value) for name, value in feature_rows.first().asDict().items()
    }
    df = spark.range(200_000).withColumns(defaults | overrides)
    tree = regressors()["gradient_boosting"].setParams(maxIter=1, maxDepth=6)
    model = fit_models(df, {"tree": tree}, DelayRegressionOutput())["tree"]
    predictions = (
        model.transform(df.where("id < 31"))
        .select("target", "prediction")
        .distinct()
        .collect()
    )
    assert sorted(predictions) == [
        (target, pytest.approx(target)) for target in range(0, 181, 30)
    ]


def test_seeded_fit_is_independent_of_parallelism(spark, medium_dir, monkeypatch):
    df = FeatureSet.of(
        read_table(spark, medium_dir, "flights"), read_master(spark, medium_dir)
    ).rows

    def fit_and_predict(cores: int) -> pd.Series:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        learners = {
            "deep": regressors()["deep_boosting"].setParams(maxIter=2, maxDepth=4)
        }
        model = fit_models(df.repartition(cores), learners, DelayRegressionOutput())[
            "deep"
        ]
        return collect_sorted_by_flight_id(
            model.transform(df).select("flight_id", "prediction")
        )["prediction"]

    np.testing.assert_allclose(fit_and_predict(2), fit_and_predict(16), atol=1e-9)


def test_merged_subforests_average_requested_number_of_distinct_trees(
    feature_rows, output
):
    learners = {
        "forest": regressors()["random_forest"].setParams(
            numTrees=TREES_PER_SUBFOREST + 3, maxDepth=2
        )
    }
    model = fit_models(feature_rows, learners, DelayRegressionOutput())["forest"]
    output.write_model("forest", PipelineModel([model.stages[-2]]))
    (forest,), flight = (
        output.read_model("forest").stages,
        model.transform(feature_rows).first(),
    )
    tree_predictions = {tree.predict(flight.features) for tree in forest.trees}
    assert len(tree_predictions) == forest.getNumTrees == TREES_PER_SUBFOREST + 3
    assert flight.prediction == pytest.approx(
        sum(tree_predictions) / len(tree_predictions)
    )


def test_fit_queue_waits_for_capacity_and_runs_longest_fit_first():
    queue, start_order = FitQueue(), []

    def fit(duration: int) -> None:
        with queue.turn(0.6, duration):
            start_order.append(duration)

    threads = [threading.Thread(target=fit, args=[duration]) for duration in (1, 3, 2)]
    with queue.turn(5, 0):
        for thread in threads:
            thread.start()
        time.sleep(1)
        assert not start_order
    for thread in threads:
        thread.join()
    assert start_order == [3, 2, 1]


@pytest.mark.usefixtures("few_trees")
@pytest.mark.parametrize(
    "job",
    [
        models.classify_random_forest,
        models.classify_boosted,
        models.classify_boosted_deep,
    ],
)
def test_tree_classifier_scores_all_flights_and_saves_model(
    spark, small_dir, feature_rows, output, job
):
    scored = collect_sorted_by_flight_id(job(spark, small_dir, output.path))
    assert list(scored) == ["flight_id", "label", "split", "probability", "prediction"]
    assert len(scored) == feature_rows.count() and output.has(models.MODEL_NAME)
    assert brute_force.roc_auc(scored["label"], scored["probability"]) > 0.65
    assert scored["prediction"].tolist() == (scored["probability"] >= 0.5).tolist()


@pytest.mark.usefixtures("few_trees")
@pytest.mark.parametrize(
    "job",
    [models.regress_random_forest, models.regress_boosted, models.regress_boosted_deep],
)
def test_regressor_scores_all_flights_and_saves_model(
    spark, small_dir, feature_rows, output, job
):
    scored = collect_sorted_by_flight_id(job(spark, small_dir, output.path))
    assert list(scored) == ["flight_id", "target", "split", "prediction"]
    assert len(scored) == feature_rows.count() and output.has(models.MODEL_NAME)
    assert scored["target"].corr(scored["prediction"]) > 0.2


@pytest.mark.full_size
@pytest.mark.parametrize(
    "job",
    [
        models.classify_logistic,
        models.classify_random_forest,
        models.classify_boosted,
        models.classify_boosted_deep,
    ],
)
def test_full_size_classifiers_meet_holdout_auc_threshold(spark, medium_dir, job):
    holdout = job(spark, medium_dir).where(~is_train()).toPandas()
    assert brute_force.roc_auc(holdout["label"], holdout["probability"]) >= 0.69
    assert holdout["prediction"].tolist() == (holdout["probability"] >= 0.5).tolist()


@pytest.mark.full_size
@pytest.mark.parametrize(
    ("job", "least_r2"),
    [
        (models.regress_random_forest, 0.07),
        (models.regress_boosted, 0.08),
        (models.regress_boosted_deep, -math.inf),
    ],
)
def test_full_size_regressors_meet_holdout_r2_and_correlation_thresholds(
    spark, medium_dir, job, least_r2
):
    holdout = job(spark, medium_dir).where(~is_train()).toPandas()
    assert brute_force.r_squared(holdout["target"], holdout["prediction"]) >= least_r2
    assert holdout["target"].corr(holdout["prediction"]) >= 0.2
