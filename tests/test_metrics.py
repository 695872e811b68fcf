"""Tests for evaluation metrics against hand-computed and brute-force results."""

import math

import pytest
from pyspark.sql import functions as F

from flightlens.functions.delays import predicted_class
from flightlens.operators import metrics
from tests.rows import table, collect_tuples


def make_predictions_df(spark, rows):
    return table(spark, "label int, probability double", rows).withColumn(
        "prediction", predicted_class()
    )


def test_binary_metrics_are_zero_when_denominator_is_zero(spark):
    scores = metrics.with_binary_metrics(
        metrics.outcome_counts(make_predictions_df(spark, [(0, 0.1)]), [])
    )
    assert collect_tuples(scores, "accuracy", "precision", "recall", "f1") == [
        (1.0, 0.0, 0.0, 0.0)
    ]


def test_regression_metrics_including_constant_targets_and_single_row(spark):
    pairs = {
        "constant_hit": [(5.0, 5.0), (5.0, 5.0)],
        "constant_miss": [(5.0, 5.0), (5.0, 7.0)],
        "ordinary": [(0.0, 0.0), (10.0, 13.0), (20.0, 16.0)],
        "single": [(1.0, 3.0)],
    }
    rows = [(model, *pair) for model in pairs for pair in pairs[model]]
    scores = metrics.compute_regression_metrics(
        table(spark, "model string, target double, prediction double", rows), ["model"]
    )
    expected = [
        (0, 0, 1),
        (1, math.sqrt(2), 0),
        (7 / 3, math.sqrt(25 / 3), 0.875),
        (2, 2, None),
    ]
    assert collect_tuples(scores, "mae", "rmse", "r2") == [
        pytest.approx(row) for row in expected
    ]


def test_best_model_selection_breaks_ties_by_order_and_ignores_null_scores(spark):
    scores = table(
        spark,
        "model string, score double",
        [("a", None), ("b", 0.3), ("c", 0.1 + 0.2), ("d", 0.1)],
    )
    assert collect_tuples(
        metrics.select_best_model(scores, "model", "score", highest_wins=True)
    ) == [("b", 0.3, 3)]
    assert collect_tuples(
        metrics.select_best_model(scores, "model", "score", highest_wins=False)
    ) == [("d", 0.1, 3)]
    reverse_tie_break_df = metrics.mark_best(
        scores, "score", highest_wins=True, tie_break=-F.ascii("model")
    )
    assert collect_tuples(reverse_tie_break_df.filter("is_best"), "model") == [("c",)]
    assert collect_tuples(
        metrics.mark_best(scores.filter("model = 'a'"), "score", highest_wins=True),
        "is_best",
    ) == [(False,)]
