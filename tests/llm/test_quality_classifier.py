"""Tests for the naive Bayes SVM (NBSVM) quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import quality_classifier as classifier
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Transformations that turn synthetic prose into low-quality text.
CORRUPTIONS = (
    lambda words: [f"{word.upper()}??" for word in words],
    lambda words: [f"{word} >" for word in words],
    lambda words: [word for word in words[:10] for _ in range(8)],
)


def generate_labelled_texts(seeds):
    for seed in seeds:
        words = generate_prose(seed, 20 + seed % 150).split()
        yield (
            (" ".join(words), 1)
            if seed % 5
            else (" ".join(CORRUPTIONS[seed % 3](words)), 0)
        )


def table(spark, rows):
    return spark.createDataFrame(list(rows), "text string, quality int")


def test_model_fitted_on_bounded_sample_generalises_and_is_partition_independent(spark):
    train_df = table(
        spark,
        [
            *generate_labelled_texts(range(400)),
            (None, 1),
            ("", 0),
            ("no label", None),
            ("other label", 7),
        ],
    )
    model, repartitioned_model = (
        classifier.fit_quality_model(train_df.repartition(n), max_rows=200)
        for n in (1, 3)
    )
    texts, labels = zip(*generate_labelled_texts(range(1_000, 1_500)))
    assert np.mean((model.scores(pa.array(texts)) >= 0.5) == labels) >= 0.99
    assert np.array_equal(model.weights, repartitioned_model.weights)

    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(1, 50_000)),
        (None, generate_prose(1, 50_000)),
    ]
    scored = classifier.score_quality(
        with_conflicting_columns(documents(spark, edge_case_rows), "score"), model
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert (
        scored[0].score == scored[1].score
        and scored[-1].score == scored[-2].score > 0.5
    )


def test_svm_is_fitted_on_heavily_duplicated_texts(spark):
    texts, labels = zip(*generate_labelled_texts(range(6)))
    duplicated_df = table(spark, zip(texts, labels)).crossJoin(spark.range(2_000))
    model = classifier.fit_quality_model(duplicated_df, max_rows=6)
    full_model = classifier.fit_quality_model(duplicated_df, max_rows=12_000)
    assert (
        np.array_equal(model.weights, full_model.weights)
        and model.bias == full_model.bias
    )
    assert (model.scores(pa.array(texts)) >= 0.5).tolist() == list(labels)


def test_training_sample_fills_limits_with_distinct_rows_and_includes_minority_class(
    spark,
):
    # A single-word text has two n-grams: the word and its word shape.
    data = [(f"word{n}", True) for n in range(200)] * 10 + [("rare", False)]
    data = spark.createDataFrame(data, "text string, is_good boolean")
    for max_rows, max_indicators, n_rows in [(20, 1_000, 20), (20, 15, 7), (20, 1, 2)]:
        sample = classifier._sample_training_rows(
            data, max_rows, max_indicators
        ).collect()
        assert len(sample) == len(set(sample)) == n_rows
        assert {row.is_good for row in sample} == {False, True}


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([("good", 1)] * 3, 0.8)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(spark, rows, score):
    model = classifier.fit_quality_model(table(spark, rows))
    assert model.scores(pa.array(["", "good", "other"])) == pytest.approx([score] * 3)
    assert classifier.score_quality(documents(spark, []), model).collect() == []


def test_ngram_features_are_deduplicated_and_do_not_cross_text_boundaries():
    texts = ["a b a b", "", "b", "b a"]
    row_indices, features = classifier.extract_ngram_features(pa.array(texts))
    # The first text has two unigrams, two bigrams and one word-shape n-gram of each order.
    assert np.bincount(row_indices).tolist() == [7, 0, 2, 5]
    for index, text in enumerate(texts):
        assert (
            features[row_indices == index].tolist()
            == classifier.extract_ngram_features(pa.array([text]))[1].tolist()
        )


def test_log_count_ratios_are_smoothed_and_ignore_rare_features():
    ratios = classifier.log_count_ratios(np.array([[0, 5], [3, 1], [1, 0]]))
    assert ratios == pytest.approx(
        [np.log((6 / 8) / (1 / 5)), np.log((2 / 8) / (4 / 5)), 0]
    )


def test_coordinate_descent_minimises_hinge_objective(monkeypatch):
    monkeypatch.setattr(classifier, "GRADIENT_TOLERANCE", 1e-9)
    monkeypatch.setattr(classifier, "MAX_EPOCHS", 2_000)
    rng = np.random.default_rng(0)
    indicators = rng.random((60, 8)) < 0.5
    ratios = rng.normal(size=8)
    vectors = (
        indicators
        * ratios
        / np.maximum(np.linalg.norm(indicators * ratios, axis=1, keepdims=True), 1e-12)
    )
    labels = vectors.sum(axis=1) + rng.normal(size=60) > 0
    weights, bias, _ = classifier.dual_coordinate_descent(
        [np.flatnonzero(row) for row in indicators], labels, ratios, 1.0
    )

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(
                1 - np.where(labels, 1, -1) * (vectors @ params[:-1] + params[-1]), 0
            ).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-6
        for step in rng.normal(0, 0.01, (500, 9))
    )
