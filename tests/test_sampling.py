"""Test that samples, splits, folds and label masks are exactly sized, independent of row order and deterministic."""

import math

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from flightlens.operators.sampling import (
    allocate_proportionally,
    assign_folds,
    hide_labels,
    sample_at_most,
    split_rows,
)
from flightlens.plans import splits
from flightlens.plans.inputs import read_modeling
from tests.comparing import assert_same_rows, get_physical_plan


def make_labelled_df(spark, n_on_time, n_delayed):
    ids = spark.range(n_on_time + n_delayed).toDF("flight_id")
    return ids.withColumn("label", (col("flight_id") >= n_on_time).cast("int"))


def apply_all_sampling_steps(df):
    return hide_labels(assign_folds(split_rows(df, "label")))


def test_allocation_uses_largest_remainder_and_breaks_ties_by_lowest_key():
    assert allocate_proportionally(3, {0: 9, 1: 2}) == {0: 2, 1: 1}
    assert allocate_proportionally(1, {0: 2, 1: 2}) == {0: 1, 1: 0}
    assert allocate_proportionally(0, {}) == {}


@given(st.integers(0, 200), st.integers(0, 50))
@example(12, 3)
def test_split_fold_and_mask_sizes_are_exact(spark, n_on_time, n_delayed):
    pdf = apply_all_sampling_steps(
        make_labelled_df(spark, n_on_time, n_delayed)
    ).toPandas()
    test = pdf[pdf["split"] == "test"]
    train = pdf[pdf["split"] == "train"]
    assert len(test) == -(-len(pdf) // 5)
    assert test[["fold", "given_label"]].isna().all(axis=None)
    assert (pdf["n_train"] == len(train)).all()
    assert (pdf["n_train_unlabeled"] == (train["given_label"] == -1).sum()).all()
    assert (
        pdf["n_train_labeled"] == (train["given_label"] == train["label"]).sum()
    ).all()
    assert np.ptp(np.bincount(train["fold"].astype(int), minlength=3)) <= 1
    for label, stratum in pdf.groupby("label"):
        stratum_test = test[test["label"] == label]
        stratum_train = train[train["label"] == label]
        assert abs(len(stratum_test) - len(test) * len(stratum) / len(pdf)) < 1
        assert (stratum["n_test"] == len(stratum_test)).all()
        assert np.ptp(np.bincount(stratum_train["fold"].astype(int), minlength=3)) <= 1
        assert (stratum_train["given_label"] == -1).sum() == len(
            stratum_train
        ) * 55 // 100


def test_sampling_depends_on_seed_but_not_on_partitioning_or_row_order(spark):
    df = make_labelled_df(spark, 4_000, 1_000)
    assert_same_rows(
        apply_all_sampling_steps(df),
        apply_all_sampling_steps(df.repartition(5).orderBy(desc("flight_id"))),
    )
    assert (
        sample_at_most(df, 100, seed=1)
        .intersect(sample_at_most(df, 100, seed=2))
        .count()
        < 15
    )


def test_split_rejects_out_of_range_test_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_rows(make_labelled_df(spark, 5, 5), test_share=20)


def test_flight_sample_has_exact_size_and_is_uniform(spark, medium_dir):
    sample = splits.flight_sample(spark, medium_dir).toPandas()
    population = read_modeling(spark, medium_dir).select(*sample.columns).toPandas()
    assert sample["flight_id"].nunique() == len(sample) == 25_000
    assert len(sample.merge(population)) == 25_000
    for get_group_key in (
        lambda pdf: pdf["flight_id"] // 3_000,
        lambda pdf: pdf["origin_airport"],
    ):
        proportions = [
            get_group_key(pdf).value_counts(normalize=True)
            for pdf in (sample, population)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.005


def test_flight_sample_returns_all_rows_of_small_table(spark, odd_dir):
    assert (
        splits.flight_sample(spark, odd_dir).count()
        == read_modeling(spark, odd_dir).count()
    )


def test_split_jobs_are_consistent(spark, data_dir):
    jobs = (
        splits.split_stratified,
        splits.stratified_folds,
        splits.mask_labels,
        splits.split_random,
    )
    stratified_split, folds, masks, random_split = (
        job(spark, data_dir).orderBy("flight_id").toPandas() for job in jobs
    )
    is_test = stratified_split["split"] == "test"
    assert is_test.equals(folds["fold"].isna()) and is_test.equals(
        masks["given_label"].isna()
    )
    assert (
        (random_split["split"] == "test").sum()
        == is_test.sum()
        == math.ceil(len(random_split) / 5)
        == random_split["n_test"][0]
    )
    for is_selected in (
        is_test,
        folds["fold"] == 0,
        masks["given_label"] == -1,
        random_split["split"] == "test",
    ):
        assert abs(np.corrcoef(is_selected, is_selected.index)[0, 1]) < 4 / math.sqrt(
            len(is_selected)
        )


def test_stratified_folds_plan_has_no_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        splits.stratified_folds(spark, small_dir)
    )
