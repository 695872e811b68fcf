"""Gradient boosting with Spark ML's losses, step sizes and bin edges, on rows stored as one byte per feature bundle."""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from flightlens.ml.binned_trees import (
    TreeEnsembleModel,
    bin_rows,
    grow_levels,
    build_level_task,
)
from flightlens.ml.bundles import FeatureBundles, chunk_nodes, iter_node_rows
from flightlens.ml.tree_growth import TreeBuilder, drawn_sample, hash_keys
from flightlens.runtime import release_rdds, get_shared_folder

TREES_PER_CHECKPOINT = 25

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_boosting(learner: Estimator) -> bool:
    """Return whether ``learner`` is a gradient-boosted tree estimator."""
    return isinstance(learner, GBTClassifier | GBTRegressor)


def _init_margins(piece: dict) -> dict:
    """Initialize each row's ``margin``: the running sum of tree predictions, minus the target for regression."""
    without_target = {
        name: values for name, values in piece.items() if name != "target"
    }
    return without_target | {
        "margin": (
            -piece["target"] if "target" in piece else np.zeros(len(piece["label"]))
        )
    }


def _update_margins(
    piece: dict, tree: tuple[np.ndarray, np.ndarray], bundles: FeatureBundles
) -> dict:
    (nodes, values), margin = tree, piece["margin"].copy()
    leaf_groups = chunk_nodes(np.flatnonzero(nodes["span"] == 0))
    masks = bundles.masks((nodes, leaves) for leaves in leaf_groups)
    for leaves, (rows, leaf_indices) in zip(
        leaf_groups, iter_node_rows(piece["codes"], masks)
    ):
        margin[rows] += values[leaves].take(leaf_indices, mode="wrap")
    return piece | {"margin": margin}


def _sample_pseudo_residuals(
    piece: dict,
    rows: np.ndarray | slice,
    places: np.ndarray,
    number: int,
    draw: Callable | None,
    is_classifier: bool,
) -> dict:
    """Sample rows for a tree, with the negative gradient of the loss as the target. Classes are encoded as -1 and 1.

    The first tree is fitted to the label itself, which is half the negative gradient.
    """
    sample = drawn_sample(piece, rows, places, draw, number)
    scale = 2 if number else 1
    if not is_classifier:
        return sample | {"target": -scale * sample["margin"]}
    twice_signed_label = 4.0 * sample["label"] - 2
    return sample | {
        "target": scale
        * twice_signed_label
        / (1 + np.exp(twice_signed_label * sample["margin"]))
    }


def _is_sampled(keys: np.ndarray, number: int, rate: float, seed: int) -> np.ndarray:
    return hash_keys(keys, seed, number) < int(rate * 2**64)


def fit_boosting(
    learner: Estimator,
    table: DataFrame,
    n_rows: int,
    class_weights: dict[str, list[float]],
) -> TreeEnsembleModel:
    """Fit boosted trees on a block table using the params of ``learner``. Per-row margins stay on the executors."""
    spark = table.sparkSession
    is_classifier = isinstance(learner, GBTClassifier)
    get_shared_folder(spark)
    pieces, config, model = bin_rows(learner, table, n_rows, class_weights)
    rate = learner.getSubsamplingRate()
    sampler = partial(_is_sampled, rate=rate, seed=config.seed) if rate < 1 else None
    task = build_level_task(
        config,
        partial(_sample_pseudo_residuals, draw=sampler, is_classifier=is_classifier),
    )
    pieces = pieces.map(_init_margins)
    trees = []
    cached_rdds = []
    try:
        for tree_id in range(learner.getMaxIter()):
            cached_rdds.append(pieces.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if should_checkpoint := (tree_id + 1) % TREES_PER_CHECKPOINT == 0:
                pieces.checkpoint()
            tree = TreeBuilder(config, tree_id)
            grow_levels(pieces, [tree], task)
            trees.append(
                (tree.nodes, tree.values * (learner.getStepSize() if tree_id else 1.0))
            )
            if should_checkpoint:
                release_rdds(spark, *cached_rdds[:-1])
                del cached_rdds[:-1]
            elif tree_id:
                cached_rdds[-2].unpersist()
            pieces = pieces.map(
                partial(_update_margins, tree=trees[-1], bundles=config.bundles)
            )
    finally:
        release_rdds(spark, *cached_rdds)
    model.trees = trees
    model.set(model.link, "logistic" if is_classifier else "sum")
    return model
