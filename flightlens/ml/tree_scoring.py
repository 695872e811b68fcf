"""Score binned rows by summing their leaf values across fitted trees."""

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark import cloudpickle

from flightlens.ml.tree_growth import NODE_DTYPE

# For small trees, evaluating every split on every row with byte operations is cheaper than per-row split lookups.
MAX_SMALL_TREE_NODES = 63
# Sized so that all split outcomes for a batch of rows fit in the CPU cache.
TRAVERSAL_BATCH_SIZE = 5_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _evaluate_subtree(node: int, nodes: list[tuple], bins: np.ndarray) -> np.ndarray:
    child, column, low, span = nodes[node]
    if child == node:
        return np.array([node], np.uint8)
    left = _evaluate_subtree(child, nodes, bins)
    right = _evaluate_subtree(child + 1, nodes, bins)
    leaf_ids = (bins[column] == low if span == 1 else bins[column] >= low).view(
        np.uint8
    )
    leaf_ids *= right - left
    leaf_ids += left
    return leaf_ids


def _encode_split_conditions(nodes: np.ndarray) -> np.ndarray:
    """Encode each node's split condition as an int64, with the child index zeroed out."""
    conditions = nodes.copy()
    conditions["child"] = 0
    return conditions.view(np.int64)


def compile_trees(
    trees: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[list, list, list]:
    """Return the small trees, the large trees as packed nodes and values, and the split conditions those nodes reference.

    All nodes share a few hundred conditions, so each is evaluated once per row and then looked up. A packed node holds
    the offset of its condition's outcomes in the upper 32 bits and its left child index in the lower 32 bits.
    """
    small_trees = [tree for tree in trees if len(tree[0]) <= MAX_SMALL_TREE_NODES]
    large_trees = [tree for tree in trees if len(tree[0]) > MAX_SMALL_TREE_NODES]
    conditions = reduce(
        np.union1d,
        (_encode_split_conditions(nodes) for nodes, _ in large_trees),
        np.zeros(0, np.int64),
    )
    packed_trees = [
        (
            (
                np.searchsorted(conditions, _encode_split_conditions(nodes))
                * TRAVERSAL_BATCH_SIZE
                << 32
            )
            + nodes["child"],
            values,
        )
        for nodes, values in large_trees
    ]
    return small_trees, packed_trees, conditions.view(NODE_DTYPE).tolist()


def _traverse_trees(
    trees: list[tuple], conditions: list[tuple], bins: np.ndarray, max_depth: int
) -> np.ndarray:
    row_indices = np.arange(bins.shape[1])
    scores = np.zeros(bins.shape[1])
    outcomes = np.empty((len(conditions), TRAVERSAL_BATCH_SIZE), np.uint8)
    for outcome, (_, column, low, span) in zip(outcomes.view(bool), conditions):
        np.less(bins[column] - low, span, out=outcome[: len(row_indices)])
    for packed_nodes, values in trees:
        current_nodes = np.zeros_like(row_indices)
        for _ in range(max_depth):
            current_nodes = packed_nodes.take(current_nodes, mode="wrap")
            outcome_indices = current_nodes >> 32
            outcome_indices += row_indices
            current_nodes &= 2**32 - 1
            current_nodes += outcomes.take(outcome_indices, mode="wrap")
        scores += values.take(current_nodes, mode="wrap")
    return scores


def sum_leaf_values(
    trees: tuple[list, list, list], bins: np.ndarray, max_depth: int
) -> np.ndarray:
    """Sum each row's leaf values across ``trees`` from :func:`compile_trees`, which are at most ``max_depth`` deep."""
    (small_trees, large_trees, conditions), scores = trees, np.zeros(bins.shape[1])
    for nodes, values in small_trees:
        scores += values.take(_evaluate_subtree(0, nodes.tolist(), bins), mode="wrap")
    for start in range(0, len(scores), TRAVERSAL_BATCH_SIZE):
        batch = slice(start, start + TRAVERSAL_BATCH_SIZE)
        scores[batch] += _traverse_trees(
            large_trees, conditions, bins[:, batch], max_depth
        )
    return scores
