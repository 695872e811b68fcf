"""Tests that feature bundling is lossless, even for bin combinations missing from the sample used to choose the bundles."""

import numpy as np

from flightlens.ml.bundles import (
    FeatureBundles,
    chunk_nodes,
    occurring,
    group_related_columns,
    iter_node_rows,
)
from flightlens.ml.tree_growth import NODE_DTYPE, build_histograms, sums_by_code
from flightlens.ml.tree_scoring import compile_trees, sum_leaf_values

WIDTHS = [30, 30, 3, 40]


def bins_with_rare_combinations() -> tuple[np.ndarray, FeatureBundles]:
    bins = (
        np.random.default_rng(0)
        .integers(0, WIDTHS, (6000, len(WIDTHS)))
        .T.astype(np.uint8)
    )
    bins[1, :3000] = bins[0, :3000]
    groups = group_related_columns(bins[:, :3000], WIDTHS)
    assert any({0, 1} <= set(group) for group in groups)
    return bins, FeatureBundles(
        WIDTHS, groups, [occurring(bins, WIDTHS, group) for group in groups]
    )


def test_histograms_are_exact_when_a_bundle_is_split():
    bins, bundles = bins_with_rare_combinations()
    target = np.arange(6000.0)
    sample = {
        "codes": bundles.codes(bins),
        "target": target,
        "place": np.zeros(6000, int),
    }
    expected = [
        np.hstack([np.bincount(column, weights) for column in bins])
        for weights in (None, target)
    ]
    np.testing.assert_array_equal(
        build_histograms(sums_by_code(sample, 1, bundles.sizes), bundles, None)[:, 0],
        expected,
    )


def full_tree(depth: int) -> np.ndarray:
    rng = np.random.default_rng(depth)
    nodes = np.zeros(2 ** (depth + 1) - 1, NODE_DTYPE)
    nodes["child"] = np.arange(len(nodes))
    for node, column in enumerate(rng.integers(0, len(WIDTHS), 2**depth - 1)):
        low = int(rng.integers(1, WIDTHS[column]))
        nodes[node] = 2 * node + 1, column, low, 1 if column == 2 else 256 - low
    return nodes


def get_leaf_indices(nodes: np.ndarray, bins: np.ndarray, depth: int) -> np.ndarray:
    node_ids = np.zeros(bins.shape[1], int)
    for _ in range(depth):
        bin_offsets = (
            bins[nodes["column"][node_ids], np.arange(len(node_ids))].astype(int)
            - nodes["low"][node_ids]
        )
        node_ids = nodes["child"][node_ids] + (
            (0 <= bin_offsets) & (bin_offsets < nodes["span"][node_ids])
        )
    return node_ids


def test_scoring_deduplicates_split_conditions_and_matches_tree_traversal():
    bins, _ = bins_with_rare_combinations()
    trees = [
        (nodes, np.arange(1.0, len(nodes) + 1))
        for nodes in map(full_tree, (0, 3, 9, 12))
    ]
    compiled = compile_trees(trees)
    expected = sum(values[get_leaf_indices(nodes, bins, 12)] for nodes, values in trees)
    np.testing.assert_array_equal(sum_leaf_values(compiled, bins, 12), expected)
    assert len(compiled[-1]) <= sum(WIDTHS)


def test_mask_leaf_assignments_match_tree_traversal():
    (bins, bundles), nodes = bins_with_rare_combinations(), full_tree(8)
    node_chunks = chunk_nodes(np.arange(255, 511))
    leaves = np.zeros(6000, int)
    masks = bundles.masks((nodes, chunk) for chunk in node_chunks)
    for chunk, (row_indices, node_offsets) in zip(
        node_chunks, iter_node_rows(bundles.codes(bins), masks)
    ):
        leaves[row_indices] += chunk[node_offsets]
    np.testing.assert_array_equal(
        leaves, get_leaf_indices(nodes, np.ascontiguousarray(bins), 8)
    )
