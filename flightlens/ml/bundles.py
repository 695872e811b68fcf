"""Lossless feature bundling: correlated binned features, such as month and its sine, share one byte per row.

The byte dictionary-encodes a bin combination observed in the training data. Trees still split on individual features,
but storage, node assignment and aggregation are done once per bundle. Unrelated features use one byte each.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property
from itertools import combinations

import numpy as np
from pyspark import cloudpickle

MAX_CODES = 256
# Limit on a bundle's possible bin combinations, which bounds each task's output regardless of its input rows.
MAX_COMBINATIONS = 2**18
NODES_PER_MASK = 64

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _encode_combinations(
    bins: Sequence[np.ndarray], widths: Sequence[int], columns: Sequence[int]
) -> np.ndarray:
    combination_ids = bins[columns[0]].astype(np.uint32)
    for column in columns[1:]:
        combination_ids *= widths[column]
        combination_ids += bins[column]
    return combination_ids


def occurring(
    bins: Sequence[np.ndarray], widths: Sequence[int], columns: Sequence[int]
) -> np.ndarray:
    """Return the sorted IDs of the distinct bin combinations observed in ``columns``."""
    is_observed = np.zeros(math.prod(widths[column] for column in columns), bool)
    is_observed[_encode_combinations(bins, widths, columns)] = True
    return np.flatnonzero(is_observed)


def group_related_columns(
    bins: Sequence[np.ndarray], widths: Sequence[int]
) -> list[tuple[int, ...]]:
    """Greedily group columns whose observed combinations fit in a byte, preferring merges that add the fewest codes."""

    @cache
    def count_codes(columns: tuple[int, ...]) -> float:
        is_within_limit = (
            math.prod(widths[column] for column in columns) <= MAX_COMBINATIONS
        )
        return len(occurring(bins, widths, columns)) if is_within_limit else math.inf

    groups = [(column,) for column in range(len(widths))]
    while pairs := [
        (a, b) for a, b in combinations(groups, 2) if count_codes(a + b) <= MAX_CODES
    ]:
        a, b = min(
            pairs,
            key=lambda pair: count_codes(pair[0] + pair[1])
            - count_codes(pair[0])
            - count_codes(pair[1]),
        )
        groups = [group for group in groups if group not in (a, b)] + [a + b]
    return groups


def chunk_nodes(nodes: Sequence) -> list[Sequence]:
    """Split nodes into chunks that each fit in one bitmask."""
    return [
        nodes[start : start + NODES_PER_MASK]
        for start in range(0, len(nodes), NODES_PER_MASK)
    ]


def iter_node_rows(
    codes: np.ndarray, masks: Iterable[tuple]
) -> Iterator[tuple[np.ndarray | slice, np.ndarray]]:
    """For each node group in :meth:`FeatureBundles.masks`, yield its rows and their node indices within the group."""
    for exclusion_table, groups in masks:
        excluded = np.zeros(codes.shape[1], exclusion_table.dtype)
        for bundle in np.flatnonzero(exclusion_table.any(axis=1)):
            excluded |= exclusion_table[bundle].take(codes[bundle], mode="wrap")
        reached = ~excluded
        for offset, n_nodes in groups:
            bits = reached & ((2**n_nodes - 1) << offset)
            is_in_group = bits != 0
            rows = slice(None) if is_in_group.all() else np.flatnonzero(is_in_group)
            yield rows, np.bitwise_count(bits[rows] - 1) - offset


class FeatureBundles:
    """Codebooks for column ``groups``, built from each group's :func:`occurring` combinations across all rows.

    A group is split if its combinations do not fit in one byte.
    """

    def __init__(
        self,
        widths: list[int],
        groups: Iterable[tuple[int, ...]],
        observed_ids: Iterable[np.ndarray],
    ):
        self.widths = widths
        self.members = []
        self.sizes = []
        self.bundle_of = np.zeros(len(widths), np.intp)
        self._bins = np.zeros((len(widths), MAX_CODES), np.uint8)
        for group, combination_ids in zip(groups, observed_ids):
            shape = [widths[column] for column in group]
            bins = np.array(np.unravel_index(combination_ids, shape), np.uint8)
            for subgroup in group_related_columns(bins, shape):
                columns = [group[i] for i in subgroup]
                subgroup_ids = occurring(bins, shape, subgroup)
                self._bins[columns, : len(subgroup_ids)] = np.unravel_index(
                    subgroup_ids, [shape[i] for i in subgroup]
                )
                self.bundle_of[columns] = len(self.members)
                self.members.append(columns)
                self.sizes.append(len(subgroup_ids))

    def codes(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Encode each training row's per-column bins as one code per bundle."""
        codes = np.empty((len(self.sizes), len(bins[0])), np.uint8)
        for bundle_codes, columns, size in zip(codes, self.members, self.sizes):
            combination_ids = _encode_combinations(self._bins, self.widths, columns)[
                :size
            ]
            code_lookup = np.zeros(combination_ids[-1] + 1, np.uint8)
            code_lookup[combination_ids] = np.arange(size)
            bundle_codes[:] = code_lookup.take(
                _encode_combinations(bins, self.widths, columns)
            )
        return codes

    def turns(self, splits: np.ndarray) -> np.ndarray:
        """For each split node, return whether each code in its column's bundle is routed to the second child."""
        return (
            self._bins[splits["column"]] - splits["low"][:, None]
            < splits["span"][:, None]
        )

    def _barred(self, nodes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Return, for each bundle and code, a bitmask of the nodes in ``group`` that a split makes unreachable."""
        children = nodes["child"].tolist()
        subtree_masks = [0] * len(nodes)
        for bit_index, node in enumerate(group.tolist()):
            subtree_masks[node] = 1 << bit_index
        splits = np.flatnonzero(nodes["span"])
        for node in splits[::-1].tolist():
            subtree_masks[node] = (
                subtree_masks[children[node]] | subtree_masks[children[node] + 1]
            )
        subtree_masks = np.array(subtree_masks, np.uint64)
        ancestors = nodes[splits[subtree_masks[splits] > 0]]
        excluded = np.where(
            self.turns(ancestors),
            subtree_masks[ancestors["child"], None],
            subtree_masks[ancestors["child"] + 1, None],
        )
        bundles = self.bundle_of[ancestors["column"]]
        return np.array(
            [
                np.bitwise_or.reduce(excluded[bundles == bundle])
                for bundle in range(len(self.sizes))
            ]
        )

    def masks(self, groups: Iterable[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
        """Build bitmasks for :func:`iter_node_rows` from pairs of a tree's nodes and a group of its current leaves.

        Finding a row's node then takes one lookup per bundle, regardless of depth (QuickScorer; Lucchese et al.,
        2015). Small groups share a lookup table.
        """
        tables, spans, used_bits = [], [], NODES_PER_MASK
        for nodes, group in groups:
            if used_bits + len(group) > NODES_PER_MASK:
                tables.append(0)
                spans.append([])
                used_bits = 0
            tables[-1] |= self._barred(nodes, group) << used_bits
            spans[-1].append((used_bits, len(group)))
            used_bits += len(group)
        return [
            (table.astype(np.min_scalar_type(2 ** sum(span[-1]) - 1)), span)
            for table, span in zip(tables, spans)
        ]

    @cached_property
    def _indicators(self) -> list[np.ndarray]:
        columns = zip(self._bins, self.bundle_of, self.widths)
        return [
            np.eye(width).take(bins[: self.sizes[bundle]], axis=0)
            for bins, bundle, width in columns
        ]

    def by_bin(self, code_sums: Sequence[np.ndarray]) -> np.ndarray:
        """Convert each bundle's per-code sums (last axis) to per-bin sums, concatenated across all columns."""
        flat_sums = [
            sums.reshape(-1, size) for sums, size in zip(code_sums, self.sizes)
        ]
        bin_sums = [
            flat_sums[bundle] @ indicator
            for bundle, indicator in zip(self.bundle_of, self._indicators)
        ]
        return np.concatenate(bin_sums, axis=1).reshape(*code_sums[0].shape[:-1], -1)
