"""Level-wise tree training: assign binned rows to nodes, build histograms, and find each node's best split.

Each feature takes one byte per row: a bin index if numeric, or a one-hot slot if categorical. Numeric splits use a
bin threshold and categorical splits are one-vs-rest. This evaluates every indicator while accumulating each row once
per feature instead of once per indicator. Splits maximize variance reduction, which is half the Gini gain for two classes.
"""

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from flightlens.ml.bundles import FeatureBundles

# A row is routed to ``child + 1`` if its bin is in ``[low, low + span)``, and to ``child`` otherwise. A leaf's
# ``child`` is its own index.
NODE_DTYPE = np.dtype(
    [("child", "<i4"), ("column", "<u2"), ("low", "u1"), ("span", "u1")]
)

# Gains or means within this relative tolerance differ only because of floating-point summation order.
ROUNDING_TOLERANCE = 1e-9
MAX_JOINT_BINS = 8192

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class TreeConfig:
    """Feature layout, split constraints and class weights. The first ``n_numbers`` columns are numeric."""

    bundles: FeatureBundles
    n_numbers: int
    max_depth: int
    min_leaf_rows: int
    n_tried: int
    seed: int
    class_weights: list[float] | None

    @property
    def widths(self) -> list[int]:
        """The number of bins in each column."""
        return self.bundles.widths


def hash_keys(keys: np.ndarray, *salt: int) -> np.ndarray:
    """Hash each key with the salt to a deterministic pseudorandom 64-bit value (SplitMix64)."""
    hashes = keys + np.random.SeedSequence(
        [part % 2**64 for part in salt]
    ).generate_state(1, np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes


def take_rows(sample: dict, rows: np.ndarray | slice) -> dict:
    """Select ``rows`` from every array in ``sample``."""
    if isinstance(rows, slice):
        return {name: values[..., rows] for name, values in sample.items()}
    # All indices are in range, and wrap mode is twice as fast as bounds checking.
    return {
        name: values.take(rows, axis=-1, mode="wrap") for name, values in sample.items()
    }


def drawn_sample(
    piece: dict,
    rows: np.ndarray | slice,
    places: np.ndarray,
    draw: Callable | None,
    number: int,
) -> dict:
    """Sample the given ``rows`` of ``piece`` for tree ``number``, adding their node positions (``places``) as ``place``.

    ``draw`` maps row keys to an inclusion mask or to bootstrap counts. If it is None, all rows are included.
    """
    extra_columns = {"place": places}
    if draw:
        counts = draw(piece["key"][rows], number)
        sampled_indices = np.flatnonzero(counts.astype(bool))
        extra_columns = take_rows(
            (
                extra_columns
                if counts.dtype == bool
                else extra_columns | {"copies": counts}
            ),
            sampled_indices,
        )
        rows = (
            sampled_indices
            if isinstance(rows, slice)
            else rows.take(sampled_indices, mode="wrap")
        )
    return (
        take_rows(
            {name: values for name, values in piece.items() if name != "key"}, rows
        )
        | extra_columns
    )


def sums_by_code(
    sample: dict, n_nodes: int, bundle_sizes: list[int]
) -> list[np.ndarray]:
    """Compute row counts and ``target`` sums by ``label``, node position (``place``) and code for each bundle.

    Rows are weighted by ``copies`` if present. A sample without labels is treated as a single class, and one without
    targets yields only row counts.
    """
    weights = [sample["copies"].astype(float) if "copies" in sample else None]
    if "target" in sample:
        weights.append(
            sample["target"] if weights[0] is None else sample["target"] * weights[0]
        )
    n_cells = 2 * n_nodes if "label" in sample else n_nodes
    cell_ids = sample["place"].astype(
        np.min_scalar_type(max(MAX_JOINT_BINS, n_cells * max(bundle_sizes)))
    )
    if "label" in sample:
        cell_ids += sample["label"].astype(cell_ids.dtype) * n_nodes

    # Count low-cardinality bundles together in a joint histogram, then marginalize to get each bundle's sums.
    groups = []
    capacity = min(MAX_JOINT_BINS, len(cell_ids) // 8) // n_cells
    for bundle in sorted(
        range(len(bundle_sizes)), key=lambda bundle: -bundle_sizes[bundle]
    ):
        for group in groups:
            if (
                math.prod(bundle_sizes[member] for member in group)
                * bundle_sizes[bundle]
                <= capacity
            ):
                group.insert(0, bundle)
                break
        else:
            groups.append([bundle])
    marginals = {}
    for group in groups:
        flat_index, size = cell_ids, n_cells
        for bundle in group:
            flat_index, size = (
                flat_index * bundle_sizes[bundle] + sample["codes"][bundle],
                size * bundle_sizes[bundle],
            )
        flat_index = flat_index.astype(np.intp)
        joint = np.array(
            [np.bincount(flat_index, weight, size) for weight in weights], float
        )
        for bundle in group[:-1]:
            joint = joint.reshape(len(weights), n_cells, bundle_sizes[bundle], -1)
            marginals[bundle], joint = joint.sum(axis=3), joint.sum(axis=2)
        marginals[group[-1]] = joint
    return [
        marginals[bundle].reshape(len(weights), -1, n_nodes, size)
        for bundle, size in enumerate(bundle_sizes)
    ]


def build_histograms(
    code_sums: list[np.ndarray],
    bundles: FeatureBundles,
    class_weights: list[float] | None,
) -> np.ndarray:
    """Convert :func:`sums_by_code` output to row counts, weights and weighted target sums per node and bin.

    Without class weights, the row count also serves as the weight. Without target sums, the label is the target.
    """
    sums = bundles.by_bin(code_sums)
    if class_weights is None:
        return sums[:, 0]
    negative = sums[:, 0] * class_weights[0]
    positive = sums[:, 1] * class_weights[1]
    weighted_target = negative[1] + positive[1] if len(sums) > 1 else positive[0]
    return np.array(
        [sums[0, 0] + sums[0, 1], negative[0] + positive[0], weighted_target]
    )


def _split_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute each split's variance reduction from its left and right sums, up to a constant factor per node."""
    left_mean = left[-1] / left[-2]
    mean_diff = np.abs(left_mean - right[-1] / right[-2])
    return np.where(
        mean_diff > ROUNDING_TOLERANCE * np.abs(left_mean),
        left[-2] * right[-2] * mean_diff**2,
        0,
    )


class TreeBuilder:
    """Builds a tree one level at a time from the histograms of the nodes listed in ``asked``.

    Only the smaller sibling's histogram is requested; the other is derived by subtracting it from the parent's. A node's
    path is a 1 bit followed by one bit per branch from the root. Nodes with at most ``handed_over`` rows are deferred to
    ``unfinished``; a builder started from such a node's ``path`` produces the same subtree as this one would have.
    """

    def __init__(
        self, rules: TreeConfig, number: int, path: int = 1, handed_over: int = 0
    ):
        self.rules = rules
        self.number = number
        self.handed_over = handed_over
        self.nodes = np.zeros(1, NODE_DTYPE)
        self.values = np.zeros(1)
        self.depth = path.bit_length() - 1
        self.asked, self.unfinished = np.array([0]), []
        self._paths = np.array([path], np.uint64)
        self._siblings = np.array([], int)
        self._parent_sums = None

    @property
    def level(self) -> np.ndarray:
        """The nodes whose histograms are requested, followed by their siblings."""
        return np.append(self.asked, self._siblings)

    def _may_try(self, paths: np.ndarray) -> np.ndarray:
        """Return a mask of the bins that belong to each node's random feature subset."""
        config = self.rules
        features = [
            np.repeat(np.arange(config.n_numbers), config.widths[: config.n_numbers])
        ]
        n_features = config.n_numbers
        for width in config.widths[config.n_numbers :]:
            features += [n_features + np.arange(width - 1), [-1]]
            n_features += width - 1
        features = np.concatenate(features)
        if config.n_tried >= n_features:
            return features >= 0
        hashes = hash_keys(
            hash_keys(paths, config.seed, self.number, 1)[:, None]
            + np.arange(n_features, dtype="u8"),
            0,
        )
        is_sampled = (
            hashes <= np.partition(hashes, config.n_tried - 1)[:, [config.n_tried - 1]]
        )
        return is_sampled.take(features, axis=1) & (features >= 0)

    def _best_splits(
        self, histograms: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the splittable nodes, their best bins, and the left and right sums. Ties go to the first split."""
        config, right = self.rules, histograms.copy()
        for width, end in zip(
            config.widths[: config.n_numbers], np.cumsum(config.widths)
        ):
            histograms[..., end - width : end][..., ::-1].cumsum(
                axis=2, out=right[..., end - width : end][..., ::-1]
            )
        totals = histograms[..., : config.widths[0]].sum(axis=2, keepdims=True)
        # Deep in a tree, most splits violate the minimum leaf size, so compute gains only for valid candidates.
        is_valid = (right[0] >= config.min_leaf_rows) & (
            right[0] <= totals[0] - config.min_leaf_rows
        )
        is_valid &= self._may_try(paths)
        candidates = np.flatnonzero(is_valid)
        gains = np.zeros(is_valid.shape)
        valid_right = right.reshape(len(right), -1).take(
            candidates, axis=1, mode="wrap"
        )
        gains.ravel()[candidates] = _split_gains(
            totals[..., 0].repeat(is_valid.sum(axis=1), axis=1) - valid_right,
            valid_right,
        )
        max_gains = gains.max(axis=1, keepdims=True)
        nodes = np.flatnonzero(max_gains > 0)
        best_bins = (gains >= max_gains * (1 - ROUNDING_TOLERANCE)).argmax(axis=1)[
            nodes
        ]
        return (
            nodes,
            best_bins,
            np.stack(
                [
                    totals[:, nodes, 0] - right[:, nodes, best_bins],
                    right[:, nodes, best_bins],
                ],
                axis=2,
            ),
        )

    def add_level(self, histograms: np.ndarray) -> None:
        """Split the nodes in ``asked`` and their siblings, given the :func:`build_histograms` output for ``asked``."""
        config, level = self.rules, self.level
        if self._parent_sums is None:
            weight, weighted_target = histograms[-2:, 0, : config.widths[0]].sum(axis=1)
            self.values[0] = weighted_target / weight if weight else 0.0
        else:
            histograms = np.concatenate(
                [histograms, self._parent_sums - histograms], axis=1
            )
            n_rows = histograms[0, :, : config.widths[0]].sum(axis=1)
            is_active = (n_rows >= 2 * config.min_leaf_rows) & (
                n_rows > self.handed_over
            )
            level = level[is_active]
            histograms = histograms.compress(is_active, axis=1)
        split_indices, best_bins, child_sums = self._best_splits(
            histograms, self._paths[level]
        )

        parents = level[split_indices]
        bin_offsets = np.cumsum([0, *config.widths])
        column = np.searchsorted(bin_offsets, best_bins, side="right") - 1
        low = best_bins - bin_offsets[column]
        span = np.where(column < config.n_numbers, 256 - low, 1)
        children = len(self.nodes) + np.arange(2 * len(split_indices)).reshape(-1, 2)
        self.nodes = np.append(self.nodes, np.zeros(children.size, NODE_DTYPE))
        self.nodes["child"][children] = children
        for field, values in zip(NODE_DTYPE.names, (children[:, 0], column, low, span)):
            self.nodes[field][parents] = values
        self.values = np.append(self.values, child_sums[-1] / child_sums[-2])
        self._paths = np.append(
            self._paths, 2 * self._paths[parents, None] + np.arange(2, dtype=np.uint64)
        )
        self.depth += 1

        can_split = (child_sums[0] >= 2 * config.min_leaf_rows) & (
            self.depth < config.max_depth
        )
        is_deferred = can_split & (child_sums[0] <= self.handed_over)
        for node, n_rows in zip(
            children[is_deferred].tolist(), child_sums[0][is_deferred].tolist()
        ):
            self.unfinished.append((node, int(self._paths[node]), n_rows))
        active_pairs = np.flatnonzero((can_split & ~is_deferred).any(axis=1))
        smaller_side = child_sums[0, active_pairs].argmin(axis=1)
        self.asked, self._siblings = (
            children[active_pairs, smaller_side],
            children[active_pairs, 1 - smaller_side],
        )
        self._parent_sums = histograms.take(split_indices[active_pairs], axis=1)

    def graft(self, subtrees: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Replace the deferred nodes with the nodes and values of their completed ``subtrees``."""
        nodes = [self.nodes]
        values = [self.values]
        offset = len(self.nodes) - 1
        for node, (subtree_nodes, subtree_values) in sorted(subtrees.items()):
            reindexed = subtree_nodes.copy()
            reindexed["child"] += offset if len(reindexed) > 1 else node
            self.nodes[node] = reindexed[0]
            nodes.append(reindexed[1:])
            values.append(subtree_values[1:])
            offset += len(reindexed) - 1
        self.nodes, self.values = np.concatenate(nodes), np.concatenate(values)
