"""Random forests on binned rows, trained in two phases (PLANET; Panda et al., 2009).

Near the root there are few nodes, so Spark aggregates their histograms across all partitions. At deeper levels the
histograms would be larger than the data, so rows are shuffled by tree and node and each subtree is built in one task.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from flightlens.ml.binned_trees import (
    TreeEnsembleModel,
    bin_rows,
    grow_levels,
    joined,
    build_level_task,
)
from flightlens.ml.blocks import chunk_by_size
from flightlens.ml.bundles import MAX_CODES, chunk_nodes, iter_node_rows
from flightlens.ml.tree_growth import (
    TreeBuilder,
    TreeConfig,
    drawn_sample,
    build_histograms,
    hash_keys,
    sums_by_code,
    take_rows,
)

MAX_ROWS_PER_BRANCH = 2_000_000
# Small enough for the rows to stay in the CPU cache while they are routed to the next level.
ROWS_PER_STEP = 20_000
MIN_BRANCHES = 3
MIN_TASKS_PER_CORE = 4
# Trees are trained in batches, so shuffle files hold only one batch's samples at a time.
ROWS_PER_TREE_BATCH = 100_000_000
MIN_TREES_PER_BATCH = 10

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _bootstrap_counts(keys: np.ndarray, number: int, seed: int) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample, drawn from Poisson(1) as in Spark ML."""
    hashes = (hash_keys(keys, seed, number) >> 32).astype(np.uint32)
    counts = np.zeros(len(keys), np.uint8)
    bounds = _POISSON_CDF * 2**32
    for bound in bounds[bounds <= hashes.max(initial=0)].astype(np.uint32):
        counts += (hashes >= bound).view(np.uint8)
    return counts


def _rows_by_branch(
    piece: dict, tops: list[tuple], masks: list, tasks: dict, draw: Callable
) -> Iterator[tuple]:
    for (tree_id, branches), (rows, node_indices) in zip(
        tops, iter_node_rows(piece["codes"], masks)
    ):
        sample = drawn_sample(piece, rows, node_indices, draw, tree_id)
        node_indices = sample.pop("place")
        for index, (node, path, _) in enumerate(branches):
            if len(rows := np.flatnonzero(node_indices == index)):
                yield tasks[tree_id, node], (
                    (tree_id, node, path),
                    take_rows(sample, rows),
                )


def _build_routing_table(
    tree: TreeBuilder, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each node in the ``level`` just split, return its split bundle and each code's node index in the next level.

    The index one past the last node is a sentinel for rows that have reached a leaf.
    """
    bundles = tree.rules.bundles
    splits = tree.nodes[level]
    next_level = tree.level
    indices = np.full(len(tree.nodes) + 1, len(next_level))
    indices[next_level] = np.arange(len(next_level))
    routes = np.full((len(level) + 1, MAX_CODES), len(next_level))
    routes[:-1] = np.where(
        bundles.turns(splits),
        indices[splits["child"] + 1, None],
        indices[splits["child"], None],
    )
    return np.append(bundles.bundle_of[splits["column"]], 0), routes


def _route_to_next_level(
    piece: dict,
    node_indices: np.ndarray,
    split_bundles: np.ndarray,
    routes: np.ndarray,
    n_requested: int,
) -> dict:
    """Advance ``node_indices`` one level in place, and return the rows of ``piece`` at nodes that need histograms."""
    offsets = (split_bundles * len(node_indices)).take(node_indices, mode="wrap")
    offsets += np.arange(len(node_indices))
    codes = piece["codes"].take(offsets, mode="wrap")
    np.multiply(node_indices, MAX_CODES, out=offsets)
    offsets += codes
    routes.take(offsets, mode="wrap", out=node_indices)
    return take_rows(
        piece | {"place": node_indices}, np.flatnonzero(node_indices < n_requested)
    )


def _grow_subtrees(parts: Iterable[tuple], rules: TreeConfig) -> Iterator[tuple]:
    samples = defaultdict(list)
    bundles = rules.bundles
    for branch, sample in parts:
        samples[branch].append(sample)
    for tree_id, node, path in list(samples):
        chunks = chunk_by_size(
            samples.pop((tree_id, node, path)),
            ROWS_PER_STEP,
            lambda sample: len(sample["copies"]),
        )
        assignments = [
            (piece, np.zeros(len(piece["copies"]), np.intp))
            for piece in map(joined, chunks)
        ]
        tree, active = TreeBuilder(rules, tree_id, path), [
            piece | {"place": indices} for piece, indices in assignments
        ]
        while True:
            level = tree.level
            sums = sums_by_code(joined(active), len(tree.asked), bundles.sizes)
            tree.add_level(build_histograms(sums, bundles, rules.class_weights))
            if not len(tree.asked):
                break
            routing = _build_routing_table(tree, level)
            active = [
                _route_to_next_level(piece, indices, *routing, len(tree.asked))
                for piece, indices in assignments
            ]
        yield (tree_id, node), (tree.nodes, tree.values)


def _complete_trees(pieces: RDD, trees: Sequence[TreeBuilder], draw: Callable) -> None:
    branch_sizes = {
        (tree.number, node): n_rows
        for tree in trees
        for node, _, n_rows in tree.unfinished
    }
    if not branch_sizes:
        return
    rows_per_task = sum(branch_sizes.values()) / (
        MIN_TASKS_PER_CORE * pieces.context.defaultParallelism
    )
    task_branches = list(
        chunk_by_size(
            branch_sizes, min(MAX_ROWS_PER_BRANCH, rows_per_task), branch_sizes.get
        )
    )
    task_ids = {
        branch: task_id
        for task_id, branches in enumerate(task_branches)
        for branch in branches
    }
    groups = [
        (tree, branches) for tree in trees for branches in chunk_nodes(tree.unfinished)
    ]
    tree_branches = [(tree.number, branches) for tree, branches in groups]
    roots = [
        (tree.nodes, np.array([node for node, _, _ in branches]))
        for tree, branches in groups
    ]
    masks = trees[0].rules.bundles.masks(roots)
    by_branch = pieces.flatMap(
        partial(
            _rows_by_branch, tops=tree_branches, masks=masks, tasks=task_ids, draw=draw
        )
    )
    partitioned = by_branch.partitionBy(len(task_branches), int)
    subtrees = (
        partitioned.values()
        .mapPartitions(partial(_grow_subtrees, rules=trees[0].rules))
        .collectAsMap()
    )
    partitioned.cleanShuffleDependencies()
    for tree in trees:
        tree.graft(
            {node: subtrees[tree.number, node] for node, _, _ in tree.unfinished}
        )


def fit_forest(
    learner: Estimator,
    table: DataFrame,
    n_rows: int,
    class_weights: dict[str, list[float]],
) -> TreeEnsembleModel:
    """Fit a random forest on bootstrap samples of a block table using the params of ``learner``."""
    pieces, config, model = bin_rows(learner, table, n_rows, class_weights)
    draw = partial(_bootstrap_counts, seed=config.seed)
    branch_rows = min(MAX_ROWS_PER_BRANCH, n_rows // MIN_BRANCHES)
    ids = range(learner.getNumTrees())
    batch_size = max(MIN_TREES_PER_BATCH, ROWS_PER_TREE_BATCH // n_rows)
    trees = []
    task = build_level_task(config, partial(drawn_sample, draw=draw))
    pieces.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        # Means computed by subtraction can fall outside the target range due to rounding, so they are clipped to it.
        targets = pieces.map(
            lambda piece: piece["target" if "target" in piece else "label"]
        )
        extremes = targets.flatMap(
            lambda target: (float(target.min()), float(target.max()))
        ).collect()
        for start in ids[::batch_size]:
            batch = [
                TreeBuilder(config, i, handed_over=branch_rows)
                for i in ids[start : start + batch_size]
            ]
            grow_levels(pieces, batch, task)
            _complete_trees(pieces, batch, draw)
            trees += [
                (tree.nodes, tree.values.clip(min(extremes), max(extremes)))
                for tree in batch
            ]
    finally:
        pieces.unpersist()
    model.trees = trees
    model.set(model.link, "mean")
    return model
