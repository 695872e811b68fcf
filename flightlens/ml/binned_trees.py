"""Shared code for boosting and forests on large tables: binning, one Spark job per tree level, and the fitted model."""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from flightlens.ml.blocks import (
    BLOCK,
    array_columns,
    as_array,
    select_block_rows,
    chunk_by_size,
)
from flightlens.ml.bundles import (
    FeatureBundles,
    chunk_nodes,
    occurring,
    group_related_columns,
    iter_node_rows,
)
from flightlens.ml.stages import PersistableStage, StageWriter
from flightlens.ml.tree_growth import (
    NODE_DTYPE,
    TreeBuilder,
    TreeConfig,
    build_histograms,
    hash_keys,
    sums_by_code,
)
from flightlens.ml.tree_scoring import compile_trees, sum_leaf_values

# Passthrough column that seeds a row's random draws, making sampling independent of partitioning.
SAMPLING_KEY = "draw_key"

# As in Spark ML, numeric bin edges are estimated from about this many rows. Binning and training then use all rows.
THRESHOLD_SAMPLE_ROWS = 10_000
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000
ROWS_PER_CHUNK = 120_000
# Above this many tasks, histograms are aggregated with treeReduce.
MAX_TASKS_PER_REDUCE = 32
# Well above the number of objects a task leaves behind, and well below the number from importing NumPy or Arrow.
MAX_GC_OBJECTS = 10_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tasks_per_level(spark: SparkSession, n_rows: int) -> int:
    """Return the task count: a multiple of the core count, unless the table is too small to justify that many."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        math.ceil(n_rows / MIN_ROWS_PER_TASK),
        cores * math.ceil(n_rows / (cores * MAX_ROWS_PER_TASK)),
    )


def _get_param(learner: Estimator, name: str):
    return (
        learner.getOrDefault(name)
        if learner.hasParam(name) and learner.isDefined(name)
        else None
    )


def has_supported_params(learner: Estimator) -> bool:
    """Return whether the binned tree implementation supports the params of a Spark ML tree estimator."""
    supported_values = {
        "impurity": ("gini", "variance"),
        "lossType": (None, "logistic", "squared"),
        "minInfoGain": (0,),
        "minWeightFractionPerNode": (0,),
        "validationIndicatorCol": (None,),
        "leafCol": ("",),
        "labelCol": ("label", "target"),
        "weightCol": (None, "row_weight", "boost_weight"),
    }
    strategy = learner.getFeatureSubsetStrategy()
    return (
        all(
            _get_param(learner, name) in values
            for name, values in supported_values.items()
        )
        and (strategy in ("all", "sqrt") or strategy.startswith("0."))
        and learner.getMaxBins() < 256
        and learner.getMaxDepth() > 0
        and _get_param(learner, "maxIter") != 0
    )


def _compute_bin_edges(
    column: np.ndarray, weights: np.ndarray, n_bins: int
) -> list[float]:
    """Compute bin edges as Spark ML does, using the midpoints between adjacent distinct values.

    If there are more values than bins, keep only the midpoints at approximate weighted quantiles.
    """
    values, codes = np.unique(column, return_inverse=True)
    edges = (values[:-1] + values[1:]) / 2
    cum_weights = np.bincount(codes, weights).cumsum()
    if len(values) > n_bins:
        selected_edges = []
        stride = cum_weights[-1] / n_bins
        for edge, cum_weight, next_cum_weight in zip(
            edges.tolist(), cum_weights.tolist(), cum_weights[1:].tolist()
        ):
            if (cum_weight + next_cum_weight) / 2 > (len(selected_edges) + 1) * stride:
                selected_edges.append(edge)
        return selected_edges
    return edges.tolist()


def _bins(edges: list[float], values: np.ndarray) -> np.ndarray:
    """Return bin indices like ``np.searchsorted``, with NaN in the last bin.

    With so few edges, comparing against all of them is faster than a binary search.
    """
    return len(edges) - (values <= np.array(edges)[:, None]).view(np.uint8).sum(
        axis=0, dtype=np.uint8
    )


def joined(samples: Sequence[dict]) -> dict:
    """Concatenate the rows of several samples."""
    return {
        name: np.concatenate([sample[name] for sample in samples], axis=-1)
        for name in samples[0]
    }


def bin_rows(
    learner: Estimator,
    table: DataFrame,
    n_rows: int,
    class_weights: dict[str, list[float]],
) -> tuple[RDD, TreeConfig, "TreeEnsembleModel"]:
    """Bin a block table and return an evenly partitioned RDD of pieces, the tree config, and a model with no trees.

    A piece is a chunk of rows with ``codes`` and ``label`` or ``target``, plus ``key`` if ``learner`` samples rows.
    """
    layout = table.schema[BLOCK].metadata
    label_col = learner.getLabelCol()
    seed = learner.getSeed()
    label_weights = class_weights.get(_get_param(learner, "weightCol"))
    n_bins = learner.getMaxBins()
    fraction = max(THRESHOLD_SAMPLE_ROWS, n_bins**2) / n_rows
    uses_sampling = learner.getSubsamplingRate() < 1 or _get_param(learner, "bootstrap")

    def sample_threshold_rows(block: dict) -> np.ndarray:
        mask = (
            hash_keys(
                block["carried"][SAMPLING_KEY].to_numpy().view(np.uint64), seed, 0, 2
            )
            <= fraction * 2.0**64
        )
        weight_and_features, slots, runs = select_block_rows(block, mask)
        if label_weights:
            weight_and_features[0] = np.take(
                label_weights, block["carried"]["label"].to_numpy()[mask]
            )
        return np.vstack([weight_and_features, np.repeat(slots, runs, axis=1)])

    def bin_block(block: dict) -> list[np.ndarray]:
        bins = [
            np.searchsorted(edges, values).astype(np.uint8).take(codes, mode="wrap")
            for edges, (values, codes) in zip(thresholds, block["numbers"])
        ]
        return [*bins, *np.repeat(block["slots"], block["runs"], axis=1)]

    def find_combinations(block: dict) -> list[np.ndarray]:
        return list(map(partial(occurring, bin_block(block), widths), groups))

    def encode_block(block: dict) -> dict:
        passthrough = block["carried"]
        piece = {"codes": bundles.codes(bin_block(block))}
        if is_classifier or label_weights:
            piece["label"] = passthrough["label"].to_numpy().astype(np.uint8)
        if not is_classifier:
            piece["target"] = passthrough[label_col].to_numpy().astype(float)
        return piece | (
            {"key": passthrough[SAMPLING_KEY].to_numpy().view(np.uint64)}
            if uses_sampling
            else {}
        )

    def encode_partition(blocks: Iterable[dict]) -> Iterator[dict]:
        return map(
            joined,
            chunk_by_size(
                map(encode_block, blocks), ROWS_PER_CHUNK, lambda p: p["codes"].shape[1]
            ),
        )

    blocks = table.rdd.map(lambda row: pickle.loads(row[BLOCK]))
    is_classifier = learner.hasParam("probabilityCol")
    weights, *columns = np.hstack(blocks.map(sample_threshold_rows).collect())
    thresholds = [
        _compute_bin_edges(column, weights, n_bins)
        for column in columns[: len(layout["numbers"])]
    ]
    widths = [len(edges) + 1 for edges in thresholds] + [
        width + 1 for width in layout["widths"]
    ]
    # The sample only determines which columns to bundle. The codebooks cover the combinations in all rows.
    sampled_bins = np.array(
        [*map(np.searchsorted, thresholds, columns), *columns[len(thresholds) :]],
        np.uint8,
    )
    groups = group_related_columns(sampled_bins, widths)
    combinations = _total(
        blocks.map(find_combinations),
        lambda first, second: list(map(np.union1d, first, second)),
    )
    bundles = FeatureBundles(widths, groups, combinations)
    n_tasks = tasks_per_level(table.sparkSession, n_rows)
    partitioned = (
        blocks.zipWithIndex().map(lambda pair: pair[::-1]).partitionBy(n_tasks, int)
    )

    n_features = len(thresholds) + sum(layout["widths"])
    strategy = learner.getFeatureSubsetStrategy()
    subset_size = {"all": n_features, "sqrt": math.sqrt(n_features)}.get(
        strategy
    ) or float(strategy) * n_features
    limits = (
        learner.getMaxDepth(),
        learner.getMinInstancesPerNode(),
        math.ceil(subset_size),
    )
    model = TreeEnsembleModel(
        layout=layout, thresholds=thresholds, depth=learner.getMaxDepth(), link="sum"
    )
    config = TreeConfig(
        bundles,
        len(thresholds),
        *limits,
        seed,
        label_weights or ([1.0, 1.0] if is_classifier else None),
    )
    return partitioned.values().mapPartitions(encode_partition), config, model


def _total(rdd: RDD, combine: Callable):
    return (
        rdd.treeReduce(combine)
        if rdd.getNumPartitions() > MAX_TASKS_PER_REDUCE
        else rdd.reduce(combine)
    )


def _add_arrays(
    first: list[np.ndarray] | None, second: list[np.ndarray]
) -> list[np.ndarray]:
    return (
        [np.add(acc, x, out=acc) for acc, x in zip(first, second)] if first else second
    )


def _exclude_imports_from_gc() -> None:
    """Freeze the objects created by imports so that the garbage collector skips them.

    A Python worker runs a full collection after every task, which otherwise takes longer than aggregating a level.
    """
    if len(gc.get_objects()) > MAX_GC_OBJECTS:
        gc.collect()
        gc.freeze()


def _aggregate_level_histograms(
    pieces: Iterable[dict],
    requests: list[tuple],
    masks: list,
    sample: Callable,
    bundles: FeatureBundles,
    weights: list | None,
) -> list:
    _exclude_imports_from_gc()
    totals = [None] * len(requests)
    for piece in pieces:
        for i, ((tree_id, n_nodes), (rows, node_indices)) in enumerate(
            zip(requests, iter_node_rows(piece["codes"], masks))
        ):
            sums = sums_by_code(
                sample(piece, rows, node_indices, number=tree_id),
                n_nodes,
                bundles.sizes,
            )
            totals[i] = _add_arrays(totals[i], sums)
    return (
        [[build_histograms(sums, bundles, weights) for sums in totals]]
        if totals[0]
        else []
    )


def build_level_task(rules: TreeConfig, sample: Callable) -> Callable:
    """Build the function that aggregates a level's histograms per partition, applying ``sample`` to the nodes' rows.

    The function is pickled once here, rather than in each of the thousands of jobs in a fit.
    """
    pickled = cloudpickle.dumps(
        partial(
            _aggregate_level_histograms,
            sample=sample,
            bundles=rules.bundles,
            weights=rules.class_weights,
        )
    )
    return lambda pieces, **kwargs: pickle.loads(pickled)(pieces, **kwargs)


def grow_levels(pieces: RDD, trees: Sequence[TreeBuilder], task: Callable) -> None:
    """Grow ``trees`` together, running ``task`` from :func:`build_level_task` as one Spark job per level."""
    while trees := [tree for tree in trees if len(tree.asked)]:
        groups = [(tree, group) for tree in trees for group in chunk_nodes(tree.asked)]
        requests = [(tree.number, len(group)) for tree, group in groups]
        masks = trees[0].rules.bundles.masks(
            (tree.nodes, group) for tree, group in groups
        )
        histograms = iter(
            _total(
                pieces.mapPartitions(partial(task, requests=requests, masks=masks)),
                _add_arrays,
            )
        )
        for tree in trees:
            tree.add_level(
                np.concatenate(
                    [next(histograms) for _ in chunk_nodes(tree.asked)], axis=1
                )
            )


class TreeEnsembleModel(PersistableStage, Model):
    """Adds a ``score`` column by combining each row's leaf values across ``trees``. The trees are saved as Parquet."""

    layout = Param(
        Params._dummy(),
        "layout",
        "the numeric columns, the slot columns and their widths",
    )
    thresholds = Param(
        Params._dummy(), "thresholds", "the bin edges of each numeric column"
    )
    depth = Param(Params._dummy(), "depth", "the most splits between a root and a leaf")
    link = Param(
        Params._dummy(),
        "link",
        "'sum' or 'mean' of the leaves, or 'logistic' of twice their sum",
    )
    trees: Sequence[tuple[np.ndarray, np.ndarray]] = ()
    _shared_trees: Broadcast | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout, thresholds, depth, link = map(
            self.getOrDefault, ("layout", "thresholds", "depth", "link")
        )
        sc = dataset.sparkSession.sparkContext
        feature_cols = layout["numbers"] + layout["slots"]
        broadcast_trees = self._shared_trees = self._shared_trees or sc.broadcast(
            compile_trees(self.trees)
        )
        n_trees = len(self.trees)

        def score(arrays: pa.Array) -> pa.Array:
            inputs = array_columns(arrays, len(feature_cols))
            slots = [
                np.nan_to_num(slot, nan=width)
                for slot, width in zip(inputs[len(thresholds) :], layout["widths"])
            ]
            bins = np.array([*map(_bins, thresholds, inputs), *slots], np.uint8)
            total = sum_leaf_values(broadcast_trees.value, bins, depth)
            if link == "logistic":
                return pa.array(1 / (1 + np.exp(-2 * total)))
            return pa.array(total / n_trees if link == "mean" else total)

        return dataset.withColumn(
            "score", arrow_udf(score, "double")(as_array(feature_cols))
        )

    def write(self) -> StageWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class _Writer(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        rows = [
            (tree_id, *(array.tobytes() for array in tree))
            for tree_id, tree in enumerate(self.instance.trees)
        ]
        self.sparkSession.createDataFrame(
            rows, "tree int, nodes binary, values binary"
        ).write.parquet(f"{path}/trees")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> TreeEnsembleModel:
        model = super().load(path)
        rows = sorted(self.sparkSession.read.parquet(f"{path}/trees").toLocalIterator())
        model.trees = [
            (np.frombuffer(nodes, NODE_DTYPE), np.frombuffer(values))
            for _, nodes, values in rows
        ]
        return model
