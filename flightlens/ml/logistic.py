"""Weighted logistic regression that minimizes total log loss plus half the squared L2 norm of the coefficients.

One-hot features are collinear, so the L-BFGS solver in Spark's ``LogisticRegression`` needs over a hundred passes
over cached vectors, and it does not support warm starts. Here, each pass aggregates the loss, gradient and Hessian
from blocks of scaled columns and one-hot slots, then takes one Newton step. A fit takes about five passes and a
self-training refit two or three, without building or caching feature vectors.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasMaxIter
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, exp, expr

from flightlens.columns import UNLABELED
from flightlens.ml.blocks import (
    BLOCK,
    select_block_rows,
    get_feature_layout,
    pack_batches,
    read_blocks,
)
from flightlens.ml.stages import PersistableStage
from flightlens.runtime import coalesce_for_sketching

# Newton's method converges quadratically: after a step this small, the remaining error is about its square.
STEP_TOLERANCE = 1e-2

# The intercept diverges on single-class data, so also stop when the expected loss reduction is this small.
LOSS_TOLERANCE = 1e-9

PACKED_FEATURES = "packed_features"

_SUMS_SCHEMA = "row bigint, sums array<double>"

# Pickle by value so tasks can run this module's helpers without the package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pack(*columns: pa.Array) -> pa.Array:
    matrix = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in columns],
        axis=1,
        dtype=np.float64,
    )
    rows = pa.Array.from_buffers(
        pa.binary(matrix.itemsize * len(columns)),
        len(matrix),
        [None, pa.py_buffer(matrix)],
    )
    return rows.cast(pa.binary())


def _unpack(packed: pa.Array, n_columns: int) -> np.ndarray:
    rows = packed.cast(pa.binary(8 * n_columns))
    values = np.frombuffer(
        rows.buffers()[1],
        count=len(rows) * n_columns,
        offset=rows.offset * rows.type.byte_width,
    )
    return values.reshape(-1, n_columns).T


def packed_features(df: DataFrame, names: Sequence[str]) -> Column:
    """Pack the named numeric and slot columns into one binary column for weighted fits with :class:`RidgeLogistic`."""
    layout = get_feature_layout(df, names)
    return arrow_udf(_pack, "binary")(*layout["numbers"], *layout["slots"]).alias(
        PACKED_FEATURES, metadata=layout
    )


def _packed_to_blocks(df: DataFrame, features_col: str) -> DataFrame:
    layout = df.schema[features_col].metadata
    names = layout["numbers"] + layout["slots"]

    def unpack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            [batch[0], batch[1], *_unpack(batch[2], len(names))],
            ["label", "row_weight", *names],
        )

    return (
        df.select("label", "row_weight", features_col)
        .mapInArrow(
            lambda batches: pack_batches(map(unpack_batch, batches), layout),
            f"{BLOCK} binary",
        )
        .withMetadata(BLOCK, layout)
    )


def _coefficient_indices(
    slots: np.ndarray, n_dense: int, widths: Sequence[int]
) -> list[np.ndarray]:
    """Map slots to coefficient indices. A missing slot maps to the padding index after the last coefficient."""
    starts = np.cumsum([n_dense, *widths])
    return [
        np.append(start + np.arange(width), starts[-1])[slot]
        for slot, start, width in zip(slots, starts, widths)
    ]


def log_odds(
    dense: np.ndarray,
    slots: np.ndarray,
    run_lengths: np.ndarray,
    coefficients: np.ndarray,
    widths: Sequence[int],
) -> np.ndarray:
    """Compute the log-odds of class 1 for rows selected from a block. The first coefficient is the intercept."""
    padded = np.append(coefficients, 0.0)
    active_indices = _coefficient_indices(slots, len(dense), widths)
    categorical_terms = sum(
        (padded.take(indices) for indices in active_indices), np.zeros(len(run_lengths))
    )
    return padded[: len(dense)] @ dense + np.repeat(categorical_terms, run_lengths)


def _sum_derivatives(
    batches: Iterator[pa.RecordBatch],
    coefficients: np.ndarray,
    widths: Sequence[int],
    by_class: Sequence[float] | None,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sums as indexed rows of the block matrix ``[[Hessian, gradient], [gradient.T, loss]]``."""
    size = len(coefficients)
    n_dense = size - sum(widths)
    # Rows without a slot accumulate at the padding index, whose sums are discarded.
    sums = np.zeros((size + 1, size + 1))
    gradient = np.zeros(size + 1)
    loss = 0.0
    for block in read_blocks(batches):
        label = block["carried"]["label"].to_numpy()
        if not (is_labeled := label != UNLABELED).any():
            continue
        weight = (
            np.take(by_class, label)
            if by_class
            else block["carried"]["row_weight"].to_numpy()
        )[is_labeled]
        dense, slots, run_lengths = select_block_rows(block, is_labeled)

        sign = 2.0 * label[is_labeled] - 1
        margin = sign * log_odds(dense, slots, run_lengths, coefficients, widths)
        losses = np.logaddexp(0, -margin)
        error_prob = np.exp(-margin - losses)
        residuals = -sign * error_prob * weight
        hessian_weights = error_prob * (1 - error_prob) * weight

        loss += weight @ losses
        gradient[:n_dense] += dense @ residuals
        weighted_dense = dense * hessian_weights
        sums[:n_dense, :n_dense] += weighted_dense @ dense.T

        # Pre-aggregate each run of rows with identical slots, so the one-hot terms are updated once per run.
        run_starts = np.cumsum(run_lengths) - run_lengths
        active_indices = _coefficient_indices(slots, n_dense, widths)
        residuals, weighted_dense = np.add.reduceat(
            residuals, run_starts
        ), np.add.reduceat(weighted_dense, run_starts, axis=1)
        for indices in active_indices:
            gradient += np.bincount(indices, residuals, size + 1)
            sums[:n_dense] += [
                np.bincount(indices, values, size + 1) for values in weighted_dense
            ]
        for row_indices, col_indices in combinations(active_indices, 2):
            np.add.at(
                sums.reshape(-1),
                row_indices * (size + 1) + col_indices,
                weighted_dense[0],
            )

    # An indicator equals its own square, so its diagonal entry equals its cross term with the intercept.
    np.fill_diagonal(sums[n_dense:, n_dense:], sums[0, n_dense:])
    sums[:, size] = [*gradient[:size], loss]
    yield pa.record_batch(
        {"row": np.arange(size + 1), "sums": list(np.triu(sums) + np.triu(sums, 1).T)}
    )


def _compute_loss_and_derivatives(
    blocks_df: DataFrame, coefficients: np.ndarray, by_class: Sequence[float] | None
) -> tuple[np.ndarray, ...]:
    """Compute the L2-regularized loss, gradient and Hessian over all rows. The intercept is not penalized."""
    widths = blocks_df.schema[BLOCK].metadata["widths"]
    aggregate_partition = partial(
        _sum_derivatives, coefficients=coefficients, widths=widths, by_class=by_class
    )
    totals = (
        blocks_df.mapInArrow(aggregate_partition, _SUMS_SCHEMA)
        .groupBy("row")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        .toArrow()
    )
    sums = np.stack(totals.sort_by("row")["sums"].to_numpy())
    penalty = np.sign(np.arange(len(coefficients)))
    loss = sums[-1, -1] + penalty @ coefficients**2 / 2
    if not np.isfinite(sums).all():
        raise ValueError(
            "The logistic model cannot be fitted: a predictor is infinite or missing."
        )
    return (
        loss,
        sums[-1, :-1] + penalty * coefficients,
        sums[:-1, :-1] + np.diag(penalty),
    )


def _minimize(
    blocks_df: DataFrame,
    initial_guess: np.ndarray,
    by_class: Sequence[float] | None,
    max_iter: int,
) -> np.ndarray:
    """Run Newton's method from ``initial_guess``, halving any step that increases the loss."""
    solution = initial_guess
    best_loss = np.inf
    step = np.zeros(len(initial_guess))
    for _ in range(max_iter):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            blocks_df, solution - step, by_class
        )
        if loss > best_loss:
            step, expected_reduction = step / 2, np.inf
        else:
            solution = solution - step
            best_loss = loss
            step = np.linalg.solve(hessian, gradient)
            expected_reduction = gradient @ step / 2
        if np.abs(step).max() < STEP_TOLERANCE or expected_reduction < LOSS_TOLERANCE:
            break
    return solution - step


class LogisticModel(PersistableStage, Model):
    """Adds ``score``, the probability of class 1, using a native column expression."""

    intercept = Param(
        Params._dummy(), "intercept", "the log-odds of a row whose inputs are all 0"
    )
    coefficients = Param(
        Params._dummy(), "coefficients", "the coefficient of each numeric column"
    )
    slotCoefficients = Param(
        Params._dummy(),
        "slotCoefficients",
        "the coefficient of each slot, by slot column",
    )

    def as_array(self) -> np.ndarray:
        """Return the intercept followed by all coefficients in feature-vector order."""
        numeric = self.getOrDefault(self.coefficients)
        slots = self.getOrDefault(self.slotCoefficients)
        return np.hstack(
            [self.getOrDefault(self.intercept), *numeric.values(), *slots.values()]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [f"{self.getOrDefault(self.intercept)}D"]
        terms += [
            f"{value}D * `{name}`"
            for name, value in self.getOrDefault(self.coefficients).items()
        ]
        for name, values in self.getOrDefault(self.slotCoefficients).items():
            terms.append(
                f"coalesce(get(array({', '.join(f'{value}D' for value in values)}), `{name}`), 0)"
            )
        return dataset.withColumn("score", 1 / (1 + exp(-expr(" + ".join(terms)))))


class RidgeLogistic(PersistableStage, Estimator, HasFeaturesCol, HasMaxIter):
    """Fits ``label`` on :func:`packed_features`, weighted by ``row_weight``. The model reads the unpacked columns."""

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(featuresCol=PACKED_FEATURES)

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        return self.refit(dataset, None)

    def refit(
        self,
        dataset: DataFrame,
        initial_model: LogisticModel | None,
        by_class: Sequence[float] | None = None,
    ) -> LogisticModel:
        """Fit the model, optionally warm-starting from ``initial_model``.

        Reaches the same optimum as ``fit``, in fewer passes if ``initial_model`` was fitted on similar data.
        ``dataset`` may also be a materialized table of blocks, which is far cheaper to scan. ``by_class`` gives class
        weights for labels 0 and 1, overriding ``row_weight``. Unlabeled rows are ignored.
        """
        features_col = self.getFeaturesCol()
        blocks_df = (
            _packed_to_blocks(dataset, features_col)
            if features_col in dataset.columns
            else dataset
        )
        layout = blocks_df.schema[BLOCK].metadata
        ends = np.cumsum([1, len(layout["numbers"]), *layout["widths"]])
        initial_guess = (
            initial_model.as_array() if initial_model else np.zeros(ends[-1])
        )
        solution = _minimize(
            coalesce_for_sketching(blocks_df.select(BLOCK)),
            initial_guess,
            by_class,
            self.getMaxIter(),
        )
        (intercept,), numeric, *slots = (
            part.tolist() for part in np.split(solution, ends[:-1])
        )
        return LogisticModel(
            intercept=intercept,
            coefficients=dict(zip(layout["numbers"], numeric)),
            slotCoefficients=dict(zip(layout["slots"], slots)),
        )
