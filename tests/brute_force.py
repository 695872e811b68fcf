"""Single-node reference implementations used to validate the distributed statistics and models."""

from itertools import product

import numpy as np


def roc_auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= score].mean() for score in scores[labels == 1]] or [0.0]
        )
    )


def r_squared(targets, predictions) -> float:
    return float(1 - np.mean((targets - predictions) ** 2) / np.var(targets))


def standardize(features) -> np.ndarray:
    values = np.asarray(features, float)
    stddevs = values.std(axis=0)
    return (values - values.mean(axis=0)) / np.where(stddevs > 0, stddevs, 1)


def silhouette_scores(points: np.ndarray, clusters) -> np.ndarray:
    _, cluster_ids, sizes = np.unique(
        np.asarray(clusters), return_inverse=True, return_counts=True
    )
    scores = np.zeros(len(points))
    for index, cluster_id in enumerate(cluster_ids):
        if sizes[cluster_id] > 1:
            sums = np.bincount(
                cluster_ids, np.linalg.norm(points - points[index], axis=1)
            )
            cohesion = sums[cluster_id] / (sizes[cluster_id] - 1)
            separation = np.delete(sums / sizes, cluster_id).min()
            scores[index] = (separation - cohesion) / (max(cohesion, separation) or 1)
    return scores


def lowest_inertia(points: np.ndarray, k: int) -> float:
    """Return the minimum within-cluster sum of squares over all assignments of the points to ``k`` clusters."""

    def inertia(clusters: np.ndarray) -> float:
        return sum(
            points[clusters == label].var(axis=0).sum() * (clusters == label).sum()
            for label in set(clusters)
        )

    return min(
        inertia(np.array(clusters))
        for clusters in product(range(k), repeat=len(points))
    )


def predict_tree(
    point: np.ndarray, features: list, thresholds: list, values: list
) -> float:
    """Return the prediction for one point from a decision tree stored in binary heap order."""
    node = 1
    while node < len(values):
        node = 2 * node + int(point[features[node]] > thresholds[node])
    return values[node - len(values)]


def fit_balanced_logistic(features: np.ndarray, labels: np.ndarray):
    """Fit a class-balanced, L2-regularized logistic regression and return a function that predicts probabilities."""

    def predict_proba(samples: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(samples @ coefficients[:-1] + coefficients[-1])))

    design = np.column_stack([features, np.ones(len(features))])
    weights = (len(labels) / 2 / np.bincount(labels))[labels]
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(12):
        p = predict_proba(features)
        hessian = (design.T * (weights * p * (1 - p))) @ design + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (weights * (p - labels)) + penalty @ coefficients
        )
    return predict_proba


def isolation_scores(points: np.ndarray, n_trees: int = 1_000) -> np.ndarray:
    rng = np.random.default_rng(0)
    sample_size = min(256, len(points))
    depths = np.zeros(len(points))

    def average_path_length(n: int) -> float:
        return (
            2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def accumulate_depths(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_axes = np.flatnonzero(np.ptp(sample, axis=0))
        if 2**depth >= sample_size or not len(splittable_axes):
            depths[indices] += depth + average_path_length(len(sample))
            return
        axis = splittable_axes[rng.integers(len(splittable_axes))]
        split = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        for op in (np.less_equal, np.greater):
            accumulate_depths(
                sample[op(sample[:, axis], split)],
                indices[op(points[indices, axis], split)],
                depth + 1,
            )

    for _ in range(n_trees):
        accumulate_depths(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-depths / n_trees / average_path_length(sample_size))
