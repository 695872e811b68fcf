"""Calibrate classifier margins into probabilities with Platt scaling (Platt, 1999)."""

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_platt_scaling(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit coefficients ``c`` so that ``sigmoid(inputs @ c)`` best matches the boolean ``labels``.

    Targets are smoothed away from 0 and 1, so the coefficients stay finite when the classes are separable.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(len(coefficients))
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    return coefficients
