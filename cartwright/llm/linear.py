"""Small linear classifiers, fitted with NumPy on a bounded sample of rows."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, loss: str = "log", ridge: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, then the intercept, that separate ``y`` (True or False) by accelerated gradient steps.

    ``loss`` is ``log`` (logistic regression) or ``hinge`` (a support vector machine with the squared
    hinge). Both classes weigh the same in total, however many rows they have.
    """
    sign = np.where(y, 1.0, -1.0).astype(x.dtype)
    share = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum())).astype(x.dtype)
    step = 1 / ((0.25 if loss == "log" else 2) * float(share @ (np.einsum("ij,ij->i", x, x) + 1)) + ridge)
    weights = ahead = np.zeros(x.shape[1] + 1, x.dtype)
    for k in range(steps):
        margin = sign * margins(x, ahead)
        pull = 1 / (1 + np.exp(np.minimum(margin, 30))) if loss == "log" else 2 * np.maximum(0, 1 - margin)
        pull *= share * sign
        new = ahead + step * (np.append(pull @ x, pull.sum()) - ridge * ahead)
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights


def margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def calibrate(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into log-odds of True, fitted on rows that the weights have not seen."""
    scale = float(np.abs(margin).mean()) or 1.0
    slope, shift = fit((margin / scale)[:, None].astype(np.float64), y, ridge=1e-3, steps=500)
    return max(float(slope), 1e-3) / scale, float(shift)
