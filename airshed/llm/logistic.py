"""A small ridge-regularised logistic regression for calibrating scores on bounded samples."""

from __future__ import annotations

import numpy as np


def fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1.0) -> np.ndarray:
    """Coefficients, the constant last, by Newton steps. ``labels`` may be probabilities."""
    scale = rows.std(0)
    scale[scale < 1e-9] = 1
    rows = rows / scale
    x = np.column_stack([rows, np.ones(len(rows))])
    weights = np.ones(len(rows)) if weights is None else weights
    penalty = np.diag([*[ridge] * rows.shape[1], 1e-6])
    found = np.zeros(x.shape[1])
    for _ in range(30):
        p = predict(found, rows)
        step = np.linalg.solve(
            (x * (weights * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (weights * (labels - p)) - penalty @ found
        )
        found += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return np.append(found[:-1] / scale, found[-1])


def predict(found: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ found[:-1] + found[-1], -30, 30)))
