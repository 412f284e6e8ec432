"""Turn the raw outputs of a classifier into probabilities."""

from __future__ import annotations

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The number to divide ``logits`` by that makes the labels likeliest; 1 without rows.

    ``logits`` has a row per example and a column per class, ``labels`` the column numbers.
    """
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.5, 20, 121)
    rows = np.arange(len(labels))
    loss = [-np.log(softmax(logits / t)[rows, labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])
