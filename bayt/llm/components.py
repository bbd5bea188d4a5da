"""The links inside one block of rows."""

from __future__ import annotations

import numpy as np


def block_labels(linked: np.ndarray) -> np.ndarray:
    """For a square boolean link matrix, the smallest row that each row reaches."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.array([labels[row].min() for row in linked], dtype=np.int64) if len(linked) else labels
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new
