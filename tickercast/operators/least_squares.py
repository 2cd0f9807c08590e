"""Least squares from triangular factors that can be merged.

The factor of some rows is the triangle R of a QR decomposition of [1, features, target]. It answers every question
about the sum of squared errors that the rows answer, in a fixed number of values. Factors of separate rows stack up
to a matrix whose own factor is that of all rows together, so partitions reduce their rows independently. Unlike sums
of products, a factor does not square the differences between features, so features that nearly coincide keep theirs.
"""

from __future__ import annotations

import numpy as np

# Directions whose spread is below this share of the widest one are rounding noise of features that coincide.
RANK_RTOL = 1e-13


def factor(rows: np.ndarray) -> np.ndarray:
    """The square triangle R of rows [1, features, target], or of stacked factors."""
    triangle = np.linalg.qr(rows, mode="r")
    out = np.zeros((rows.shape[1], rows.shape[1]))
    out[:len(triangle)] = triangle
    return out


def solve(factors: np.ndarray, n_rows: np.ndarray, scales: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients, feature means and target means of many fits at once.

    ``factors`` has one factor of at least one row each. The coefficients apply to features divided by ``scales``, less
    their means. If several solutions are best, they are the one of least norm.
    """
    # The first row of R holds the means; what is left below it is the factor of the centred columns.
    means = factors[:, 0, 1:] / factors[:, :1, 0]
    centred, target = factors[:, 1:, 1:-1], factors[:, 1:, -1]
    if scales is not None:
        centred = centred / scales[:, None, :]
    u, spread, vt = np.linalg.svd(centred, full_matrices=False)
    # Centred rows span one direction less than there are rows.
    real = (spread > RANK_RTOL * spread[:, :1]) & (np.arange(spread.shape[1]) < n_rows[:, None] - 1)
    along = np.einsum("nij,ni->nj", u, target) * np.divide(1, spread, out=np.zeros_like(spread), where=real)
    return np.einsum("nij,ni->nj", vt, along), means[:, :-1], means[:, -1]
