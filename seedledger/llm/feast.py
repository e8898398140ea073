"""Leading eigenvalues and eigenvectors of a symmetric matrix by contour integration.

The matrix has one row per dimension, so it fits one process whatever the number of
vectors behind it.
"""

from __future__ import annotations

import numpy as np

# Points of the half circle at which shifted systems are solved; the other half is their mirror image.
NODES = 16
MAX_ROUNDS = 60


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a similar tridiagonal matrix (Householder)."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[i + 1:] -= 2 * np.outer(v, v @ a[i + 1:])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1) ** 2


class Inertia:
    """Counts eigenvalues above a shift by the signs of the pivots of the shifted matrix."""

    def __init__(self, matrix: np.ndarray):
        self.diagonal, self.squares = _tridiagonal(matrix)
        self.bound = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-12)

    def above(self, shift: float) -> int:
        least, pivot, count = np.finfo(float).tiny, 1.0, 0
        for d, square in zip(self.diagonal, np.r_[0.0, self.squares]):
            pivot = d - shift - square / pivot
            if abs(pivot) < least:
                pivot = -least
            count += pivot > 0
        return count

    def largest(self, k: int) -> float:
        """The ``k``-th largest eigenvalue, by bisection."""
        low, high = -self.bound, self.bound
        while low < (middle := (low + high) / 2) < high and high - low > 1e-15 * self.bound:
            low, high = (middle, high) if self.above(middle) >= k else (low, middle)
        return low


def in_interval(matrix: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``expected`` eigenpairs between ``low`` and ``high``, largest first.

    A random block is projected onto their eigenvectors by integrating the resolvent
    around the interval, and Rayleigh-Ritz extracts the pairs; this repeats until the
    number of exact pairs inside is the expected one.
    """
    size = len(matrix)
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * expected + 8)))
    centre, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(NODES)
    offsets = radius * np.exp(0.5j * np.pi * (places + 1))
    exact = 10 * np.sqrt(size) * np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    for _ in range(MAX_ROUNDS):
        projected = sum(w / 2 * (step * np.linalg.solve((centre + step) * np.eye(size) - matrix, basis)).real
                        for step, w in zip(offsets, weights))
        q = np.linalg.qr(projected)[0]
        values, turns = np.linalg.eigh(q.T @ matrix @ q)
        basis = q @ turns
        good = ((low < values) & (values < high)
                & (np.linalg.norm(matrix @ basis - basis * values, axis=0) <= exact))
        if good.sum() == expected:
            return values[good][::-1], basis[:, good][:, ::-1]
    raise ArithmeticError(f"found {good.sum()} of {expected} eigenvalues between {low} and {high}")


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest positive eigenvalues and their unit eigenvectors (columns).

    Eigenvalues that are zero up to rounding are left out.
    """
    inertia = Inertia(matrix)
    k = min(k, inertia.above(len(matrix) * np.finfo(float).eps * inertia.bound))
    if not k:
        return np.zeros(0), np.zeros((len(matrix), 0))
    least = inertia.largest(k)
    within = inertia.above(least - 1e-13 * inertia.bound)  # more than k if the last ones are equal
    after = inertia.largest(within + 1) if within < len(matrix) else -inertia.bound
    values, vectors = in_interval(matrix, (least + after) / 2, inertia.largest(1) + (least - after) / 2, within)
    return values[:k], vectors[:, :k]
