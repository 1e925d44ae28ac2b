"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

The FEAST method projects a few random vectors onto all eigenvectors whose
eigenvalues lie in an interval: it integrates the resolvent along a circle
around the interval, which costs one complex solve per point. A small
eigenproblem inside the projected space (Rayleigh-Ritz) then gives the pairs,
and the step is repeated until they don't change.

How many eigenvalues lie above a number is known beforehand from the signs of
a factorisation (Sylvester's law of inertia). That places the interval, and
shows at the end that none was missed.
"""

from __future__ import annotations

import numpy as np

POINTS = 16
# Eigenvalues closer than this share of the largest are taken together.
RESOLUTION = 1e-6
MAX_ITERATIONS = 100


def count_positive(a: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are positive, by pivots of one or two rows (Bunch and Parlett)."""
    a, positive = np.array(a, dtype=float), 0
    while len(a):
        size = np.abs(a)
        diagonal = np.diagonal(size).copy()
        np.fill_diagonal(size, 0)
        i, (r, s) = int(diagonal.argmax()), np.unravel_index(size.argmax(), size.shape)
        if diagonal[i] == 0 and size[r, s] == 0:
            break
        # A pair that outweighs the diagonal has one positive and one negative eigenvalue.
        pivot = [i] if diagonal[i] >= 0.64 * size[r, s] else [r, s]
        positive += int(a[i, i] > 0) if len(pivot) == 1 else 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return positive


def _last_with(a: np.ndarray, count: int, low: float, high: float) -> tuple[float, float]:
    """Bounds on the number up to which at least `count` eigenvalues lie above."""
    end = RESOLUTION * high / 4
    while high - low > end:
        middle = (low + high) / 2
        if count_positive(a - middle * np.eye(len(a))) >= count:
            low = middle
        else:
            high = middle
    return low, high


def largest_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `k` positive eigenvalues of a positive semidefinite matrix, falling, and their unit vectors as columns.

    Fewer are returned if the matrix has a lower rank.
    """
    d = len(a)
    bound = 1.01 * np.abs(a).sum(axis=1).max(initial=0)
    zero = bound * d * np.finfo(float).eps * 4
    above = lambda x: count_positive(a - x * np.eye(d))
    k = min(k, above(zero)) if bound > 0 else 0
    if not k:
        return np.zeros(0), np.zeros((d, 0))
    _, high = _last_with(a, 1, zero, bound)
    low, _ = _last_with(a, k, zero, high)
    inside = above(low)
    # The contour crosses the gap below the last eigenvalue wanted.
    if inside < d and above(zero) > inside:
        low = (low + _last_with(a, inside + 1, zero, low)[1]) / 2
    else:
        low = (low + zero) / 2
    high += high - low if high - low < RESOLUTION * high else (high - low) / 16
    inside = above(low)

    centre, radius = (low + high) / 2, (high - low) / 2
    x, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - x))
    vectors = np.random.default_rng(0).standard_normal((d, min(d, 2 * inside + 8)))
    before = np.inf
    for _ in range(MAX_ITERATIONS):
        projected = sum(
            w / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(d) - a, vectors)).real for turn, w in zip(turns, weights)
        )
        basis, _ = np.linalg.qr(projected)
        values, small = np.linalg.eigh(basis.T @ a @ basis)
        vectors = basis @ small
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.abs(a @ vectors[:, found] - vectors[:, found] * values[found]).max(initial=0)
        # As exact as the arithmetic allows: the last step brought nothing more.
        if len(found) == inside and error <= 1e-12 * high and error >= before / 2:
            return values[found[:k]], vectors[:, found[:k]]
        before = error
    raise ArithmeticError(f"{len(found)} of {inside} eigenvalues found between {low} and {high}")
