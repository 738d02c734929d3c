"""Eigendecomposition of a covariance matrix by pivoted Cholesky and one-sided Jacobi rotations.

With V = L L', rotating the columns of L preserves the product. Once the columns are orthogonal,
their squared norms are V's eigenvalues and their directions its eigenvectors. Working on the factor
gives small eigenvalues high relative accuracy, which matters when callers divide by them.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_SWEEPS = 60


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Ties keep the pivot order. Each eigenvector's largest-magnitude entry is made positive.
    """
    rotated = orthogonalize_columns(pivoted_cholesky(covariance))
    eigenvalues = np.einsum("ij,ij->j", rotated, rotated)
    largest_entries = rotated[
        np.abs(rotated).argmax(axis=0), np.arange(len(eigenvalues))
    ]
    order = np.argsort(-eigenvalues, kind="stable")
    return (
        eigenvalues[order],
        (rotated * np.sign(largest_entries) / np.sqrt(eigenvalues))[:, order],
    )


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """Return L with L L' = covariance, as many columns as its rank, and triangular in pivot order.

    Each step pivots on the dimension with the largest residual variance. A dimension whose residual
    is only rounding error relative to its own variance is linearly dependent on the earlier pivots,
    and is never selected.
    """
    size = len(covariance)
    factor = np.zeros((size, size))
    residual = covariance.diagonal().copy()
    tolerance = 16 * size * _EPSILON * residual
    unpivoted = np.ones(size, bool)
    for rank in range(size):
        candidates = np.where(unpivoted & (residual > tolerance), residual, 0.0)
        pivot = candidates.argmax()
        if not candidates[pivot]:
            return factor[:, :rank]
        column = covariance[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[unpivoted, rank] = column[unpivoted] / np.sqrt(residual[pivot])
        residual -= factor[:, rank] ** 2
        unpivoted[pivot] = False
    return factor


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Return a copy of the factor with its columns orthogonalized by sweeps of Jacobi rotations."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * _EPSILON
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _rotate_pairs(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(f"the rotations did not settle in {_MAX_SWEEPS} sweeps")


def _rotate_pairs(
    columns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, tolerance: float
) -> int:
    """Orthogonalize disjoint column pairs in place and return the number of pairs rotated."""
    a, b = columns[left_idx], columns[right_idx]
    aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
    needs_rotation = np.abs(ab) > tolerance * np.sqrt(aa * bb)
    cotangent = ((bb - aa)[needs_rotation] / (2 * ab[needs_rotation]))[:, None]
    tangent = np.copysign(1.0, cotangent) / (
        np.abs(cotangent) + np.hypot(1.0, cotangent)
    )
    cosine = 1 / np.hypot(1.0, tangent)
    columns[left_idx[needs_rotation]] = cosine * (
        a[needs_rotation] - tangent * b[needs_rotation]
    )
    columns[right_idx[needs_rotation]] = cosine * (
        tangent * a[needs_rotation] + b[needs_rotation]
    )
    return int(needs_rotation.sum())


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every index pair once, in rounds of disjoint pairs.

    If ``num_columns`` is odd, one index is left unpaired in each round.
    """
    indices = np.arange(num_columns + num_columns % 2)
    for _ in range(len(indices) - 1):
        left_idx = indices[: len(indices) // 2]
        right_idx = indices[: len(indices) // 2 - 1 : -1]
        in_range = np.maximum(left_idx, right_idx) < num_columns
        yield left_idx[in_range], right_idx[in_range]
        indices[1:] = np.roll(indices[1:], 1)
