"""Eigenvectors of a scatter matrix by pivoted Cholesky and one-sided Jacobi rotations (Veselić and Hari, 1989).

The matrix has one row and column per dimension, regardless of the number of input vectors. Whitening divides by the
small eigenvalues, and rotating the triangular factor computes them to full relative accuracy even if the dimensions
differ in scale.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(np.float64).eps
MAX_SWEEPS = 60

# A residual is treated as rounding error below this many machine epsilons per dimension, relative to its original
# diagonal entry.
_NOISE_ROUNDINGS = 64


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Signs are normalized so that the largest-magnitude entry of each eigenvector is positive.
    """
    factor, pivots = pivoted_cholesky(scatter)
    rotated = orthogonalize_columns(factor)[np.argsort(pivots)]
    norms = np.linalg.norm(rotated, axis=0)
    signs = np.array([np.sign(column[np.abs(column).argmax()]) for column in rotated.T])
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (rotated * signs / norms)[:, order]


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower triangular `factor` and `pivots` such that `factor @ factor.T == scatter[pivots][:, pivots]`.

    Each step pivots on the largest residual diagonal entry. The factor's column count equals the rank of the matrix.
    """
    size = len(scatter)
    factor = np.zeros((size, size))
    residual = scatter.diagonal().copy()
    selected = []
    tolerance = _NOISE_ROUNDINGS * size * EPSILON * np.abs(residual)
    while (is_candidate := residual > tolerance).any():
        step = len(selected)
        pivot = int(np.where(is_candidate, residual, 0).argmax())
        column = (
            scatter[:, pivot] - factor[:, :step] @ factor[pivot, :step]
        ) / np.sqrt(residual[pivot])
        column[selected] = 0
        factor[:, step] = column
        residual -= column**2
        residual[pivot] = 0
        selected.append(pivot)
    pivots = np.array([*selected, *sorted(set(range(size)) - set(selected))], int)
    return factor[pivots, : len(selected)], pivots


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations to column pairs until all columns are orthogonal, preserving `factor @ factor.T`."""
    columns = factor.T.copy()
    tolerance = EPSILON * max(np.sqrt(len(factor)), 4)
    for _ in range(MAX_SWEEPS):
        num_rotations = sum(
            _rotate(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        )
        if not num_rotations:
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {MAX_SWEEPS} sweeps")


def _rotate(
    columns: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    tolerance: float,
) -> int:
    """Orthogonalize disjoint column pairs in place and return the number of pairs rotated."""
    left = columns[left_indices]
    right = columns[right_indices]
    left_sq_norm = (left**2).sum(axis=1)
    right_sq_norm = (right**2).sum(axis=1)
    dot = (left * right).sum(axis=1)
    needs_rotation = np.abs(dot) > tolerance * np.sqrt(left_sq_norm) * np.sqrt(
        right_sq_norm
    )
    cotangent = (right_sq_norm - left_sq_norm)[needs_rotation, None] / (
        2 * dot[needs_rotation, None]
    )
    tangent = np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    cosine = 1 / np.hypot(1, tangent)
    columns[left_indices[needs_rotation]] = cosine * (
        left[needs_rotation] - tangent * right[needs_rotation]
    )
    columns[right_indices[needs_rotation]] = cosine * (
        right[needs_rotation] + tangent * left[needs_rotation]
    )
    return int(needs_rotation.sum())


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of indices in `range(num_columns)`, in rounds of disjoint pairs."""
    indices = np.arange(num_columns + num_columns % 2)
    for _ in range(len(indices) - 1):
        left = indices[: len(indices) // 2]
        right = indices[::-1][: len(indices) // 2]
        in_bounds = np.maximum(left, right) < num_columns
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)
