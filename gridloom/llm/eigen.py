"""The leading eigenpairs of a symmetric matrix (Golub and Van Loan, Matrix Computations, ch. 8)."""

from math import copysign
from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(float).eps)
# Eigenvalues closer than this fraction of the matrix norm form a cluster: rounding error would
# cause a noticeable loss of orthogonality between their eigenvectors.
CLUSTER_GAP = 1e-3
BISECTIONS, INVERSE_ITERATIONS = 100, 5


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its `diagonal` and off-diagonal (`beside`)."""

    diagonal: np.ndarray
    beside: np.ndarray

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift, using the negative pivots of its Sturm sequence."""
        counts = np.zeros(len(shifts), np.int64)
        pivots = np.ones(len(shifts))
        for diag_entry, off_diag_squared in zip(
            self.diagonal, np.append(0, self.beside**2)
        ):
            pivots = diag_entry - shifts - off_diag_squared / pivots
            pivots[np.abs(pivots) < EPSILON**4] = -(EPSILON**4)
            counts += pivots < 0
        return counts

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve (matrix - shift * I) x = rhs with partial pivoting, even if nearly singular."""
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        # Each row holds its diagonal entry, two superdiagonal entries and its right-hand side.
        row, upper = (diagonal[0], off_diagonal[0], 0.0, rhs[0]), []
        for next_row in [
            *zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:]),
            (0.0, 0.0, 0.0, 0.0),
        ]:
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            pivot = copysign(max(abs(row[0]), EPSILON), row[0])
            upper.append((pivot, *row[1:]))
            first, second, row_rhs = (
                b - next_row[0] / pivot * a for a, b in zip(row[1:], next_row[1:])
            )
            row = (first, second, 0.0, row_rhs)
        solution = [0.0, 0.0]
        for pivot, first, second, row_rhs in reversed(upper):
            solution.append(
                (row_rhs - first * solution[-1] - second * solution[-2]) / pivot
            )
        return np.array(solution[:1:-1])


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the Householder vectors used in the reduction."""
    matrix, reflectors = matrix.copy(), []
    for column in range(len(matrix) - 2):
        reflector = matrix[column + 1 :, column].copy()
        submatrix = matrix[column + 1 :, column + 1 :]
        if (norm := np.linalg.norm(reflector)) < EPSILON**2:
            continue
        matrix[column + 1, column] = -copysign(norm, reflector[0])
        reflector[0] -= matrix[column + 1, column]
        reflector /= np.linalg.norm(reflector)
        update = 2 * submatrix.dot(reflector)
        update -= reflector.dot(update) * reflector
        submatrix -= np.stack([reflector, update], axis=1) @ np.stack(
            [update, reflector]
        )
        reflectors.append(reflector)
    return Tridiagonal(matrix.diagonal().copy(), matrix.diagonal(-1).copy()), reflectors


def _bisect_eigenvalues(matrix: Tridiagonal, k: int) -> np.ndarray:
    """Return the `k` largest eigenvalues in descending order. The matrix norm must be at most 1."""
    n_smaller = len(matrix.diagonal) - 1 - np.arange(k)
    low, high = np.full(k, -2.0), np.full(k, 2.0)
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        is_above = matrix.count_below(middle) > n_smaller
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return (low + high) / 2


def _inverse_iteration(matrix: Tridiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    """Return unit eigenvectors as rows, each orthogonalized against earlier ones in its cluster."""
    eigenvectors = np.random.default_rng(0).standard_normal(
        (len(eigenvalues), len(matrix.diagonal))
    )
    cluster_start = 0
    for i, (eigenvalue, vector) in enumerate(zip(eigenvalues, eigenvectors)):
        if i and eigenvalues[i - 1] - eigenvalue > CLUSTER_GAP:
            cluster_start = i
        cluster = eigenvectors[cluster_start:i]
        for _ in range(INVERSE_ITERATIONS):
            # Perturb the shift so all directions of a repeated eigenvalue grow at about the same rate.
            vector[:] = matrix.solve(eigenvalue + 8 * EPSILON, vector)
            for _ in range(2):
                vector -= cluster.dot(vector).dot(cluster)
                vector /= np.linalg.norm(vector)
    return eigenvectors


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` largest eigenvalues, descending, and their orthonormal eigenvectors as rows.

    Signs are normalized so that each eigenvector's largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).sum(axis=1).max() or 1.0
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = _bisect_eigenvalues(tridiagonal, min(k, len(matrix)))
    eigenvectors = _inverse_iteration(tridiagonal, eigenvalues)
    for reflector in reversed(reflectors):
        trailing_cols = eigenvectors[:, -len(reflector) :]
        trailing_cols -= 2 * np.outer(trailing_cols.dot(reflector), reflector)
    largest_entries = np.take_along_axis(
        eigenvectors, np.abs(eigenvectors).argmax(axis=1)[:, None], axis=1
    )
    return eigenvalues * scale, eigenvectors * np.sign(largest_entries)
