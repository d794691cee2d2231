"""Multigrid solver for smooth-surface equations on window stacks held by a single task.

A *stencil* is a symmetric matrix over a stack's positions, stored as nine stacks: each position's
coefficients for the offsets in `WINDOW_OFFSETS`. Positions that are not unknowns have all-zero
coefficients.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np

from gridloom.functions.coordinates import NEIGHBOR_OFFSETS, WINDOW_OFFSETS
from gridloom.operators.stacks import shift

CENTER_INDEX = WINDOW_OFFSETS.index((0, 0))
# Relaxation converges for any weight below 2, and smooths best near this value.
RELAXATION_WEIGHT = 1.7


def count_inside_neighbors(inside: np.ndarray) -> np.ndarray:
    """Count each position's neighbors within the `inside` mask."""
    return sum(shift(inside, *offset).astype(np.int8) for offset in NEIGHBOR_OFFSETS)


def sum_neighbor_differences(values: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Sum (neighbor - center) over each position's neighbors within the `inside` mask."""
    return sum(
        (shift(values, *offset) - values) * shift(inside, *offset)
        for offset in NEIGHBOR_OFFSETS
    )


def laplacian_stencil(inside: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Build the Laplacian stencil: the negated Jacobian of `sum_neighbor_differences` on `free` positions."""
    stencil = (
        np.array([free & shift(free, *offset) for offset in WINDOW_OFFSETS]) * -1.0
    )
    stencil[CENTER_INDEX] = free * count_inside_neighbors(inside)
    return stencil


def apply_stencil(stencil: np.ndarray, stack: np.ndarray) -> np.ndarray:
    """Compute the matrix-vector product of `stencil` and `stack`."""
    padded, (_, height, width) = np.pad(stack, ((0, 0), (1, 1), (1, 1))), stack.shape
    total = np.zeros(stencil.shape[1:])
    term = np.empty(stencil.shape[1:])
    for layer, (di, dj) in zip(stencil, WINDOW_OFFSETS):
        total += np.multiply(
            layer, padded[:, 1 + di :, 1 + dj :][:, :height, :width], out=term
        )
    return total


def interpolate(coarse: np.ndarray, shape: Sequence[int], factor: int) -> np.ndarray:
    """Interpolate bilinearly between nodes spaced `factor` apart; values are constant past the last node."""
    for size in shape:
        deltas = np.diff(coarse, axis=1, append=coarse[:, -1:])
        fine = np.empty((len(coarse), coarse.shape[1] * factor, coarse.shape[2]))
        for offset in range(factor):
            fine[:, offset::factor] = coarse + deltas * (offset / factor)
        coarse = fine[:, :size].swapaxes(1, 2)
    return np.ascontiguousarray(coarse)


def restrict(fine: np.ndarray, shape: Sequence[int], factor: int) -> np.ndarray:
    """Distribute each fine value over the surrounding coarse nodes (the transpose of `interpolate`)."""
    for size in shape:
        coarse = np.zeros((len(fine), size + 1, fine.shape[2]))
        for offset in range(factor):
            strided = fine[:, offset::factor]
            coarse[:, : strided.shape[1]] += strided * (1 - offset / factor)
            coarse[:, 1 : strided.shape[1] + 1] += strided * (offset / factor)
        coarse[:, -2] += coarse[:, -1]
        fine = coarse[:, :-1].swapaxes(1, 2)
    return np.ascontiguousarray(fine)


def coarsen(stencil: np.ndarray, shape: Sequence[int], factor: int) -> np.ndarray:
    """Build the coarse stencil as the Galerkin product: interpolate, apply `stencil`, then restrict.

    Nodes three apart share no neighbor, so nine probe vectors recover all coefficients.
    """
    coarse = np.zeros((*stencil.shape[:2], *shape))
    for row, column in product(range(min(3, shape[0])), range(min(3, shape[1]))):
        probe = np.zeros((1, *shape))
        probe[:, row::3, column::3] = 1
        fine = apply_stencil(stencil, interpolate(probe, stencil.shape[2:], factor))
        response = restrict(fine, shape, factor)
        for layer, (di, dj) in zip(coarse, WINDOW_OFFSETS):
            probe_neighbors = np.s_[:, (row - di) % 3 :: 3, (column - dj) % 3 :: 3]
            layer[probe_neighbors] = response[probe_neighbors]
    return coarse


class Multigrid:
    """A hierarchy of successively coarser stencils, down to one node per window."""

    def __init__(self, stencil: np.ndarray) -> None:
        self.stencil = stencil
        self.shape = stencil.shape[2:]
        self.free = stencil[CENTER_INDEX] > 0
        smoother_diagonal = np.maximum(
            stencil[CENTER_INDEX], np.abs(stencil).sum(axis=0) / RELAXATION_WEIGHT
        )
        self.step = np.divide(
            1, smoother_diagonal, np.zeros_like(smoother_diagonal), where=self.free
        )
        coarse_shape = [(size + 1) // 2 for size in self.shape]
        self.coarser = (
            Multigrid(coarsen(stencil, coarse_shape, 2))
            if max(self.shape) > 1
            else None
        )

    def _cycle(self, residual: np.ndarray) -> np.ndarray:
        correction = self.step * residual
        if self.coarser:
            coarse_residual = restrict(
                residual - apply_stencil(self.stencil, correction),
                self.coarser.shape,
                2,
            )
            correction += self.free * interpolate(
                self.coarser._cycle(coarse_residual), self.shape, 2
            )
            correction += self.step * (
                residual - apply_stencil(self.stencil, correction)
            )
        return correction

    def approximate(self, residual: np.ndarray, cycles: int = 1) -> np.ndarray:
        """Approximate the solution with `cycles` V-cycles. The map is linear, symmetric and positive."""
        correction = self._cycle(residual)
        for _ in range(cycles - 1):
            correction += self._cycle(
                residual - apply_stencil(self.stencil, correction)
            )
        return correction

    def solve(self, residual: np.ndarray, max_energy: np.ndarray) -> np.ndarray:
        """Run conjugate gradients until each window's estimated error energy is at most `max_energy`."""
        solution, direction = np.zeros((2, *residual.shape))

        def masked_reciprocal(values: np.ndarray) -> np.ndarray:
            return np.divide(1, values, np.zeros_like(values), where=is_unconverged)[
                :, None, None
            ]

        while True:
            correction = self.approximate(residual)
            energy = np.einsum("wij,wij->w", residual, correction)
            if not (is_unconverged := energy > max_energy).any():
                return solution
            # Directions are stored divided by their energy, so no scalar carries over between iterations.
            direction += correction * masked_reciprocal(energy)
            matvec = apply_stencil(self.stencil, direction)
            step_size = masked_reciprocal(np.einsum("wij,wij->w", direction, matvec))
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
