"""Distributed conjugate gradient solver for smooth surfaces that are too large for one task.

The preconditioner is multilevel additive Schwarz. Each tile solves for the residual in its own
overlapping window, as do the tiles of successively coarser levels, up to one that spans the grid.
The iteration count is therefore nearly independent of the size of the grid and of its gaps. Each
iteration shuffles the tiles once; its two per-grid sums are joined back, never collected to the
driver.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators import multigrid
from gridloom.operators.joins import hash_salt, join_lookup, union_all
from gridloom.operators.patches import Tile, Tiling, group_patches_by_tile, map_tiles
from gridloom.sources.scratch import ScratchScope, Stored, discard, materialize, store

LOCAL_CYCLES, MAX_ITERATIONS = 3, 200
# The surface is the initial `guess` plus `correction`, stored apart so small corrections stay precise.
STATE = ("known", "guess", "correction", "residual", "direction")


def _free_mask(tile: Tile) -> np.ndarray:
    return tile.field("known") == 0


def _compute_residual(tile: Tile, values: np.ndarray) -> np.ndarray:
    return _free_mask(tile) * multigrid.sum_neighbor_differences(
        values, np.ones(values.shape, bool)
    )


def _build_stencil(tile: Tile) -> np.ndarray:
    if tile.level:
        return tile.field("stencil", layers=9)[:, None]
    free = _free_mask(tile) & (tile.taper() > 0)
    return multigrid.laplacian_stencil(np.ones_like(free), free)


def _is_top_level(tile: Tile) -> bool:
    return tile.extent.max() <= tile.tiling.side


def _initialize_tile(tile: Tile) -> None:
    guess = tile.field("guess")
    tile.keep(
        known=tile.field("known"), guess=guess, residual=_compute_residual(tile, guess)
    )


def _coarsen_stencil(tile: Tile) -> None:
    """Emit this tile's contribution to the stencil of the next coarser level."""
    if not _is_top_level(tile):
        coarse_shape = tile.tiling.coarser(tile.shape)
        stencil = multigrid.coarsen(
            _build_stencil(tile) * tile.own(), coarse_shape, tile.tiling.factor
        )
        tile.share("stencil", stencil, upward=True)


def _precondition(tile: Tile, residual: np.ndarray | None = None) -> float:
    """Emit the local correction and the restricted residual, and return the correction's energy."""
    residual = tile.field("residual") if residual is None else residual
    taper = tile.taper()
    correction = taper * multigrid.Multigrid(_build_stencil(tile)).approximate(
        taper * residual, LOCAL_CYCLES
    )
    tile.share("change", correction)
    if not _is_top_level(tile):
        coarse_shape = tile.tiling.coarser(tile.shape)
        coarse_residual = multigrid.restrict(
            residual * tile.own(), coarse_shape, tile.tiling.factor
        )
        tile.share("residual", coarse_residual, upward=True)
    return np.vdot(residual, correction)


def _total_correction(tile: Tile) -> np.ndarray:
    """Sum the local corrections from all tiles at this level and coarser levels."""
    coarse_correction = tile.field("from_above", tile.tiling.coarser(tile.shape))
    return tile.field("change") + multigrid.interpolate(
        coarse_correction, tile.shape, tile.tiling.factor
    )


def _propagate_correction(tile: Tile) -> None:
    tile.hand_down("from_above", _total_correction(tile))


def _step_along_direction(tile: Tile) -> float:
    """Step along the search direction, whose curvature is `total`, and precondition the residual."""
    state = {name: tile.field(name) for name in STATE}
    step = state["direction"] / tile.number("total")
    state["correction"] += step
    state["residual"] += _compute_residual(tile, step)
    tile.keep(**state)
    return _precondition(tile, state["residual"])


def _update_direction(tile: Tile) -> float:
    """Update the search direction using the `total` energy, and return its curvature on the tile."""
    state = {name: tile.field(name) for name in STATE}
    state["direction"] += (
        _free_mask(tile) * _total_correction(tile) / tile.number("total")
    )
    tile.keep(**state)
    return -np.vdot(
        state["direction"] * tile.own(), _compute_residual(tile, state["direction"])
    )


def refine_surface(
    guesses: DataFrame, keys: Sequence[str], tiling: Tiling, top_level: int
) -> DataFrame:
    """Solve for the `correction` to a patch table of `guess` and `known`.

    Returns one row per tile with all three fields. `keys` identify each grid and must include its
    extent and `max_energy`. A grid stops iterating as soon as the estimated energy of its error is
    at most `max_energy`.
    """
    run_step = partial(map_tiles, keys=keys, tiling=tiling)
    spark = guesses.sparkSession
    levels = range(1, top_level + 1)

    def compute_totals(*tables: DataFrame) -> Stored:
        sums = union_all(tables).groupBy(*keys).agg(F.sum("amount").alias("total"))
        return store(sums, "totals", n_open=F.expr("count_if(total > max_energy)"))

    def with_total(tiles: DataFrame, sums: DataFrame) -> DataFrame:
        return join_lookup(tiles, sums, keys, (), hash_salt("tile_i, tile_j"))

    state = store(
        run_step(group_patches_by_tile(keys, 0, guesses), step=_initialize_tile),
        "surface-state",
    )
    stencils, tiles = {}, state.rows
    for level in levels:
        stencils[level] = materialize(
            run_step(tiles, step=_coarsen_stencil), "stencils"
        )
        tiles = group_patches_by_tile(keys, level, stencils[level])
    tiles, converged = state.rows.withColumn("total", F.lit(1.0)), []
    for _ in range(MAX_ITERATIONS):
        with ScratchScope(spark) as scope:
            level_patches = [
                materialize(run_step(tiles, step=_step_along_direction), "advanced")
            ]
            discard(state)
            for level in levels:
                coarse_tiles = group_patches_by_tile(
                    keys, level, level_patches[-1], stencils[level]
                )
                level_patches.append(
                    materialize(
                        run_step(coarse_tiles, step=_precondition), "preconditioned"
                    )
                )
            energies = compute_totals(*level_patches)
            if energies.measures["n_open"] < energies.n_rows:
                states = with_total(
                    level_patches[0].filter("amount IS NOT NULL"), energies.rows
                )
                converged.append(
                    scope.keep(store(states.filter("total <= max_energy"), "done"))
                )
            if not energies.measures["n_open"]:
                return union_all(table.rows for table in converged)
            corrections = []
            for level in reversed(levels):
                corrections = [
                    run_step(
                        group_patches_by_tile(
                            keys, level, level_patches[level], *corrections
                        ),
                        step=_propagate_correction,
                    )
                ]
            tiles = with_total(
                group_patches_by_tile(keys, 0, level_patches[0], *corrections),
                energies.rows,
            )
            updated = run_step(
                tiles.filter("total > max_energy"), step=_update_direction
            )
            state = scope.keep(store(updated, "surface-state"))
            tiles = with_total(state.rows, scope.keep(compute_totals(state.rows)).rows)
    raise ArithmeticError(
        "double precision does not reach the tolerance; choose a wider one"
    )
