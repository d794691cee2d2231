"""Harmonic interpolation of scattered cells: each unknown value is the mean of its neighbors.

This solves Laplace's equation on the bounding box of a grid's cells. A box that fits in one task is
solved by `multigrid`, batched with many others. For a larger box, each tile is solved the same way
to get an initial guess, which `large_surfaces` then refines.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.bits import BLOCK_SIDE
from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY
from gridloom.operators import multigrid
from gridloom.operators.groups import MAX_WORK_PER_SLICE, map_groups, members
from gridloom.operators.joins import join_lookup, stripe_salt, union_all
from gridloom.operators.large_surfaces import refine_surface
from gridloom.operators.patches import Tile, Tiling, map_tiles
from gridloom.operators.tiles import replicate_to_tiles, per_tile
from gridloom.operators.windows import Columns, WindowStack, map_windows
from gridloom.sources.scratch import store

BBOX_COLUMNS = ("above", "before", "middle", "max_energy")
COLLECT_CELLS_EXPR = (
    "collect_list(struct(i, j, v)) FILTER (WHERE v IS NOT NULL) AS cells"
)
SURFACE_SCHEMA = "i BIGINT, j BIGINT, is_known BOOLEAN, value DOUBLE, residual DOUBLE"
SINGLE_TILE_SIDE = 1 << 31
# Larger values would overflow when squared.
MAX_VALUE = 1e100
# Safety factor: the solvers only estimate the error energy and may underestimate it by this much.
ESTIMATE_MARGIN = 100


def _compute_bounding_boxes(
    cells: DataFrame, by: Sequence[str], abs_tol: float, rel_tol: float
) -> DataFrame:
    """Compute each grid's bounding box, its offsets (`above`, `before`) and convergence threshold.

    The error energy is the sum of squared error differences between neighbors. The error is 0 at
    known cells, so its square is bounded by the energy times the box's effective resistance.
    """
    tolerance = abs_tol + rel_tol * (F.max("v") - F.min("v"))
    sides = [F.max(axis) - F.min(axis) + 1 for axis in "ij"]
    resistance = F.greatest(*sides) / F.least(*sides) + 2 * F.ln(F.least(*sides))
    return cells.groupBy(*by, *EXTENT_COLUMNS).agg(
        F.expr("min(i) - 1 AS above"),
        F.expr("min(j) - 1 AS before"),
        sides[0].alias("n_rows"),
        sides[1].alias("n_columns"),
        F.expr("(min(v) + max(v)) / 2 AS middle"),
        (tolerance**2 / resistance / ESTIMATE_MARGIN).alias("max_energy"),
    )


def _solve_windows(
    tiles: pa.RecordBatch, inside: np.ndarray, top: np.ndarray, left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate each window's `cells` independently; return the values and known-cell mask."""
    window_idx, (i, j, v) = members(tiles, "cells")
    cell_idx = (
        window_idx,
        i.to_numpy() - top[window_idx],
        j.to_numpy() - left[window_idx],
    )
    known = np.zeros_like(inside)
    values = inside * tiles["middle"].to_numpy()[:, None, None]
    known[cell_idx], values[cell_idx] = True, v.to_numpy()
    free = inside & ~known & known.any(axis=(1, 2), keepdims=True)
    solver = multigrid.Multigrid(multigrid.laplacian_stencil(inside, free))
    residual = free * multigrid.sum_neighbor_differences(values, inside)
    return values + solver.solve(residual, tiles["max_energy"].to_numpy()), known


def _build_surface_columns(
    values: np.ndarray, known: np.ndarray, inside: np.ndarray, owned: np.ndarray
) -> list[np.ndarray]:
    residuals = multigrid.sum_neighbor_differences(values, inside) / np.maximum(
        multigrid.count_inside_neighbors(inside), 1
    )
    return [known[owned], values[owned], np.where(known, 0, residuals)[owned]]


def _interpolate_single_tile_boxes(windows: WindowStack) -> Columns:
    inside = windows.inside
    surface = _solve_windows(windows.tiles, inside, windows.top, windows.left)
    return *windows.position(np.flatnonzero(inside)), *_build_surface_columns(
        *surface, inside, inside
    )


def _compute_initial_guess(tile: Tile) -> None:
    values, known = _solve_windows(
        tile.row, np.ones((1, *tile.shape), bool), *np.c_[tile.start + 1]
    )
    tile.keep(known=known)
    tile.share("guess", values * tile.own())


def _interpolate_tiled_boxes(
    cells: DataFrame,
    boxes: DataFrame,
    keys: Sequence[str],
    tiling: Tiling,
    max_side: int,
) -> DataFrame:
    def extract_surface(row: pa.RecordBatch) -> Columns:
        tile = Tile(row, tiling)
        values = tile.field("guess") + tile.field("correction")
        owned = tile.own()
        window_idx, *local_coords = np.nonzero(owned)
        columns = _build_surface_columns(
            values, tile.field("known") > 0, np.ones_like(owned), owned
        )
        return window_idx, *(local_coords + np.c_[tile.start + 1]), *columns

    all_tiles = replicate_to_tiles(
        boxes, tiling.side, 0, ("1", "height"), ("1", "width")
    )
    replicated = union_all(
        [replicate_to_tiles(cells, tiling.side, tiling.halo), all_tiles]
    )
    tiles = per_tile(replicated, keys, COLLECT_CELLS_EXPR).withColumn("level", F.lit(0))
    solved = refine_surface(
        map_tiles(tiles, keys, tiling, _compute_initial_guess),
        keys,
        tiling,
        tiling.top_level(max_side),
    )
    return map_groups(
        solved, keys, extract_surface, SURFACE_SCHEMA, work=str(MAX_WORK_PER_SLICE)
    )


def interpolate_surface(
    cells: DataFrame,
    by: Sequence[str] = GRID_KEY,
    abs_tol: float = 1e-3,
    rel_tol: float = 1e-6,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Interpolate a `value` at every position in the bounding box of each grid's cells.

    Input cells are flagged `is_known` and keep their `v`. Elsewhere the error is at most `abs_tol`
    plus `rel_tol` times the grid's value range, and `residual` is the mean of the neighbors within
    the box minus the value. Cells without a finite value are ignored.
    """
    if not (abs_tol > 0 and rel_tol >= 0):
        raise ValueError(
            "the absolute tolerance must be positive, the relative one not negative"
        )
    cells = cells.selectExpr(*by, *EXTENT_COLUMNS, "i", "j", "double(v) AS v")
    cells = cells.filter(F.abs("v") < MAX_VALUE)
    area = F.expr(
        f"greatest(n_rows, {BLOCK_SIDE}L) * greatest(n_columns, {BLOCK_SIDE}L)"
    )
    boxes = store(
        _compute_bounding_boxes(cells, by, abs_tol, rel_tol).withColumn(
            "is_large", area > tiling.side**2
        ),
        "boxes",
        longest=F.expr("max(if(is_large, greatest(n_rows, n_columns), 0))"),
    )
    keys = [*by, *BBOX_COLUMNS, *EXTENT_COLUMNS]
    box_exprs = [*by, *BBOX_COLUMNS, "n_rows AS height", "n_columns AS width"]
    box_cells = join_lookup(cells, boxes.rows, by, EXTENT_COLUMNS, stripe_salt())
    box_cells = box_cells.selectExpr(
        *box_exprs, "is_large", "i - above AS i", "j - before AS j", "v"
    )
    small_box_cells = box_cells.filter("NOT is_large").selectExpr(
        "*", "0 AS tile_i", "0 AS tile_j"
    )
    surfaces = map_windows(
        per_tile(small_box_cells, keys, COLLECT_CELLS_EXPR),
        keys,
        _interpolate_single_tile_boxes,
        SURFACE_SCHEMA,
        SINGLE_TILE_SIDE,
        0,
    )
    if max_side := boxes.measures["longest"]:
        large_box_inputs = box_cells.filter("is_large"), boxes.rows.filter(
            "is_large"
        ).selectExpr(*box_exprs)
        surfaces = surfaces.union(
            _interpolate_tiled_boxes(*large_box_inputs, keys, tiling, max_side)
        )
    return surfaces.selectExpr(
        *by, "i + above AS i", "j + before AS j", "is_known", "value", "residual"
    )


def summarize_residuals(surfaces: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Return each surface's known and filled position counts and maximum absolute `residual`."""
    return surfaces.groupBy(*by).agg(
        F.expr("count_if(is_known) AS n_known"),
        F.expr("count_if(NOT is_known) AS n_filled"),
        F.expr("max(abs(residual)) AS max_residual"),
    )
