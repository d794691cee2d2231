"""Exact nearest-cell matching at any distance."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.operators.blocks import (
    grid_columns,
    join_per_grid,
    overlay,
    unpack_blocks,
)
from gridloom.operators.boxes import FANOUT_BITS, PARENT_COLUMNS, build_box_levels
from gridloom.operators.joins import null_safe_join, join_skewed, union_all
from gridloom.operators.tiles import TILE_SIDE
from gridloom.operators.windows import Columns, WindowStack, map_block_windows
from gridloom.sources.scratch import materialize, materialize_and_check

DISTANCE_SENTINEL = 1 << 16
UNBOUNDED_DISTANCE = (1 << 63) - 1
BOX_AS_PARENT_EXPRS = ("box_i AS parent_i", "box_j AS parent_j")


def _dist_sq_expr(row_delta: str, column_delta: str) -> str:
    return f"({row_delta}) * ({row_delta}) + ({column_delta}) * ({column_delta})"


DIST_SQ_EXPR = _dist_sq_expr("i - near_i", "j - near_j")
# Lower bound (MINDIST): no cell in a bounding box is nearer than the box itself.
# Upper bound (MINMAXDIST): the box is tight, so each side contains a cell, which is no farther
# than that side's far end (Roussopoulos et al., 1995).
DIST_SQ_LOWER_BOUND_EXPR = _dist_sq_expr(
    "greatest(top - i, i - bottom, 0)", "greatest(west - j, j - east, 0)"
)
DIST_SQ_UPPER_BOUND_EXPR = "least({}, {})".format(
    _dist_sq_expr(
        "least(abs(top - i), abs(bottom - i))", "greatest(j - west, east - j)"
    ),
    _dist_sq_expr(
        "greatest(i - top, bottom - i)", "least(abs(west - j), abs(east - j))"
    ),
)


def _find_nearest_in_window(windows: WindowStack) -> Columns:
    """Precompute each position's nearest old cell within its row, then search outward row by row."""
    old, (_, height, width) = windows.cells("old"), windows.shape
    columns = np.arange(width, dtype=np.int32)
    left = np.maximum.accumulate(np.where(old, columns, -DISTANCE_SENTINEL), axis=2)
    right = np.minimum.accumulate(
        np.where(old, columns, DISTANCE_SENTINEL)[..., ::-1], axis=2
    )[..., ::-1]
    nearest_in_row = np.where(columns - left <= right - columns, left, right)

    query_index = np.flatnonzero(windows.cells("new") & ~old & windows.own)
    window, row, column = np.unravel_index(query_index, windows.shape)
    has_match = old.any(axis=(1, 2))[window]
    # A single integer rank orders the candidates by distance, then by row and column.
    best_rank = np.full(len(query_index), UNBOUNDED_DISTANCE)
    pending = np.flatnonzero(has_match)
    row_offset = 0
    while len(pending) and row_offset < height:
        w = window[pending]
        r = row[pending]
        c = column[pending]
        for near_row in (
            np.maximum(r - row_offset, 0),
            np.minimum(r + row_offset, height - 1),
        ):
            near_column = nearest_in_row[w, near_row, c]
            dist_sq = (near_row - r) ** 2 + (near_column - c) ** 2
            rank = (dist_sq * height + near_row) * width + near_column
            best_rank[pending] = np.minimum(best_rank[pending], rank)
        row_offset += 1
        pending = pending[
            best_rank[pending] >= row_offset * row_offset * height * width
        ]
    _, near_i, near_j = windows.position(
        window * height * width + best_rank % (height * width)
    )
    return *windows.position(query_index), near_i * has_match, near_j * has_match


def _search_box_hierarchy(cells: DataFrame, old: DataFrame) -> DataFrame:
    """Find each cell's nearest old cell by branch and bound over the old cells' bounding boxes."""
    keys = grid_columns(old)
    target_blocks = join_per_grid(old, cells.selectExpr(*keys).distinct(), keys)
    target_blocks, has_targets = materialize_and_check(
        target_blocks, "targets", "bits != 0"
    )
    if not has_targets:
        return cells
    targets = unpack_blocks(target_blocks)
    max_extent = target_blocks.selectExpr("max(greatest(height, width))").first()[0]
    probes = cells.selectExpr(
        "*", "0L AS parent_i", "0L AS parent_j", f"{UNBOUNDED_DISTANCE}L AS bound"
    )
    salt_expr = "xxhash64(shiftright(i, 7), shiftright(j, 7))"
    for boxes in reversed(
        build_box_levels(targets, keys, -(-max_extent.bit_length() // FANOUT_BITS))
    ):
        candidates = (
            join_skewed(probes, boxes, keys, PARENT_COLUMNS, salt=salt_expr)
            .filter(f"{DIST_SQ_LOWER_BOUND_EXPR} <= bound")
            .withColumn(
                "bound",
                F.expr(f"min({DIST_SQ_UPPER_BOUND_EXPR})").over(
                    Window.partitionBy(cells.columns)
                ),
            )
            .filter(f"{DIST_SQ_LOWER_BOUND_EXPR} <= bound")
        )
        probes = materialize(
            candidates.selectExpr(*cells.columns, *BOX_AS_PARENT_EXPRS, "bound"),
            "probes",
        )
    first_match = F.expr(
        "min(struct(parent_i + 1 AS near_i, parent_j + 1 AS near_j)) AS near"
    )
    matches = (
        probes.groupBy(*cells.columns)
        .agg(first_match)
        .selectExpr(*cells.columns, "near.*")
    )
    return null_safe_join(cells, matches, keys, ["i", "j"], "left")


def snap_nearest(
    old: DataFrame, new: DataFrame, tile_side: int = TILE_SIDE, reach: int = 64
) -> DataFrame:
    """Match each cell in `new` but not in `old` to the nearest old cell of the same grid.

    Adds `near_i`, `near_j` and `dist_sq`, which are all null for grids without old cells. Ties are
    broken in row-major order. Matches within `reach` are resolved per tile, and the rest fall back
    to an exact search of the whole grid.
    """
    keys = grid_columns(old)
    result_schema = "i BIGINT, j BIGINT, near_i BIGINT, near_j BIGINT"
    local_matches = map_block_windows(
        overlay(old, new),
        _find_nearest_in_window,
        result_schema,
        tile_side,
        reach,
        planes=["old", "new"],
    ).selectExpr(
        *keys, "i", "j", "nullif(near_i, 0) AS near_i", "nullif(near_j, 0) AS near_j"
    )
    unresolved_expr = f"greatest(height, width) > {tile_side} AND nvl({DIST_SQ_EXPR} > {reach**2}, true)"
    matches, has_unresolved = materialize_and_check(
        local_matches, "nearby", unresolved_expr
    )
    if has_unresolved:
        fallback_matches = _search_box_hierarchy(
            matches.filter(unresolved_expr).drop("near_i", "near_j"), old
        )
        matches = union_all(
            [matches.filter(f"NOT ({unresolved_expr})"), fallback_matches]
        )
    return matches.selectExpr("*", f"{DIST_SQ_EXPR} AS dist_sq")
