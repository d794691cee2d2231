"""Dense rasters, stored as one `vals` array per grid row `i`. Null elements mean no data.

Input rows must include the extent columns and lie within that extent; duplicates are allowed.
Pixels are only shuffled inside arrays and are exploded into rows after the last shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY, offset_column_name
from gridloom.functions.values import count_non_null
from gridloom.operators.focal import WINDOW_VALUE_COLUMNS
from gridloom.operators.strips import build_row_strips, build_strip_windows
from gridloom.operators.tiles import TILE_SIDE, Side
from gridloom.operators.windows import Columns, WindowStack, gather_strips, map_windows

# Sobel smoothing weights, applied perpendicular to the direction of the derivative.
SOBEL_WEIGHTS = {-1: 1, 0: 2, 1: 1}


def deduplicate_rows(rows: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Deduplicate raster rows by grid key, extent and row index."""
    return rows.dropDuplicates([*by, *EXTENT_COLUMNS, "i"])


def build_raster_tiles(
    rows: DataFrame, by: Sequence[str], side: Side, halo: int, **extras: DataFrame
) -> DataFrame:
    """Return one row per tile, in the `gather_strips` format that `map_windows` expects."""
    strips = build_row_strips(deduplicate_rows(rows, by), by, halo, side)
    return gather_strips(strips, by, side, halo, **extras)


def build_pixel_windows(
    rows: DataFrame, by: Sequence[str] = GRID_KEY, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return each pixel's `v` and its neighbors' values `v_nw`, `v_n`, ... (null if missing)."""
    strips = build_row_strips(deduplicate_rows(rows, by), by, halo=1, width=tile_side)
    return build_strip_windows(strips, by, width=tile_side, height=tile_side)


def despike(
    windows: DataFrame, tolerance: int, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Replace a pixel with its window's lower median if they differ by more than `tolerance`."""
    sorted_desc = f"sort_array(array({', '.join(WINDOW_VALUE_COLUMNS)}), false)"
    return windows.selectExpr(
        *by,
        "i",
        "j",
        "v",
        f"{sorted_desc}[int({count_non_null(WINDOW_VALUE_COLUMNS)} div 2)] AS median_v",
        f"abs(v - median_v) > {tolerance} AS is_spike",
        "if(is_spike, median_v, v) AS clean_v",
    )


def sobel_gradient(windows: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Compute each pixel's Sobel gradient and slope. Missing neighbors default to the center value."""

    def neighbor_expr(di: int, dj: int) -> str:
        return f"nvl({offset_column_name('v', di, dj)}, v)"

    grad_i_terms = (
        f"{w} * ({neighbor_expr(1, k)} - {neighbor_expr(-1, k)})"
        for k, w in SOBEL_WEIGHTS.items()
    )
    grad_j_terms = (
        f"{w} * ({neighbor_expr(k, 1)} - {neighbor_expr(k, -1)})"
        for k, w in SOBEL_WEIGHTS.items()
    )
    return windows.selectExpr(
        *by,
        "i",
        "j",
        f"{' + '.join(grad_i_terms)} AS grad_i",
        f"{' + '.join(grad_j_terms)} AS grad_j",
        "sqrt(double(grad_i) * grad_i + double(grad_j) * grad_j) / 8 AS slope",
    )


def _box_sums(stack: np.ndarray, radius: int) -> np.ndarray:
    """Sum each square window using prefix sums, so the cost per window is independent of radius."""
    side = 2 * radius + 1
    for _ in range(2):
        prefix_sums = np.pad(stack, ((0, 0), (radius + 1, radius), (0, 0))).cumsum(
            axis=1
        )
        stack = (prefix_sums[:, side:] - prefix_sums[:, :-side]).swapaxes(1, 2)
    return stack


def focal_sum(
    rows: DataFrame,
    radius: int,
    by: Sequence[str] = GRID_KEY,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Compute the non-null count `n` and `window_sum` of each pixel's square window of `radius`."""

    def kernel(windows: WindowStack) -> Columns:
        values, valid = windows.values()
        output_mask = valid & windows.own
        sums = (_box_sums(stack, radius)[output_mask] for stack in (valid, values))
        return (
            *windows.position(np.flatnonzero(output_mask)),
            values[output_mask],
            *sums,
        )

    schema = "i BIGINT, j BIGINT, v BIGINT, n BIGINT, window_sum BIGINT"
    tiles = build_raster_tiles(rows, by, tile_side, radius)
    return map_windows(tiles, by, kernel, schema, tile_side, radius)


def fill_gaps(
    rows: DataFrame,
    passes: int,
    by: Sequence[str] = GRID_KEY,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Fill gaps from the boundary inward, using the floored mean of the non-null neighbors.

    Returns only the filled positions, each with the `pass_no` in which it was filled.
    """
    validate_int("passes", passes)

    def kernel(windows: WindowStack) -> Columns:
        values, valid = windows.values()
        fill_pass = np.zeros(windows.shape, np.int32)
        for pass_no in range(1, passes + 1):
            neighbor_counts = _box_sums(valid, 1)
            frontier = ~valid & windows.inside & (neighbor_counts > 0)
            values[frontier] = (
                _box_sums(values, 1)[frontier] // neighbor_counts[frontier]
            )
            valid[frontier], fill_pass[frontier] = True, pass_no
        filled = windows.own & (fill_pass > 0)
        return (
            *windows.position(np.flatnonzero(filled)),
            values[filled],
            fill_pass[filled],
        )

    schema = "i BIGINT, j BIGINT, v BIGINT, pass_no INT"
    tiles = build_raster_tiles(rows, by, tile_side, passes)
    return map_windows(tiles, by, kernel, schema, tile_side, passes)
