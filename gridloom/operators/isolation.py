"""Topographic isolation: the distance from a point to the nearest higher pixel in its grid.

Most points are resolved within their own tile. The rest traverse a hierarchy of bounding boxes
that store their maximum value, pruning boxes that are too low or too far to contain the result.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY, square
from gridloom.operators.boxes import FANOUT_BITS, PARENT_COLUMNS, build_box_levels
from gridloom.operators.joins import null_safe_join, join_skewed, union_all
from gridloom.operators.nearest import (
    DIST_SQ_LOWER_BOUND_EXPR,
    BOX_AS_PARENT_EXPRS,
    DIST_SQ_EXPR,
)
from gridloom.operators.rasters import deduplicate_rows, build_raster_tiles
from gridloom.operators.stacks import integers
from gridloom.operators.tiles import TILE_SIDE, replicate_to_tiles
from gridloom.operators.windows import Columns, WindowStack, map_windows
from gridloom.sources.scratch import materialize, store

DEFAULT_SEARCH_RADIUS = 32
# Offsets within this radius are checked nearest first, vectorized over all points.
NEAR_RADIUS = 4
NEAR_OFFSETS = sorted((di * di + dj * dj, di, dj) for di, dj in square(NEAR_RADIUS))
MAX_DIST_SQ_EXPR = " + ".join(
    f"{gap} * {gap}"
    for gap in ("greatest(i - top, bottom - i)", "greatest(j - west, east - j)")
)


def _find_nearest_higher(elevation: np.ndarray, row: int, column: int) -> int:
    """Return the flat index of the nearest higher element, or -1, by doubling the search radius."""
    radius = NEAR_RADIUS
    while True:
        radius *= 2
        top = max(row - radius, 0)
        left = max(column - radius, 0)
        neighborhood = elevation[top : row + radius + 1, left : column + radius + 1]
        rows, columns = np.nonzero(neighborhood > elevation[row, column])
        dist_sq = (rows + top - row) ** 2 + (columns + left - column) ** 2
        covers_array = neighborhood.shape == elevation.shape
        if len(dist_sq) and (covers_array or dist_sq.min() <= radius**2):
            nearest = dist_sq.argmin()
            return (rows[nearest] + top) * elevation.shape[1] + columns[nearest] + left
        if covers_array:
            return -1


def _find_higher_in_window(windows: WindowStack) -> Columns:
    """Return each point that has data, with its value and the nearest higher pixel in its window."""
    (values, valid), (_, height, width) = windows.values(), windows.shape
    elevation = np.where(valid, values, np.nanmin(values))
    window, points = windows.entries("places")
    index = np.unique(windows.index(window, *map(integers, points.flatten())))
    index = index[valid.ravel()[index]]
    window, row, column = np.unravel_index(index, windows.shape)
    point_values = elevation.ravel()[index]
    nearest = np.full(len(index), -1)
    pending = np.arange(len(index))
    for dist_sq, di, dj in NEAR_OFFSETS:
        if dist_sq <= NEAR_RADIUS**2:
            # Clipping is safe: a clipped offset lands on a nearer pixel that was already ruled out.
            r = np.clip(row[pending] + di, 0, height - 1)
            c = np.clip(column[pending] + dj, 0, width - 1)
            is_higher = elevation[window[pending], r, c] > point_values[pending]
            nearest[pending[is_higher]] = (r * width + c)[is_higher]
            pending = pending[~is_higher]
    for point in pending[
        point_values[pending] < np.nanmax(elevation, axis=(1, 2))[window[pending]]
    ]:
        nearest[point] = _find_nearest_higher(
            elevation[window[point]], row[point], column[point]
        )
    _, *nearest_coords = windows.position(
        window * height * width + np.maximum(nearest, 0)
    )
    return (
        *windows.position(index),
        point_values,
        *(pa.array(coord, mask=nearest < 0) for coord in nearest_coords),
    )


def _search_box_hierarchy(
    points: DataFrame, rows: DataFrame, by: Sequence[str], longest_side: int
) -> DataFrame:
    """Find each point's nearest higher pixel in its entire grid, dropping points that have none."""
    keys = [*by, *EXTENT_COLUMNS]
    pixels = deduplicate_rows(rows, by).selectExpr(
        *keys, "i", "posexplode(vals) AS (place, v)"
    )
    pixels = pixels.selectExpr("*", "place + 1L AS j").filter(
        "v IS NOT NULL AND j <= width"
    )
    n_levels = -(-longest_side.bit_length() // FANOUT_BITS)
    levels = build_box_levels(
        pixels.filter("NOT isnan(v)"), keys, n_levels, {"max_v": ("max", "v")}
    )
    probes = points.selectExpr("*", "0L AS parent_i", "0L AS parent_j")
    spatial_salt = "xxhash64(shiftright(i, 10), shiftright(j, 10))"
    for boxes in reversed(levels):
        candidates = (
            join_skewed(
                probes, boxes.hint("merge"), keys, PARENT_COLUMNS, salt=spatial_salt
            )
            .filter("max_v > v")
            .withColumn(
                "bound",
                F.min(F.expr(MAX_DIST_SQ_EXPR)).over(
                    Window.partitionBy(points.columns)
                ),
            )
            .filter(f"{DIST_SQ_LOWER_BOUND_EXPR} <= bound")
        )
        probes = materialize(
            candidates.selectExpr(*points.columns, *BOX_AS_PARENT_EXPRS), "probes"
        )
    first_match = F.expr(
        "min(struct(parent_i + 1 AS near_i, parent_j + 1 AS near_j)) AS near"
    )
    return (
        probes.groupBy(*points.columns)
        .agg(first_match)
        .select(*points.columns, "near.*")
    )


def with_isolation(
    points: DataFrame,
    rows: DataFrame,
    by: Sequence[str] = GRID_KEY,
    tile_side: int = TILE_SIDE,
    reach: int = DEFAULT_SEARCH_RADIUS,
) -> DataFrame:
    """Add each point's nearest higher pixel (`higher_i`, `higher_j`) and its distance, `isolation`.

    Points must include the extent columns and lie within the extent. Ties are broken in row-major
    order. All three columns are null if the grid has no higher pixel or the point has no data.
    Matches within `reach` are resolved per tile; `reach` does not affect the result.
    """
    keys = [*by, *EXTENT_COLUMNS]
    points = materialize(points, "places")
    entries = replicate_to_tiles(
        points.select(*keys, "i", "j").distinct(), tile_side, reach=0
    )
    entries = entries.selectExpr("*", "struct(i, j) AS entry")
    tiles = build_raster_tiles(rows, by, tile_side, reach, places=entries).filter(
        "size(places) > 0"
    )
    value_type = (
        tiles.schema["strips"].dataType.elementType["vals"].dataType.elementType
    )
    schema = f"i BIGINT, j BIGINT, v {value_type.simpleString()}, near_i BIGINT, near_j BIGINT"
    is_multi_tile = f"greatest(height, width) > {tile_side}"
    is_unresolved = f"{is_multi_tile} AND nvl({DIST_SQ_EXPR} > {reach**2}, true)"
    local_matches = store(
        map_windows(tiles, keys, _find_higher_in_window, schema, tile_side, reach),
        "nearby",
        longest_side=F.expr(f"max(if({is_unresolved}, greatest(height, width), NULL))"),
    )
    matches = local_matches.rows
    if longest_side := local_matches.measures["longest_side"]:
        unresolved_points = matches.filter(is_unresolved).drop("near_i", "near_j")
        global_matches = _search_box_hierarchy(
            unresolved_points, rows.filter(is_multi_tile), by, longest_side
        )
        matches = union_all([matches.filter(f"NOT ({is_unresolved})"), global_matches])
    output_exprs = (
        "near_i AS higher_i",
        "near_j AS higher_j",
        f"sqrt({DIST_SQ_EXPR}) AS isolation",
    )
    return null_safe_join(
        points,
        matches.selectExpr(*keys, "i", "j", *output_exprs),
        keys,
        ["i", "j"],
        "left",
    )
