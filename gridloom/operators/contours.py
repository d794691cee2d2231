"""Raster contour lines, traced with marching squares and stitched across tiles.

Pixel (i, j) lies at the point (i, j). A line crosses *sides*: the edges between a pixel and its
neighbor below or to the right. Each side is encoded as an integer that sorts by that pixel's row
and column, then by direction. A *path* lists a line's sides in traversal order, each with a
`share`: the fraction along the side at which the line crosses it.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridloom.functions.coordinates import GRID_KEY
from gridloom.operators.graphs import (
    NODE,
    ROOT,
    connected_components,
    find_path_ends,
    label_components,
)
from gridloom.operators.groups import map_groups, factorize_rows
from gridloom.operators.joins import null_safe_join
from gridloom.operators.rasters import build_raster_tiles
from gridloom.operators.stacks import integers, shift
from gridloom.operators.tiles import TILE_KEYS, TILE_SIDE, per_tile
from gridloom.operators.windows import Columns, WindowStack, map_windows
from gridloom.sources.scratch import materialize_and_check

DOWN, RIGHT = 0, 1
ROW_SHIFT = 32
COLUMN_MASK = (1 << ROW_SHIFT) - 1
# A square's corners in clockwise order, and the side (di, dj, direction) that follows each.
CORNER_OFFSETS = [(0, 0), (0, 1), (1, 1), (1, 0)]
SQUARE_SIDES = np.array([(0, 0, RIGHT), (0, 1, DOWN), (1, 0, RIGHT), (0, 0, DOWN)])
LINE_SCHEMA = "length DOUBLE, path ARRAY<STRUCT<side: BIGINT, share: DOUBLE>>"


def _chain_segments(
    group_ids: np.ndarray, sides: np.ndarray, fractions: np.ndarray
) -> Columns:
    """Chain segments from `sides[0]` to `sides[1]` into lines with the `LINE_SCHEMA` columns.

    A closed line starts at its smallest side.
    """
    source, target = factorize_rows(np.tile(group_ids, 2), sides.ravel())[0].reshape(
        2, -1
    )
    source_order = np.argsort(source)
    indices = np.arange(len(group_ids))
    source = source[source_order]
    target = target[source_order]
    successor = np.minimum(np.searchsorted(source, target), len(group_ids) - 1)
    has_next = source[successor] == target
    line_ids = label_components(len(group_ids), indices[has_next], successor[has_next])
    has_next &= (successor != line_ids) | np.isin(line_ids, line_ids[~has_next])
    path_order = np.lexsort(
        (-find_path_ends(np.where(has_next, successor, indices))[1], line_ids)
    )
    ends = np.flatnonzero(~has_next[path_order]) + 1
    path_order = source_order[path_order]
    sides, fractions, starts = (
        sides[:, path_order],
        fractions[:, path_order],
        np.append(0, ends),
    )

    di = np.diff(sides >> ROW_SHIFT, axis=0) + np.diff(fractions * (~sides & 1), axis=0)
    dj = np.diff((sides & COLUMN_MASK) >> 1, axis=0) + np.diff(
        fractions * (sides & 1), axis=0
    )
    crossings = [
        np.insert(endpoints[0], ends, endpoints[1, ends - 1])
        for endpoints in (sides, fractions)
    ]
    paths = pa.ListArray.from_arrays(
        pa.array(starts + np.arange(len(starts)), pa.int32()),
        pa.StructArray.from_arrays(crossings, ["side", "share"]),
    )
    return (
        group_ids[path_order[ends - 1]],
        np.add.reduceat(np.hypot(di, dj)[0], starts[:-1]),
        paths,
    )


def _trace_fragments(
    windows: WindowStack, levels: Sequence[float], offset: float
) -> Columns:
    """Trace each tile's line fragments through the squares whose top-left corner is in the tile."""
    values, is_valid = windows.values()
    is_square = np.logical_and.reduce(
        [windows.own, *(shift(is_valid, *c) for c in CORNER_OFFSETS)]
    )
    corners = np.array([shift(values, *corner)[is_square] for corner in CORNER_OFFSETS])
    corner_min = corners.min(axis=0)
    corner_max = corners.max(axis=0)
    (window, i, j), fragments = windows.position(np.flatnonzero(is_square)), []
    for level in levels:
        crossed = np.flatnonzero(
            (corner_min <= level + offset) & (corner_max > level + offset)
        )
        is_high = corners[:, crossed] > level + offset
        # Going clockwise, each segment connects a high-to-low side to the next low-to-high side.
        falling, square = np.nonzero(is_high & ~np.roll(is_high, -1, axis=0))
        n_low = 1 + np.argmax(
            [is_high[(falling + n) % 4, square] for n in (2, 3, 4)], axis=0
        )
        ends, square = np.array([falling, (falling + n_low) % 4]), crossed[square]
        di, dj, direction = np.moveaxis(SQUARE_SIDES[ends], 2, 0)
        a = corners[ends, square]
        b = corners[(ends + 1) % 4, square]
        first, second = np.where(ends < 2, [a, b], [b, a])
        sides = (i[square] + di) << ROW_SHIFT | (j[square] + dj) << 1 | direction
        window_ids, *line_columns = _chain_segments(
            window[square], sides, (level + offset - first) / (second - first)
        )
        fragments.append((window_ids, np.full(len(window_ids), level), *line_columns))
    *numeric_columns, paths = zip(*fragments)
    return *map(np.concatenate, numeric_columns), pa.concat_arrays(paths)


def _stitch_fragments(lines: pa.RecordBatch) -> Columns:
    paths = lines.column("paths").flatten()
    path_ids = integers(paths.value_parent_indices())
    starts = np.flatnonzero(path_ids[1:] == path_ids[:-1])
    sides, fractions = (
        field.to_numpy()[[starts, starts + 1]] for field in paths.flatten().flatten()
    )
    line_ids = integers(lines.column("paths").value_parent_indices())
    return _chain_segments(line_ids[path_ids[starts]], sides, fractions)


def _decode_side(side: str) -> tuple[str, str, str]:
    """Return SQL expressions for the row, column and direction of an encoded side."""
    column = f"shiftright({side} & {COLUMN_MASK}L, 1)"
    return f"shiftright({side}, {ROW_SHIFT})", column, f"({side} & 1)"


def _on_seam_expr(side: str, tile_side: int) -> str:
    i, j, direction = _decode_side(side)
    normal_coord = f"if({direction} = {RIGHT}, {i}, {j})"
    return f"({normal_coord} > 1 AND ({normal_coord} - 1) % {tile_side} = 0)"


def _group_fragments(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group fragments by line and stitch them. Only endpoints are shuffled to find the groups."""
    endpoint_exprs = [
        f"{expr} AS {name}"
        for side, names in [("first", NODE), ("last", ROOT)]
        for expr, name in zip(
            [_decode_side(side)[0], f"{side} & {COLUMN_MASK}L"], names
        )
    ]
    edges = fragments.selectExpr(*keys, *endpoint_exprs, "path")
    components = connected_components(edges.drop("path"), keys).toDF(
        *keys, *NODE, *TILE_KEYS
    )
    labeled = null_safe_join(edges, components, keys, NODE)
    lines = per_tile(
        labeled, keys, "collect_list(path) AS paths", "sum(size(path)) AS n_points"
    )
    return map_groups(lines, keys, _stitch_fragments, LINE_SCHEMA, work="n_points")


def trace_contours(
    raster: DataFrame,
    levels: Sequence[float],
    offset: float = 0.5,
    by: Sequence[str] = GRID_KEY,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return one row per contour line at `level` + `offset`, with higher values on its right.

    The offset keeps lines at integer levels from passing through pixels; a pixel exactly on a line
    counts as below it. Lines end at missing data, and a saddle keeps its two high corners
    connected. A line is identified by its smallest side: `i`, `j` and `direction`. Its `n_segments`,
    `length` and `points` (in traversal order) are stored in a single row, which must fit in a task's
    memory. If `is_closed` is true, the line starts and ends on its smallest side.
    """
    levels = np.unique(levels)
    if not len(levels) or not np.isfinite(levels + offset).all():
        raise ValueError("there must be at least one level, and all must be finite")
    schema = (
        f"level {'DOUBLE' if levels.dtype.kind == 'f' else 'BIGINT'}, {LINE_SCHEMA}"
    )
    tiles = build_raster_tiles(raster, by, tile_side, halo=1)
    keys = [*by, "level"]
    traced = map_windows(
        tiles, by, lambda w: _trace_fragments(w, levels, offset), schema, tile_side, 1
    )
    traced = traced.selectExpr(
        "*", "path[0].side AS first", "element_at(path, -1).side AS last"
    )
    ends_on_seam = (
        f"{_on_seam_expr('first', tile_side)} OR {_on_seam_expr('last', tile_side)}"
    )
    fragments, needs_stitching = materialize_and_check(traced, "contours", ends_on_seam)
    lines = fragments.filter(f"NOT ({ends_on_seam})").drop("first", "last")
    if needs_stitching:
        lines = lines.union(_group_fragments(fragments.filter(ends_on_seam), keys))
    i, j, direction = _decode_side("side")
    y, x, side_direction = _decode_side("at.side")
    point = f"struct({y} + at.share * (1 - {side_direction}) AS i, {x} + at.share * {side_direction} AS j)"
    return lines.selectExpr("*", "array_min(path.side) AS side").selectExpr(
        *keys,
        f"{i} AS i",
        f"{j} AS j",
        f"if({direction} = {DOWN}, 'down', 'right') AS direction",
        "size(path) - 1L AS n_segments",
        "path[0].side = element_at(path, -1).side AS is_closed",
        "length",
        f"transform(path, at -> {point}) AS points",
    )
