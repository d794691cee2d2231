"""Drainage basins and flow accumulation for rasters, based on the tiled algorithm of Barnes (2017).

Each tile first traces its pixels to a sink or to the *inlet* where they enter another tile. Spark
then resolves the small forest of inlets, and a second pass computes each tile's result from the
resolved inlets in the tile and its halo.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY, NEIGHBOR_OFFSETS
from gridloom.operators.graphs import NODE, find_path_ends
from gridloom.operators.joins import null_safe_join, union_all
from gridloom.operators.rasters import build_raster_tiles
from gridloom.operators.stacks import shift
from gridloom.operators.tiles import TILE_SIDE, replicate_to_tiles
from gridloom.operators.windows import Columns, WindowStack, map_windows
from gridloom.sources.scratch import materialize_and_check

INT64_MAX = np.iinfo(np.int64).max
TARGET_COLUMNS = ("to_i", "to_j")
CROSSING_SCHEMA = """
    i BIGINT, j BIGINT, to_i BIGINT, to_j BIGINT, steps BIGINT, at_sink BOOLEAN, sent BIGINT
"""


def _compute_flow_targets(windows: WindowStack) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index each position drains to, and a mask of the tiles' non-halo pixels.

    A position that does not drain anywhere points to itself.
    """
    values, has_value = windows.values()
    min_elevation = elevations = np.where(has_value, values, INT64_MAX)
    target_offset = np.zeros(windows.shape, np.int64)
    for di, dj in NEIGHBOR_OFFSETS:
        neighbor = shift(elevations, di, dj, INT64_MAX)
        target_offset[neighbor < min_elevation] = di * windows.shape[2] + dj
        min_elevation = np.minimum(min_elevation, neighbor)
    pixel_mask = (has_value & windows.own).ravel()
    return np.arange(len(pixel_mask)) + target_offset.ravel() * pixel_mask, pixel_mask


def _accumulate_flow(
    successor: np.ndarray, steps: np.ndarray, flow: np.ndarray
) -> None:
    """Accumulate `flow` downstream in place, starting with the positions farthest upstream."""
    sources = np.flatnonzero(steps)
    sources = sources[np.argsort(-steps[sources])]
    for level in np.split(sources, np.flatnonzero(np.diff(steps[sources])) + 1):
        np.add.at(flow, successor[level], flow[level])


def _find_tile_crossings(windows: WindowStack) -> Columns:
    """Return the path end of each tile boundary pixel and the tile's outflow to each inlet."""
    successor, pixel_mask = _compute_flow_targets(windows)
    path_end, steps = find_path_ends(successor)
    outflow = np.bincount(path_end[pixel_mask], minlength=len(path_end)) * ~pixel_mask
    top = windows.first_i
    left = windows.first_j
    inner_side = windows.side - 2
    on_boundary = (
        pixel_mask
        & ~windows.box(top + 1, top + inner_side, left + 1, left + inner_side).ravel()
    )
    idx = np.flatnonzero(on_boundary | (outflow > 0))
    _, to_i, to_j = windows.position(path_end[idx])
    return (
        *windows.position(idx),
        to_i,
        to_j,
        steps[idx],
        pixel_mask[path_end[idx]],
        outflow[idx],
    )


def _resolve_inlets(crossings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each inlet's sink, the `steps` to it and its total `inflow` by pointer doubling.

    In each iteration an inlet propagates its inflow to its target and then points to that target's
    target, so a path through n tiles takes log2(n) iterations.
    """
    link_columns = (*TARGET_COLUMNS, "steps", "at_sink")
    agg_exprs = [
        *(f"max({name}) AS {name}" for name in link_columns),
        "sum(inflow) AS inflow",
    ]
    initial_link_exprs = (
        f"if(sent = 0, {name}, NULL) AS {name}" for name in link_columns
    )
    next_link_expr = f"struct({', '.join(link_columns)}) AS onward"
    updates = [
        crossings.selectExpr(*keys, *NODE, *initial_link_exprs, "sent AS inflow")
    ]
    while True:
        inlets = (
            union_all(updates)
            .groupBy(*keys, *NODE)
            .agg(*map(F.expr, agg_exprs))
            .filter("inflow > 0")
        )
        inlets, has_unresolved = materialize_and_check(inlets, "inlets", "NOT at_sink")
        if not has_unresolved:
            return inlets
        unresolved = inlets.filter("NOT at_sink")
        targets = inlets.selectExpr(*keys, "i AS to_i", "j AS to_j", next_link_expr)
        advanced = null_safe_join(unresolved, targets, keys, TARGET_COLUMNS).selectExpr(
            *keys,
            *NODE,
            "onward.to_i",
            "onward.to_j",
            "steps + onward.steps AS steps",
            "onward.at_sink",
            "inflow",
        )
        propagated_inflow = unresolved.selectExpr(
            *keys, "to_i AS i", "to_j AS j", "inflow"
        )
        updates = [inlets.filter("at_sink"), advanced, propagated_inflow]


def _finalize_basins(windows: WindowStack) -> Columns:
    """Compute each pixel's sink, step count and flow accumulation from the resolved inlets.

    Inlets inside the tile contribute their inflow; inlets in the halo provide their sink.
    """
    successor, pixel_mask = _compute_flow_targets(windows)
    path_end, steps = find_path_ends(successor)
    window_idx, inlets = windows.entries("inlets")
    i, j, to_i, to_j, inlet_steps, inflow = (
        field.to_numpy() for field in inlets.flatten()
    )
    inlet_idx = windows.index(window_idx, i, j)

    flow = pixel_mask.astype(np.int64)
    flow[inlet_idx] += inflow
    _accumulate_flow(successor, steps, flow)
    _, sink_i, sink_j = windows.position(np.arange(len(path_end)))
    remaining_steps = np.zeros_like(steps)
    sink_i[inlet_idx], sink_j[inlet_idx], remaining_steps[inlet_idx] = (
        to_i,
        to_j,
        inlet_steps,
    )
    idx = np.flatnonzero(pixel_mask)
    path_end = path_end[idx]
    return (
        *windows.position(idx),
        sink_i[path_end],
        sink_j[path_end],
        steps[idx] + remaining_steps[path_end],
        flow[idx],
    )


def delineate_basins(
    rows: DataFrame, by: Sequence[str] = GRID_KEY, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return each pixel's sink, the `n_steps` to it and its flow accumulation `n_upstream`.

    `n_upstream` counts the pixels that drain through it. A pixel drains to its lowest neighbor if
    that neighbor is strictly lower. Ties go to the first neighbor in row-major order.
    """
    keys = [*by, *EXTENT_COLUMNS]
    large_rasters = rows.filter(f"greatest(height, width) > {tile_side}")
    large_tiles = build_raster_tiles(large_rasters, by, tile_side, halo=1)
    crossings = map_windows(
        large_tiles, keys, _find_tile_crossings, CROSSING_SCHEMA, tile_side, halo=1
    )
    inlets = replicate_to_tiles(
        _resolve_inlets(crossings, keys), tile_side, reach=1
    ).selectExpr("*", "struct(i, j, to_i, to_j, steps, inflow) AS entry")
    tiles = build_raster_tiles(rows, by, tile_side, halo=1, inlets=inlets)
    result_schema = "i BIGINT, j BIGINT, sink_i BIGINT, sink_j BIGINT, n_steps BIGINT, n_upstream BIGINT"
    return map_windows(tiles, by, _finalize_basins, result_schema, tile_side, halo=1)
