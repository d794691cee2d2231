"""Optimal paths over rasters: least-cost paths to a source and lowest spill paths out of the grid.

Each tile is solved exactly, given *candidates* (the `offers` column): the best known values on its
border. For spill paths these come from `merge_trees` in a logarithmic number of iterations. For
costs, tiles exchange improved values, which takes one iteration per tile that an optimal path
crosses. Cost tiles are therefore large, and are elongated for narrow grids.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count
from math import hypot
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import (
    EXTENT_COLUMNS,
    GRID_KEY,
    NEIGHBOR_OFFSETS,
    tile_index,
)
from gridloom.operators.joins import hint_broadcast_or_merge, null_safe_join
from gridloom.operators.merge_trees import (
    Graph,
    Nodes,
    find_saddles,
    build_summit_graph,
)
from gridloom.operators.rasters import build_raster_tiles
from gridloom.operators.stacks import integers, shift
from gridloom.operators.tiles import (
    TILE_KEYS,
    TILE_SIDE,
    Side,
    replicate_to_tiles,
    repartition_by_tile,
)
from gridloom.operators.windows import Columns, WindowStack, map_windows
from gridloom.sources.scratch import materialize_and_check, store

OFFER = "i BIGINT, j BIGINT, best DOUBLE"
COST_TILE_SIDE, MAX_ELONGATION = 1024, 256
BEYOND_ALL_VALUES = 1 << 62


class CostSurface(NamedTuple):
    """The `weight` of each position in a stack, and the initial value `best` at path endpoints.

    `extend(best, weight_here, weight_there, length)` returns a path's value after one more move.
    Infinity marks impassable and unreachable positions.
    """

    weight: np.ndarray
    best: np.ndarray
    extend: Callable[[np.ndarray, np.ndarray, np.ndarray, float], np.ndarray]


def _propagate_improvements(
    surface: CostSurface, best: np.ndarray, improved: np.ndarray
) -> np.ndarray:
    """Relax edges outward from the `improved` positions and return the converged `best` values."""
    padding = ((0, 0), (1, 1), (1, 1))
    padded, weight = (
        np.pad(a, padding, constant_values=np.inf) for a in (best, surface.weight)
    )
    best, weight, frontier = (
        padded.ravel(),
        weight.ravel(),
        np.flatnonzero(np.pad(improved, padding)),
    )
    is_queued = np.zeros(len(best), bool)
    while len(frontier):
        is_queued[frontier], next_frontier = False, []
        for di, dj in NEIGHBOR_OFFSETS:
            neighbors = frontier + di * padded.shape[2] + dj
            candidates = surface.extend(
                best[frontier], weight[frontier], weight[neighbors], hypot(di, dj)
            )
            is_better = candidates < best[neighbors]
            neighbors = neighbors[is_better]
            next_frontier.append(neighbors[~is_queued[neighbors]])
            best[neighbors], is_queued[neighbors] = candidates[is_better], True
        frontier = np.concatenate(next_frontier)
    return padded[:, 1:-1, 1:-1]


def _get_best_candidates(
    windows: WindowStack, before_step: float = np.inf
) -> np.ndarray:
    """Return the minimum candidate at each position, from iterations before `before_step`."""
    best = np.full(windows.shape, np.inf)
    if "offers" in windows.tiles.schema.names:
        window, candidates = windows.entries("offers")
        i, j, values, step = (field.to_numpy() for field in candidates.flatten())
        values = np.where(step < before_step, values, np.inf)
        np.minimum.at(best.ravel(), windows.index(window, i, j), values)
    return best


def _solve_tiles(
    windows: WindowStack, surface: CostSurface, before_step: float = np.inf
) -> np.ndarray:
    """Compute the optimal value at each position, given the border candidates."""
    best = np.minimum(surface.best, _get_best_candidates(windows, before_step))
    return _propagate_improvements(surface, best, best < np.inf)


def _with_candidates(
    tiles: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    collect_expr = F.expr("collect_list(struct(i, j, best, step)) AS offers")
    per_tile = candidates.groupBy(*keys, *TILE_KEYS).agg(collect_expr)
    return repartition_by_tile(
        null_safe_join(tiles, per_tile.hint("merge"), keys, TILE_KEYS, "left"), keys
    )[0]


def _add_move_cost(
    best: np.ndarray, here: np.ndarray, there: np.ndarray, length: float
) -> np.ndarray:
    return best + (here + there) / 2 * length


def _build_friction_surface(windows: WindowStack) -> CostSurface:
    values, has_value = windows.values()
    window, sources = windows.entries("sources")
    is_source = np.zeros(windows.shape, bool)
    is_source.ravel()[windows.index(window, *map(integers, sources.flatten()))] = True
    friction = np.where(has_value, np.maximum(values, 1), np.inf)
    return CostSurface(
        friction, np.where(is_source & has_value, 0, np.inf), _add_move_cost
    )


def _find_improved_border_costs(windows: WindowStack, step: int) -> Columns:
    """Return the tile border costs that were lowered by the previous iteration's candidates."""
    surface = _build_friction_surface(windows)
    previous_costs = np.inf
    costs = _solve_tiles(windows, surface, before_step=step - 1)
    if step:
        previous_costs = costs
        candidates = _get_best_candidates(windows)
        costs = _propagate_improvements(
            surface, np.minimum(previous_costs, candidates), candidates < previous_costs
        )
    top = windows.first_i
    left = windows.first_j
    side = windows.side
    interior = windows.box(top + 1, top + side - 2, left + 1, left + side - 2)
    improved = windows.own & ~interior & (costs < previous_costs)
    return *windows.position(np.flatnonzero(improved)), costs[improved]


def _propagate_cost_candidates(
    tiles: DataFrame, keys: Sequence[str], side: Side
) -> DataFrame:
    """Exchange border costs between tiles until convergence and return all candidates.

    Each iteration shuffles only the tiles that received a candidate in the previous one.
    """
    is_halo = f"tile_i != {tile_index('i', side)} OR tile_j != {tile_index('j', side)}"
    active, paths = tiles, []
    for step in count():
        borders = map_windows(
            active,
            keys,
            partial(_find_improved_border_costs, step=step),
            OFFER,
            side,
            halo=1,
        )
        messages = replicate_to_tiles(borders, side, reach=1).filter(is_halo)
        updates = store(messages.withColumn("step", F.lit(step)), "offers")
        paths.append(updates.folder)
        candidates = tiles.sparkSession.read.schema(updates.rows.schema).parquet(*paths)
        if not updates.n_rows:
            return candidates
        active_keys = hint_broadcast_or_merge(
            updates.rows.select(*keys, *TILE_KEYS).distinct()
        )
        active = _with_candidates(
            *(
                null_safe_join(df, active_keys, keys, TILE_KEYS)
                for df in (tiles, candidates)
            ),
            keys,
        )


def _finalize_costs(windows: WindowStack) -> Columns:
    surface = _build_friction_surface(windows)
    costs, pixels = _solve_tiles(windows, surface), windows.own & (
        surface.weight < np.inf
    )
    costs_via_neighbor = []
    for offset in NEIGHBOR_OFFSETS:
        neighbor_values = (
            shift(stack, *offset, np.inf)[pixels] for stack in (costs, surface.weight)
        )
        costs_via_neighbor.append(
            _add_move_cost(*neighbor_values, surface.weight[pixels], hypot(*offset))
        )
    di, dj = np.array(NEIGHBOR_OFFSETS)[np.argmin(costs_via_neighbor, axis=0)].T
    (window, i, j), costs = windows.position(np.flatnonzero(pixels)), costs[pixels]
    next_coords = (
        pa.array(coord, mask=(costs == 0) | np.isinf(costs))
        for coord in (i + di, j + dj)
    )
    return window, i, j, pa.array(costs, mask=np.isinf(costs)), *next_coords


def cost_distance(
    rows: DataFrame,
    sources: DataFrame,
    by: Sequence[str] = GRID_KEY,
    tile_side: int = COST_TILE_SIDE,
) -> DataFrame:
    """Compute each pixel's minimum `cost` to any of `sources`, and the next pixel on that path.

    A move to a neighbor costs its length times the mean of the two values, each clamped to at
    least 1. Missing data is impassable, and unreachable pixels get nulls. Grids narrower than
    `tile_side` use proportionally longer tiles.
    """
    validate_int("tile_side", tile_side, 1)
    keys = [*by, *EXTENT_COLUMNS]
    short_side = f"greatest(least(height, width, {tile_side}), 1)"
    side = f"least({tile_side**2}L div {short_side}, {MAX_ELONGATION * tile_side})"
    entries = replicate_to_tiles(sources, side, reach=1).selectExpr(
        "*", "struct(i, j) AS entry"
    )
    tiles = build_raster_tiles(rows, by, side, halo=1, sources=entries)
    is_split = f"greatest(height, width) > {side}"
    tiles, any_split = materialize_and_check(tiles, "tiles", is_split)
    if any_split:
        tiles = _with_candidates(
            tiles, _propagate_cost_candidates(tiles.filter(is_split), keys, side), keys
        )
    schema = "i BIGINT, j BIGINT, cost DOUBLE, next_i BIGINT, next_j BIGINT"
    return map_windows(tiles, by, _finalize_costs, schema, side, halo=1)


def _build_elevation_surface(windows: WindowStack) -> CostSurface:
    values, has_value = windows.values()
    top = windows.first_i
    left = windows.first_j
    side = windows.side
    in_window = windows.box(top - 1, top + side, left - 1, left + side)
    elevations = np.select([has_value, in_window], [values, -np.inf], np.inf)
    interior = windows.box(
        2, windows.column("height") - 1, 2, windows.column("width") - 1
    )
    # Positions past the end of a row's array are outlets too: there are no pixels between them and
    # the grid edge, and possibly no tiles either.
    is_outlet = ~interior | ~windows.covered()
    return CostSurface(
        elevations,
        np.where(is_outlet, elevations, np.inf),
        lambda best, here, there, length: np.maximum(best, there),
    )


def _build_spill_graph(windows: WindowStack) -> Graph:
    """Build the graph of the negated elevations, with an extra node per tile for the grid exterior.

    All basins get the same height and the exterior node is higher, so a node's saddle is the
    negative of its spill level.
    """
    (values, has_value), surface = windows.values(), _build_elevation_surface(windows)
    negated = np.where(has_value, -values, BEYOND_ALL_VALUES)
    (basins, *edges), basin_index = build_summit_graph(windows, negated, windows.inside)
    outlets = (surface.best < np.inf) & (basin_index >= 0)
    tile_ids = np.arange(len(values))
    zeros = np.zeros_like(tile_ids)
    basins = basins._replace(v=np.full(len(basins.v), BEYOND_ALL_VALUES + 1))
    exterior_nodes = Nodes(
        tile_ids, zeros, zeros, zeros + BEYOND_ALL_VALUES + 2, zeros, zeros
    )
    outlet_edges = (
        basin_index[outlets],
        len(basins.v) + np.nonzero(outlets)[0],
        negated[outlets],
    )
    nodes = Nodes(*map(np.concatenate, zip(basins, exterior_nodes)))
    return Graph(nodes, *map(np.concatenate, zip(edges, outlet_edges)))


def _levels(windows: WindowStack) -> Columns:
    values, has_value = windows.values()
    pixels = has_value & windows.own
    elevations = values[pixels]
    levels = _solve_tiles(windows, _build_elevation_surface(windows))[pixels].astype(
        np.int64
    )
    return (
        *windows.position(np.flatnonzero(pixels)),
        elevations,
        levels,
        levels - elevations,
    )


def fill_depressions(
    rows: DataFrame, by: Sequence[str] = GRID_KEY, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return each pixel's `v`, the `level` at which it spills out of the grid, and its `depth`.

    Water flows freely through positions with missing data.
    """
    keys = [*by, *EXTENT_COLUMNS]
    is_split = f"greatest(height, width) > {tile_side}"
    tiles = build_raster_tiles(rows, by, tile_side, halo=1)
    tiles, any_split = materialize_and_check(tiles, "tiles", is_split)
    if any_split:
        nodes = find_saddles(
            tiles.filter(is_split), _build_spill_graph, keys, tile_side
        )
        border_nodes = nodes.filter(
            f"i > 0 AND 0 IN ((i - 1) % {tile_side}, (j - 1) % {tile_side})"
        )
        levels = border_nodes.selectExpr(
            *keys, "i", "j", "double(-saddle_v) AS best", "0 AS step"
        )
        tiles = _with_candidates(
            tiles, replicate_to_tiles(levels, tile_side, reach=1), keys
        )
    schema = "i BIGINT, j BIGINT, v BIGINT, level BIGINT, depth BIGINT"
    return map_windows(tiles, by, _levels, schema, tile_side, halo=1)
