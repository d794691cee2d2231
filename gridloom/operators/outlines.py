"""Boundary tracing: convert the shapes in block tables into closed rings of corners.

Cell (i, j) is the square between the corners (i - 1, j - 1) and (i, j). A *side* is a directed edge
between adjacent corners, with an occupied cell on its right and none on its left. It is keyed by
its start corner's `i` and by `k`, which is four times that corner's `j` plus the side's heading.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.blocks import grid_columns
from gridloom.operators.graphs import (
    NODE,
    ROOT,
    connected_components,
    find_path_ends,
    label_components,
)
from gridloom.operators.joins import null_safe_join, union_all
from gridloom.operators.stacks import build_grouped_list_array
from gridloom.operators.tiles import TILE_SIDE
from gridloom.operators.windows import Columns, WindowStack, map_block_windows
from gridloom.sources.scratch import materialize_and_check

# Headings are in clockwise order, so adding 1 is a right turn.
EAST, SOUTH, WEST, NORTH = range(4)
FRAGMENT_SCHEMA = """
    start_i BIGINT, start_k BIGINT, next_i BIGINT, next_k BIGINT, n_sides BIGINT,
    corners ARRAY<STRUCT<i: BIGINT, j: BIGINT>>
"""
IS_CLOSED_EXPR = "(start_i = next_i AND start_k = next_k)"
# Indices of a ring's sorted `parts` in traversal order. Sorting the parts by their next side gives
# each one's predecessor. Pointer doubling then builds the path backward from the first part.
TRAVERSAL_ORDER_EXPR = """aggregate(
    sequence(0, int(log2(size(parts)))),
    named_struct(
        'way', array(0),
        'jump', sort_array(transform(parts, (part, n) -> struct(part.next_i, part.next_k, n))).n
    ),
    (known, _) -> named_struct(
        'way', concat(known.way, transform(known.way, n -> known.jump[n])),
        'jump', transform(known.jump, n -> known.jump[n])
    ),
    known -> concat(array(0), reverse(slice(known.way, 2, size(parts) - 1)))
)"""


def _trace_fragments(windows: WindowStack) -> Columns:
    """Link the sides that start in each tile into fragments. A ring's smallest side always starts one."""
    padded = np.pad(windows.cells(), ((0, 0), (1, 1), (1, 1)))
    nw = padded[:, :-1, :-1]
    ne = padded[:, :-1, 1:]
    sw = padded[:, 1:, :-1]
    se = padded[:, 1:, 1:]
    has_side = np.stack([se & ~ne, sw & ~se, nw & ~sw, ne & ~nw], axis=-1)
    owned_corners = np.pad(windows.own, ((0, 0), (1, 0), (1, 0)), mode="edge")
    side = np.flatnonzero(has_side & owned_corners[..., None])
    n_windows, n_rows, n_columns, _ = has_side.shape

    def to_side_keys(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        window, row, k = np.unravel_index(sides, (n_windows, n_rows, 4 * n_columns))
        return window, windows.top[window] - 1 + row, 4 * (windows.left[window] - 1) + k

    heading = side % 4
    stride = 4 * np.array([1, n_columns, -1, -n_columns])[heading]
    left, ahead, right = (
        side - heading + stride + (heading + turn) % 4 for turn in (-1, 0, 1)
    )
    # Preferring left turns connects cells that touch only at a corner (8-connectivity).
    next_side = np.select(
        [has_side.take(left), has_side.take(ahead)], [left, ahead], right
    )
    is_turn = ~has_side.take(side - stride, mode="wrap")

    index = np.arange(len(side))
    successor = np.searchsorted(side, next_side)
    next_in_tile = side.take(successor, mode="clip") == next_side
    component_min = label_components(
        len(side), index[next_in_tile], successor[next_in_tile]
    )
    path_end, steps_to_end = find_path_ends(
        np.where(next_in_tile & (successor != component_min), successor, index)
    )
    order = np.lexsort((-steps_to_end, path_end))
    fragment_ends, fragment_starts, fragment_ids, n_sides = np.unique(
        path_end[order], return_index=True, return_inverse=True, return_counts=True
    )
    turn_mask = is_turn[order]
    _, turn_i, turn_k = to_side_keys(side[order[turn_mask]])
    corners = build_grouped_list_array(
        fragment_ids[turn_mask], len(fragment_ends), i=turn_i, j=turn_k // 4
    )
    return (
        *to_side_keys(side[order[fragment_starts]]),
        *to_side_keys(next_side[fragment_ends])[1:],
        n_sides,
        corners,
    )


def _assemble_rings(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge open fragments into rings, each keyed by the smallest start side of its fragments."""
    endpoint_columns = ["start_i", "start_k", "next_i", "next_k"]
    edges = fragments.select(*keys, *endpoint_columns).toDF(*keys, *NODE, *ROOT)
    ring_labels = connected_components(edges, keys).toDF(
        *keys, "start_i", "start_k", *ROOT
    )
    return (
        null_safe_join(fragments, ring_labels, keys, ["start_i", "start_k"])
        .groupBy(*keys, *ROOT)
        .agg(
            F.expr("sum(n_sides) AS n_sides"),
            F.expr(
                f"sort_array(collect_list(struct({', '.join(endpoint_columns)}, corners))) AS parts"
            ),
        )
        .selectExpr(
            *keys,
            "root_i AS start_i",
            "root_j AS start_k",
            "n_sides",
            f"flatten(transform({TRAVERSAL_ORDER_EXPR}, n -> parts[n].corners)) AS corners",
        )
    )


def trace_outlines(blocks: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Return one row per ring, with its turning `corners` starting at the smallest, (`start_i`, `start_j`).

    Outer rings run clockwise and holes (`is_hole`) counterclockwise. Each tile traces its own
    sides, so only the fragments of rings that cross tiles are shuffled and merged into one row.
    """
    fragments = map_block_windows(
        blocks, _trace_fragments, FRAGMENT_SCHEMA, tile_side, reach=2
    )
    fragments, has_open_fragments = materialize_and_check(
        fragments, "fragments", f"NOT {IS_CLOSED_EXPR}"
    )
    keys = grid_columns(blocks)
    rings = fragments.filter(IS_CLOSED_EXPR)
    if has_open_fragments:
        rings = union_all(
            [rings, _assemble_rings(fragments.filter(f"NOT {IS_CLOSED_EXPR}"), keys)]
        )
    return rings.selectExpr(
        *keys,
        "start_i",
        "start_k div 4 AS start_j",
        f"start_k % 4 = {SOUTH} AS is_hole",
        "n_sides",
        "corners",
    )
