"""Binary morphology on block tables: erosion, dilation and thinning."""

import numpy as np
from pyspark.sql import DataFrame

from gridloom.arguments import validate_int
from gridloom.functions import bits
from gridloom.functions.coordinates import WINDOW_OFFSETS
from gridloom.operators.blocks import (
    BLOCK_COLUMNS,
    explode_positions,
    grid_columns,
    with_neighbor_planes,
)
from gridloom.operators.passes import PACKED_TILE_SIDE, iterate_until_stable
from gridloom.operators.stacks import shift, shift_planes
from gridloom.operators.tiles import TILE_SIDE
from gridloom.operators.windows import Columns, WindowStack, map_block_windows

CLOCKWISE_FROM_NORTH = [
    (-1, 0),
    (-1, 1),
    (0, 1),
    (1, 1),
    (1, 0),
    (1, -1),
    (0, -1),
    (-1, -1),
]
BORDER_PLANES = {
    (-1, 0): "first_row",
    (1, 0): "last_row",
    (0, -1): "first_column",
    (0, 1): "last_column",
}


def _with_borders(blocks: DataFrame) -> DataFrame:
    borders = (
        f"{bits.border(*offset)} AS {name}" for offset, name in BORDER_PLANES.items()
    )
    return blocks.selectExpr("*", f"{bits.inside()} AS inside", *borders)


def _dilation_expr(plane: str) -> str:
    return f"(inside & {bits.union(bits.shift_plane(di, dj, plane) for di, dj in WINDOW_OFFSETS)})"


def _erosion_expr(plane: str) -> str:
    """Build a 3x3 erosion. Out-of-bounds positions count as occupied, so borders do not erode."""
    neighbor_masks = (
        [
            bits.shift_plane(di, dj, plane),
            BORDER_PLANES.get((di, 0), "0L"),
            BORDER_PLANES.get((0, dj), "0L"),
        ]
        for di, dj in WINDOW_OFFSETS
    )
    return bits.intersection(map(bits.union, neighbor_masks))


def open_close(blocks: DataFrame) -> DataFrame:
    """Return each position in the 3x3 dilation, flagged `occupied`, `eroded`, `opened`, `closed`."""
    keys = grid_columns(blocks)
    first_pass = _with_borders(with_neighbor_planes(blocks)).selectExpr(
        *keys,
        *BLOCK_COLUMNS,
        "bits",
        f"{_erosion_expr('bits')} AS shrunk",
        f"{_dilation_expr('bits')} AS grown",
    )
    second_pass = _with_borders(
        with_neighbor_planes(first_pass, planes=["bits", "shrunk", "grown"])
    ).selectExpr(
        "*",
        f"{_dilation_expr('shrunk')} AS regrown",
        f"{_erosion_expr('grown')} AS reshrunk",
    )
    flags = {
        "occupied": "bits",
        "eroded": "shrunk",
        "opened": "regrown",
        "closed": "reshrunk",
    }
    return explode_positions(second_pass, "grown").selectExpr(
        *keys,
        "i",
        "j",
        *(f"{bits.is_set(plane)} AS {flag}" for flag, plane in flags.items()),
    )


def _thinning_pass(planes: np.ndarray, _: np.ndarray) -> np.ndarray:
    for rotation in (0, 4):
        neighbors = [shift_planes(planes, di, dj) for di, dj in CLOCKWISE_FROM_NORTH]
        any_transition = multiple_transitions = two_occupied = two_empty = (
            np.zeros_like(planes)
        )
        for current, following in zip(neighbors, neighbors[1:] + neighbors[:1]):
            multiple_transitions = (
                multiple_transitions | any_transition & ~current & following
            )
            any_transition = any_transition | ~current & following
            two_occupied = two_occupied | current & following
            two_empty = two_empty | ~(current | following)
        # A cell is removable if its occupied neighbors form one contiguous arc of two to six cells.
        removable = ~multiple_transitions & two_occupied & two_empty
        north, east, south, west = (neighbors[(k + rotation) % 8] for k in (0, 2, 4, 6))
        planes = planes & (~removable | east & south & (north | west))
    return planes


def thin(
    blocks: DataFrame, tile_side: int = PACKED_TILE_SIDE, passes_per_round: int = 64
) -> DataFrame:
    """Skeletonize the shapes in a block table using Zhang-Suen thinning (1984).

    Each pass removes south-east and then north-west boundary cells, so it needs a halo of two.
    """
    return iterate_until_stable(
        blocks, _thinning_pass, 2, tile_side, passes_per_round
    ).drop("n_passes")


def buffer_distance(
    blocks: DataFrame, radius: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Compute the Chebyshev `distance` to the nearest cell (`near_i`, `near_j`), up to `radius`.

    Positions farther away are omitted, and ties are broken in row-major order. Each iteration
    propagates the lowest cell index in each 3x3 window to the positions not yet reached.
    """
    validate_int("radius", radius)

    def kernel(windows: WindowStack) -> Columns:
        cells = windows.cells()
        sentinel = np.int32(cells.size)
        nearest = np.where(
            cells, np.arange(sentinel, dtype=np.int32).reshape(cells.shape), sentinel
        )
        distance = np.zeros(cells.shape, np.int32)
        for _ in range(radius):
            window_min = nearest
            for di, dj in ((0, 1), (1, 0)):
                neighbor_min = np.minimum(
                    shift(window_min, di, dj, sentinel),
                    shift(window_min, -di, -dj, sentinel),
                )
                window_min = np.minimum(window_min, neighbor_min)
            unreached = nearest == sentinel
            distance += unreached
            np.copyto(nearest, window_min, where=unreached)
        index = np.flatnonzero(windows.own & (nearest != sentinel))
        _, near_i, near_j = windows.position(nearest.ravel()[index])
        return *windows.position(index), distance.ravel()[index], near_i, near_j

    schema = "i BIGINT, j BIGINT, distance INT, near_i BIGINT, near_j BIGINT"
    return map_block_windows(blocks, kernel, schema, tile_side, radius)
