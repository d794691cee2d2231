"""Dense multi-resolution fields on overlapping tiles, for iterations that span a whole grid.

Each row of a *patch table* is a message addressed to one tile at one `level`. It holds `patches`:
named rectangular arrays to be summed into that tile's window. Level 0 is the full-resolution grid,
and each higher level has a node at every `factor`th position of the level below.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import EXTENT_COLUMNS
from gridloom.operators.groups import MAX_WORK_PER_SLICE, map_groups
from gridloom.operators.joins import union_all
from gridloom.operators.tiles import TILE_KEYS, per_tile
from gridloom.operators.windows import Columns

MESSAGE_SCHEMA = """
    level INT, tile_i BIGINT, tile_j BIGINT, amount DOUBLE,
    patches ARRAY<STRUCT<name: STRING, top: INT, west: INT, rows: INT, columns: INT, data: BINARY>>
"""


@dataclass(frozen=True)
class Tiling:
    """The tile `side` and `halo` width used at every level, and the coarsening `factor` between levels."""

    side: int = 512
    halo: int = 32
    factor: int = 16

    def __post_init__(self) -> None:
        validate_int("factor", self.factor, 2)
        validate_int("halo", self.halo, self.factor)
        validate_int("side", self.side, 2 * self.halo)
        if self.side % self.factor or self.halo % self.factor:
            raise ValueError("side and halo must be multiples of the factor")

    def coarser(self, sizes: np.ndarray, levels: int = 1) -> np.ndarray:
        """Return the number of nodes that enclose `sizes` positions after coarsening `levels` times."""
        for _ in range(levels):
            sizes = -(-sizes // self.factor) + 1
        return sizes

    def top_level(self, size: int) -> int:
        """Return the first level at which a grid of this size fits in one tile."""
        return 0 if size <= self.side else 1 + self.top_level(self.coarser(size))

    def window(
        self, tile_index: Sequence[int], extent: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 0-based start and exclusive end of a tile's window on both axes."""
        tile_start = np.array(tile_index) * self.side
        return np.maximum(tile_start - self.halo, 0), np.minimum(
            tile_start + self.side + self.halo, extent
        )


def _crop(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return values[..., start[0] : end[0], start[1] : end[1]]


def _places(first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int]]:
    return product(range(first[0], last[0] + 1), range(first[1], last[1] + 1))


class Tile:
    """A tile and the patches it received. Its fields are single-window stacks."""

    def __init__(self, row: pa.RecordBatch, tiling: Tiling) -> None:
        self.row = row
        self.tiling = tiling
        self.level = row["level"][0].as_py()
        self.place = np.array([self.number(name) for name in TILE_KEYS])
        self.extent = self._extent_at(self.level)
        self.start, self.end = tiling.window(self.place, self.extent)
        self.shape = self.end - self.start
        self.outbox = defaultdict(list)

    def _extent_at(self, level: int) -> np.ndarray:
        return self.tiling.coarser(
            np.array([self.number(name) for name in EXTENT_COLUMNS]), level
        )

    def number(self, column: str) -> float:
        """Return the value of `column` in the tile's row."""
        return self.row[column][0].as_py()

    def _depths(self, axis: int) -> np.ndarray:
        """Return each row's or column's distance to the nearest boundary between tiles; negative in the halo."""
        coords = np.arange(self.start[axis], self.end[axis])
        tile_start = self.place[axis] * self.tiling.side
        tile_end = tile_start + self.tiling.side
        unbounded = np.full(len(coords), np.inf)
        start_distance = coords + 0.5 - tile_start if tile_start else unbounded
        return np.minimum(
            start_distance,
            tile_end - 0.5 - coords if tile_end < self.extent[axis] else unbounded,
        )

    def own(self) -> np.ndarray:
        """Return the mask of the positions that the tile owns, excluding the halo."""
        return np.outer(self._depths(0) > 0, self._depths(1) > 0)[None]

    def taper(self) -> np.ndarray:
        """Return weights that taper to 0 at the halo's outer edge. Their squares sum to 1 across tiles."""
        ramps = (
            np.clip(self._depths(axis) / (self.tiling.halo - 0.5), -1, 1)
            for axis in (0, 1)
        )
        return np.outer(*(np.sin(np.pi / 4 * (1 + ramp)) for ramp in ramps))[None]

    def field(
        self, name: str, shape: np.ndarray | None = None, layers: int = 1
    ) -> np.ndarray:
        """Sum the patches called `name` into an array of `shape`, which defaults to the window's."""
        total = np.zeros((layers, *(self.shape if shape is None else shape)))
        for patch in self.row["patches"][0].values:
            if patch["name"].as_py() == name:
                start = np.array([patch["top"].as_py(), patch["west"].as_py()])
                size = patch["rows"].as_py(), patch["columns"].as_py()
                values = np.frombuffer(patch["data"].as_buffer()).reshape(layers, *size)
                _crop(total, start, start + size)[:] += values
        return total

    def _post(
        self, address: tuple, name: str, values: np.ndarray, offset: Sequence[int]
    ) -> None:
        self.outbox[address].append(
            (name, *offset, *values.shape[-2:], values.astype(float).tobytes())
        )

    def keep(self, **fields: np.ndarray) -> None:
        """Carry fields over to the next step by sending them to this same tile."""
        for name, values in fields.items():
            self._post((self.level, *self.place), name, values, (0, 0))

    def share(self, name: str, values: np.ndarray, upward: bool = False) -> None:
        """Send a field to every tile whose window it overlaps.

        If `upward` is set, the field is defined on the next coarser level and sent to its tiles.
        """
        level = self.level + upward
        start = self.start // self.tiling.factor**upward
        extent = self._extent_at(level)
        end = start + values.shape[-2:]
        side, halo = self.tiling.side, self.tiling.halo
        first = np.maximum(start - halo, 0)
        last = np.minimum(end + halo, extent) - 1
        for tile_index in _places(first // side, last // side):
            window_start, window_end = self.tiling.window(tile_index, extent)
            overlap_start = np.maximum(start, window_start)
            overlap_end = np.minimum(end, window_end)
            overlap = _crop(values, overlap_start - start, overlap_end - start)
            self._post(
                (level, *tile_index), name, overlap, overlap_start - window_start
            )

    def hand_down(self, name: str, values: np.ndarray) -> None:
        """Send each child tile on the next finer level the nodes of a field that enclose its window."""
        tiling = self.tiling
        extent = self._extent_at(self.level - 1)
        first_child = self.place * tiling.factor
        last_child = np.minimum(
            first_child + tiling.factor - 1, (extent - 1) // tiling.side
        )
        for child_index in _places(first_child, last_child):
            start, end = tiling.window(child_index, extent)
            offset = start // tiling.factor - self.start
            nodes = _crop(values, offset, offset + tiling.coarser(end - start))
            self._post((self.level - 1, *child_index), name, nodes, (0, 0))


def group_patches_by_tile(
    keys: Sequence[str], level: int, *tables: DataFrame
) -> DataFrame:
    """Return one row per tile at `level`, with all the patches that `tables` address to it."""
    messages = union_all(tables).filter(f"level = {level}")
    return per_tile(
        messages, [*keys, "level"], "flatten(collect_list(patches)) AS patches"
    )


def map_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    tiling: Tiling,
    step: Callable[[Tile], float | None],
) -> DataFrame:
    """Run `step` on each tile and return the messages it sends as a patch table.

    The return value of `step` becomes the `amount` of the row that the tile addresses to itself.
    """

    def process_tile(row: pa.RecordBatch) -> Columns:
        amount = step(tile := Tile(row, tiling))
        own_address = (tile.level, *tile.place)
        amounts = [
            amount if address == own_address else None for address in tile.outbox
        ]
        addresses = np.array(list(tile.outbox), np.int64).reshape(-1, 3).T
        return (
            np.zeros(len(amounts), np.int64),
            *addresses,
            amounts,
            list(tile.outbox.values()),
        )

    return map_groups(
        tiles, keys, process_tile, MESSAGE_SCHEMA, work=str(MAX_WORK_PER_SLICE)
    )
