"""Run NumPy kernels over overlapping tiles, for operations that SQL expressions cannot express.

Spark splits the grids into tiles, adds a halo to each and shuffles them. A task receives many tiles
per Arrow batch and stacks those of similar size, so a kernel incurs its Python overhead once per
stack, however small the grids are. Task memory depends on the tile side, not on the data.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.functions.bits import BLOCK_SIDE
from gridloom.functions.coordinates import EXTENT_COLUMNS
from gridloom.operators.blocks import BLOCK_COLUMNS, FIRST_I, FIRST_J, grid_columns
from gridloom.operators.joins import null_safe_join, union_all
from gridloom.operators.stacks import integers, unpack_bit_planes
from gridloom.operators.tiles import (
    TILE_KEYS,
    Side,
    replicate_along_axis,
    replicate_to_tiles,
    per_tile,
)

MAX_STACK_POSITIONS = 1 << 19


class WindowStack:
    """A stack of tiles with their halos, exposed as arrays of `shape` (tile, row, column).

    Each window is clipped to its grid's extent, then padded on the bottom and right to fit the
    stack. Its element [0, 0] is at (`top`, `left`); its tile starts at (`first_i`, `first_j`).
    """

    def __init__(
        self, tiles: pa.RecordBatch, side: int, halo: int, size: tuple[int, int]
    ) -> None:
        self.tiles = tiles
        self.side = side
        self.shape = (len(tiles), *size)
        self.first_i, self.first_j = (self.column(key) * side + 1 for key in TILE_KEYS)
        self.top, self.left = np.maximum(self.first_i - halo, 1), np.maximum(
            self.first_j - halo, 1
        )

    def column(self, name: str) -> np.ndarray:
        """Return an integer column as an array with one value per window."""
        return integers(self.tiles.column(name))

    def entries(self, name: str) -> tuple[np.ndarray, pa.StructArray]:
        """Flatten an array column, returning each element's window index and the elements."""
        lists = self.tiles.column(name)
        return integers(lists.value_parent_indices()), lists.flatten()

    def box(
        self, top: ArrayLike, bottom: ArrayLike, left: ArrayLike, right: ArrayLike
    ) -> np.ndarray:
        """Return the mask of one inclusive box of positions per window, clipped to the extent."""
        i = self.top + np.arange(self.shape[1])[:, None]
        j = self.left + np.arange(self.shape[2])[:, None]
        row_mask = (i >= top) & (i <= np.minimum(bottom, self.column("height")))
        column_mask = (j >= left) & (j <= np.minimum(right, self.column("width")))
        return row_mask.T.copy()[:, :, None] & column_mask.T.copy()[:, None, :]

    @cached_property
    def inside(self) -> np.ndarray:
        """Mask of the positions within the extent."""
        return self.box(1, self.column("height"), 1, self.column("width"))

    @cached_property
    def own(self) -> np.ndarray:
        """Mask of the tile's own positions within the extent, excluding the halo."""
        max_offset = self.side - 1
        return self.box(
            self.first_i,
            self.first_i + max_offset,
            self.first_j,
            self.first_j + max_offset,
        )

    def position(
        self, flat_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert flat stack indices to window indices and grid coordinates `i`, `j`."""
        window_idx, row, column = np.unravel_index(flat_idx, self.shape)
        return window_idx, self.top[window_idx] + row, self.left[window_idx] + column

    def index(self, window_idx: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Convert window indices and grid coordinates to flat indices; inverse of `position`."""
        row = i - self.top[window_idx]
        column = j - self.left[window_idx]
        return np.ravel_multi_index((window_idx, row, column), self.shape)

    def planes(self, name: str = "bits") -> np.ndarray:
        """Return a field of the collected blocks as a stack of bit planes."""
        window_idx, blocks = self.entries("blocks")
        planes = np.zeros(
            (self.shape[0], self.shape[1] // BLOCK_SIDE, self.shape[2] // BLOCK_SIDE),
            "<u8",
        )
        row = integers(blocks.field("block_i")) - self.top[window_idx] // BLOCK_SIDE
        column = integers(blocks.field("block_j")) - self.left[window_idx] // BLOCK_SIDE
        planes[window_idx, row, column] = integers(blocks.field(name))
        return planes

    def cells(self, name: str = "bits") -> np.ndarray:
        """Return a field of the collected blocks, unpacked into a mask."""
        return unpack_bit_planes(self.planes(name))

    def _elements(self) -> tuple[np.ndarray, pa.Array]:
        """Flatten the collected strips, returning each element's flat index and the elements."""
        window_idx, strips = self.entries("strips")
        i, first_j, arrays = strips.flatten()
        lengths = integers(arrays.value_lengths())
        elements = arrays.flatten()
        offsets = (
            self.index(window_idx, integers(i), integers(first_j))
            - lengths.cumsum()
            + lengths
        )
        return np.repeat(offsets, lengths) + np.arange(len(elements)), elements

    def covered(self) -> np.ndarray:
        """Return the mask of positions covered by a strip element, including null elements."""
        mask = np.zeros(self.shape, bool)
        mask.ravel()[self._elements()[0]] = True
        return mask

    def values(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the collected strips as 64-bit values (0 where missing) and a validity mask."""
        flat_idx, elements = self._elements()
        flat_idx = flat_idx[elements.is_valid().to_numpy(zero_copy_only=False)]
        non_null_values = elements.drop_null().to_numpy()
        values = np.zeros(self.shape, np.promote_types(non_null_values.dtype, np.int64))
        is_valid = np.zeros(self.shape, bool)
        values.ravel()[flat_idx], is_valid.ravel()[flat_idx] = non_null_values, True
        return values, is_valid


# A kernel returns the window index of each result row, followed by the result columns.
Columns = Sequence[np.ndarray | pa.Array]
Kernel = Callable[[WindowStack], Columns]


def _iter_window_stacks(tiles: pa.RecordBatch, halo: int) -> Iterator[WindowStack]:
    """Yield stacks of tiles grouped by tile side and by window size rounded up to powers of two."""
    side = integers(tiles.column("tile_side"))

    def padded_length(tile_key: str, size: str) -> np.ndarray:
        start = integers(tiles.column(tile_key)) * side
        end = np.minimum(start + side + halo, integers(tiles.column(size)))
        length = np.maximum(end - np.maximum(start - halo, 0), BLOCK_SIDE)
        return np.minimum(
            2 ** np.ceil(np.log2(length)).astype(np.int64), side + 2 * halo
        )

    sizes = np.stack(
        [side, padded_length("tile_i", "height"), padded_length("tile_j", "width")], 1
    )
    for tile_side, height, width in np.unique(sizes, axis=0).tolist():
        group_idx = np.flatnonzero((sizes == (tile_side, height, width)).all(axis=1))
        tiles_per_stack = max(1, MAX_STACK_POSITIONS // (height * width))
        for start in range(0, len(group_idx), tiles_per_stack):
            chunk = tiles.take(group_idx[start : start + tiles_per_stack])
            yield WindowStack(chunk, tile_side, halo, (height, width))


def map_windows(
    tiles: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    result_schema: str,
    side: Side,
    halo: int,
) -> DataFrame:
    """Apply `kernel` to collected tiles, returning `keys` plus the columns in `result_schema`."""
    schema = StructType(
        [*(tiles.schema[key] for key in keys), *StructType.fromDDL(result_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for windows in _iter_window_stacks(batch, halo):
                window_idx, *columns = kernel(windows)
                key_columns = [
                    windows.tiles.column(key).take(window_idx) for key in keys
                ]
                yield pa.record_batch([*key_columns, *columns], schema=arrow_schema)

    return tiles.selectExpr("*", f"{side} AS tile_side").mapInArrow(
        apply_kernel, schema
    )


def gather_strips(
    strips: DataFrame,
    by: Sequence[str],
    side: Side,
    halo: int,
    **extra_tables: DataFrame,
) -> DataFrame:
    """Collect `strips` into one row per tile. They must already be cut to its columns and halo.

    Each extra table has tile keys and an `entry`, collected under its name in the same shuffle.
    """
    keys = [*by, *EXTENT_COLUMNS]
    entry_expr = "struct(i, first_j, vals) AS entry"
    tables = {
        "strips": replicate_along_axis(strips, "i", side, halo).selectExpr(
            "*", entry_expr
        ),
        **extra_tables,
    }
    entries = (
        table.selectExpr(*keys, *TILE_KEYS, f"entry AS {name}")
        for name, table in tables.items()
    )
    collect_exprs = (f"collect_list({name}) AS {name}" for name in tables)
    return per_tile(union_all(entries), keys, *collect_exprs)


def replicate_blocks_to_tiles(blocks: DataFrame, side: int, halo: int) -> DataFrame:
    """Replicate each block to every tile whose window contains it."""
    if side % BLOCK_SIDE:
        raise ValueError(f"the tile side must be a multiple of {BLOCK_SIDE}")
    return replicate_to_tiles(
        blocks, side, halo, (FIRST_I, FIRST_I), (FIRST_J, FIRST_J)
    )


def map_block_windows(
    blocks: DataFrame,
    kernel: Kernel,
    result_schema: str,
    side: int,
    reach: int,
    planes: Sequence[str] = ("bits",),
    only: DataFrame | None = None,
) -> DataFrame:
    """Apply `kernel` to a block table's tiles, with a halo of `reach` rounded up to whole blocks.

    Tiles whose window contains no block are skipped, as are those not listed in `only`, if given.
    """
    keys = grid_columns(blocks, planes)
    halo = reach + -reach % BLOCK_SIDE
    collect_expr = (
        f"collect_list(struct({', '.join([*BLOCK_COLUMNS, *planes])})) AS blocks"
    )
    replicated = replicate_blocks_to_tiles(blocks, side, halo)
    tiles = per_tile(
        (
            replicated
            if only is None
            else null_safe_join(replicated, only, keys, TILE_KEYS)
        ),
        keys,
        collect_expr,
    )
    return map_windows(tiles, keys, kernel, result_schema, side, halo)
