"""NumPy helpers for kernels. A *stack* is a (tile, row, column) array of values or bit planes."""

import numpy as np
import pyarrow as pa

from gridloom.functions.bits import BLOCK_SIDE

FIRST_COLUMN_MASK = np.uint64(0x0101010101010101)


def integers(values: pa.Array) -> np.ndarray:
    """Convert an Arrow integer array without nulls to a NumPy int64 array."""
    return values.to_numpy().astype(np.int64, copy=False)


def build_grouped_list_array(
    group_ids: np.ndarray, count: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build a list of structs for each of `count` groups, preserving input order within a group."""
    order = np.argsort(group_ids, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(group_ids, minlength=count))])
    structs = pa.StructArray.from_arrays(
        [field[order] for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def shift(stack: np.ndarray, di: int, dj: int, fill_value: int = 0) -> np.ndarray:
    """Return each element's neighbor at offset (di, dj), or `fill_value` if out of bounds."""

    def axis_slice(offset: int) -> slice:
        return slice(offset, None) if offset >= 0 else slice(offset)

    shifted = np.full_like(stack, fill_value)
    shifted[:, axis_slice(-di), axis_slice(-dj)] = stack[
        :, axis_slice(di), axis_slice(dj)
    ]
    return shifted


def pack_bit_planes(mask: np.ndarray) -> np.ndarray:
    """Pack a stack of masks into one bit plane per block. Sides must be multiples of BLOCK_SIDE."""
    n_tiles, height, width = mask.shape
    row_bytes = np.packbits(mask, bitorder="little").reshape(
        n_tiles, height // BLOCK_SIDE, BLOCK_SIDE, width // BLOCK_SIDE
    )
    return np.ascontiguousarray(row_bytes.swapaxes(2, 3)).view("<u8")[..., 0]


def unpack_bit_planes(planes: np.ndarray) -> np.ndarray:
    """Unpack bit planes into a stack of masks. This is the inverse of `pack_bit_planes`."""
    n_tiles, n_rows, n_cols = planes.shape
    row_bytes = planes[..., None].view(np.uint8).swapaxes(2, 3)
    mask = np.unpackbits(row_bytes, bitorder="little").view(bool)
    return mask.reshape(n_tiles, BLOCK_SIDE * n_rows, BLOCK_SIDE * n_cols)


def shift_planes(planes: np.ndarray, di: int, dj: int) -> np.ndarray:
    """Shift a stack of bit planes like `shift`, by at most one position along each axis."""
    if dj > 0:
        planes = (planes & ~FIRST_COLUMN_MASK) >> 1 | (
            shift(planes, 0, 1) & FIRST_COLUMN_MASK
        ) << 7
    elif dj < 0:
        planes = (
            planes << 1 & ~FIRST_COLUMN_MASK
            | shift(planes, 0, -1) >> 7 & FIRST_COLUMN_MASK
        )
    if di > 0:
        planes = planes >> 8 | shift(planes, 1, 0) << 56
    elif di < 0:
        planes = planes << 8 | shift(planes, -1, 0) >> 56
    return planes
