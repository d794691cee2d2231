"""Coordinate arithmetic. Rows `i` and columns `j` are 1-based; tiles and bands are 0-based."""

from collections.abc import Iterable

from gridloom.arguments import validate_int

Offset = tuple[int, int]

# Default key columns that identify a grid. Operators can be given a different key.
GRID_KEY = ("grid_id",)
CELL_KEY = (*GRID_KEY, "i", "j")
# Each row includes its grid's extent, so one DataFrame can hold grids of different sizes.
EXTENT_COLUMNS = ("height", "width")


def square(radius: int) -> list[Offset]:
    """Return the offsets (di, dj) of a square window in row-major order."""
    axis_offsets = range(-radius, radius + 1)
    return [(di, dj) for di in axis_offsets for dj in axis_offsets]


WINDOW_OFFSETS = square(1)
NEIGHBOR_OFFSETS = [offset for offset in WINDOW_OFFSETS if offset != (0, 0)]


def offset_column_name(column: str, di: int, dj: int) -> str:
    """Return the name of `column` at an offset, e.g. `v_nw`, `v_n`, `v_nne`, or `v` for (0, 0)."""
    suffix = "n" * -di + "s" * di + "w" * -dj + "e" * dj
    return f"{column}_{suffix}" if suffix else column


def explode_offsets(offsets: Iterable[Offset]) -> str:
    """Return a generator expression that emits one `di, dj` row per offset."""
    structs = ", ".join(f"struct({di}, {dj})" for di, dj in offsets)
    return f"inline(array({structs})) AS (di, dj)"


def in_extent(i: str = "i", j: str = "j") -> str:
    """Test whether a position is within its grid's extent. Null inputs can give a null result."""
    return f"({i} >= 1 AND {i} <= height AND {j} >= 1 AND {j} <= width)"


def tile_index(coordinate: str, tile_size: int | str) -> str:
    """Return the tile index of a positive coordinate along one axis."""
    return f"(({coordinate} - 1) div {tile_size})"


def downsample_coordinate(coordinate: str, level: int | str) -> str:
    """Downsample a coordinate by a factor of 2^level."""
    return f"(shiftright({coordinate} - 1L, {level}) + 1)"


def band_index(i: str, num_bands: int) -> str:
    """Return the band index of row `i`. Bands have equal height, plus any remainder in the last."""
    validate_int("bands", num_bands, 1)
    unclamped_index = tile_index(i, f"(height div {num_bands})")
    return f"int(if(height < {num_bands}, {num_bands - 1}, least({unclamped_index}, {num_bands - 1})))"


def flat_index(i: str, j: str, width: int | str) -> str:
    """Return a position's index in a row-major array padded by one cell on every side."""
    return f"({i} * ({width} + 2L) + {j})"


def flat_position(index: str, width: str) -> tuple[str, str]:
    """Convert a flat index back to its row and column. Inverse of `flat_index`."""
    return f"({index} div ({width} + 2L))", f"({index} % ({width} + 2L))"


def floor_div(dividend: str, divisor: str) -> str:
    """Return the exact integer quotient, rounded toward negative infinity. Needs `divisor` > 0."""
    return f"(({dividend} - pmod({dividend}, {divisor})) div {divisor})"
