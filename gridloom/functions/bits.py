"""SQL expressions over *bit planes*: BIGINTs with one bit per position of an 8x8 block.

Bit `8 * row + column` represents the position at that 0-based row and column of the block, so one
machine instruction processes 64 positions. Expressions that cross a block boundary read the columns
added by `operators.blocks.with_neighbor_planes`.

Planes should never be nullable: Spark would infer a null check from any filter on one and push it
down with all of the plane's arithmetic inlined, which can exceed the JVM's code size limit.
"""

from collections.abc import Iterable

from gridloom.functions.coordinates import offset_column_name

BLOCK_SIDE = 8
BLOCK_INDICES = range(BLOCK_SIDE)


def rectangle_mask(
    rows: Iterable[int] = BLOCK_INDICES, columns: Iterable[int] = BLOCK_INDICES
) -> str:
    """Return a literal mask of the positions in both the given rows and the given columns."""
    row_mask = sum(1 << column for column in columns)
    mask = sum(row_mask << (BLOCK_SIDE * row) for row in rows)
    return f"{mask - (1 << 64) if mask >> 63 else mask}L"


def facing(di: int, dj: int, radius: int) -> str:
    """Return a literal mask of the positions within `radius` of the block at offset (di, dj)."""
    indices_by_offset = {
        -1: BLOCK_INDICES[:radius],
        0: BLOCK_INDICES,
        1: BLOCK_INDICES[-radius:],
    }
    return rectangle_mask(indices_by_offset[di], indices_by_offset[dj])


def union(planes: Iterable[str]) -> str:
    """Return the bitwise OR of the planes."""
    return f"({' | '.join(planes) or '0L'})"


def intersection(planes: Iterable[str]) -> str:
    """Return the bitwise AND of the planes."""
    return f"({' & '.join(planes) or '-1L'})"


def block_index(coordinate: str) -> str:
    """Return a coordinate's block index along one axis, or -1 for coordinates below 1."""
    return f"shiftright(greatest({coordinate}, 0L) - 1, 3)"


def bit_index(i: str = "i", j: str = "j") -> str:
    """Return a position's bit index within its block. Overflow-safe for any coordinate."""
    return f"int(((({i} & 7) - 1) & 7) * 8 + ((({j} & 7) - 1) & 7))"


def value_at(plane: str, bit: str = "bit") -> str:
    """Extract one bit of a plane as 0 or 1."""
    return f"(shiftright({plane}, {bit}) & 1)"


def is_set(plane: str, bit: str = "bit") -> str:
    """Test whether a bit of a plane is set."""
    return f"({value_at(plane, bit)} = 1)"


def inside() -> str:
    """Return a mask of the positions within the grid extent. The block must start in bounds."""
    last_row = f"int(greatest(0, least(7, height - 1L - {BLOCK_SIDE} * block_i)))"
    last_column = f"int(greatest(0, least(7, width - 1L - {BLOCK_SIDE} * block_j)))"
    first_column_mask = rectangle_mask(columns=[0])
    columns = f"(shiftleft((shiftleft(1L, {last_column}) - 1) * {first_column_mask}, 1) | {first_column_mask})"
    return f"(shiftrightunsigned(-1L, 56 - 8 * {last_row}) & {columns})"


def border(di: int, dj: int) -> str:
    """Return a mask of the grid's outermost row or column in the cardinal direction (di, dj)."""
    block, size, stride = (
        ("block_i", "height", BLOCK_SIDE) if di else ("block_j", "width", 1)
    )
    edge_mask = rectangle_mask(rows=[0]) if di else rectangle_mask(columns=[0])
    edge_index = f"({size} - 1)" if di + dj > 0 else "0"
    return f"if({block} = shiftright({edge_index}, 3), shiftleft({edge_mask}, {stride} * int({edge_index} & 7)), 0L)"


def shift_plane(di: int, dj: int, plane: str = "bits") -> str:
    """Shift `plane` so that each position holds the value at offset (di, dj) from it."""

    def shift_bits(word: str, distance: int) -> str:
        if distance < 0:
            return f"shiftleft({word}, {-distance})"
        return f"shiftrightunsigned({word}, {distance})"

    def shift_columns(block_di: int) -> str:
        current = offset_column_name(plane, block_di, 0)
        if not dj:
            return current
        block_dj = 1 if dj > 0 else -1
        neighbor = offset_column_name(plane, block_di, block_dj)
        in_block_mask = rectangle_mask(
            columns=[column for column in BLOCK_INDICES if column + dj in BLOCK_INDICES]
        )
        return f"({shift_bits(current, dj)} & {in_block_mask} | {shift_bits(neighbor, dj - BLOCK_SIDE * block_dj)} & ~({in_block_mask}))"

    if not di:
        return shift_columns(0)
    block_di = 1 if di > 0 else -1
    neighbor_rows = shift_bits(
        shift_columns(block_di), BLOCK_SIDE * (di - BLOCK_SIDE * block_di)
    )
    return union([shift_bits(shift_columns(0), BLOCK_SIDE * di), neighbor_rows])


# Output columns of `operators.neighbors.count_neighbors`. Each plane holds one bit of every
# position's neighbor count, least significant first.
COUNT_BIT_PLANES = ("ones", "twos", "fours", "eights")


def neighbor_count_at(bit: str = "bit") -> str:
    """Return the neighbor count of a single position."""
    terms = (
        f"{1 << k} * {value_at(plane, bit)}" for k, plane in enumerate(COUNT_BIT_PLANES)
    )
    return f"({' + '.join(terms)})"


def neighbor_count_mask(counts: Iterable[int]) -> str:
    """Return a mask of the positions whose neighbor count is in `counts`."""
    return union(
        intersection(
            plane if n >> k & 1 else f"~{plane}"
            for k, plane in enumerate(COUNT_BIT_PLANES)
        )
        for n in sorted(counts)
    )
