"""Occupancy bit-packed into blocks of 8x8 positions, one BIGINT per block.

A *block table* has the columns `block_i`, `block_j` and `bits`. All other columns, including
`height` and `width`, form the grid key and pass through the operators unchanged. A missing block
is empty, and no bit outside the extent is set.

Packing is a `bit_or` aggregation, so repeated readings and stuck cells are deduplicated before the
first shuffle, and later shuffles move up to 64 cells per row. Partitioning by block key distributes
a large grid across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions import bits
from gridloom.functions.coordinates import (
    EXTENT_COLUMNS,
    GRID_KEY,
    WINDOW_OFFSETS,
    offset_column_name,
)
from gridloom.operators.catalog import filter_within_extent
from gridloom.operators.joins import join_lookup, null_safe_join, stripe_salt
from gridloom.operators.tiles import (
    TILE_KEYS,
    TILE_SIDE,
    Span,
    replicate_to_tiles,
    repartition_by_tile,
)

BLOCK_COLUMNS = ("block_i", "block_j")
FIRST_I, FIRST_J = (f"({bits.BLOCK_SIDE} * {block} + 1)" for block in BLOCK_COLUMNS)


def grid_columns(blocks: DataFrame, planes: Sequence[str] = ("bits",)) -> list[str]:
    """Return the grid key columns of a block table."""
    return [name for name in blocks.columns if name not in (*BLOCK_COLUMNS, *planes)]


def with_block_coordinates(rows: DataFrame) -> DataFrame:
    """Add `block_i`, `block_j` and `bit`, which locate each position in a block table."""
    return rows.selectExpr(
        "*",
        f"{bits.block_index('i')} AS block_i",
        f"{bits.block_index('j')} AS block_j",
        f"{bits.bit_index()} AS bit",
    )


def _aggregate_bit_planes(
    rows: DataFrame, keys: Sequence[str], **conditions: str
) -> DataFrame:
    planes = (
        F.expr(f"bit_or(if({condition}, shiftleft(1L, bit), 0L)) AS {plane}")
        for plane, condition in {"bits": "true", **conditions}.items()
    )
    return with_block_coordinates(rows).groupBy(*keys, *BLOCK_COLUMNS).agg(*planes)


def pack_blocks(
    cells: DataFrame, by: Sequence[str] = GRID_KEY, **conditions: str
) -> DataFrame:
    """Pack cells into a block table.

    Cells must include the extent columns and lie within the extent. Duplicates are allowed. Each
    named condition adds a bit plane of that name for the cells that satisfy it.
    """
    return _aggregate_bit_planes(cells, [*by, *EXTENT_COLUMNS], **conditions)


def build_occupancy_blocks(
    rows: DataFrame, grids: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Build a block table from the valid positions in raw rows, adding the `carry` columns of `grids`.

    The catalog is joined after packing, so the join processes blocks rather than every raw row.
    """
    blocks = _aggregate_bit_planes(rows.filter("i >= 1 AND j >= 1"), GRID_KEY)
    valid_blocks = filter_within_extent(blocks, grids, carry, FIRST_I, FIRST_J)
    return valid_blocks.withColumn("bits", F.expr(f"bits & {bits.inside()}"))


def explode_boxes_to_blocks(boxes: DataFrame, span_i: Span, span_j: Span) -> DataFrame:
    """Explode each box into one row per block that its row and column spans overlap.

    Rows are repartitioned by tile first, so a large box is exploded in parallel across many tasks.
    """
    blocks_per_side = TILE_SIDE // bits.BLOCK_SIDE
    blocks, _ = repartition_by_tile(
        replicate_to_tiles(boxes, TILE_SIDE, 0, span_i, span_j), boxes.columns
    )
    for block_col, tile_col, (first, last) in zip(
        BLOCK_COLUMNS, TILE_KEYS, (span_i, span_j)
    ):
        start = f"greatest({tile_col} * {blocks_per_side}, {bits.block_index(first)})"
        end = (
            f"least(({tile_col} + 1) * {blocks_per_side} - 1, {bits.block_index(last)})"
        )
        blocks = blocks.selectExpr(
            "*", f"explode(sequence({start}, {end})) AS {block_col}"
        )
    return blocks.selectExpr(*boxes.columns, *BLOCK_COLUMNS)


def explode_positions(blocks: DataFrame, plane: str = "bits") -> DataFrame:
    """Return one row per set bit in `plane`, with all input columns plus `bit`, `i` and `j`."""
    return (
        blocks.selectExpr("*", f"coalesce({plane}, 0L) AS chosen")
        .selectExpr("*", f"explode(sequence(0, {bits.BLOCK_SIDE**2 - 1})) AS bit")
        .filter(bits.is_set("chosen"))
        .selectExpr(
            "* EXCEPT (chosen)",
            f"{FIRST_I} + shiftright(bit, 3) AS i",
            f"{FIRST_J} + (bit & 7) AS j",
        )
    )


def unpack_blocks(blocks: DataFrame) -> DataFrame:
    """Unpack a block table into one row per occupied cell, with the grid columns, `i` and `j`."""
    return explode_positions(blocks).drop(*BLOCK_COLUMNS, "bits", "bit")


def with_neighbor_planes(
    blocks: DataFrame, reach: int = 1, planes: Sequence[str] = ("bits",)
) -> DataFrame:
    """Add the bit planes of each block's eight neighbors as `bits_nw`, `bits_n`, ...

    The result has a row for each block in the extent within `reach` positions of a set bit, and is
    only accurate up to that distance. Input rows for the same block are merged with a bitwise OR.
    This uses a single aggregation and no join, so it also supports streaming DataFrames.
    """
    validate_int("reach", reach, 1, bits.BLOCK_SIDE)
    keys = grid_columns(blocks, planes)
    targets = ", ".join(
        f"struct({di}, {dj}, {bits.facing(di, dj, reach)})" for di, dj in WINDOW_OFFSETS
    )
    agg_exprs = [
        f"coalesce(bit_or(if(di = {-di} AND dj = {-dj}, {plane}, 0L)), 0L)"
        f" AS {offset_column_name(plane, di, dj)}"
        for plane in planes
        for di, dj in WINDOW_OFFSETS
    ]
    return (
        blocks.selectExpr("*", f"inline(array({targets})) AS (di, dj, edge)")
        .filter(f"({bits.union(planes)} & edge) != 0")
        .withColumns(
            {"block_i": F.expr("block_i + di"), "block_j": F.expr("block_j + dj")}
        )
        .filter(
            f"block_i >= 0 AND block_j >= 0 AND {FIRST_I} <= height AND {FIRST_J} <= width"
        )
        .groupBy(*keys, *BLOCK_COLUMNS)
        .agg(*map(F.expr, agg_exprs))
    )


def overlay(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two block tables into one with the bit planes `old` and `new`."""
    keys = [*grid_columns(old), *BLOCK_COLUMNS]
    combined = old.selectExpr(*keys, "bits AS old", "0L AS new").union(
        new.selectExpr(*keys, "0L", "bits")
    )
    return combined.groupBy(*keys).agg(
        F.expr("bit_or(old) AS old"), F.expr("bit_or(new) AS new")
    )


def join_per_grid(
    blocks: DataFrame, grid_lookup: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Inner join blocks to a lookup table that has one row per grid."""
    return join_lookup(blocks, grid_lookup, by, (), stripe_salt(FIRST_I, FIRST_J))


def filter_cells_by_blocks(
    cells: DataFrame, blocks: DataFrame, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Filter `cells` to the positions set in `blocks`, adding `bit` and any extra bit planes."""
    joined = null_safe_join(
        with_block_coordinates(cells), blocks.drop(*EXTENT_COLUMNS), by, BLOCK_COLUMNS
    )
    return joined.filter(bits.is_set("bits")).drop(*BLOCK_COLUMNS, "bits")
