"""Detect holes of any size: connected regions of empty positions that do not touch the border."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions import bits
from gridloom.operators.blocks import (
    BLOCK_COLUMNS,
    explode_boxes_to_blocks,
    grid_columns,
)
from gridloom.operators.joins import union_all
from gridloom.operators.pieces import (
    PIECE_SCHEMA,
    REGION_KEY,
    find_pieces,
    merge_pieces,
)
from gridloom.operators.regions import label_regions
from gridloom.operators.tiles import TILE_KEYS, TILE_SIDE
from gridloom.operators.windows import (
    Columns,
    WindowStack,
    replicate_blocks_to_tiles,
    map_block_windows,
)
from gridloom.sources.scratch import materialize


def _find_empty_tile_runs(blocks: DataFrame, tile_side: int) -> DataFrame:
    """Return one piece, as a bounding box, per horizontal run of tiles whose windows have no cells.

    Each run is linked to the tiles on its left and right. Vertical links are unnecessary: from any
    empty position, moving left and around obstacles reaches either the border of the extent or the
    boundary of the hole, and every tile along a hole's boundary has cells in its window.
    """
    keys = grid_columns(blocks)
    tile_row_window = Window.partitionBy(*keys, "tile_i").orderBy("tile_j")
    preceding_gap = f"struct({tile_side} * (previous + 1) + 1, {tile_side} * tile_j)"
    trailing_gap = (
        f"struct({tile_side} * (tile_j + 1) + 1, if(following IS NULL, width, 0L))"
    )
    return (
        replicate_blocks_to_tiles(blocks, tile_side, halo=bits.BLOCK_SIDE)
        .selectExpr(*keys, *TILE_KEYS)
        .distinct()
        .withColumn("previous", F.lag("tile_j", default=-1).over(tile_row_window))
        .withColumn("following", F.lead("tile_j").over(tile_row_window))
        .selectExpr(
            *keys,
            f"{tile_side} * tile_i + 1 AS first_i",
            f"least({tile_side} * (tile_i + 1), height) AS last_i",
            f"inline(array({preceding_gap}, {trailing_gap})) AS (first_j, last_j)",
        )
        .filter("first_j <= last_j")
        .selectExpr(
            "*",
            "first_i AS region_i",
            "first_j AS region_j",
            "(last_i - first_i + 1) * (last_j - first_j + 1) AS region_size",
            "first_i = 1 OR first_j = 1 OR last_i = height OR last_j = width AS is_marked",
            "false AS is_whole",
            "array(struct(first_i AS i, last_j + 1 AS j)) AS seam",
        )
    )


def find_holes(blocks: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Return the 4-connected holes of a block table, in the output format of `label_regions`.

    The cost scales with the cells and holes, not with the empty space around them.
    """

    def kernel(windows: WindowStack) -> Columns:
        empty_mask = ~windows.cells()
        border_mask = ~windows.box(
            2, windows.column("height") - 1, 2, windows.column("width") - 1
        )
        return find_pieces(
            windows, empty_mask, corners=False, marked=border_mask, keep_marked=False
        )

    keys = grid_columns(blocks)
    blocks = materialize(blocks, "blocks")
    tile_pieces = map_block_windows(blocks, kernel, PIECE_SCHEMA, tile_side, reach=1)
    empty_tile_runs = _find_empty_tile_runs(
        blocks.filter(f"width > {tile_side}"), tile_side
    )
    holes = merge_pieces(union_all([tile_pieces, empty_tile_runs]), keys).filter(
        "NOT is_marked"
    )

    hole_columns = [*keys, *REGION_KEY, "region_size"]
    row_bounds = ("first_i", "last_i")
    column_bounds = ("first_j", "last_j")
    boxes = holes.filter("first_i IS NOT NULL").selectExpr(
        *hole_columns, *row_bounds, *column_bounds
    )
    filled_boxes = explode_boxes_to_blocks(boxes, row_bounds, column_bounds).selectExpr(
        *hole_columns, *BLOCK_COLUMNS, bits.inside()
    )
    return holes.selectExpr(*hole_columns, "inline(blocks)").union(filled_boxes)


def sieve(blocks: DataFrame, min_size: int, tile_side: int = TILE_SIDE) -> DataFrame:
    """Remove regions and then fill holes of fewer than `min_size` positions in a block table.

    Unlike a rule pass, this preserves the exact outline of every larger shape.
    """
    validate_int("min_size", min_size, 1)
    block_key = [*grid_columns(blocks), *BLOCK_COLUMNS]

    def merge_blocks(regions: DataFrame) -> DataFrame:
        return regions.groupBy(*block_key).agg(F.expr("bit_or(bits) AS bits"))

    large_regions = label_regions(blocks, tile_side=tile_side).filter(
        f"region_size >= {min_size}"
    )
    retained_blocks = materialize(merge_blocks(large_regions), "kept")
    small_holes = find_holes(retained_blocks, tile_side).filter(
        f"region_size < {min_size}"
    )
    return merge_blocks(union_all([retained_blocks, small_holes]))
