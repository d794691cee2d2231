"""Vectorize a classified raster into polygons with holes: the inverse of `polygons`.

A single region can span its entire grid and have millions of holes, too many for one task or a
downstream reader to hold in memory. The raster is therefore split into square parts first, like
vector tiles, and each part is traced as an independent grid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions import bits
from gridloom.functions.coordinates import GRID_KEY, tile_index
from gridloom.operators.blocks import BLOCK_COLUMNS, with_block_coordinates, pack_blocks
from gridloom.operators.joins import null_safe_join
from gridloom.operators.outlines import trace_outlines
from gridloom.operators.pieces import REGION_KEY
from gridloom.operators.regions import label_regions
from gridloom.operators.tiles import SIZE_COLUMN_BY_AXIS, TILE_SIDE
from gridloom.sources.scratch import materialize

OFFSET_COLUMNS = ("offset_i", "offset_j")


def classify(cells: DataFrame, breaks: Sequence[float]) -> DataFrame:
    """Add a `class` column: the number of distinct `breaks` <= `v`, or null if `v` is null."""
    if not breaks:
        raise ValueError("there must be at least one break")
    return cells.withColumn(
        "class",
        sum((F.col("v") >= threshold).cast("bigint") for threshold in set(breaks)),
    )


def _build_part_blocks(cells: DataFrame, by: Sequence[str], side: int) -> DataFrame:
    """Build a block table with one grid per part, using coordinates relative to `OFFSET_COLUMNS`."""
    offset_exprs = (
        f"{tile_index(axis, side)} * {side} AS offset_{axis}" for axis in "ij"
    )
    local_cols = {axis: F.expr(f"{axis} - offset_{axis}") for axis in "ij"}
    for axis, size_col in SIZE_COLUMN_BY_AXIS.items():
        local_cols[size_col] = F.expr(f"int(least({size_col} - offset_{axis}, {side}))")
    return pack_blocks(
        cells.selectExpr("*", *offset_exprs).withColumns(local_cols),
        [*by, *OFFSET_COLUMNS],
    )


def polygonize(
    cells: DataFrame,
    by: Sequence[str] = (*GRID_KEY, "class"),
    part_side: int = TILE_SIDE,
) -> DataFrame:
    """Return one polygon per connected region of cells with the same `by` values and part.

    `cells` must include the extent columns. Regions are 8-connected, and a ring touches itself
    where cells connect only diagonally. Each polygon has its smallest cell (`first_i`, `first_j`),
    its `area` and its `rings`: the clockwise outer ring, then the counterclockwise holes ordered by
    first vertex. An island inside a hole is a separate polygon. Rasterizing the polygons reproduces
    the input cells.
    """
    validate_int("part_side", part_side, 1)
    part_keys = [*by, *OFFSET_COLUMNS]
    tile_side = max(part_side + -part_side % bits.BLOCK_SIDE, TILE_SIDE)
    blocks = materialize(_build_part_blocks(cells, by, part_side), "blocks")
    # Outer rings start heading east and holes heading south, both with the region on their right.
    interior_cell_exprs = "start_i + 1 AS i", "start_j + int(NOT is_hole) AS j"
    rings = with_block_coordinates(
        trace_outlines(blocks, tile_side).selectExpr(
            *part_keys, "corners", *interior_cell_exprs
        )
    )
    global_corners = (
        "transform(corners, at -> struct(at.i + offset_i AS i, at.j + offset_j AS j))"
    )
    return (
        null_safe_join(
            rings,
            label_regions(blocks, tile_side=tile_side).hint("merge"),
            part_keys,
            BLOCK_COLUMNS,
        )
        .filter(bits.is_set("bits"))
        .groupBy(*part_keys, *REGION_KEY, "region_size")
        .agg(F.expr(f"sort_array(collect_list({global_corners})) AS rings"))
        .selectExpr(
            *by,
            "region_i + offset_i AS first_i",
            "region_j + offset_j AS first_j",
            "region_size AS area",
            "rings",
        )
    )
