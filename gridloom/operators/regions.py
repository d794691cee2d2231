"""Connected-component labeling for regions of any size or length.

A region is identified by its smallest cell, (`region_i`, `region_j`). Regions are represented as
block tables whose grid columns include the region key and `region_size`, so a block has one row per
region it contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions import bits
from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY
from gridloom.operators.blocks import (
    BLOCK_COLUMNS,
    filter_cells_by_blocks,
    grid_columns,
    pack_blocks,
    with_neighbor_planes,
)
from gridloom.operators.joins import null_safe_join, union_all
from gridloom.operators.pieces import (
    PIECE_SCHEMA,
    REGION_KEY,
    find_pieces,
    merge_pieces,
)
from gridloom.operators.tiles import TILE_SIDE
from gridloom.operators.windows import Columns, WindowStack, map_block_windows
from gridloom.sources.scratch import materialize


def label_regions(
    blocks: DataFrame, corners: bool = True, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Label the regions of a block table, using 8-connectivity if `corners`, else 4-connectivity."""

    def kernel(windows: WindowStack) -> Columns:
        return find_pieces(windows, windows.cells(), corners)

    keys = grid_columns(blocks)
    regions = merge_pieces(
        map_block_windows(blocks, kernel, PIECE_SCHEMA, tile_side, reach=1), keys
    )
    return regions.selectExpr(*keys, *REGION_KEY, "region_size", "inline(blocks)")


def summarize_regions(
    cells: DataFrame, by: Sequence[str] = GRID_KEY, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return the size, total value, perimeter, bounding box and centroid of each region."""
    blocks = materialize(pack_blocks(cells, by), "blocks")
    # Cells that share a side are in the same region, so each such pair reduces its perimeter by two.
    adjacency = with_neighbor_planes(blocks).selectExpr(
        *by,
        *BLOCK_COLUMNS,
        f"{bits.shift_plane(0, 1)} AS has_east",
        f"{bits.shift_plane(1, 0)} AS has_south",
    )
    regions = null_safe_join(
        label_regions(blocks, tile_side=tile_side), adjacency, by, BLOCK_COLUMNS
    )
    agg_exprs = [
        "count(*) AS n_cells",
        "sum(v) AS total_v",
        f"sum(4 - 2 * ({bits.value_at('has_east')} + {bits.value_at('has_south')})) AS perimeter",
        "max(i) AS max_i",
        "min(j) AS min_j",
        "max(j) AS max_j",
        "avg(i) AS center_i",
        "avg(j) AS center_j",
    ]
    return (
        filter_cells_by_blocks(cells, regions, by)
        .groupBy(*by, *REGION_KEY)
        .agg(*map(F.expr, agg_exprs))
    )


def hysteresis_threshold(
    cells: DataFrame,
    weak: int,
    strong: int,
    by: Sequence[str] = GRID_KEY,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Keep the connected regions of cells with `v >= weak` that contain a cell with `v >= strong`."""
    if weak > strong:
        raise ValueError(f"the weak threshold {weak} is above the strong one, {strong}")

    def kernel(windows: WindowStack) -> Columns:
        return find_pieces(
            windows, windows.cells(), corners=True, marked=windows.cells("seeds")
        )

    keys = [*by, *EXTENT_COLUMNS]
    candidates = cells.filter(f"v >= {weak}").selectExpr(
        "*", f"v >= {strong} AS is_strong"
    )
    blocks = pack_blocks(candidates, by, seeds="is_strong")
    pieces = map_block_windows(
        blocks, kernel, PIECE_SCHEMA, tile_side, reach=1, planes=["bits", "seeds"]
    )
    marked_blocks = (
        merge_pieces(pieces, keys)
        .filter("is_marked")
        .selectExpr(*keys, "inline(blocks)")
    )
    return filter_cells_by_blocks(candidates, marked_blocks, by).drop("bit")


def _count_region_overlaps(old: DataFrame, new: DataFrame, tile_side: int) -> DataFrame:
    """Count the shared cells, `n_shared`, for each overlapping pair of old and new regions.

    Every region also gets a row with a null counterpart and `n_shared` = 0. Regions are compared per
    block, and a block holds at most 16 from each snapshot. Both snapshots are labeled in one pass.
    """
    keys = grid_columns(old)
    snapshots = old.selectExpr("*", "'old' AS era").unionByName(
        new.selectExpr("*", "'new' AS era")
    )
    region_struct = "struct(region_i, region_j, bits)"
    region_list_aggs = (
        f"array_append(collect_list({region_struct}) FILTER (WHERE era = '{snapshot}'), NULL) AS {snapshot}"
        for snapshot in ("old", "new")
    )
    return (
        label_regions(snapshots, tile_side=tile_side)
        .groupBy(*keys, *BLOCK_COLUMNS)
        .agg(*map(F.expr, region_list_aggs))
        .selectExpr(*keys, "new", "inline(old) AS (old_i, old_j, old_bits)")
        .selectExpr("*", "inline(new) AS (new_i, new_j, new_bits)")
        .filter(
            "(old_bits & new_bits) != 0 OR (old_bits IS NULL) != (new_bits IS NULL)"
        )
        .groupBy(*keys, "old_i", "old_j", "new_i", "new_j")
        .agg(F.expr("nvl(sum(bit_count(old_bits & new_bits)), 0) AS n_shared"))
    )


def track_regions(
    old: DataFrame, new: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Match overlapping old and new regions and classify each pair's change in the `fate` column.

    An unmatched region gets one row in which the other region's key is null.
    """
    keys = grid_columns(old)
    overlaps = materialize(_count_region_overlaps(old, new, tile_side), "meetings")
    matched = overlaps.filter("n_shared > 0")
    unmatched_dfs = []
    for snapshot in ("old", "new"):
        region_key = [f"{snapshot}_i", f"{snapshot}_j"]
        match_count_col = f"{snapshot}_partners"
        match_counts = (
            overlaps.dropna(subset=region_key)
            .groupBy(*keys, *region_key)
            .agg(F.expr(f"count_if(n_shared > 0) AS {match_count_col}"))
        )
        matched = null_safe_join(
            matched,
            match_counts.filter(f"{match_count_col} > 1"),
            keys,
            region_key,
            "left",
        )
        unmatched_dfs.append(
            match_counts.filter(f"{match_count_col} = 0").selectExpr(
                "*", "0 AS n_shared"
            )
        )
    return union_all([matched, *unmatched_dfs]).selectExpr(
        *overlaps.columns,
        """CASE WHEN new_i IS NULL THEN 'vanished' WHEN old_i IS NULL THEN 'appeared'
                WHEN old_partners > 1 AND new_partners > 1 THEN 'mixed'
                WHEN old_partners > 1 THEN 'split' WHEN new_partners > 1 THEN 'merged'
                ELSE 'continued' END AS fate""",
    )
