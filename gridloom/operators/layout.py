"""Conversions between readings, sparse cells, dense grids and arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions import bits
from gridloom.functions.arrays import dense_array
from gridloom.functions.coordinates import (
    EXTENT_COLUMNS,
    GRID_KEY,
    flat_index,
    tile_index,
)
from gridloom.operators.blocks import (
    BLOCK_COLUMNS,
    explode_boxes_to_blocks,
    explode_positions,
    grid_columns,
    pack_blocks,
    with_neighbor_planes,
)
from gridloom.operators.joins import null_safe_join
from gridloom.operators.strips import build_cell_strips
from gridloom.operators.tiles import TILE_KEYS, replicate_along_axis, per_tile


def rasterize(readings: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Aggregate readings per position into their sum `v` (nulls count as 0) and count `n_rows`."""
    return readings.groupBy(*by, "i", "j").agg(
        F.expr("coalesce(sum(v), 0) AS v"), F.expr("count(*) AS n_rows")
    )


def clip(
    cells: DataFrame, rows: tuple[int, int], columns: tuple[int, int]
) -> DataFrame:
    """Filter cells to an inclusive bounding box."""
    return cells.filter(F.col("i").between(*rows) & F.col("j").between(*columns))


def with_cell_index(cells: DataFrame) -> DataFrame:
    """Add `cell_id`, the row-major index of each cell within its grid."""
    return cells.selectExpr("*", f"{flat_index('i', 'j', 'width')} AS cell_id")


def densify(
    cells: DataFrame, grids: DataFrame, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Return a row for every position of every grid, filling missing cells with `v` = 0.

    Existing cells pass through unchanged. The zero rows are generated after the last shuffle, from
    the complement of the occupancy bitmask.
    """
    extents = grids.filter("height >= 1 AND width >= 1").selectExpr(
        *by, *EXTENT_COLUMNS
    )
    all_blocks = explode_boxes_to_blocks(extents, ("1", "height"), ("1", "width"))
    blocks = null_safe_join(
        all_blocks,
        pack_blocks(cells, by).drop(*EXTENT_COLUMNS),
        by,
        BLOCK_COLUMNS,
        "left",
    )
    zeros = explode_positions(blocks, f"~coalesce(bits, 0L) & {bits.inside()}")
    return cells.selectExpr(*by, "i", "j", "v").union(
        zeros.selectExpr(*by, "i", "j", "0")
    )


def _collect_strips_expr(index: str) -> str:
    """Build the aggregate expression that collects zero-filled strips as `dense_array` `pieces`."""
    piece = f"struct({index} AS k, transform(vals, v -> nvl(v, 0)) AS vals)"
    return f"sort_array(collect_list({piece})) AS pieces"


def pack_rows(cells: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Pack each non-empty grid row into a dense array `vals` of length `width`."""
    return (
        build_cell_strips(cells, by, halo=0)
        .groupBy(*by, "width", "i")
        .agg(F.expr(_collect_strips_expr("first_j - 1")))
        .selectExpr(*by, "i", f"{dense_array('pieces', 'width')} AS vals")
    )


def unpack_rows(rows: DataFrame) -> DataFrame:
    """Explode `vals` arrays into cells, dropping zeros and nulls. Rows must include their extent."""
    return (
        rows.selectExpr("* EXCEPT (vals)", "posexplode(vals) AS (k, element)")
        .filter("k < width AND element != 0")
        .selectExpr("* EXCEPT (k, element)", "k + 1L AS j", "bigint(element) AS v")
    )


def build_padded_tiles(
    cells: DataFrame, side: int, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Return each non-empty square tile as a flat array, with a one-cell halo from its neighbors.

    A consumer can apply a 3x3 kernel to an output row without reading any other row.
    """
    start_index = flat_index(f"(i - {side} * tile_i)", "0", str(side))
    interior_count = f"if({tile_index('i', side)} = tile_i, size(array_compact(slice(vals, 2, {side}))), 0)"
    strips = replicate_along_axis(
        build_cell_strips(cells, by, halo=1, width=side), "i", side, reach=1
    )
    return (
        per_tile(
            strips,
            by,
            f"sum({interior_count}) AS n_cells",
            _collect_strips_expr(start_index),
        )
        .filter("n_cells > 0")
        .selectExpr(
            *by,
            *TILE_KEYS,
            "n_cells",
            f"{dense_array('pieces', (side + 2) ** 2)} AS vals",
        )
    )


def find_row_runs(blocks: DataFrame, stretch: int = 1 << 16) -> DataFrame:
    """Find the maximal horizontal runs in a block table: `i`, `first_j`, `last_j` and `n_cells`.

    Only the endpoints of each run are unpacked. They are first paired within chunks of `stretch`
    columns, which distributes very long rows across tasks. The unmatched endpoints, at most two
    per chunk, are then paired per row.
    """
    row_keys = [*grid_columns(blocks), "i"]
    edges = with_neighbor_planes(blocks).selectExpr(
        "*",
        f"bits & ~{bits.shift_plane(0, -1)} AS firsts",
        f"bits & ~{bits.shift_plane(0, 1)} AS lasts",
    )
    endpoints = explode_positions(edges, "firsts | lasts").selectExpr(
        *row_keys,
        "j",
        f"{tile_index('j', stretch)} AS stretch",
        f"{bits.is_set('firsts')} AS is_first",
        f"{bits.is_set('lasts')} AS is_last",
    )
    row_window = f"OVER (PARTITION BY {', '.join(row_keys)} ORDER BY j)"
    chunk_window = f"OVER (PARTITION BY {', '.join(row_keys)}, stretch ORDER BY j)"
    paired = endpoints.selectExpr(
        "*",
        f"lag(j) {chunk_window} AS before",
        f"if(is_last, j, lead(j) {chunk_window}) AS last_j",
    )
    local_runs = paired.filter("is_first AND last_j IS NOT NULL")
    cross_chunk_runs = (
        paired.filter(f"width > {stretch} AND if(is_first, last_j, before) IS NULL")
        .withColumn("last_j", F.expr(f"lead(j) {row_window}"))
        .filter("is_first")
    )
    return local_runs.union(cross_chunk_runs).selectExpr(
        *row_keys, "j AS first_j", "last_j", "last_j - j + 1 AS n_cells"
    )
