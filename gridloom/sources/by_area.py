"""Cell and block tables clustered by spatial area, so that a local edit reads little data."""

from pyspark.sql import SparkSession

from gridloom.functions.coordinates import CELL_KEY, GRID_KEY, tile_index
from gridloom.operators.blocks import BLOCK_COLUMNS, FIRST_I, FIRST_J
from gridloom.sources.versioned import VersionedTable

AREA_SIDE = 1024


def _area_hash_expr(i: str, j: str) -> str:
    return f"xxhash64(grid_id, {tile_index(i, AREA_SIDE)}, {tile_index(j, AREA_SIDE)})"


def open_cell_table(
    spark: SparkSession, path: str, *extra_key_cols: str
) -> VersionedTable:
    """Open a versioned table keyed by cell position and any extra key columns."""
    return VersionedTable(
        spark, path, [*CELL_KEY, *extra_key_cols], cluster=_area_hash_expr("i", "j")
    )


def open_block_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a versioned table keyed by grid and block."""
    return VersionedTable(
        spark,
        path,
        [*GRID_KEY, *BLOCK_COLUMNS],
        cluster=_area_hash_expr(FIRST_I, FIRST_J),
    )
