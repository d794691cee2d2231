"""Queries that convert grids to rasterized, dense, packed, banded, tiled or downsampled layouts."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.arrays import joined
from gridloom.functions.coordinates import CELL_KEY, EXTENT_COLUMNS
from gridloom.operators import bands, layout
from gridloom.operators.blocks import unpack_blocks
from gridloom.operators.catalog import deduplicate_valid_readings
from gridloom.operators.pyramid import build_pyramid, summary
from gridloom.operators.rasters import deduplicate_rows
from gridloom.plans import inputs
from gridloom.plans.inputs import NUM_BANDS
from gridloom.plans.sql_parts import (
    PIXELS_CTE,
    READINGS_CTE,
    SEEN_CTE,
    STORED_CTE,
    band_sql,
)
from gridloom.sources.scratch import new_scratch_path
from gridloom.sources.tables import read_table
from gridloom.sources.versioned import VersionedTable


def grid_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cells in each grid that have at least one reading."""
    return unpack_blocks(inputs.load_observed_blocks(spark, data_dir)).selectExpr(
        *CELL_KEY
    )


GRID_OCCUPANCY_SQL = f"WITH {SEEN_CTE} SELECT grid_id, i, j FROM seen"


def grid_rasterize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings and return the total signal and reading count for each cell."""
    readings, grids = inputs.tables(spark, data_dir, "cell_readings", "grids")
    return layout.rasterize(deduplicate_valid_readings(readings, grids, "v"))


GRID_RASTERIZE_SQL = f"""
WITH {READINGS_CTE}
SELECT grid_id, i, j, coalesce(sum(v), 0)::BIGINT AS v, count(*) AS n_rows
FROM readings GROUP BY ALL
"""


def grid_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every grid position with its stored value or 0, for consumers that need dense data."""
    grids = read_table(spark, data_dir, "grids")
    return layout.densify(inputs.stored_cells(spark, data_dir), grids)


GRID_DENSIFY_SQL = f"""
WITH {STORED_CTE},
lines AS (SELECT grid_id, width, unnest(generate_series(1, height)) AS i FROM grids),
positions AS (SELECT grid_id, i, unnest(generate_series(1, width)) AS j FROM lines)
SELECT grid_id, i, j, coalesce(v, 0) AS v FROM positions LEFT JOIN stored USING (grid_id, i, j)
"""


def grid_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all cells partitioned by row band, then read back only the second band's partition."""
    output_path = new_scratch_path(spark, "banded-cells")
    bands.write_bands(inputs.stored_cells(spark, data_dir), output_path, NUM_BANDS)
    return bands.read_bands(spark, output_path, 1)


GRID_WRITE_SQL = f"""
WITH {STORED_CTE} SELECT grid_id, i, j, v, {band_sql("i")} AS band FROM stored WHERE band = 1
"""


def grid_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cells in rows 3 to 12 and columns 8 to 21, using Parquet predicate pushdown."""
    cells = read_table(spark, data_dir, "stored_cells").selectExpr(
        *CELL_KEY, "bigint(v) AS v"
    )
    return layout.clip(cells, rows=(3, 12), columns=(8, 21))


GRID_CLIP_SQL = """
SELECT grid_id, i, j, v::BIGINT AS v FROM stored_cells
WHERE i BETWEEN 3 AND 12 AND j BETWEEN 8 AND 21
"""


def grid_assign_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored cell to one of four row bands."""
    return bands.assign_bands(inputs.stored_cells(spark, data_dir), NUM_BANDS).drop(
        *EXTENT_COLUMNS
    )


GRID_ASSIGN_BANDS_SQL = (
    f"WITH {STORED_CTE} SELECT grid_id, i, j, v, {band_sql('i')} band FROM stored"
)


def grid_with_halo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each grid into four overlapping row bands that include the halo rows a 3x3 kernel needs."""
    return bands.with_halo(inputs.stored_cells(spark, data_dir), NUM_BANDS).drop(
        *EXTENT_COLUMNS
    )


GRID_WITH_HALO_SQL = f"""
WITH {STORED_CTE}
SELECT DISTINCT grid_id, i, j, v, {band_sql("i + di")} AS band, band != {band_sql("i")} AS is_halo
FROM stored, range(-1, 2) a(di) WHERE i + di BETWEEN 1 AND height
"""


def grid_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each stored cell's row-major index in the padded grid, for use as a sort key."""
    return layout.with_cell_index(inputs.stored_cells(spark, data_dir)).drop(
        *EXTENT_COLUMNS
    )


GRID_CELL_INDEX_SQL = f"""
WITH {STORED_CTE} SELECT grid_id, i, j, v, i * (width::BIGINT + 2) + j AS cell_id FROM stored
"""


def grid_pack_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each stored grid row into a zero-filled array, formatted as a comma-separated string."""
    packed_rows = layout.pack_rows(inputs.stored_cells(spark, data_dir))
    return packed_rows.selectExpr("grid_id", "i", f"{joined('vals')} AS vals")


GRID_PACK_ROWS_SQL = f"""
WITH {STORED_CTE},
positions AS (
    SELECT grid_id, i, unnest(generate_series(1, width)) AS j
    FROM (SELECT DISTINCT grid_id, width, i FROM stored))
SELECT grid_id, i, string_agg(coalesce(v, 0), ',' ORDER BY j) AS vals
FROM positions LEFT JOIN stored USING (grid_id, i, j) GROUP BY ALL
"""


def grid_unpack_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raster rows to sparse cells, dropping zero and missing values."""
    deduplicated_rows = deduplicate_rows(inputs.raster_rows(spark, data_dir))
    return layout.unpack_rows(deduplicated_rows).drop(*EXTENT_COLUMNS)


GRID_UNPACK_ROWS_SQL = (
    f"WITH {PIXELS_CTE} SELECT grid_id, i, j, v FROM pixels WHERE v != 0"
)


def grid_row_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode the occupied cells in each grid row."""
    return layout.find_row_runs(inputs.load_observed_blocks(spark, data_dir)).drop(
        *EXTENT_COLUMNS
    )


GRID_ROW_RUNS_SQL = f"""
WITH {SEEN_CTE}
SELECT grid_id, i, min(j) AS first_j, max(j) AS last_j, count(*) AS n_cells
FROM (SELECT *, j - row_number() OVER (PARTITION BY grid_id, i ORDER BY j) AS run FROM seen)
GROUP BY grid_id, i, run
"""


def grid_tile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored grids as self-contained padded 16x16 tiles and return them with values as strings."""
    tile_table = VersionedTable(spark, new_scratch_path(spark, "tiles"))
    tile_table.replace(
        layout.build_padded_tiles(inputs.stored_cells(spark, data_dir), side=16)
    )
    return tile_table.read().selectExpr("* EXCEPT (vals)", f"{joined('vals')} AS vals")


GRID_TILE_EXPORT_SQL = f"""
WITH {STORED_CTE},
tiles AS (
    SELECT grid_id, (i - 1) // 16 AS tile_i, (j - 1) // 16 AS tile_j, count(*) AS n_cells
    FROM stored GROUP BY ALL),
positions AS (
    SELECT tiles.*, 16 * tile_i + a AS i, 16 * tile_j + b AS j
    FROM tiles, range(18) x(a), range(18) y(b))
SELECT grid_id, tile_i, tile_j, n_cells, string_agg(coalesce(v, 0), ',' ORDER BY i, j) AS vals
FROM positions LEFT JOIN stored USING (grid_id, i, j) GROUP BY ALL
"""


def grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pyramid of the stored grids at full, half, quarter and eighth resolution by summing values."""
    return build_pyramid(inputs.stored_cells(spark, data_dir), 0, 3)


GRID_PYRAMID_SQL = f"""
WITH {STORED_CTE}
SELECT grid_id, l::INT AS level, (i - 1) // (1 << l) + 1 AS i, (j - 1) // (1 << l) + 1 AS j,
       sum(v)::BIGINT AS v
FROM stored, range(4) a(l) GROUP BY 1, 2, 3, 4
"""


def grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cell count, total value and bounding box of each stored grid at each pyramid level."""
    return summary(grid_pyramid(spark, data_dir), by=["grid_id", "level"])


GRID_SUMMARY_SQL = f"""
SELECT grid_id, level, count(*) AS n_cells, sum(v)::BIGINT AS total_v,
       min(i) AS min_i, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j
FROM ({GRID_PYRAMID_SQL}) GROUP BY ALL
"""
