"""Jobs that build a spatial index over the stored cells and query it by zone or polygon."""

from pyspark.sql import DataFrame

from gridloom.operators.box_lookup import query_cells_in_boxes, query_cells_in_polygons
from gridloom.operators.catalog import with_catalog_extent
from gridloom.operators.polygons import SUBDIVISIONS, polygons_to_rings
from gridloom.operators.pyramid import summary
from gridloom.sources.scratch import ScratchScope
from gridloom.sources.spatial_index import (
    ROW_GROUP_CELLS,
    write_directory,
    write_indexed,
)
from gridloom.sources.versioned import VersionedTable


def index_cells(
    stored: DataFrame, output: str, row_group_cells: int = ROW_GROUP_CELLS
) -> DataFrame:
    """Write all cells in Hilbert curve order to the new path `output`, with an index directory.

    Returns the cell count, value total and bounding box of each indexed grid.
    """
    write_indexed(stored, output, row_group_cells=row_group_cells)
    write_directory(stored.sparkSession, output)
    return summary(stored.sparkSession.read.parquet(output))


def extract_zones(zones: DataFrame, index: str, output: str) -> DataFrame:
    """Write the cells in each zone to `extracts`, using the index built by `index_cells`."""
    extracts = VersionedTable(zones.sparkSession, f"{output}/extracts")
    with ScratchScope(zones.sparkSession):
        extracts.replace(query_cells_in_boxes(zones, index))
    return extracts.read()


def extract_polygons(
    polygons: DataFrame,
    grids: DataFrame,
    index: str,
    output: str,
    subdivisions: int = SUBDIVISIONS,
) -> DataFrame:
    """Write the cells in each polygon to `extracts`, using the index built by `index_cells`.

    `polygons` has `grid_id`, `polygon_id` and `rings`: the outer ring and any holes, each an array
    of points `i`, `j`. Only cells within their grid's extent are included.
    """
    polygons = polygons.select("grid_id", "polygon_id", "rings")
    rings = polygons_to_rings(with_catalog_extent(polygons, grids, "polygon_id"))
    extracts = VersionedTable(polygons.sparkSession, f"{output}/extracts")
    with ScratchScope(polygons.sparkSession):
        extracts.replace(
            query_cells_in_polygons(rings, index, subdivisions=subdivisions)
        )
    return extracts.read()
