"""Jobs that publish maps derived from polygons, sparse cells and rasters."""

from pyspark.sql import DataFrame

from gridloom.affine import AffineMap
from gridloom.functions.coordinates import EXTENT_COLUMNS
from gridloom.operators.catalog import with_catalog_extent, filter_within_extent
from gridloom.operators.contours import trace_contours
from gridloom.operators.coverage import apportion
from gridloom.operators.isolation import with_isolation
from gridloom.operators.polygons import SUBDIVISIONS, burn_polygons, polygons_to_rings
from gridloom.operators.prominence import peak_prominence
from gridloom.operators.regridding import regrid
from gridloom.operators.resampling import resample
from gridloom.operators.surfaces import interpolate_surface, summarize_residuals
from gridloom.operators.viewsheds import compute_cumulative_viewshed, compute_viewshed
from gridloom.sources.scratch import ScratchScope
from gridloom.sources.versioned import VersionedTable


def published(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write `df` as the new version of table `name` under `output`, and read it back."""
    table = VersionedTable(df.sparkSession, f"{output}/{name}")
    table.replace(df)
    return table.read()


def publish_polygon_map(
    polygons: DataFrame, grids: DataFrame, output: str, subdivisions: int = SUBDIVISIONS
) -> DataFrame:
    """Rasterize polygons onto their grids and write the polygon covering each position to `map`.

    `polygons` has `grid_id`, `polygon_id` and `rings`: the outer ring and any holes, each an array
    of points `i`, `j`. Where polygons overlap, the largest id wins, and `n_polygons` counts them.
    """
    polygons = polygons.select("grid_id", "polygon_id", "rings")
    rings = polygons_to_rings(with_catalog_extent(polygons, grids, "polygon_id"))
    return published(burn_polygons(rings, subdivisions=subdivisions), output, "map")


def publish_apportioned(
    districts: DataFrame,
    grids: DataFrame,
    output: str,
    subdivisions: int = SUBDIVISIONS,
) -> DataFrame:
    """Apportion each district's `amount` to its positions by area and write the sums to `amounts`.

    `districts` has the polygon schema of `publish_polygon_map`, plus an `amount` column.
    """
    districts = districts.select("grid_id", "polygon_id", "rings", "amount")
    rings = polygons_to_rings(with_catalog_extent(districts, grids, "polygon_id"))
    with ScratchScope(districts.sparkSession):
        return published(apportion(rings, subdivisions=subdivisions), output, "amounts")


def publish_regridded(
    rasters: DataFrame, grids: DataFrame, output: str, mapping: AffineMap
) -> DataFrame:
    """Regrid all rasters with an affine transform and write them to `regridded`."""
    return published(
        regrid(filter_within_extent(rasters, grids, j="1"), mapping),
        output,
        "regridded",
    )


def publish_resampled(
    rasters: DataFrame, grids: DataFrame, output: str, mapping: AffineMap
) -> DataFrame:
    """Resample all rasters at the target grid's cell centers and write them to `resampled`."""
    return published(
        resample(filter_within_extent(rasters, grids, j="1"), mapping),
        output,
        "resampled",
    )


def publish_surfaces(stored: DataFrame, grids: DataFrame, output: str) -> DataFrame:
    """Interpolate a smooth, gap-free surface per grid, write it to `surfaces` and return it.

    The `report` table holds each grid's maximum residual: the difference between an interpolated
    position and the mean of its neighbors.
    """
    with ScratchScope(stored.sparkSession):
        surfaces = published(
            interpolate_surface(filter_within_extent(stored, grids)), output, "surfaces"
        )
    published(summarize_residuals(surfaces), output, "report")
    return surfaces


def publish_contours(
    rasters: DataFrame, grids: DataFrame, output: str, levels: list[int]
) -> DataFrame:
    """Trace contours half a unit above each level and write the complete lines to `contours`."""
    with ScratchScope(rasters.sparkSession):
        lines = trace_contours(filter_within_extent(rasters, grids, j="1"), levels)
        return published(lines, output, "contours")


def publish_summits(
    rasters: DataFrame, grids: DataFrame, output: str, min_prominence: int = 0
) -> DataFrame:
    """Write the summits with a topographic prominence of at least `min_prominence` to `summits`."""
    with ScratchScope(rasters.sparkSession):
        summits = peak_prominence(filter_within_extent(rasters, grids, j="1"))
        return published(
            summits.filter(summits.prominence >= min_prominence), output, "summits"
        )


def publish_isolation(
    rasters: DataFrame, grids: DataFrame, output: str, min_prominence: int = 0
) -> DataFrame:
    """Publish the summits, then write each with its nearest higher pixel to `isolation`."""
    summits = filter_within_extent(
        publish_summits(rasters, grids, output, min_prominence), grids
    )
    with ScratchScope(rasters.sparkSession):
        isolation = with_isolation(summits, filter_within_extent(rasters, grids, j="1"))
        return published(isolation.drop(*EXTENT_COLUMNS), output, "isolation")


def publish_viewsheds(
    rasters: DataFrame, observers: DataFrame, grids: DataFrame, output: str
) -> DataFrame:
    """Write each observer's viewshed to `viewsheds` and per-pixel observer counts to `coverage`.

    `observers` has `grid_id`, `i`, `j` and `eye_height`. Returns the `coverage` table.
    """
    with ScratchScope(rasters.sparkSession):
        viewsheds = compute_viewshed(
            filter_within_extent(rasters, grids, j="1"), observers
        )
        viewsheds = published(viewsheds, output, "viewsheds")
    return published(compute_cumulative_viewshed(viewsheds), output, "coverage")
