"""Terrain queries with long-range dependencies: surfaces, contours, peaks and viewsheds."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.affine import AffineMap
from gridloom.jobs import maps
from gridloom.operators.convolution import convolve_cells, convolve_raster, dome_kernel
from gridloom.operators.matching import match_template
from gridloom.operators.prominence import peak_prominence
from gridloom.operators.viewsheds import OBSERVER, find_highest_pixels, compute_viewshed
from gridloom.plans.inputs import raster_rows, stored_cells, tables
from gridloom.plans.sql_parts import PIXELS_CTE, STORED_CTE
from gridloom.sources.scratch import new_scratch_path

DOME_RADIUS = 31
DOME_WEIGHT_EXPR = (
    f"{DOME_RADIUS**2 + 1} - (a.i - b.i) * (a.i - b.i) - (a.j - b.j) * (a.j - b.j)"
)
EYE_HEIGHT = 20


def raster_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's height above the distance-weighted mean of a 63-pixel-wide disc."""
    convolved_df = convolve_raster(
        raster_rows(spark, data_dir), dome_kernel(DOME_RADIUS)
    )
    return convolved_df.selectExpr("*", "v - weighted_sum / total_weight AS relief")


RASTER_RELIEF_SQL = f"""
WITH {PIXELS_CTE},
pairs AS (
    SELECT a.*, b.v AS other, greatest({DOME_WEIGHT_EXPR}, 0) AS weight
    FROM pixels a JOIN pixels b USING (grid_id))
SELECT grid_id, i, j, v, sum(weight * other)::BIGINT AS weighted_sum,
       sum(weight)::BIGINT AS total_weight, v - weighted_sum / total_weight AS relief
FROM pairs GROUP BY grid_id, i, j, v
"""


def raster_mound_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the 63-pixel-wide disc around each pixel with a dome (1 = mound, -1 = bowl)."""
    template = dome_kernel(DOME_RADIUS)
    return match_template(
        raster_rows(spark, data_dir), template, footprint=template > 0
    )


RASTER_MOUND_MATCH_SQL = f"""
WITH {PIXELS_CTE},
pairs AS (
    SELECT grid_id, a.i, a.j, b.v::HUGEINT AS x, {DOME_WEIGHT_EXPR} AS y
    FROM pixels a JOIN pixels b USING (grid_id)),
moments AS (
    SELECT grid_id, i, j, count(*) AS n, n * sum(x * y) - sum(x) * sum(y) AS xy,
           n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(y * y) - sum(y) * sum(y) AS yy
    FROM pairs WHERE y > 0 GROUP BY grid_id, i, j)
SELECT grid_id, i, j, n AS n_pixels, xy / sqrt(nullif(xx::DOUBLE * yy, 0)) AS correlation
FROM moments
"""


def grid_wide_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a density map by convolving the stored values with a dome kernel 63 positions wide."""
    return convolve_cells(stored_cells(spark, data_dir), dome_kernel(DOME_RADIUS))


GRID_WIDE_DENSITY_SQL = f"""
WITH {STORED_CTE},
positions AS (
    SELECT grid_id, i, unnest(range(1, width + 1)) AS j
    FROM (SELECT *, unnest(range(1, height + 1)) AS i FROM grids))
SELECT grid_id, a.i, a.j, sum(greatest({DOME_WEIGHT_EXPR}, 0) * v)::BIGINT AS weighted_sum
FROM positions a JOIN stored b USING (grid_id) GROUP BY ALL HAVING max({DOME_WEIGHT_EXPR}) > 0
"""


def raster_regrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrid all rasters onto a rotated, sheared and coarser grid, conserving their totals."""
    affine_map = AffineMap(0.6, -0.2, 0.3, 0.3, 0.7, -0.4)
    source_dfs = tables(spark, data_dir, "raster_rows", "grids")
    return maps.publish_regridded(
        *source_dfs, new_scratch_path(spark, "regridded"), affine_map
    )


# Overlap width is linear within each 1/70-row slice, so the midpoint rule gives the exact area.
# Widths are in 1/280 of a column. The area depends only on the corner's fractional part, in tenths.
RASTER_REGRID_SQL = f"""
WITH {PIXELS_CTE},
corners AS (
    SELECT *, 6 * i - 2 * j - 1 AS y, 3 * i + 7 * j - 14 AS x,
           (y % 10 + 10) % 10 AS tenth_y, (x % 10 + 10) % 10 AS tenth_x
    FROM pixels),
slices AS (
    SELECT *, 140 * di + 2 * slice + 1 - 14 * tenth_y AS middle, 280 * dj - 28 * tenth_x AS west,
           least(672 - 7 * middle, 224 + middle, west + 280)
               - greatest(-7 * middle, middle, west) AS width
    FROM range(10) a(tenth_y), range(10) b(tenth_x), range(-1, 2) c(di), range(2) d(dj),
         range(70) e(slice)),
areas AS (
    SELECT tenth_y, tenth_x, di, dj, sum(width) / 280 / 70 AS area
    FROM slices WHERE width > 0 GROUP BY ALL)
SELECT grid_id, (y - tenth_y) // 10 + di + 1 AS i, (x - tenth_x) // 10 + dj + 1 AS j,
       count(*) AS n_pixels, sum(area * v) / 0.48 AS total_v, sum(area * v) / sum(area) AS mean_v,
       sum(area) AS coverage
FROM corners JOIN areas USING (tenth_y, tenth_x) GROUP BY 1, 2, 3
"""


def raster_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all rasters onto a rotated, finer grid, by nearest neighbor and bilinearly."""
    affine_map = AffineMap(1.2, -0.5, 0.3, 0.5, 1.2, -0.4)
    source_dfs = tables(spark, data_dir, "raster_rows", "grids")
    return maps.publish_resampled(
        *source_dfs, new_scratch_path(spark, "resampled"), affine_map
    )


# Inverse-map each target pixel center to source coordinates, in units of 1/169 pixel.
RASTER_RESAMPLE_SQL = f"""
WITH {PIXELS_CTE},
sizes AS (SELECT grid_id, max(i) + max(j) AS size FROM pixels GROUP BY ALL),
targets AS (
    SELECT *, unnest(range(-1, 2 * size)) AS to_j
    FROM (SELECT *, unnest(range(-size, 2 * size)) AS to_i FROM sizes)),
sources AS MATERIALIZED (
    SELECT *, 12 * (10 * to_i - 8) + 5 * (10 * to_j - 1) AS y,
           12 * (10 * to_j - 1) - 5 * (10 * to_i - 8) AS x, y // 169 + 1 AS i, x // 169 + 1 AS j
    FROM targets WHERE y >= 0 AND x >= 0),
around AS MATERIALIZED (
    SELECT grid_id, to_i, to_j, v AS nearest_v, i + di AS i, j + dj AS j,
           greatest(1 - abs(y % 169 / 169 - 0.5 - di), 0)
               * greatest(1 - abs(x % 169 / 169 - 0.5 - dj), 0) AS weight
    FROM sources JOIN pixels USING (grid_id, i, j), range(-1, 2) a(di), range(-1, 2) b(dj))
SELECT grid_id, to_i AS i, to_j AS j, nearest_v, sum(weight * v) / sum(weight) AS bilinear_v
FROM around JOIN pixels USING (grid_id, i, j) GROUP BY grid_id, to_i, to_j, nearest_v
"""


def surface_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate a smooth, gap-free surface through the stored cells of each grid."""
    source_dfs = tables(spark, data_dir, "stored_cells", "grids")
    return maps.publish_surfaces(*source_dfs, new_scratch_path(spark, "surfaces")).drop(
        "residual"
    )


def raster_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace full contour lines every 200 up to 2,000. Points are written but not returned."""
    source_dfs = tables(spark, data_dir, "raster_rows", "grids")
    levels = list(range(200, 2001, 200))
    return maps.publish_contours(
        *source_dfs, new_scratch_path(spark, "contours"), levels
    ).drop("points")


def raster_peak_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peak's prominence: the minimum descent needed to reach higher ground."""
    return peak_prominence(raster_rows(spark, data_dir))


def raster_peak_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peak with its prominence, nearest higher pixel and distance to that pixel."""
    source_dfs = tables(spark, data_dir, "raster_rows", "grids")
    return maps.publish_isolation(*source_dfs, new_scratch_path(spark, "summits"))


def raster_viewshed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the viewshed from 20 units above each grid's highest pixel.

    For hidden pixels, `rise` is the extra height needed to become visible.
    """
    raster_df = raster_rows(spark, data_dir)
    observers_df = find_highest_pixels(raster_df).selectExpr(
        "*", f"{EYE_HEIGHT} AS eye_height"
    )
    return compute_viewshed(raster_df, observers_df).drop(*OBSERVER)


RASTER_VIEWSHED_SQL = f"""
WITH {PIXELS_CTE},
observers AS (
    SELECT grid_id, i AS from_i, j AS from_j, v + {EYE_HEIGHT} AS eye FROM pixels
    QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY v DESC, i, j) = 1),
targets AS (
    SELECT *, greatest(abs(i - from_i), abs(j - from_j)) AS n
    FROM pixels JOIN observers USING (grid_id)),
steps AS MATERIALIZED (
    SELECT *, from_i + floor((2 * k * (i - from_i) + n) / (2 * n))::BIGINT AS at_i,
           from_j + floor((2 * k * (j - from_j) + n) / (2 * n))::BIGINT AS at_j
    FROM (SELECT *, unnest(range(1, n)) AS k FROM targets)),
lacking AS (
    SELECT steps.grid_id, steps.i, steps.j,
           max(eye + ceil((ground.v - eye) * n / k)::BIGINT - steps.v) AS lack
    FROM steps JOIN pixels ground
        ON ground.grid_id = steps.grid_id AND ground.i = at_i AND ground.j = at_j
    GROUP BY ALL)
SELECT grid_id, i, j, greatest(lack, 0) = 0 AS is_visible, greatest(lack, 0) AS rise
FROM pixels LEFT JOIN lacking USING (grid_id, i, j)
"""
