"""Queries over dense rasters, such as elevation models."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import rasters, routes
from gridloom.operators.drainage import delineate_basins
from gridloom.plans.inputs import raster_rows, stored_cells
from gridloom.plans.sql_parts import (
    IN_BOUNDS_CONDITION,
    OFFSET_RANGES,
    PIXELS_CTE,
    windows_sql,
)


def focal_wide_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and sum of each pixel's 17x17 window to estimate the local background level."""
    return rasters.focal_sum(raster_rows(spark, data_dir), radius=8)


FOCAL_WIDE_SUM_SQL = f"""
WITH {PIXELS_CTE}
SELECT grid_id, i, j, v, count(*) AS n, sum(w)::BIGINT AS window_sum
FROM {windows_sql("pixels", 8)} GROUP BY ALL
"""


def raster_despike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each pixel with its 3x3 median if the two differ by more than 100."""
    return rasters.despike(
        rasters.build_pixel_windows(raster_rows(spark, data_dir)), tolerance=100
    )


RASTER_DESPIKE_SQL = f"""
WITH {PIXELS_CTE},
medians AS (
    SELECT grid_id, i, j, v, list(w ORDER BY w)[(count(*) + 1) // 2] AS median_v
    FROM {windows_sql("pixels")} GROUP BY ALL)
SELECT *, abs(v - median_v) > 100 AS is_spike, if(is_spike, median_v, v) AS clean_v FROM medians
"""


def raster_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Sobel gradient and slope at each pixel."""
    return rasters.sobel_gradient(
        rasters.build_pixel_windows(raster_rows(spark, data_dir))
    )


RASTER_GRADIENT_SQL = f"""
WITH {PIXELS_CTE}
SELECT grid_id, i, j,
       sum((w - v) * di * (2 - abs(dj)))::BIGINT AS grad_i,
       sum((w - v) * dj * (2 - abs(di)))::BIGINT AS grad_j,
       sqrt(grad_i ** 2 + grad_j ** 2) / 8 AS slope
FROM {windows_sql("pixels")} GROUP BY grid_id, i, j
"""


def raster_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate values for missing positions within four cells of a known pixel."""
    return rasters.fill_gaps(raster_rows(spark, data_dir), passes=4)


RASTER_FILL_GAPS_SQL = f"""
WITH RECURSIVE {PIXELS_CTE},
known AS (
    SELECT *, 0 AS pass_no, 0 AS done FROM pixels
    UNION ALL
    SELECT grid_id, height, width, i, j,
           coalesce(max(v) FILTER (own), floor(sum(v) / count(*))::BIGINT),
           coalesce(max(pass_no) FILTER (own), done + 1), done + 1
    FROM (SELECT known.* REPLACE (i + di AS i, j + dj AS j), di = 0 AND dj = 0 AS own
          FROM known, {OFFSET_RANGES})
    WHERE done < 4 AND {IN_BOUNDS_CONDITION} GROUP BY grid_id, height, width, i, j, done)
SELECT grid_id, i, j, v, pass_no FROM known WHERE done = 4 AND pass_no > 0
"""


def raster_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pixel's drainage sink and flow accumulation (the number of pixels draining through it)."""
    return delineate_basins(raster_rows(spark, data_dir))


RASTER_BASINS_SQL = f"""
WITH RECURSIVE {PIXELS_CTE},
downhill AS (
    SELECT grid_id, i AS at_i, j AS at_j, di, dj FROM {windows_sql("pixels")} WHERE w < v
    QUALIFY row_number() OVER (PARTITION BY grid_id, i, j ORDER BY w, di, dj) = 1),
paths AS (
    SELECT grid_id, i, j, i AS at_i, j AS at_j, 0::BIGINT AS steps FROM pixels
    UNION ALL
    SELECT grid_id, i, j, at_i + di, at_j + dj, steps + 1
    FROM paths JOIN downhill USING (grid_id, at_i, at_j)),
upstream AS (
    SELECT grid_id, at_i AS i, at_j AS j, count(*) AS n_upstream FROM paths GROUP BY 1, 2, 3)
SELECT grid_id, i, j, arg_max(at_i, steps) AS sink_i, arg_max(at_j, steps) AS sink_j,
       max(steps) AS n_steps, n_upstream
FROM paths JOIN upstream USING (grid_id, i, j) GROUP BY ALL
"""


def raster_fill_depressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill depressions and return each pixel's spill elevation and fill depth."""
    return routes.fill_depressions(raster_rows(spark, data_dir))


def raster_cost_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pixel's least-cost path to a stored cell with a value of at least 800, avoiding missing data."""
    source_cells = stored_cells(spark, data_dir).filter("v >= 800")
    return routes.cost_distance(raster_rows(spark, data_dir), source_cells)
