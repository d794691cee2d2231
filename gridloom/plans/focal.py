"""Queries that compute focal (neighborhood) and zonal statistics."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import focal, zones
from gridloom.operators.autocorrelation import compute_autocorrelation, find_hotspots
from gridloom.operators.catalog import deduplicate_valid_readings
from gridloom.plans import inputs
from gridloom.plans.sql_parts import (
    IN_BOUNDS_CONDITION,
    READINGS_CTE,
    STORED_CTE,
    windows_sql,
)

WINDOWS_CTE = f"WITH {STORED_CTE}, windows AS {windows_sql('stored')}"
BINOMIAL_WEIGHTS = [1, 4, 6, 4, 1]


def focal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of stored values in each cell's 3x3 window."""
    return focal.focal_statistics(inputs.stored_cells(spark, data_dir))


FOCAL_STATISTICS_SQL = f"""
{WINDOWS_CTE}
SELECT grid_id, i, j, count(*) AS n, min(w) AS min_v, max(w) AS max_v, avg(w) AS mean_v,
       sqrt(count(*) * sum(w * w) - sum(w) * sum(w)) / count(*) AS std_v
FROM windows GROUP BY ALL
"""


def reading_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of readings, smoothed with a 5x5 binomial kernel."""
    readings, grids = inputs.tables(spark, data_dir, "cell_readings", "grids")
    unit_weight_readings = deduplicate_valid_readings(readings, grids, "1 AS v")
    return focal.smooth(unit_weight_readings, BINOMIAL_WEIGHTS).withColumnRenamed(
        "v", "heat"
    )


READING_HEATMAP_SQL = f"""
WITH {READINGS_CTE},
weights AS (SELECT unnest(range(-2, 3)) AS step, unnest({BINOMIAL_WEIGHTS}) AS w)
SELECT grid_id, i, j, sum(w)::BIGINT AS heat
FROM (SELECT grid_id, height, width, i + a.step AS i, j + b.step AS j, a.w * b.w AS w
      FROM readings, weights a, weights b)
WHERE {IN_BOUNDS_CONDITION} GROUP BY ALL
"""


def local_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest local maxima of each stored grid."""
    return focal.local_peaks(inputs.stored_cells(spark, data_dir), places=10)


LOCAL_PEAKS_SQL = f"""
{WINDOWS_CTE},
margins AS (
    SELECT grid_id, i, j, v, v - max(w) AS margin FROM windows
    WHERE di != 0 OR dj != 0 GROUP BY grid_id, i, j, v)
SELECT grid_id, (row_number() OVER (PARTITION BY grid_id ORDER BY v DESC, i, j))::INT AS place,
       i, j, v, margin
FROM margins WHERE margin > 0 QUALIFY place <= 10
"""


def hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored cells whose neighborhood mean differs from the grid mean at the 5% significance level."""
    return find_hotspots(inputs.stored_cells(spark, data_dir), min_z=1.96)


HOTSPOT_SCORES_SQL = f"""
{WINDOWS_CTE},
sums AS (
    SELECT grid_id, i, j, count(*) AS n, sum(w)::BIGINT AS window_sum FROM windows GROUP BY ALL),
moments AS (
    SELECT grid_id, count(*) AS size, avg(v) AS m, stddev_pop(v) AS s
    FROM stored GROUP BY ALL HAVING min(v) < max(v))
SELECT sums.*, (window_sum - n * m) / (s * sqrt(n * nullif(size - n, 0) / (size - 1))) AS z
FROM sums JOIN moments USING (grid_id) WHERE abs(z) >= 1.96
"""


def spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Moran's I and Geary's C for each stored grid to distinguish spatial structure from noise."""
    return compute_autocorrelation(inputs.stored_cells(spark, data_dir))


SPATIAL_AUTOCORRELATION_SQL = f"""
{WINDOWS_CTE},
moments AS (
    SELECT grid_id, count(*) AS n_cells, avg(v) AS m,
           if(min(v) < max(v), var_pop(v) * count(*), NULL) AS variation
    FROM stored GROUP BY ALL),
pairs AS (SELECT * FROM windows WHERE (di, dj) > (0, 0))
SELECT grid_id, n_cells, count(w) AS n_pairs,
       n_cells * sum((v - m) * (w - m)) / (count(w) * variation) AS moran,
       (n_cells - 1) * sum((v - w) ** 2) / (2 * count(w) * variation) AS geary
FROM moments LEFT JOIN pairs USING (grid_id) GROUP BY grid_id, n_cells, variation
"""


def zonal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's area and the count, sum, min and max of its stored cell values."""
    grid_zones, grids = inputs.tables(spark, data_dir, "grid_zones", "grids")
    return zones.zonal_statistics(
        grid_zones, inputs.stored_cells(spark, data_dir), grids
    )


ZONAL_STATISTICS_SQL = f"""
WITH {STORED_CTE},
areas AS (
    SELECT zone_id, greatest(least(max_i, height) - greatest(min_i, 1)::HUGEINT + 1, 0)
                  * greatest(least(max_j, width) - greatest(min_j, 1)::HUGEINT + 1, 0) AS area
    FROM grid_zones JOIN grids USING (grid_id) WHERE min_i <= max_i AND min_j <= max_j)
SELECT zone_id, coalesce(area, 0)::BIGINT AS area, count(v) AS n_cells,
       coalesce(sum(v), 0)::BIGINT AS total_v, min(v) AS min_v, max(v) AS max_v
FROM grid_zones z LEFT JOIN areas USING (zone_id)
LEFT JOIN stored s
       ON s.grid_id = z.grid_id AND i BETWEEN min_i AND max_i AND j BETWEEN min_j AND max_j
GROUP BY ALL
"""
