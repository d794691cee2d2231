"""Queries that quickly summarize large datasets using sketches or compact counts."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import rulebook, sketches
from gridloom.operators.bands import compute_balanced_bands
from gridloom.operators.focal import with_neighbor_totals
from gridloom.plans import inputs
from gridloom.plans.inputs import NUM_BANDS
from gridloom.plans.sql_parts import (
    OFFSET_RANGES,
    READINGS_CTE,
    STORED_CTE,
    VALID_RULES_CTE,
    RULE_CONDITION,
    states_sql,
    windows_sql,
)
from gridloom.sources.tables import read_table

LEGEND_PERCENTILES = (5, 25, 50, 75, 95, 99)


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cells observed in each layer, per day and across all days."""
    return sketches.coverage(inputs.readings(spark, data_dir, ["layer"]), per=["layer"])


EXACT_COVERAGE_SQL = f"""
WITH {READINGS_CTE}
SELECT layer, observed_at::DATE AS day, count(*) AS n_readings,
       count(DISTINCT (grid_id, i, j)) AS n_cells
FROM readings WHERE observed_at IS NOT NULL GROUP BY GROUPING SETS ((layer, day), layer)
"""


def approx_nearby_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors in and around each 16x16 tile to identify low coverage."""
    return sketches.estimate_nearby_sensors(
        inputs.readings(spark, data_dir), tile_side=16
    )


EXACT_NEARBY_SENSORS_SQL = f"""
WITH {READINGS_CTE}
SELECT grid_id, (i - 1) // 16 + di AS tile_i, (j - 1) // 16 + dj AS tile_j,
       count(*) FILTER (di = 0 AND dj = 0) AS n_readings, count(DISTINCT sensor_id) AS n_sensors
FROM readings, {OFFSET_RANGES} GROUP BY ALL HAVING n_readings > 0
"""


def approx_focal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-layer percentiles of the stored cells' neighbor sums, for legends and thresholds."""
    cells = inputs.stored_cells(spark, data_dir, carry=["layer"])
    neighbor_sums = with_neighbor_totals(cells, by=["grid_id", "layer"])
    percentiles = sketches.estimate_percentiles(
        neighbor_sums, ["layer"], "neighbor_sum", LEGEND_PERCENTILES
    )
    return percentiles.toDF("layer", "pct", "n_cells", "approx_sum")


FOCAL_SUMS_BY_LAYER_SQL = f"""
WITH {STORED_CTE},
sums AS (
    SELECT grid_id, (sum(w) - v)::BIGINT AS total
    FROM {windows_sql("stored")} GROUP BY grid_id, i, j, v)
SELECT layer, list(total) AS totals FROM sums JOIN grids USING (grid_id) GROUP BY ALL
"""


def approx_balanced_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored grid into four row bands with approximately equal cell counts."""
    return compute_balanced_bands(inputs.stored_cells(spark, data_dir), NUM_BANDS)


APPROX_BALANCED_BANDS_SQL = f"""
WITH {STORED_CTE},
cuts AS (
    SELECT grid_id, count(*) AS grid_cells,
           [0] || quantile_disc(i, [0.25, 0.5, 0.75]) || [height] AS cuts
    FROM stored GROUP BY grid_id, height)
SELECT grid_id, b::INT AS band, cuts[b + 1] + 1 AS first_i, cuts[b + 2] AS last_i,
       count(*) FILTER (i > cuts[b + 1] AND i <= cuts[b + 2]) AS n_cells, grid_cells
FROM cuts JOIN stored USING (grid_id), range(4) a(b) GROUP BY ALL
"""


def approx_rule_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells each rule would remove from or add to the stored grids. Bit counts make the result exact."""
    rules = read_table(spark, data_dir, "grid_rules")
    change_counts = rulebook.preview_rules(
        rules, inputs.load_stored_blocks(spark, data_dir)
    )
    return change_counts.toDF("rule_id", "n_cells", "approx_removed", "approx_filled")


APPROX_RULE_PREVIEW_SQL = f"""
WITH {STORED_CTE}, {VALID_RULES_CTE}
SELECT rule_id, count(*) FILTER (occupied) AS n_cells,
       count(*) FILTER (occupied AND NOT {RULE_CONDITION}) AS approx_removed,
       count(*) FILTER (NOT occupied AND {RULE_CONDITION}) AS approx_filled
FROM valid_rules LEFT JOIN {states_sql("stored")} ON true GROUP BY ALL
"""
