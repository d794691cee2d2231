"""Morphology and pattern-matching queries on occupied cells."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.coordinates import EXTENT_COLUMNS
from gridloom.operators import morphology, patterns
from gridloom.operators.blocks import unpack_blocks
from gridloom.plans import inputs
from gridloom.plans.sql_parts import (
    IN_BOUNDS_CONDITION,
    OFFSET_RANGES,
    SEEN_CTE,
    STORED_CTE,
    states_sql,
)

# (row, column) coordinates of the glider, the smallest moving pattern under `LIFE`.
GLIDER = [(1, 2), (2, 3), (3, 1), (3, 2), (3, 3)]


def grid_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute erosion, dilation, opening and closing of occupied cells as per-position flags."""
    return morphology.open_close(inputs.load_observed_blocks(spark, data_dir)).drop(
        *EXTENT_COLUMNS
    )


FULL_WINDOW_CONDITION = """occupied AND n + 1 = (least(i + 1, height) - greatest(i - 1, 1) + 1)
                                    * (least(j + 1, width) - greatest(j - 1, 1) + 1)"""
GRID_OPEN_CLOSE_SQL = f"""
WITH {SEEN_CTE},
dilation AS {states_sql("seen")},
erosion AS (SELECT * FROM dilation WHERE {FULL_WINDOW_CONDITION}),
opening AS {states_sql("erosion")},
closing AS (SELECT * FROM {states_sql("dilation")} WHERE {FULL_WINDOW_CONDITION})
SELECT grid_id, i, j, dilation.occupied, erosion.n IS NOT NULL AS eroded,
       opening.n IS NOT NULL AS opened, closing.n IS NOT NULL AS closed
FROM dilation LEFT JOIN erosion USING (grid_id, i, j)
LEFT JOIN opening USING (grid_id, i, j) LEFT JOIN closing USING (grid_id, i, j)
"""


def grid_thin_centerlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thin occupied shapes, such as tracks and channels, to their centerlines."""
    return unpack_blocks(
        morphology.thin(inputs.load_observed_blocks(spark, data_dir))
    ).drop(*EXTENT_COLUMNS)


def grid_buffer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest stored cell for each position within Chebyshev distance 8 of one."""
    return morphology.buffer_distance(
        inputs.load_stored_blocks(spark, data_dir), radius=8
    ).drop(*EXTENT_COLUMNS)


GRID_BUFFER_DISTANCE_SQL = f"""
WITH {STORED_CTE},
reached AS (
    SELECT grid_id, height, width, stored.i + di AS i, stored.j + dj AS j,
           {{d: greatest(abs(di), abs(dj)), i: stored.i, j: stored.j}} AS origin
    FROM stored, range(-8, 9) a(di), range(-8, 9) b(dj))
SELECT grid_id, i, j, min(origin).d::INT AS distance,
       min(origin).i AS near_i, min(origin).j AS near_j
FROM reached WHERE {IN_BOUNDS_CONDITION} GROUP BY ALL
"""


def grid_pattern_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each 3x3 pattern per layer, to profile the neighborhoods a rule will be applied to."""
    return patterns.count_patterns(
        inputs.load_observed_blocks(spark, data_dir, ["layer"]), per=["layer"]
    )


PATTERN_CODES_CTE = f"""codes AS (
    SELECT grid_id, i, j, sum(place)::INT AS code
    FROM (SELECT grid_id, height, width, i - di AS i, j - dj AS j, 1 << (3 * di + dj + 4) AS place
          FROM seen, {OFFSET_RANGES})
    WHERE {IN_BOUNDS_CONDITION} GROUP BY ALL)"""
GRID_PATTERN_CENSUS_SQL = f"""
WITH {SEEN_CTE}, {PATTERN_CODES_CTE}
SELECT layer, code, count(*) AS n_positions, count(DISTINCT grid_id) AS n_grids
FROM codes JOIN grids USING (grid_id) GROUP BY ALL
"""


def grid_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all gliders among the occupied cells, in any rotation or reflection."""
    return patterns.find_pattern_matches(
        inputs.load_observed_blocks(spark, data_dir), GLIDER
    ).drop(*EXTENT_COLUMNS)


GRID_PATTERN_SEARCH_SQL = f"""
WITH {SEEN_CTE}, {PATTERN_CODES_CTE},
mirrored AS (
    SELECT k::INT AS orientation, k % 4 + 1 AS turn, r - 2 AS y, if(k < 4, c - 2, 2 - c) AS x
    FROM (VALUES {", ".join(map(str, GLIDER))}) t(r, c), range(8) a(k)),
templates AS (
    SELECT orientation, sum(1 << (3 * [y, x, -y, -x][turn] + [x, -y, -x, y][turn] + 4)) AS code
    FROM mirrored GROUP BY ALL),
matches AS (SELECT * FROM codes JOIN templates USING (code), range(-2, 3) a(di), range(-2, 3) b(dj))
SELECT m.grid_id, m.i, m.j, orientation, count(*) = {len(GLIDER)} AS is_isolated
FROM matches m JOIN seen s ON s.grid_id = m.grid_id AND s.i = m.i + di AND s.j = m.j + dj
GROUP BY ALL
"""
