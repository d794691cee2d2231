"""Queries that compare the cells observed in sensor readings with the stored cells."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.coordinates import EXTENT_COLUMNS
from gridloom.operators.comparison import detect_changes, estimate_shift
from gridloom.operators.nearest import snap_nearest
from gridloom.plans.inputs import load_observed_blocks, load_stored_blocks
from gridloom.plans.sql_parts import SEEN_CTE, STORED_CTE, states_sql

COMPARISON_CTES = f"""WITH {SEEN_CTE}, {STORED_CTE},
comparable AS (SELECT grid_id FROM seen INTERSECT SELECT grid_id FROM stored),
appeared AS (SELECT * FROM seen ANTI JOIN stored USING (grid_id, i, j))"""


def _load_old_and_new_blocks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_stored_blocks(spark, data_dir), load_observed_blocks(spark, data_dir)


def grid_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells that appeared or vanished, flagging those where at least two neighbors had the same change."""
    return detect_changes(*_load_old_and_new_blocks(spark, data_dir), min_same=2).drop(
        *EXTENT_COLUMNS
    )


GRID_CHANGE_DETECTION_SQL = f"""
{COMPARISON_CTES},
changes AS (
    SELECT *, 'appeared' AS kind FROM appeared
    UNION ALL SELECT * EXCLUDE (v), 'vanished' FROM stored ANTI JOIN seen USING (grid_id, i, j))
SELECT grid_id, i, j, kind, n AS n_same, n >= 2 AS is_coherent
FROM {states_sql("changes", "grid_id, kind")} JOIN comparable USING (grid_id) WHERE occupied
"""


def grid_shift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the offset, up to two cells per axis, that best aligns each stored grid with its readings."""
    return estimate_shift(*_load_old_and_new_blocks(spark, data_dir), max_shift=2).drop(
        *EXTENT_COLUMNS
    )


GRID_SHIFT_ESTIMATE_SQL = f"""
{COMPARISON_CTES},
moved AS (
    SELECT grid_id, di, dj, i + di AS i, j + dj AS j
    FROM stored JOIN comparable USING (grid_id), range(-2, 3) a(di), range(-2, 3) b(dj)),
tried AS (
    SELECT grid_id, di, dj, count(height) AS hits
    FROM moved LEFT JOIN seen USING (grid_id, i, j) GROUP BY ALL)
SELECT grid_id, di::INT AS di, dj::INT AS dj, hits AS best_overlap,
       max(hits) FILTER (di = 0 AND dj = 0) OVER (PARTITION BY grid_id) AS unshifted_overlap
FROM tried
QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY hits DESC, di * di + dj * dj, di, dj) = 1
"""


def grid_snap_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each newly observed cell to the nearest stored cell in its grid, with no distance limit."""
    return snap_nearest(*_load_old_and_new_blocks(spark, data_dir)).drop(
        *EXTENT_COLUMNS
    )


GRID_SNAP_NEAREST_SQL = f"""
{COMPARISON_CTES},
best AS (
    SELECT grid_id, a.i, a.j,
           min({{d: (a.i - s.i) * (a.i - s.i) + (a.j - s.j) * (a.j - s.j), i: s.i, j: s.j}}) AS near
    FROM appeared a LEFT JOIN stored s USING (grid_id) GROUP BY ALL)
SELECT grid_id, i, j, near.i AS near_i, near.j AS near_j, near.d AS dist_sq FROM best
"""
