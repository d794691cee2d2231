"""Queries that ingest, validate, merge and publish the readings feed and the change feed."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.jobs.edits import merge_changes, refresh_cleaned
from gridloom.jobs.history import record_history
from gridloom.jobs.readings import clean_and_publish, ingest, publish_episodes
from gridloom.operators.support import count_space_time_neighbors
from gridloom.plans.inputs import NUM_BANDS, readings, tables
from gridloom.plans.sql_parts import (
    DENOISE_CONDITION,
    IN_BOUNDS_CONDITION,
    MERGED_CTE,
    OFFSET_RANGES,
    READINGS_CTE,
    STORED_CTE,
    band_sql,
    states_sql,
)
from gridloom.rules import DENOISE
from gridloom.sources.scratch import new_scratch_path


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid readings by day, quarantine invalid ones, and return reading and duplicate counts per outcome."""
    return ingest(
        *tables(spark, data_dir, "cell_readings", "grids"),
        new_scratch_path(spark, "ingest"),
    )


READINGS_INGEST_SQL = f"""
SELECT received_at::DATE AS day,
       CASE WHEN grid_id IS NULL OR i IS NULL OR j IS NULL THEN 'null_position'
            WHEN height IS NULL THEN 'unknown_grid'
            WHEN {IN_BOUNDS_CONDITION} THEN 'accepted' ELSE 'outside_extent' END AS outcome,
       count(DISTINCT reading_id) AS n_readings, count(*) - n_readings AS n_copies
FROM cell_readings LEFT JOIN grids USING (grid_id) GROUP BY 1, 2
"""


def grid_clean_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denoised map of summed signal from raw readings and publish it in four row bands."""
    input_dfs = tables(spark, data_dir, "cell_readings", "grids")
    return clean_and_publish(
        *input_dfs, new_scratch_path(spark, "published"), DENOISE, NUM_BANDS
    )


GRID_CLEAN_PUBLISH_SQL = f"""
WITH {READINGS_CTE},
cells AS (SELECT grid_id, height, width, i, j, coalesce(sum(v), 0) AS v FROM readings GROUP BY ALL),
states AS (
    SELECT grid_id, height, i, j, bool_or(own) AS occupied, count(*) FILTER (NOT own) AS n,
           max(v) FILTER (own) AS own_v, sum(v) FILTER (NOT own) AS total
    FROM (SELECT cells.* REPLACE (i + di AS i, j + dj AS j), di = 0 AND dj = 0 AS own
          FROM cells, {OFFSET_RANGES})
    WHERE {IN_BOUNDS_CONDITION} GROUP BY ALL)
SELECT grid_id, i, j, coalesce(own_v::BIGINT, floor(total / n)::BIGINT) AS v,
       if(occupied, 'kept', 'filled') AS origin, {band_sql("i")} AS band
FROM states WHERE {DENOISE_CONDITION}
"""
REJECTED_READINGS_SQL = f"""
WITH {READINGS_CTE} SELECT DISTINCT * FROM cell_readings ANTI JOIN readings USING (reading_id)
"""


def cells_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored cells, applying the latest change for each position."""
    input_dfs = tables(spark, data_dir, "stored_cells", "cell_changes", "grids")
    return merge_changes(*input_dfs, new_scratch_path(spark, "merged"))


CELLS_MERGE_CHANGES_SQL = (
    f"WITH {STORED_CTE}, {MERGED_CTE} SELECT grid_id, i, j, v, change_id FROM merged"
)


def grid_refresh_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the published cleaned map from the change feed and return the added and removed cells."""
    input_dfs = tables(spark, data_dir, "stored_cells", "cell_changes", "grids")
    return refresh_cleaned(*input_dfs, new_scratch_path(spark, "refreshed"), DENOISE)


GRID_REFRESH_CLEANED_SQL = f"""
WITH {STORED_CTE}, {MERGED_CTE},
old_map AS (SELECT * FROM {states_sql("stored")} WHERE {DENOISE_CONDITION}),
new_map AS (SELECT * FROM {states_sql("merged")} WHERE {DENOISE_CONDITION})
SELECT grid_id, i, j, if(old_map.n IS NULL, 'added', 'removed') AS delta
FROM old_map FULL JOIN new_map USING (grid_id, i, j) WHERE old_map.n IS NULL OR new_map.n IS NULL
"""
REFRESHED_MAP_SQL = f"""
WITH {STORED_CTE}, {MERGED_CTE} SELECT grid_id, i, j FROM {states_sql("merged")} WHERE {DENOISE_CONDITION}
"""


def readings_space_time_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the neighboring cells observed within five minutes of each reading, setting `is_stray` if none were."""
    support_counts = count_space_time_neighbors(
        readings(spark, data_dir), tolerance_seconds=300
    )
    return support_counts.selectExpr("*", "n_support = 0 AS is_stray")


READINGS_SPACE_TIME_SUPPORT_SQL = f"""
WITH {READINGS_CTE},
probes AS (
    SELECT reading_id, grid_id, i + di AS i, j + dj AS j, observed_at + INTERVAL 5 MINUTE AS latest
    FROM readings, {OFFSET_RANGES} WHERE observed_at IS NOT NULL AND (di != 0 OR dj != 0))
SELECT p.reading_id, count(*) FILTER (observed_at >= latest - INTERVAL 10 MINUTE) AS n_support,
       n_support = 0 AS is_stray
FROM probes p ASOF LEFT JOIN readings r
  ON r.grid_id = p.grid_id AND r.i = p.i AND r.j = p.j AND latest >= observed_at
GROUP BY 1
"""


def reading_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a catalog of episodes: clusters of readings linked by adjacency and gaps of at most five minutes."""
    input_dfs = tables(spark, data_dir, "cell_readings", "grids")
    return publish_episodes(*input_dfs, new_scratch_path(spark, "episodes"))


def cells_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the change feed, with a validity interval for each cell version."""
    input_dfs = tables(spark, data_dir, "stored_cells", "cell_changes", "grids")
    return record_history(*input_dfs, new_scratch_path(spark, "history"))


CELLS_HISTORY_SQL = f"""
WITH {STORED_CTE},
events AS (
    SELECT grid_id, i, j, changed_at, if(op = 'set', coalesce(v, 0), NULL) AS v
    FROM cell_changes JOIN grids USING (grid_id) WHERE {IN_BOUNDS_CONDITION} AND op IN ('set', 'clear')
    QUALIFY row_number() OVER (PARTITION BY grid_id, i, j, changed_at ORDER BY change_id DESC) = 1
    UNION ALL SELECT grid_id, i, j, NULL, v FROM stored),
turns AS (
    SELECT * FROM events
    WINDOW in_time AS (PARTITION BY grid_id, i, j ORDER BY changed_at NULLS FIRST)
    QUALIFY v IS DISTINCT FROM lag(v) OVER in_time)
SELECT grid_id, i, j, count(v) OVER in_time AS version_no, v,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM turns WINDOW in_time AS (PARTITION BY grid_id, i, j ORDER BY changed_at NULLS FIRST)
QUALIFY v IS NOT NULL
"""
