"""Queries that remove isolated cells and fill gaps using one or more rule passes."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.coordinates import CELL_KEY, EXTENT_COLUMNS, in_extent
from gridloom.jobs import cleaning
from gridloom.operators.bands import map_bands
from gridloom.operators.blocks import pack_blocks, unpack_blocks
from gridloom.operators.neighbors import filter_once
from gridloom.operators.passes import filter_passes, filter_until_stable
from gridloom.plans import inputs
from gridloom.plans.inputs import NUM_BANDS
from gridloom.plans.sql_parts import (
    ALIVE_CONDITION,
    DENOISE_CONDITION,
    IN_BOUNDS_CONDITION,
    SEEN_CTE,
    STORED_CTE,
    VALID_RULES_CTE,
    RULE_CONDITION,
    passes_sql,
    states_sql,
)
from gridloom.rules import DENOISE, LIFE
from gridloom.sources.scratch import new_scratch_path
from gridloom.sources.tables import read_table

FIRST_DAY, DAYS = "2024-01-01", 30
# Maximum grid height for which the coordinates of the block below the last one still fit in a BIGINT.
MAX_HEIGHT = 2**63 - 8


def event_activity_denoise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active (user, day) cells for each event type after one denoising pass.

    Any table with two ordered axes can be treated as a grid. Here, users are rows and days are columns.
    """
    events = read_table(spark, data_dir, "events").filter("user_id IS NOT NULL")
    height = events.selectExpr(f"max(least(user_id, {MAX_HEIGHT - 1})) + 1").scalar()
    cells = events.withColumn("height", height).selectExpr(
        "event_type AS grid_id",
        "height",
        f"{DAYS} AS width",
        "try_add(user_id, 1) AS i",
        f"datediff(date(ts), DATE '{FIRST_DAY}') + 1 AS j",
    )
    return unpack_blocks(
        filter_once(pack_blocks(cells.filter(in_extent())), DENOISE)
    ).selectExpr(*CELL_KEY)


EVENT_ACTIVITY_DENOISE_SQL = f"""
WITH active AS (
    SELECT DISTINCT * FROM (
        SELECT event_type AS grid_id, max(user_id) OVER () + 1 AS height, {DAYS} AS width,
               user_id + 1 AS i, ts::DATE - DATE '{FIRST_DAY}' + 1 AS j
        FROM events)
    WHERE {IN_BOUNDS_CONDITION})
SELECT grid_id, i, j FROM {states_sql("active")} WHERE {DENOISE_CONDITION}
"""


def grid_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied cells after one denoising pass, which removes isolated cells and fills gaps."""
    return unpack_blocks(
        filter_once(inputs.load_observed_blocks(spark, data_dir), DENOISE)
    ).drop(*EXTENT_COLUMNS)


GRID_FILTER_SQL = f"WITH {SEEN_CTE} SELECT grid_id, i, j FROM {states_sql('seen')} WHERE {DENOISE_CONDITION}"


def grid_filter_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied cells after four denoising passes."""
    return unpack_blocks(
        filter_passes(inputs.load_observed_blocks(spark, data_dir), DENOISE, 4)
    ).drop(*EXTENT_COLUMNS)


GRID_FILTER_PASSES_SQL = f"""
WITH {SEEN_CTE}, {passes_sql("seen", 4, DENOISE_CONDITION)} SELECT grid_id, i, j FROM pass_4
"""


def grid_filter_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoise until convergence and return the occupied cells with the number of passes required."""
    converged_blocks = filter_until_stable(
        inputs.load_observed_blocks(spark, data_dir), DENOISE
    )
    return unpack_blocks(converged_blocks).selectExpr(*CELL_KEY, "n_passes")


def grid_filter_own_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied cells after applying the rule and pass count configured for each grid in the catalog."""
    input_dfs = inputs.tables(spark, data_dir, "cell_readings", "grids", "grid_rules")
    return cleaning.clean_by_own_rule(*input_dfs, new_scratch_path(spark, "own-rule"))


GRID_FILTER_OWN_RULE_SQL = f"""
WITH RECURSIVE {SEEN_CTE}, {VALID_RULES_CTE},
ruled AS (
    SELECT grid_id, fill_counts, keep_counts, greatest(coalesce(passes, 0), 0) AS passes
    FROM grids LEFT JOIN valid_rules USING (rule_id)),
history AS (
    SELECT grid_id, passes AS to_go, height, width, i, j FROM seen JOIN ruled USING (grid_id)
    UNION ALL
    SELECT grid_id, to_go - 1, height, width, i, j
    FROM {states_sql("history", "grid_id, to_go")} JOIN ruled USING (grid_id)
    WHERE to_go > 0 AND {RULE_CONDITION})
SELECT grid_id, i, j FROM history WHERE to_go = 0
"""


def life_kernel(padded: np.ndarray) -> np.ndarray:
    """Apply one pass of `LIFE` to a padded binary band, as an example of a user-defined kernel."""
    horizontal_sums = padded[:, :-2] + padded[:, 1:-1] + padded[:, 2:]
    center = padded[1:-1, 1:-1]
    neighbor_counts = (
        horizontal_sums[:-2] + horizontal_sums[1:-1] + horizontal_sums[2:] - center
    )
    return LIFE.mask >> (9 * center + neighbor_counts) & 1


def grid_map_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user-defined NumPy kernel (`life_kernel`) to four row bands of each stored grid."""
    binary_cells = inputs.stored_cells(spark, data_dir).selectExpr(
        "* EXCEPT (v)", "1 AS v"
    )
    return map_bands(binary_cells, NUM_BANDS, life_kernel).drop(*EXTENT_COLUMNS)


GRID_MAP_BANDS_SQL = f"""
WITH {STORED_CTE} SELECT grid_id, i, j, 1::BIGINT AS v FROM {states_sql("stored")} WHERE {ALIVE_CONDITION}
"""


def grid_level_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the result of four denoising passes on each grid at four resolutions."""
    input_dfs = inputs.tables(spark, data_dir, "cell_readings", "grids")
    output_path = new_scratch_path(spark, "level-sweep")
    return cleaning.sweep_levels(
        *input_dfs, output_path, DENOISE, passes=4, min_level=0, max_level=3
    )


GRID_LEVEL_SWEEP_SQL = f"""
WITH {SEEN_CTE},
levels AS (SELECT l::INT AS level, 1 << l AS f FROM range(4) a(l)),
coarse AS (
    SELECT DISTINCT grid_id, level, (height - 1) // f + 1 AS height, (width - 1) // f + 1 AS width,
           (i - 1) // f + 1 AS i, (j - 1) // f + 1 AS j
    FROM seen, levels),
{passes_sql("coarse", 4, DENOISE_CONDITION, "grid_id, level")},
starts AS (SELECT grid_id, level, count(*) AS n_start FROM pass_0 GROUP BY ALL),
ends AS (
    SELECT grid_id, level, count(*) AS n_end,
           min(i) AS min_i, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j
    FROM pass_4 GROUP BY ALL)
SELECT grid_id, level, coalesce(n_start, 0) AS n_start, coalesce(n_end, 0) AS n_end,
       min_i, max_i, min_j, max_j
FROM (SELECT grid_id, level FROM grids, levels)
LEFT JOIN starts USING (grid_id, level) LEFT JOIN ends USING (grid_id, level)
"""


def grid_passes_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-pass change counts for a ten-pass denoising run that is stopped after four passes and resumed."""
    input_dfs = inputs.tables(spark, data_dir, "cell_readings", "grids")
    output_path = new_scratch_path(spark, "long-cleaning")
    cleaning.clean_resumably(*input_dfs, output_path, DENOISE, passes=10, stop_after=4)
    return cleaning.clean_resumably(*input_dfs, output_path, DENOISE, passes=10)


GRID_PASSES_RESUME_SQL = f"""
WITH {SEEN_CTE}, {passes_sql("seen", 10, DENOISE_CONDITION)},
after AS ({" UNION ALL ".join(f"SELECT *, {k} AS pass_no FROM pass_{k}" for k in range(11))}),
before AS (
    SELECT * REPLACE (pass_no + 1 AS pass_no) FROM after UNION ALL SELECT *, 0 FROM pass_0),
compared AS (
    SELECT grid_id, pass_no, after.i IS NOT NULL AS is_there, before.i IS NOT NULL AS was_there
    FROM after FULL JOIN before USING (grid_id, pass_no, i, j))
SELECT grid_id, pass_no, count(*) FILTER (is_there) AS n_cells,
       count(*) FILTER (NOT was_there) AS n_filled, count(*) FILTER (NOT is_there) AS n_removed
FROM (SELECT DISTINCT grid_id, k::INT AS pass_no FROM seen, range(11) a(k))
LEFT JOIN compared USING (grid_id, pass_no) GROUP BY ALL
"""
CELLS_AFTER_TEN_PASSES_SQL = f"""
WITH {SEEN_CTE}, {passes_sql("seen", 10, DENOISE_CONDITION)} SELECT grid_id, i, j FROM pass_10
"""
