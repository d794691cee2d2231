"""Queries for the individual steps of a rule pass: expand and count neighbors, look up state, apply the rule."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.coordinates import CELL_KEY, EXTENT_COLUMNS
from gridloom.operators import neighbors
from gridloom.operators.focal import neighbor_sum
from gridloom.plans import inputs
from gridloom.plans.sql_parts import (
    ALIVE_CONDITION,
    OFFSET_RANGES,
    SEEN_CTE,
    STORED_CTE,
    states_sql,
)
from gridloom.rules import LIFE

STATES_CTE = f"WITH {SEEN_CTE}, states AS {states_sql('seen')}"


def grid_expand_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored cell into its eight neighbor coordinates, for use as join keys in adjacency joins."""
    return neighbors.expand_neighbors(
        inputs.stored_cells(spark, data_dir).drop(*EXTENT_COLUMNS)
    )


GRID_EXPAND_NEIGHBORS_SQL = f"""
WITH {STORED_CTE}
SELECT grid_id, i, j, v, i + di AS ni, j + dj AS nj FROM stored, {OFFSET_RANGES} WHERE di != 0 OR dj != 0
"""


def grid_neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occupied neighbors of each position that has at least one."""
    return neighbors.get_neighbor_counts(
        inputs.load_observed_blocks(spark, data_dir)
    ).drop(*EXTENT_COLUMNS)


GRID_NEIGHBOR_COUNT_SQL = (
    f"{STATES_CTE} SELECT grid_id, i, j, n FROM states WHERE n > 0"
)


def grid_neighbor_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the neighboring stored values for each position adjacent to a stored cell."""
    return neighbor_sum(inputs.stored_cells(spark, data_dir))


GRID_NEIGHBOR_SUM_SQL = f"""
SELECT grid_id, ni AS i, nj AS j, sum(v)::BIGINT AS neighbor_sum
FROM ({GRID_EXPAND_NEIGHBORS_SQL}) JOIN grids USING (grid_id)
WHERE ni BETWEEN 1 AND height AND nj BETWEEN 1 AND width GROUP BY 1, 2, 3
"""


def grid_attach_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupancy and neighbor count of each position that could be occupied after a rule pass."""
    return neighbors.get_position_states(
        inputs.load_observed_blocks(spark, data_dir)
    ).drop(*EXTENT_COLUMNS)


GRID_ATTACH_STATE_SQL = f"{STATES_CTE} SELECT grid_id, i, j, n, occupied FROM states"


def grid_supported_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied cells that `LIFE` keeps: those with two or three occupied neighbors."""
    return neighbors.find_supported_cells(
        inputs.load_observed_blocks(spark, data_dir), LIFE.keep
    ).drop(*EXTENT_COLUMNS)


GRID_SUPPORTED_CELLS_SQL = f"""
{STATES_CTE} SELECT grid_id, i, j, n FROM states WHERE occupied AND n IN (2, 3)
"""


def grid_gap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empty positions that `LIFE` fills: those with exactly three occupied neighbors."""
    return neighbors.find_gap_cells(
        inputs.load_observed_blocks(spark, data_dir), LIFE.fill
    ).drop(*EXTENT_COLUMNS)


GRID_GAP_CELLS_SQL = (
    f"{STATES_CTE} SELECT grid_id, i, j, n FROM states WHERE NOT occupied AND n = 3"
)


def grid_apply_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied positions after one pass of `LIFE` (fill with 3 neighbors, keep with 2 or 3)."""
    return neighbors.apply_rule(grid_attach_state(spark, data_dir), LIFE).selectExpr(
        *CELL_KEY
    )


GRID_APPLY_RULE_SQL = (
    f"{STATES_CTE} SELECT grid_id, i, j FROM states WHERE {ALIVE_CONDITION}"
)
