"""Queries over square boards stored as flat padded arrays."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.arrays import joined
from gridloom.functions.coordinates import EXTENT_COLUMNS
from gridloom.jobs.boards import advance, publish_timings, sweep_sizes
from gridloom.operators.boards import board_cells, population_expr, well_formed
from gridloom.plans.sql_parts import (
    ALIVE_CONDITION,
    BOARD_CELLS_CTE,
    states_sql,
    sweep_sql,
)
from gridloom.sources.scratch import new_scratch_path
from gridloom.sources.tables import read_table


def grid_cell_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and array index of each occupied cell of the well-formed boards."""
    return board_cells(read_table(spark, data_dir, "dense_boards")).drop(
        *EXTENT_COLUMNS
    )


GRID_CELL_FROM_INDEX_SQL = (
    f"WITH {BOARD_CELLS_CTE} SELECT board_id, i, j, k cell_id FROM board_cells"
)


def board_dense_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance and store each well-formed board; return it with its population before and after."""
    boards = read_table(spark, data_dir, "dense_boards")
    start_populations = well_formed(boards).selectExpr(
        "board_id", f"{population_expr()} AS n_start"
    )
    next_boards = advance(boards, new_scratch_path(spark, "next-boards"))
    return (
        next_boards.selectExpr("board_id", "side", f"{joined('cells', '')} AS cells")
        .join(start_populations, "board_id")
        .selectExpr(
            "board_id",
            "side",
            "n_start",
            "bigint(length(replace(cells, '0'))) AS n_end",
            "cells",
        )
    )


BOARD_DENSE_PASS_SQL = f"""
WITH {BOARD_CELLS_CTE},
alive AS (
    SELECT board_id, i * (width + 2) + j AS k, 1 AS x
    FROM {states_sql("board_cells", "board_id")} WHERE {ALIVE_CONDITION}),
elements AS (SELECT board_id, side, unnest(range(len(cells))) AS k FROM well_formed),
advanced AS (
    SELECT board_id, side, count(x) AS n_end, string_agg(coalesce(x, 0), '' ORDER BY k) AS cells
    FROM elements LEFT JOIN alive USING (board_id, k) GROUP BY ALL)
SELECT board_id, side, coalesce(n, 0) AS n_start, n_end, cells
FROM advanced
LEFT JOIN (SELECT board_id, count(*) AS n FROM board_cells GROUP BY ALL) USING (board_id)
"""


def board_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sweep over side lengths 8, 16 and 32 and return the outcome for every stored board."""
    boards = read_table(spark, data_dir, "dense_boards")
    outcomes = sweep_sizes(
        boards, new_scratch_path(spark, "size-sweep"), powmin=3, powmax=5
    )
    return outcomes.selectExpr(
        "* EXCEPT (end_cells)", f"{joined('end_cells')} AS end_cells"
    )


BOARD_SIZE_SWEEP_SQL = f"""
WITH RECURSIVE {BOARD_CELLS_CTE},
{sweep_sql("8, 16, 32")},
starts AS (SELECT board_id, count(*) AS n_start FROM board_cells GROUP BY ALL),
ends AS (
    SELECT board_id, count(*) AS n_end, string_agg(i * (width + 2) + j, ',' ORDER BY i, j) AS listed
    FROM swept GROUP BY ALL),
done AS (
    SELECT board_id, 2 * (side - 3) AS passes, coalesce(n_start, 0) AS n_start,
           coalesce(n_end, 0) AS n_end, coalesce(listed, '') AS end_cells
    FROM well_formed LEFT JOIN starts USING (board_id) LEFT JOIN ends USING (board_id)
    WHERE side IN (8, 16, 32))
SELECT board_id, side,
       CASE WHEN passes IS NOT NULL THEN 'done'
            WHEN board_id IN (SELECT board_id FROM well_formed) THEN 'out_of_range'
            ELSE 'malformed' END AS status,
       passes, n_start, n_end, end_cells
FROM dense_boards LEFT JOIN done USING (board_id)
"""


def sweep_timings_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sweep timings for side lengths 8 to 1,024 in the backends' reporting format."""
    boards = read_table(spark, data_dir, "dense_boards")
    return publish_timings(
        boards, new_scratch_path(spark, "sweep-timings"), powmin=3, powmax=10
    )


SWEEP_COUNTS_SQL = f"""
WITH RECURSIVE {BOARD_CELLS_CTE},
sides AS (SELECT 1 << p AS side FROM range(3, 11) a(p)),
{sweep_sql("SELECT side FROM sides")}
SELECT side, (SELECT count(*) FROM well_formed WHERE side = sides.side) AS n_boards,
       (SELECT count(*) FROM swept WHERE width = side) AS n_end
FROM sides
"""
