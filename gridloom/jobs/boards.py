"""Jobs for dense boards: a single in-place pass and a timed sweep over board sizes."""

import time

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import inclusive_range
from gridloom.operators.boards import (
    BOARD_KEY,
    BOARD_ERROR_EXPR,
    advance_boards,
    sweep_boards,
    sweep_passes_expr,
)
from gridloom.operators.joins import union_all
from gridloom.operators.service_logs import format_record
from gridloom.rules import LIFE, Rule
from gridloom.sources.scratch import ScratchScope, store
from gridloom.sources.versioned import VersionedTable

# Exponent of the largest power of two that fits in the INT column `side`.
MAX_POWER = 30
ENGINE = "spark"


def advance(boards: DataFrame, output: str, rule: Rule = LIFE) -> DataFrame:
    """Apply one pass of the rule to every valid board and return the written boards.

    Writes the `boards` table with the input schema. Malformed boards go to the `quarantine` table
    with a `reason`.
    """
    spark = boards.sparkSession
    malformed = boards.selectExpr("*", f"{BOARD_ERROR_EXPR} AS reason").filter(
        "reason IS NOT NULL"
    )
    VersionedTable(spark, f"{output}/quarantine").replace(malformed)
    boards_table = VersionedTable(spark, f"{output}/boards")
    boards_table.replace(advance_boards(boards, rule).drop("n_start", "n_end"))
    return boards_table.read()


def _run_timed_sweeps(
    boards: DataFrame, sides: list[int], rule: Rule
) -> tuple[DataFrame, DataFrame]:
    """Run the sweep for each board size and return the final boards and one timing record per size.

    Sizes run sequentially. Setup time covers building the query plan. Compute time covers reading
    the boards, running all passes and writing the result.
    """
    result_dfs, records = [], []
    for side in sides:
        start_time = time.perf_counter()
        plan = sweep_boards(boards.filter(f"side = {side}"), rule)
        setup_end_time = time.perf_counter()
        table = store(plan, "swept", n_end=F.expr("nvl(sum(n_end), 0)"))
        end_time = time.perf_counter()
        init_ms = round(1000 * (setup_end_time - start_time))
        comp_ms = round(1000 * (end_time - setup_end_time))
        run_info = {"engine": ENGINE, "side": side}
        durations = {
            "init_ms": init_ms,
            "comp_ms": comp_ms,
            "tot_ms": init_ms + comp_ms,
        }
        counts = {"n_boards": table.n_rows, **table.measures}
        records.append(
            run_info
            | counts
            | durations
            | {"report": format_record(**run_info, **durations)}
        )
        result_dfs.append(table.rows)
    return union_all(result_dfs), boards.sparkSession.createDataFrame(
        pa.Table.from_pylist(records)
    )


def _board_sizes(powmin: int, powmax: int) -> list[int]:
    return [1 << power for power in inclusive_range("power", powmin, powmax, MAX_POWER)]


def sweep_sizes(
    boards: DataFrame, output: str, powmin: int, powmax: int, rule: Rule = LIFE
) -> DataFrame:
    """Run 2 * (side - 3) passes on boards with a power-of-two side from 2^powmin to 2^powmax.

    Writes and returns the `outcomes` table with each board's status and, for 'done' boards, the
    array indexes of the live cells in `end_cells`. Also writes the `report` table, which has the
    same records as `publish_timings` plus the durations in seconds.
    """
    sides = _board_sizes(powmin, powmax)
    spark = boards.sparkSession
    is_malformed = F.expr(f"{BOARD_ERROR_EXPR} IS NOT NULL")
    status = F.when(is_malformed, "malformed").otherwise("out_of_range").alias("status")
    skipped = boards.filter(is_malformed | ~F.col("side").isin(sides)).select(
        *BOARD_KEY, "side", status
    )
    outcomes_table = VersionedTable(spark, f"{output}/outcomes")
    with ScratchScope(spark):
        final_boards, timings = _run_timed_sweeps(boards, sides, rule)
        completed = final_boards.selectExpr(
            *BOARD_KEY,
            "side",
            "'done' AS status",
            f"{sweep_passes_expr('side')} AS passes",
            "n_start",
            "n_end",
            "filter(sequence(0L, size(cells) - 1), k -> cells[int(k)] = 1) AS end_cells",
        )
        outcomes_table.replace(union_all([skipped, completed]))
    phase_columns = {"setup": "init_ms", "compute": "comp_ms", "total": "tot_ms"}
    seconds_columns = {
        f"{phase}_seconds": F.col(column) / 1000
        for phase, column in phase_columns.items()
    }
    VersionedTable(spark, f"{output}/report").replace(
        timings.withColumns(seconds_columns)
    )
    return outcomes_table.read()


def publish_timings(
    boards: DataFrame, output: str, powmin: int, powmax: int, rule: Rule = LIFE
) -> DataFrame:
    """Time the size sweep, then write and return the `timings` table with one record per size.

    The records have the same columns as loaded backend responses, so the two can be compared and
    modeled together. The `report` column holds the record in the backend's text response format.
    """
    sides = _board_sizes(powmin, powmax)
    timings_table = VersionedTable(boards.sparkSession, f"{output}/timings")
    with ScratchScope(boards.sparkSession):
        timings_table.replace(_run_timed_sweeps(boards, sides, rule)[1])
    return timings_table.read()
