"""Square binary boards, each stored as a flat `cells` array with a one-cell border of padding."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gridloom.functions.bits import BLOCK_SIDE
from gridloom.functions.coordinates import flat_position, in_extent
from gridloom.operators.joins import hash_salt, join_lookup, union_all
from gridloom.operators.passes import apply_rule_pass
from gridloom.operators.stacks import unpack_bit_planes, pack_bit_planes
from gridloom.rules import Rule

BOARD_KEY = ("board_id",)
# Error code for a malformed board, or null if its layout is valid.
BOARD_ERROR_EXPR = """CASE WHEN side IS NULL OR side < 1 THEN 'bad_side'
                      WHEN cells IS NULL THEN 'no_cells'
                      WHEN size(cells) != (side + 2L) * (side + 2L) THEN 'wrong_length' END"""


def sweep_passes(side: int) -> int:
    """Return the number of passes that a size sweep runs on a board with this side length."""
    return max(2 * (side - 3), 0)


def sweep_passes_expr(side: str) -> str:
    """Return the SQL expression equivalent to `sweep_passes`."""
    return f"greatest(2 * ({side} - 3), 0)"


def well_formed(boards: DataFrame) -> DataFrame:
    """Filter to boards with a valid `side` and a `cells` array of the matching length."""
    return boards.where(f"{BOARD_ERROR_EXPR} IS NULL")


def population_expr() -> str:
    """Return a SQL expression that counts the occupied cells of a well-formed board."""
    interior = "flatten(transform(sequence(1, side), i -> slice(cells, i * (side + 2) + 2, side)))"
    return f"bigint(side * side - size(array_remove({interior}, 1)))"


def board_cells(boards: DataFrame) -> DataFrame:
    """Explode well-formed boards into occupied cells, with their extent and array index `cell_id`.

    A cell is occupied only if its value is 1. Padding is ignored.
    """
    i, j = flat_position("k", "side")
    extent = "side AS height", "side AS width"
    return (
        well_formed(boards)
        .selectExpr(*BOARD_KEY, "side", "posexplode(cells) AS (k, element)")
        .where("element = 1")
        .selectExpr(
            *BOARD_KEY, *extent, f"{i} AS i", f"{j} AS j", "bigint(k) AS cell_id"
        )
        .where(in_extent())
    )


def _run_passes(boards: np.ndarray, rule: Rule, num_passes: int) -> np.ndarray:
    """Apply `rule` to a stack of masks `num_passes` times, skipping boards that have converged."""
    side = boards.shape[1]
    pad_width = ((0, 0), (0, -side % BLOCK_SIDE), (0, -side % BLOCK_SIDE))
    extent_mask = pack_bit_planes(np.pad(np.ones_like(boards[:1]), pad_width))
    planes = pack_bit_planes(np.pad(boards, pad_width))
    active = np.arange(len(boards))
    while num_passes and len(active):
        before = planes[active]
        planes[active] = after = apply_rule_pass(before, rule.mask) & extent_mask
        active = active[(before != after).any(axis=(1, 2))]
        num_passes = num_passes - 1
    return unpack_bit_planes(planes)[:, :side, :side]


def advance_boards(
    boards: DataFrame, rule: Rule, get_num_passes: Callable[[int], int] = lambda side: 1
) -> DataFrame:
    """Apply `rule` to each well-formed board, adding the populations `n_start` and `n_end`.

    The array layout is preserved. Each board is already a single dense row, so no shuffle is needed.
    """

    def advance_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch.column("side").to_numpy()
            for side in np.unique(sides).tolist():
                *other_columns, cell_arrays = batch.filter(sides == side).columns
                padded = (
                    cell_arrays.flatten()
                    .fill_null(0)
                    .to_numpy()
                    .reshape(-1, side + 2, side + 2)
                )
                before = padded[:, 1:-1, 1:-1] == 1
                after = _run_passes(before, rule, get_num_passes(side))
                elements = np.pad(after, ((0, 0), (1, 1), (1, 1))).ravel()
                cell_arrays = pa.FixedSizeListArray.from_arrays(
                    elements, (side + 2) ** 2
                )
                counts = (state.sum(axis=(1, 2)) for state in (before, after))
                yield pa.record_batch(
                    [*other_columns, cell_arrays, *counts], arrow_schema
                )

    boards = well_formed(boards).selectExpr(*BOARD_KEY, "side", "cells")
    schema = boards.selectExpr("*", "0L AS n_start", "0L AS n_end").schema
    arrow_schema = to_arrow_schema(schema)
    return boards.mapInArrow(advance_batches, schema)


def sweep_boards(boards: DataFrame, rule: Rule) -> DataFrame:
    """Run `advance_boards` with the pass counts of a size sweep.

    The passes cost far more than shuffling a board, so repartition first to balance the load.
    """
    num_partitions = int(boards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return advance_boards(
        boards.repartition(num_partitions, *BOARD_KEY), rule, sweep_passes
    )


def compute_sweep_totals(boards: DataFrame, sides: DataFrame, rule: Rule) -> DataFrame:
    """Sweep the boards of each listed `side` and total `n_boards`, `n_start` and `n_end` per side.

    All sizes are processed together, each with its own number of passes.
    """
    selected = join_lookup(
        well_formed(boards), sides, (), ["side"], hash_salt("board_id")
    )
    swept = sweep_boards(selected, rule).selectExpr("*", "1 AS n_boards")
    totals = (
        f"nvl(sum({name}), 0) AS {name}" for name in ("n_boards", "n_start", "n_end")
    )
    return union_all([sides, swept]).groupBy("side").agg(*map(F.expr, totals))
