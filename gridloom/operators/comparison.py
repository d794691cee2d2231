"""Change detection and shift estimation between two block tables of the same grids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions import bits
from gridloom.functions.coordinates import square
from gridloom.operators.blocks import (
    BLOCK_COLUMNS,
    grid_columns,
    join_per_grid,
    overlay,
    with_neighbor_planes,
)
from gridloom.operators.neighbors import find_supported_cells
from gridloom.rules import NEIGHBOR_COUNTS
from gridloom.sources.scratch import materialize

HAS_OLD_AND_NEW_EXPR = "bit_or(old) != 0 AND bit_or(new) != 0"


def detect_changes(old: DataFrame, new: DataFrame, min_same: int) -> DataFrame:
    """Return the positions that 'appeared' or 'vanished', for grids with cells in both tables.

    `n_same` counts the neighbors with the same kind of change. `is_coherent` is true when there are
    at least `min_same` of them; otherwise the change is more likely sensor noise.
    """
    keys = grid_columns(old)
    combined = materialize(overlay(old, new), "overlay")
    comparable = (
        combined.groupBy(*keys)
        .agg(F.expr(f"{HAS_OLD_AND_NEW_EXPR} AS comparable"))
        .filter("comparable")
    )
    unpivot_expr = (
        "stack(2, 'appeared', new & ~old, 'vanished', old & ~new) AS (kind, bits)"
    )
    changes = join_per_grid(combined, comparable, keys)
    return find_supported_cells(
        changes.selectExpr(*keys, *BLOCK_COLUMNS, unpivot_expr), NEIGHBOR_COUNTS
    ).selectExpr(
        *keys, "i", "j", "kind", "n AS n_same", f"n >= {min_same} AS is_coherent"
    )


def estimate_shift(old: DataFrame, new: DataFrame, max_shift: int) -> DataFrame:
    """Find the shift (`di`, `dj`) of old cells that maximizes their overlap with new cells, per grid.

    Only grids with cells in both tables are returned. Ties are broken by the shortest shift, then
    by the smallest `di` and `dj`. Each candidate shift costs one popcount per block.
    """
    validate_int("max_shift", max_shift, 1, bits.BLOCK_SIDE)
    keys = grid_columns(old)
    shifts = sorted(
        square(max_shift), key=lambda shift: (shift[0] ** 2 + shift[1] ** 2, shift)
    )
    overlaps = ", ".join(
        f"sum(bit_count(old & {bits.shift_plane(*shift, 'new')}))" for shift in shifts
    )
    best_index = "int(array_position(overlaps, array_max(overlaps)))"
    di, dj = (f"element_at(array{offsets}, {best_index})" for offsets in zip(*shifts))
    return (
        with_neighbor_planes(overlay(old, new), max_shift, planes=["old", "new"])
        .groupBy(*keys)
        .agg(
            F.expr(f"array({overlaps}) AS overlaps"),
            F.expr(f"{HAS_OLD_AND_NEW_EXPR} AS comparable"),
        )
        .filter("comparable")
        .selectExpr(
            *keys,
            f"{di} AS di",
            f"{dj} AS dj",
            "array_max(overlaps) AS best_overlap",
            "overlaps[0] AS unshifted_overlap",
        )
    )
