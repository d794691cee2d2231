"""Change feeds of 'set' and 'clear' edits, which may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions import bits
from gridloom.functions.coordinates import (
    CELL_KEY,
    EXTENT_COLUMNS,
    GRID_KEY,
    WINDOW_OFFSETS,
)
from gridloom.operators.blocks import (
    BLOCK_COLUMNS,
    explode_positions,
    pack_blocks,
    with_neighbor_planes,
)
from gridloom.operators.catalog import validate_positions
from gridloom.operators.joins import fits_broadcast
from gridloom.operators.neighbors import count_neighbors, next_plane_expr
from gridloom.rules import Rule

BLOCK_KEY = [*GRID_KEY, *EXTENT_COLUMNS, *BLOCK_COLUMNS]


def validate_edits(changes: DataFrame, grids: DataFrame) -> DataFrame:
    """Add the grid extent and `fault` to each edit: the reason it is invalid, or null if valid."""
    fault_expr = "nvl(fault, if(op IN ('set', 'clear'), NULL, 'unknown_op'))"
    return validate_positions(changes, grids, "change_id").withColumn(
        "fault", F.expr(fault_expr)
    )


def get_latest_edits(validated_edits: DataFrame) -> DataFrame:
    """Return the latest valid edit per position, with the resulting `present` flag and value `v`.

    Edits are ordered by `changed_at`, with ties going to the largest `change_id`. Also supports
    streaming DataFrames.
    """
    latest_expr = "max(struct(changed_at, change_id, op = 'set' AS present, bigint(nvl(v, 0)) AS v))"
    return (
        validated_edits.filter("fault IS NULL")
        .groupBy(*CELL_KEY, *EXTENT_COLUMNS)
        .agg(F.expr(f"{latest_expr} AS winner"))
        .selectExpr(*CELL_KEY, *EXTENT_COLUMNS, "winner.*")
    )


def get_blocks_near_edits(edits: DataFrame) -> DataFrame:
    """Return the blocks within two positions of a latest edit, with bit planes `edited` and `added`.

    An edit affects neighbor counts one position away, which depend on cells two positions away, so
    only these blocks need to be reprocessed.
    """
    planes = pack_blocks(edits, added="present").withColumnRenamed("bits", "edited")
    nearby_blocks = with_neighbor_planes(planes, reach=2, planes=["edited", "added"])
    return nearby_blocks.select(*BLOCK_KEY, "edited", "added")


def apply_edits_to_blocks(blocks: DataFrame, nearby_blocks: DataFrame) -> DataFrame:
    """Return the blocks from `get_blocks_near_edits` with updated `bits` and the `edited` mask."""
    # If few blocks are needed, filter the scan with a broadcast semi join before the shuffle.
    if fits_broadcast(nearby_blocks):
        blocks = blocks.join(
            F.broadcast(nearby_blocks.select(BLOCK_KEY)), BLOCK_KEY, "left_semi"
        )
    return nearby_blocks.join(blocks, BLOCK_KEY, "left").selectExpr(
        *BLOCK_KEY, "nvl(bits, 0L) & ~edited | added AS bits", "edited"
    )


def _recount_neighbors(edited_blocks: DataFrame) -> DataFrame:
    """Recompute neighbor counts, valid within the `affected` mask: at and adjacent to the edits."""
    affected_expr = bits.union(
        bits.shift_plane(di, dj, "edited") for di, dj in WINDOW_OFFSETS
    )
    neighbor_counts = count_neighbors(
        with_neighbor_planes(edited_blocks, planes=["bits", "edited"])
    )
    return neighbor_counts.selectExpr(
        "*", f"{affected_expr} & {bits.inside()} AS affected"
    )


def get_states_near_edits(edited_blocks: DataFrame) -> DataFrame:
    """Return `occupied` and the neighbor count `n` for every position an edit may have affected.

    `edited_blocks` is the output of `apply_edits_to_blocks`.
    """
    return explode_positions(_recount_neighbors(edited_blocks), "affected").selectExpr(
        *CELL_KEY,
        f"{bits.is_set('bits')} AS occupied",
        f"{bits.neighbor_count_at()} AS n",
    )


def compute_cleaned_delta(
    edited_blocks: DataFrame, published_blocks: DataFrame, rule: Rule
) -> DataFrame:
    """Return the positions that must be 'added' to or 'removed' from a published block table.

    `edited_blocks` is the output of `apply_edits_to_blocks`. Once the delta is applied, the table
    equals one pass of `rule` over the edited cells.
    """
    joined = (
        _recount_neighbors(edited_blocks)
        .selectExpr(*BLOCK_KEY, "affected", f"{next_plane_expr(rule)} AS cleaned")
        .join(published_blocks, BLOCK_KEY, "left")
    )
    return explode_positions(joined, "(cleaned ^ nvl(bits, 0L)) & affected").selectExpr(
        *CELL_KEY, f"if({bits.is_set('cleaned')}, 'added', 'removed') AS delta"
    )
