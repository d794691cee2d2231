"""Streaming job that maintains a table of neighbor counts from cell edits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridloom.functions.coordinates import CELL_KEY
from gridloom.operators.blocks import build_occupancy_blocks
from gridloom.operators.edits import (
    get_blocks_near_edits,
    validate_edits,
    apply_edits_to_blocks,
    get_latest_edits,
    get_states_near_edits,
)
from gridloom.operators.neighbors import get_position_states
from gridloom.sources.by_area import open_block_table, open_cell_table
from gridloom.sources.scratch import materialize
from gridloom.streaming.runner import start_update_query


def start_neighbor_state(
    changes: DataFrame,
    stored: DataFrame,
    grids: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `states` table: `occupied` and `n` for each cell and its neighboring positions.

    The first run initializes it from `stored`. The streaming state is the latest edit per position,
    so an older edit that arrives late has no effect. Each micro-batch applies its latest edits to
    the bit-packed `blocks` table, reading only the surrounding areas, and upserts the states there.
    """
    spark = changes.sparkSession
    block_table = open_block_table(spark, f"{output}/blocks")
    state_table = open_cell_table(spark, f"{output}/states")
    if not state_table.exists():
        block_table.replace(build_occupancy_blocks(stored, grids))
        state_table.replace(
            get_position_states(block_table.read()).selectExpr(
                *CELL_KEY, "occupied", "n"
            )
        )

    def process_batch(latest_edits: DataFrame) -> None:
        affected_blocks = materialize(get_blocks_near_edits(latest_edits), "edits")
        updated_blocks = materialize(
            apply_edits_to_blocks(
                block_table.read(near=affected_blocks), affected_blocks
            ),
            "edited",
        )
        updated_states = get_states_near_edits(updated_blocks)
        state_table.upsert(
            updated_states.selectExpr("*", "n = 0 AND NOT occupied AS deleted")
        )
        edited_blocks = updated_blocks.filter("edited != 0").drop("edited")
        block_table.upsert(edited_blocks.selectExpr("*", "bits = 0 AS deleted"))

    return start_update_query(
        get_latest_edits(validate_edits(changes, grids)),
        process_batch,
        output,
        interval,
    )
