"""Jobs that apply a change feed to stored grids and the maps published from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import CELL_KEY, GRID_KEY
from gridloom.operators.blocks import (
    FIRST_I,
    FIRST_J,
    build_occupancy_blocks,
    unpack_blocks,
)
from gridloom.operators.catalog import filter_within_extent
from gridloom.operators.edits import (
    get_blocks_near_edits,
    validate_edits,
    compute_cleaned_delta,
    apply_edits_to_blocks,
    get_latest_edits,
)
from gridloom.operators.neighbors import filter_once
from gridloom.rules import Rule
from gridloom.sources.by_area import open_block_table, open_cell_table
from gridloom.sources.scratch import ScratchScope, materialize, store
from gridloom.sources.versioned import VersionedTable

NULL_CHANGE_COLUMNS = (
    "cast(NULL AS TIMESTAMP_NTZ) AS changed_at",
    "cast(NULL AS BIGINT) AS change_id",
)


def _filter_newer_edits(edits: DataFrame, cells: DataFrame) -> DataFrame:
    """Keep the edits that are newer than the last edit applied to their cell, if there is one."""
    sort_key = "struct(changed_at, change_id)"
    applied = cells.filter("change_id IS NOT NULL").selectExpr(
        *CELL_KEY, f"{sort_key} AS applied"
    )
    joined = edits.join(applied, list(CELL_KEY), "left")
    return joined.filter(f"applied IS NULL OR applied < {sort_key}").drop("applied")


def merge_changes(
    stored: DataFrame, changes: DataFrame, grids: DataFrame, output: str
) -> DataFrame:
    """Upsert edits into the `cells` table and return the present cells with their last edit's id.

    The first run initializes the table from `stored`. Each run writes only the edits that are newer
    than the existing rows. Cleared cells are kept as tombstones (`present` is false), so a
    late-arriving older edit cannot restore them. Invalid edits go to `quarantine` with a `reason`.
    """
    spark = stored.sparkSession
    validated = validate_edits(changes, grids)
    invalid = validated.filter("fault IS NOT NULL").selectExpr(
        *changes.columns, "fault AS reason"
    )
    VersionedTable(spark, f"{output}/quarantine", key=["change_id"]).insert_new(
        invalid.distinct()
    )

    target = VersionedTable(spark, f"{output}/cells", key=CELL_KEY)
    latest_edits = get_latest_edits(validated).selectExpr(
        *CELL_KEY, "v", "present", "changed_at", "change_id"
    )
    if target.exists():
        latest_edits = _filter_newer_edits(latest_edits, target.read())
    else:
        cells = filter_within_extent(stored, grids)
        target.replace(
            cells.selectExpr(
                *CELL_KEY, "bigint(v) AS v", "true AS present", *NULL_CHANGE_COLUMNS
            )
        )
    target.upsert(latest_edits)
    return target.read().filter("present").selectExpr(*CELL_KEY, "v", "change_id")


def apply_delta(delta: DataFrame, map_path: str) -> None:
    """Apply a delta's cell additions and removals to a published map. This is idempotent."""
    map_table = open_cell_table(delta.sparkSession, map_path)
    map_table.upsert(delta.selectExpr(*CELL_KEY, "delta = 'removed' AS deleted"))


def _has_batch(delta_table: VersionedTable, batch_id: int | None) -> bool:
    return (
        delta_table.exists()
        and not delta_table.read().filter(F.col("batch") == batch_id).isEmpty()
    )


def refresh_cleaned(
    stored: DataFrame, changes: DataFrame, grids: DataFrame, output: str, rule: Rule
) -> DataFrame:
    """Incrementally refresh `map`, the stored cells after one pass, from a batch of edits.

    Writes and returns `delta`, the cells this run adds to or removes from the map. Only the first
    run reads `stored`. The `blocks` and `edits` tables track the edited cells and the latest edit
    per position, so batches may overlap or arrive out of order. Each run reads only the areas
    around its edits and writes only the resulting changes.

    The stored delta's `batch` column is a hash of the edit ids. Rerunning the last batch, e.g.
    after an interruption, reuses that delta even if it has already been applied to the map.
    """
    spark = stored.sparkSession
    blocks_table = open_block_table(spark, f"{output}/blocks")
    edits_table = open_cell_table(spark, f"{output}/edits")
    map_table = open_cell_table(spark, f"{output}/map")
    delta_table = VersionedTable(spark, f"{output}/delta")
    if not map_table.exists():
        blocks_table.replace(build_occupancy_blocks(stored, grids))
        map_table.replace(
            unpack_blocks(filter_once(blocks_table.read(), rule)).selectExpr(*CELL_KEY)
        )
    with ScratchScope(spark):
        checksum = F.bit_xor(F.xxhash64("change_id"))
        staged_edits = store(
            get_latest_edits(validate_edits(changes, grids)), "winners", batch=checksum
        )
        latest_edits, batch_id = staged_edits.rows, staged_edits.measures["batch"]
        if edits_table.exists():
            latest_edits = materialize(
                _filter_newer_edits(latest_edits, edits_table.read(near=latest_edits)),
                "newer",
            )
        nearby_blocks = materialize(get_blocks_near_edits(latest_edits), "near")
        edited_blocks = materialize(
            apply_edits_to_blocks(blocks_table.read(near=nearby_blocks), nearby_blocks),
            "edited",
        )
        if not _has_batch(delta_table, batch_id):
            block_origins = nearby_blocks.selectExpr(
                *GRID_KEY, f"{FIRST_I} AS i", f"{FIRST_J} AS j"
            )
            changes = compute_cleaned_delta(
                edited_blocks,
                build_occupancy_blocks(map_table.read(near=block_origins), grids),
                rule,
            )
            delta_table.replace(
                changes.withColumn("batch", F.lit(batch_id).cast("bigint"))
            )
        apply_delta(delta_table.read(), map_table.folder)
        changed_blocks = edited_blocks.filter("edited != 0").drop("edited")
        blocks_table.upsert(changed_blocks.selectExpr("*", "bits = 0 AS deleted"))
        # Record the edits as applied last, so an interrupted run reapplies them on retry.
        edits_table.upsert(
            latest_edits.selectExpr(*CELL_KEY, "changed_at", "change_id")
        )
    return delta_table.read().drop("batch")
