"""Versioned cell history (SCD Type 2) that supports point-in-time queries on the stored grids."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.coordinates import CELL_KEY, GRID_KEY, tile_index
from gridloom.functions.times import to_microseconds, from_microseconds
from gridloom.operators.catalog import filter_within_extent
from gridloom.operators.edits import validate_edits
from gridloom.operators.joins import hint_broadcast_or_merge, union_all
from gridloom.operators.scans import with_prefix_aggregates
from gridloom.sources.by_area import open_cell_table
from gridloom.sources.scratch import ScratchScope, materialize
from gridloom.sources.versioned import VersionedTable

# Positions with more edits than this are hot keys. Up to this size, Spark buffers a window cheaply.
MAX_QUIET_EDITS = 4000
# Edits of a hot key are scanned in time buckets of 2^32 microseconds, a little over an hour.
SLOT_BITS = 32
# Adjacent non-hot positions in a row that share a task. A strip contributes at most 256,000 edits.
STRIP_WIDTH = 64
# Sentinel `instant` for the initial snapshot, which sorts before every edit.
BEGINNING = -1


def _instant_to_timestamp(instant: str) -> str:
    """Return SQL for the event timestamp, or null for the initial snapshot.

    The timestamp is derived so that only the instant has to be shuffled.
    """
    return from_microseconds(f"nullif({instant}, {BEGINNING})")


def _filter_value_changes(
    events: DataFrame, by: Sequence[str], slot_bits: int | None
) -> DataFrame:
    """Keep the events that change their position's value. A null `v` clears the position."""
    latest_agg = ("max", "struct(instant, v)")
    with_previous = with_prefix_aggregates(
        events, by, "instant", slot_bits, before=latest_agg
    )
    return with_previous.filter("v IS DISTINCT FROM before.v").drop("before")


def _build_validity_periods(
    changes: DataFrame, by: Sequence[str], slot_bits: int | None
) -> DataFrame:
    """Build a numbered version per non-null change, valid until the position's next change."""
    numbered = with_prefix_aggregates(
        changes, by, "instant", slot_bits, n=("sum", "int(v IS NOT NULL)")
    )
    time_reversed = numbered.selectExpr(*by, "n", "v", "-instant AS countdown")
    with_end = with_prefix_aggregates(
        time_reversed, by, "countdown", slot_bits, until=("max", "countdown")
    )
    period = (
        f"{_instant_to_timestamp('-countdown')} AS valid_from",
        f"{_instant_to_timestamp('-until')} AS valid_to",
    )
    return with_end.filter("v IS NOT NULL").selectExpr(
        *CELL_KEY, "n + 1 AS version_no", "v", *period
    )


def _repartition_by_strip(events: DataFrame) -> DataFrame:
    """Repartition events by `strip`, colocating adjacent positions so that they compress well."""
    strip = F.expr(tile_index("j", STRIP_WIDTH))
    # These rows compress well and are sorted twice, so fix the count to prevent AQE coalescing.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartition(num_partitions, *GRID_KEY, "i", strip).withColumn(
        "strip", strip
    )


def _build_cell_versions(events: DataFrame) -> DataFrame:
    """Return the periods during which each position had a constant value.

    Regular positions are shuffled once for all scans. Only hot keys incur the cost of being split
    across tasks.
    """
    events = events.select("instant", *CELL_KEY, "v")
    edit_counts = events.filter(f"instant != {BEGINNING}").groupBy(*CELL_KEY).count()
    hot_keys = materialize(
        edit_counts.filter(f"count > {MAX_QUIET_EDITS}").select(*CELL_KEY), "busy"
    )
    hinted_keys = hint_broadcast_or_merge(hot_keys)
    hot_events = events.join(hinted_keys, list(CELL_KEY), "left_semi")
    regular_events = _repartition_by_strip(
        events.join(hinted_keys, list(CELL_KEY), "left_anti").select(events.columns)
    )
    strip_key = [*CELL_KEY, "strip"]
    hot_changes = materialize(
        _filter_value_changes(hot_events, CELL_KEY, SLOT_BITS), "turns"
    )
    regular_periods = _build_validity_periods(
        _filter_value_changes(regular_events, strip_key, None), strip_key, None
    )
    return regular_periods.unionByName(
        _build_validity_periods(hot_changes, CELL_KEY, SLOT_BITS)
    )


def _read_at_positions(positions: DataFrame, table: VersionedTable) -> DataFrame:
    return table.read(near=positions).join(
        hint_broadcast_or_merge(positions), list(CELL_KEY), "left_semi"
    )


def _get_latest_changes(*dfs: DataFrame) -> DataFrame:
    latest_change = F.expr("max(struct(change_id, v)) AS winner")
    grouped = union_all(dfs).groupBy(*CELL_KEY, "instant")
    return grouped.agg(latest_change).selectExpr(
        *CELL_KEY,
        "instant",
        "winner.change_id",
        f"{_instant_to_timestamp('instant')} AS changed_at",
        "winner.v",
    )


def record_history(
    stored: DataFrame, changes: DataFrame, grids: DataFrame, output: str
) -> DataFrame:
    """Merge a batch of edits into the `history` table and return it, one row per cell version.

    A version is a maximal period with a constant value `v`, from `valid_from` (inclusive, null for
    the initial snapshot) to `valid_to` (exclusive, null if current). Only the first run reads
    `stored`. The `events` table retains the valid edits, and versions are recomputed for every
    position that a batch affects, so batches may overlap, be replayed or arrive out of order.
    """
    spark = stored.sparkSession
    events = open_cell_table(spark, f"{output}/events", "instant")
    history = open_cell_table(spark, f"{output}/history", "version_no")
    valid_edits = validate_edits(changes, grids).filter("fault IS NULL")
    new_events = valid_edits.selectExpr(
        *CELL_KEY,
        f"{to_microseconds('changed_at')} AS instant",
        "change_id",
        "changed_at",
        "if(op = 'set', bigint(nvl(v, 0)), NULL) AS v",
    )
    with ScratchScope(spark):
        if not history.exists():
            snapshot = filter_within_extent(stored, grids).selectExpr(
                *CELL_KEY, f"{BEGINNING} AS instant", "v"
            )
            events.replace(
                _get_latest_changes(new_events).unionByName(
                    snapshot, allowMissingColumns=True
                )
            )
            history.replace(_build_cell_versions(events.read()))
        else:
            affected_keys = materialize(
                new_events.select(*CELL_KEY).distinct(), "touched"
            )
            events.upsert(
                _get_latest_changes(
                    new_events, _read_at_positions(affected_keys, events)
                )
            )
            affected_events = materialize(
                _read_at_positions(affected_keys, events), "revised"
            )
            versions = materialize(_build_cell_versions(affected_events), "versions")
            obsolete = _read_at_positions(affected_keys, history).join(
                versions, history.key, "left_anti"
            )
            history.upsert(
                union_all([versions, obsolete.selectExpr("*", "true AS deleted")])
            )
    return history.read()


def cells_as_of(spark: SparkSession, output: str, moment: datetime) -> DataFrame:
    """Return the cells and their values as of `moment`, from the output of `record_history`."""
    as_of = F.lit(moment.isoformat()).cast("timestamp_ntz")
    is_outside_period = (F.col("valid_to") <= as_of) | (F.col("valid_from") > as_of)
    history = VersionedTable(spark, f"{output}/history").read()
    return history.filter(~is_outside_period.eqNullSafe(True)).select(*CELL_KEY, "v")
