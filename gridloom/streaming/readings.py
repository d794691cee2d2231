"""Streaming jobs that maintain tables from sensor readings.

Each job is a running aggregation with fixed-size state per key, so a stuck sensor's readings are
pre-aggregated before the shuffle and a micro-batch updates only the keys it has readings for. Jobs
that count readings also keep every ID in the state store, since a duplicate may arrive at any time.
"""

from itertools import product
from math import ceil, gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.arguments import validate_int
from gridloom.functions import bits
from gridloom.functions.coordinates import (
    CELL_KEY,
    EXTENT_COLUMNS,
    GRID_KEY,
    NEIGHBOR_OFFSETS,
    explode_offsets,
    flat_index,
    floor_div,
    in_extent,
    tile_index,
)
from gridloom.functions.times import to_microseconds, period_index
from gridloom.functions.values import count_non_null
from gridloom.operators.blocks import (
    BLOCK_COLUMNS,
    explode_positions,
    with_block_coordinates,
    with_neighbor_planes,
)
from gridloom.operators.catalog import filter_valid_positions
from gridloom.operators.neighbors import (
    HAS_NEIGHBOR_EXPR,
    count_neighbors,
    next_plane_expr,
)
from gridloom.operators.tiles import TILE_KEYS, replicate_to_tiles
from gridloom.rules import Rule
from gridloom.sources.by_area import open_cell_table
from gridloom.sources.scratch import materialize
from gridloom.sources.versioned import VersionedTable
from gridloom.streaming.runner import start_update_query

# Larger tiles need fewer state rows, but rewrite more alerts for each new reading.
ALERT_TILE_SIDE = 4
# Consecutive windows of a tile share a state row, up to this many aggregate values per row.
# Within this limit, an isolated reading uses about as much memory as with one row per window.
MAX_TOTALS_PER_ROW = 24
MICROSECONDS_PER_DAY = 86_400 * 10**6
# Windows are aligned to the epoch, like Spark's built-in time windows.
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _filter_valid_timestamped(readings: DataFrame, grids: DataFrame) -> DataFrame:
    return filter_valid_positions(
        readings.filter("observed_at IS NOT NULL"), grids, "reading_id"
    )


def _deduplicate_valid_readings(
    readings: DataFrame, grids: DataFrame, *columns: str
) -> DataFrame:
    """Select `columns` from valid readings and deduplicate on `reading_id`, which must be one."""
    valid_df = filter_valid_positions(readings, grids, "reading_id")
    return valid_df.selectExpr(*columns).dropDuplicates(["reading_id"])


def start_cell_totals(
    readings: DataFrame, grids: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `cells` table: value sum, reading count and latest observation time per cell."""
    agg_exprs = [
        "sum(v) AS v",
        "count(*) AS n_rows",
        "max(observed_at) AS last_observed_at",
    ]
    valid_df = _deduplicate_valid_readings(
        readings, grids, "reading_id", *CELL_KEY, "nvl(v, 0) AS v", "observed_at"
    )
    cells = valid_df.groupBy(*CELL_KEY).agg(*map(F.expr, agg_exprs))
    table = open_cell_table(readings.sparkSession, f"{output}/cells")
    return start_update_query(cells, table.upsert, output, interval)


def start_daily_maps(
    readings: DataFrame,
    grids: DataFrame,
    output: str,
    rule: Rule,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `maps` table: the cells observed on each `day`, after one pass of `rule`.

    The state holds each day's blocks with their neighbor planes. A late reading updates only the
    blocks it affects, and a duplicate has no effect because its bit is already set.
    """
    key = ["day", *CELL_KEY]
    table = VersionedTable(
        readings.sparkSession, f"{output}/maps", key, partition_by=["day"]
    )
    # Under a monotone rule, new readings never remove a cell, so no deletes are needed.
    update_mask = "cleaned" if rule.is_monotone else f"bits | {HAS_NEIGHBOR_EXPR}"

    def process_batch(batch_df: DataFrame) -> None:
        blocks = count_neighbors(batch_df).selectExpr(
            "day",
            *GRID_KEY,
            *BLOCK_COLUMNS,
            f"{next_plane_expr(rule)} AS cleaned",
            f"{update_mask} AS revised",
        )
        # Range partition so each task writes to few day partitions and a large day gets many tasks.
        partitioned_df = materialize(blocks, "revised").repartitionByRange(
            "day", *GRID_KEY, *BLOCK_COLUMNS
        )
        cells = explode_positions(partitioned_df, "revised")
        table.upsert(cells.selectExpr(*key, f"NOT {bits.is_set('cleaned')} AS deleted"))

    blocks = with_block_coordinates(
        _filter_valid_timestamped(readings, grids)
    ).selectExpr(
        "date(observed_at) AS day",
        *GRID_KEY,
        *EXTENT_COLUMNS,
        *BLOCK_COLUMNS,
        "shiftleft(1L, bit) AS bits",
    )
    return start_update_query(
        with_neighbor_planes(blocks), process_batch, output, interval
    )


def start_gap_alerts(
    readings: DataFrame,
    grids: DataFrame,
    output: str,
    min_neighbors: int = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `alerts` table: positions with no reading when `min_neighbors` neighbors had one.

    `raised_at` is when that threshold was reached, and `closed_at` is the position's own first
    reading. The state holds the first observation time of each position in a small tile and its
    halo. Each micro-batch recomputes the alerts of the affected tiles, so late readings can update
    or retract them.
    """
    validate_int("min_neighbors", min_neighbors, 1, len(NEIGHBOR_OFFSETS))
    side = ALERT_TILE_SIDE
    local_index = flat_index(f"(i - {side} * tile_i)", f"(j - {side} * tile_j)", side)
    first_seen_exprs = (
        f"min(observed_at) FILTER (WHERE place = {k})" for k in range((side + 2) ** 2)
    )
    tiles = (
        replicate_to_tiles(_filter_valid_timestamped(readings, grids), side, reach=1)
        .selectExpr("*", f"{local_index} AS place")
        .groupBy(*GRID_KEY, *EXTENT_COLUMNS, *TILE_KEYS)
        .agg(F.expr(f"array({', '.join(first_seen_exprs)}) AS firsts"))
    )
    neighbor_times = [
        f"firsts[int(place + {di * (side + 2) + dj})]" for di, dj in NEIGHBOR_OFFSETS
    ]
    alerts = (
        tiles.selectExpr("*", explode_offsets(product(range(1, side + 1), repeat=2)))
        .selectExpr("*", f"{side} * tile_i + di AS i", f"{side} * tile_j + dj AS j")
        .selectExpr("*", f"{local_index} AS place")
        .filter(
            f"{in_extent()} AND {count_non_null(neighbor_times)} >= {min_neighbors}"
        )
        .selectExpr(
            *CELL_KEY,
            f"array_sort(array({', '.join(neighbor_times)}))[{min_neighbors - 1}] AS raised_at",
            "firsts[int(place)] AS closed_at",
            "nvl(closed_at <= raised_at, false) AS deleted",
        )
    )
    table = VersionedTable(readings.sparkSession, f"{output}/alerts", key=CELL_KEY)
    return start_update_query(alerts, table.upsert, output, interval)


def _duration_to_microseconds(spark: SparkSession, duration: str) -> int:
    """Convert a duration such as "15 minutes" to microseconds using Spark's time window parsing."""
    window_df = spark.sql(f"VALUES ({EPOCH})").select(F.window("col1", duration))
    return window_df.selectExpr(
        "(window.end - window.start) div INTERVAL 1 MICROSECOND"
    ).first()[0]


def _window_totals_expr(offset: int, length: int, n_words: int) -> str:
    """Return SQL that aggregates the window starting `offset` microseconds into its span."""
    in_window = f"elapsed >= {offset} AND elapsed < {offset + length}"
    n_cells = " + ".join(
        f"bit_count(bit_or(if({in_window} AND place div 64 = {word}, shiftleft(1L, place % 64), 0L)))"
        for word in range(n_words)
    )
    return f"""struct(
        {EPOCH} + (span_start + {offset}) * INTERVAL 1 MICROSECOND AS window_start,
        count_if({in_window}) AS n_readings,
        sum(if({in_window}, v, 0)) AS total_v,
        bigint({n_cells}) AS n_cells)"""


def start_tile_activity(
    readings: DataFrame,
    grids: DataFrame,
    output: str,
    tile_side: int = 16,
    length: str = "1 hour",
    slide: str = "15 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `activity` table: reading, cell and value totals per tile and sliding window.

    The state is a bitmap of positions, so the distinct cell count is exact. Each state row holds a
    *span* of consecutive windows, which avoids shuffling a reading once per window.
    """
    validate_int("tile_side", tile_side, 1, 64)
    length_us, slide_us = (
        _duration_to_microseconds(readings.sparkSession, duration)
        for duration in (length, slide)
    )
    if slide_us > length_us:
        raise ValueError(f"the slide of {slide} must not exceed the length of {length}")
    n_words = ceil(tile_side**2 / 64)
    windows_per_span = min(
        length_us // slide_us, max(MAX_TOTALS_PER_ROW // (n_words + 2), 1)
    )
    stride_us = windows_per_span * slide_us
    # All window boundaries fall on a tick, and timestamps truncated to ticks compress far better.
    tick_us = gcd(length_us, slide_us, MICROSECONDS_PER_DAY)
    valid_df = _deduplicate_valid_readings(
        readings,
        grids,
        f"{to_microseconds('observed_at')} div {tick_us} * {tick_us} - {to_microseconds(EPOCH)} AS t",
        *GRID_KEY,
        f"{tile_index('i', tile_side)} AS tile_i",
        f"{tile_index('j', tile_side)} AS tile_j",
        f"int((i - 1) % {tile_side} * {tile_side} + (j - 1) % {tile_side}) AS place",
        "nvl(v, 0) AS v",
        "reading_id",
    )
    first_span = floor_div(f"(t - {length_us - slide_us})", stride_us)
    last_span = floor_div("t", stride_us)
    window_exprs = (
        _window_totals_expr(offset, length_us, n_words)
        for offset in range(0, stride_us, slide_us)
    )
    key = [*GRID_KEY, *TILE_KEYS, "window_start"]
    hour_index = period_index("window_start", 3600)
    activity = (
        valid_df.selectExpr(
            "*", f"explode(sequence({first_span}, {last_span})) AS span"
        )
        .selectExpr(
            "*", f"span * {stride_us} AS span_start", "t - span_start AS elapsed"
        )
        .groupBy("span_start", *GRID_KEY, *TILE_KEYS)
        .agg(F.expr(f"array({', '.join(window_exprs)}) AS windows"))
        .select(*GRID_KEY, *TILE_KEYS, F.inline("windows"))
        .filter("n_readings > 0")
        .select(*key, "n_readings", "n_cells", "total_v")
    )
    table = VersionedTable(
        readings.sparkSession, f"{output}/activity", key, cluster=hour_index
    )
    return start_update_query(activity, table.upsert, output, interval)
