"""Build tracks from timestamped readings of moving sensors, as segment tables for `lines`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY
from gridloom.functions.times import period_index

MAX_GAP_SECONDS = 600
# Length of the periods that tracks are partitioned into for sorting, in multiples of the max gap.
GAPS_PER_PERIOD = 16


def _compute_position_fixes(
    readings: DataFrame, track_keys: Sequence[str]
) -> DataFrame:
    """Return one position per track and `second`: the center of its readings' bounding box."""
    midpoints = (
        F.expr(f"(min({axis}) - 1D + max({axis})) / 2 AS to_{axis}") for axis in "ij"
    )
    second = F.expr(f"{period_index('observed_at', 1)} AS second")
    return readings.groupBy(*track_keys, *EXTENT_COLUMNS, second).agg(*midpoints)


def build_track_segments(
    readings: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    track_id: str = "sensor_id",
    by: Sequence[str] = GRID_KEY,
) -> DataFrame:
    """Build a segment between consecutive position fixes of a track, with the elapsed `seconds`.

    `readings` has `i`, `j` and `observed_at`; rows with a null in these or `track_id` are dropped.
    A track's readings in the same second form one fix at the center of their cells' bounding box,
    so duplicate deliveries have no effect. Fixes over `max_gap_seconds` apart are not connected.

    Each period is sorted separately and overlaps the end of the previous one. It has at most one
    fix per second, so the work per task is bounded even if the data is skewed toward one sensor.
    """
    validate_int("max_gap_seconds", max_gap_seconds, 1)
    track_keys = [*by, track_id]
    period_seconds = f"{GAPS_PER_PERIOD * max_gap_seconds}L"
    own_period = f"second div {period_seconds}"
    last_period = f"(second + {max_gap_seconds}) div {period_seconds}"
    window_spec = Window.partitionBy(*track_keys, "period").orderBy("second")
    return (
        _compute_position_fixes(
            readings.dropna(subset=[track_id, "observed_at", "i", "j"]), track_keys
        )
        .selectExpr("*", f"explode(sequence({own_period}, {last_period})) AS period")
        .withColumn(
            "before", F.lag(F.struct("second", "to_i", "to_j")).over(window_spec)
        )
        .filter(
            f"period = {own_period} AND second - before.second <= {max_gap_seconds}"
        )
        .selectExpr(
            *track_keys,
            *EXTENT_COLUMNS,
            "before.to_i AS from_i",
            "before.to_j AS from_j",
            "to_i",
            "to_j",
            "second - before.second AS seconds",
        )
    )
