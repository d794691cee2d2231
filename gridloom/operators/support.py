"""Cross-check readings against those of neighboring cells within a time tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY, tile_index
from gridloom.functions.times import to_microseconds
from gridloom.operators.joins import null_safe_join
from gridloom.operators.tiles import replicate_to_tiles

BUCKET_SIDE = 8
TOLERANCES_PER_PERIOD = 12


def count_space_time_neighbors(
    readings: DataFrame, tolerance_seconds: int, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Count, per `reading_id`, the neighboring cells read within the tolerance, as `n_support`.

    This avoids a pairwise join of readings. A cell's readings in each time bin of twice the
    tolerance are merged into one support interval, which bounds the intervals per tile and period
    regardless of the reading rate. A reading joins only the intervals of its own tile and period.
    Periods spread a stuck cell's readings across partitions, and adaptive query execution handles
    skew from a burst within one period.
    """
    validate_int("tolerance_seconds", tolerance_seconds, 1)
    tolerance_us = tolerance_seconds * 10**6
    period_us = TOLERANCES_PER_PERIOD * tolerance_us

    # Hash collisions only add join candidates, which the exact filter below removes.
    def bucket_expr(*key_exprs: str) -> str:
        return f"xxhash64({', '.join([*by, *key_exprs])}) AS bucket"

    timestamped = readings.filter("observed_at IS NOT NULL").selectExpr(
        "reading_id",
        *by,
        *EXTENT_COLUMNS,
        "i",
        "j",
        f"{to_microseconds('observed_at')} AS t",
    )
    intervals = timestamped.groupBy(
        *by, *EXTENT_COLUMNS, "i", "j", F.expr(f"t div {2 * tolerance_us} AS spell")
    ).agg(
        F.expr(f"min(t) - {tolerance_us} AS since"),
        F.expr(f"max(t) + {tolerance_us} AS until"),
    )
    interval_bucket = bucket_expr("tile_i", "tile_j", "period")
    candidates = (
        replicate_to_tiles(intervals, BUCKET_SIDE, reach=1)
        .selectExpr(
            "*",
            f"explode(sequence(since div {period_us}, until div {period_us})) AS period",
        )
        .selectExpr(*by, interval_bucket, "i AS ni", "j AS nj", "since", "until")
    )
    probe_bucket = bucket_expr(
        tile_index("i", BUCKET_SIDE), tile_index("j", BUCKET_SIDE), f"t div {period_us}"
    )
    probes = timestamped.selectExpr("reading_id", *by, probe_bucket, "i", "j", "t")
    # Every reading matches its own interval, so the join never drops it. That match is not counted.
    neighbor_mask = "bit_or(shiftleft(1, int(3 * (ni - i) + nj - j + 4)))"
    return (
        null_safe_join(probes, candidates, by, ["bucket"])
        .filter("abs(ni - i) <= 1 AND abs(nj - j) <= 1 AND t >= since AND t <= until")
        .groupBy("reading_id")
        .agg(F.expr(f"bit_count({neighbor_mask}) - 1L AS n_support"))
    )
