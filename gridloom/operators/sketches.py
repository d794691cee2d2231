"""Approximate aggregates from mergeable sketches, whose size is independent of group size.

Distinct-count sketches ignore duplicates, so the readings need not be deduplicated first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import (
    GRID_KEY,
    WINDOW_OFFSETS,
    explode_offsets,
    tile_index,
)
from gridloom.operators.joins import union_all
from gridloom.operators.tiles import TILE_KEYS

# 2^14 HyperLogLog registers give a standard error of 0.8%; small counts are nearly exact.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _count_distinct_readings(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact number `n` of distinct readings for each key.

    IDs are merged into 64-bit bitmaps, which reduces shuffle size when they are sequential.
    """
    return (
        readings.groupBy(*keys, F.expr("shiftright(reading_id, 6) AS word"))
        .agg(F.expr("bit_count(bit_or(shiftleft(1L, int(reading_id & 63)))) AS n"))
        .groupBy(*keys)
        .agg(F.expr("sum(n) AS n"))
    )


def coverage(
    readings: DataFrame, per: Sequence[str], by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Count readings and estimate distinct cells for each `per` group and observation day.

    Each group also gets a rollup row with a null `day`, merged from its daily sketches.
    """
    daily = readings.filter("observed_at IS NOT NULL").selectExpr(
        "*", "date(observed_at) AS date"
    )
    sketch = f"hll_sketch_agg(xxhash64({', '.join([*by, 'i', 'j'])}), {REGISTER_BITS}) AS cells"
    keys = [*per, "date"]
    return (
        union_all(
            [
                _count_distinct_readings(daily, keys),
                daily.groupBy(*keys).agg(F.expr(sketch)),
            ]
        )
        .selectExpr("*", "explode(array(date, NULL)) AS day")
        .groupBy(*per, "day")
        .agg(
            F.expr("sum(n) AS n_readings"),
            F.expr("hll_sketch_estimate(hll_union_agg(cells)) AS approx_cells"),
        )
    )


def estimate_nearby_sensors(
    readings: DataFrame, tile_side: int, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Count each tile's readings and estimate the distinct sensors in its 3x3 tile neighborhood."""
    validate_int("tile_side", tile_side, 1)
    tiled = readings.selectExpr(
        "*", *(f"{tile_index(axis, tile_side)} AS tile_{axis}" for axis in "ij")
    )
    keys = [*by, *TILE_KEYS]
    neighbor_sketches = (
        tiled.select(*keys, "sensor_id")
        .distinct()
        .groupBy(*keys)
        .agg(F.expr(f"hll_sketch_agg(sensor_id, {REGISTER_BITS}) AS sensors"))
        .selectExpr("*", explode_offsets(WINDOW_OFFSETS))
        .selectExpr(*by, "tile_i + di AS tile_i", "tile_j + dj AS tile_j", "sensors")
    )
    return (
        union_all([_count_distinct_readings(tiled, keys), neighbor_sketches])
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n_readings"),
            F.expr("hll_sketch_estimate(hll_union_agg(sensors)) AS approx_sensors"),
        )
        .filter("n_readings IS NOT NULL")
    )


def estimate_percentiles(
    df: DataFrame, per: Sequence[str], value: str, pcts: Sequence[int]
) -> DataFrame:
    """Return one row per group and `pct`, with the exact row count `n` and the `estimate`."""
    pcts_sql = ", ".join(map(str, pcts))
    fractions_sql = ", ".join(f"{pct / 100}D" for pct in pcts)
    estimates = (
        f"percentile_approx({value}, array({fractions_sql}), {QUANTILE_ACCURACY})"
    )
    return (
        df.groupBy(*per)
        .agg(F.expr("count(*) AS n"), F.expr(f"{estimates} AS estimates"))
        .selectExpr(*per, "n", "posexplode(estimates) AS (k, estimate)")
        .selectExpr(*per, f"array({pcts_sql})[k] AS pct", "n", "estimate")
    )
