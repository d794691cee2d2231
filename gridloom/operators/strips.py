"""Pack values into horizontal strips and build the window of values around each position.

A *strip* is a segment of grid row `i`: the array `vals` starting at column `first_j`, with nulls
for missing values. It covers the columns of its `tile_j` plus a halo on either side. Strips pack
values the way blocks pack occupancy: shuffles and sorts move several values per row, and neighbors
are looked up by array index, with no join or per-position aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import (
    EXTENT_COLUMNS,
    WINDOW_OFFSETS,
    Offset,
    tile_index,
    offset_column_name,
)
from gridloom.operators.tiles import (
    TILE_SIDE,
    replicate_along_axis,
    repartition_by_tile,
)

STRIP_WIDTH = 16


def _aggregate_strips(
    cells: DataFrame,
    by: Sequence[str],
    width: int,
    radius: int,
    agg_exprs: Mapping[int, str],
) -> DataFrame:
    """Build strips with one aggregate per index `k`, where 0 is the first non-halo column.

    The aggregates run over all rows within `radius` of the strip, each with its own `k`.
    """
    validate_int("the strip width", width, max(radius, 1))
    return (
        cells.selectExpr(
            "*", f"explode(array({'-1, 0, 1' if radius else '0'})) AS step"
        )
        .selectExpr("*", f"{tile_index('j', width)} + step AS tile_j")
        .selectExpr("*", f"j - 1 - {width} * tile_j AS k")
        .filter(f"k >= {-radius} AND k < {width + radius}")
        .filter(f"tile_j >= 0 AND {width} * tile_j < width")
        .groupBy(*by, *EXTENT_COLUMNS, "i", "tile_j")
        .agg(
            F.expr(f"{width} * tile_j + 1 + {min(agg_exprs)} AS first_j"),
            F.expr(f"array({', '.join(agg_exprs.values())}) AS vals"),
        )
    )


def build_cell_strips(
    cells: DataFrame, by: Sequence[str], halo: int, width: int = STRIP_WIDTH
) -> DataFrame:
    """Build strips from cells that include the extent columns, summing `v` per position."""
    agg_exprs = {
        k: f"sum(v) FILTER (WHERE k = {k})" for k in range(-halo, width + halo)
    }
    return _aggregate_strips(cells, by, width, halo, agg_exprs)


def build_smoothed_strips(
    cells: DataFrame, by: Sequence[str], weights: Sequence[int]
) -> DataFrame:
    """Build strips without a halo, convolving `v` horizontally with the centered `weights`."""
    radius = len(weights) // 2
    weights_sql = ", ".join(map(str, weights))
    agg_exprs = {
        k: f"sum((v + 0L) * array({weights_sql})[int({k + radius} - k)])"
        f" FILTER (WHERE k >= {k - radius} AND k <= {k + radius})"
        for k in range(STRIP_WIDTH)
    }
    return _aggregate_strips(cells, by, STRIP_WIDTH, radius, agg_exprs)


def build_row_strips(
    rows: DataFrame, by: Sequence[str], halo: int, width: int
) -> DataFrame:
    """Split full grid rows (one record per `i`, with `vals` starting at column 1) into strips."""
    length = "least(size(vals), width)"
    last_j = f"least({width} * (tile_j + 1) + {halo}, {length})"
    return replicate_along_axis(
        rows.filter("size(vals) > 0"), "j", width, halo, ("1", length)
    ).selectExpr(
        *by,
        *EXTENT_COLUMNS,
        "i",
        "tile_j",
        f"greatest({width} * tile_j + 1 - {halo}, 1) AS first_j",
        f"slice(vals, int(first_j), int({last_j} - first_j + 1)) AS vals",
    )


def _with_adjacent_rows(
    strips: DataFrame, by: Sequence[str], radius: int, height: int, include_gaps: bool
) -> DataFrame:
    """Add the arrays of the rows within `radius` of each `row`: `line_n`, `line`, `line_s`."""
    partitioned, keys = repartition_by_tile(
        replicate_along_axis(strips, "i", height, radius), by
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY i)"
    row_offsets = range(-radius, radius + 1)
    # A row without a strip is emitted by the first strip within the radius, so only lookahead is needed.
    lead_offsets = range(2 * radius + 1) if include_gaps else row_offsets
    output_offsets = row_offsets if include_gaps else [0]
    last_emitted_row = f"lag(i) {over_clause} + {radius}" if include_gaps else "0"

    def line_expr(di: int) -> str:
        branches = (
            f"WHEN {offset_column_name('i', n, 0)} THEN {offset_column_name('vals', n, 0)}"
            for n in lead_offsets
        )
        return f"CASE row + {di} {' '.join(branches)} END AS {offset_column_name('line', di, 0)}"

    lead_exprs = [
        f"lead({name}, {n}) {over_clause} AS {offset_column_name(name, n, 0)}"
        for n in lead_offsets
        for name in ("i", "vals")
        if n
    ]
    return (
        partitioned.selectExpr(
            "*", *lead_exprs, f"nvl({last_emitted_row}, 0) AS made_before"
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'i + {di}' for di in output_offsets)})) AS row",
        )
        .filter(
            f"row > made_before AND row <= height AND {tile_index('row', height)} = tile_i"
        )
        .selectExpr(
            *by,
            *EXTENT_COLUMNS,
            "tile_j",
            "first_j",
            "row",
            "vals",
            *map(line_expr, row_offsets),
        )
    )


def build_strip_windows(
    strips: DataFrame,
    by: Sequence[str],
    offsets: Sequence[Offset] = WINDOW_OFFSETS,
    width: int = STRIP_WIDTH,
    height: int = TILE_SIDE,
    include_gaps: bool = False,
) -> DataFrame:
    """Return each non-null position with the values at `offsets`: `v_nw`, `v_n`, ..., or null.

    With `include_gaps`, positions near the strips that have no value are also returned, even if
    their windows are empty. The strips must be `width` wide, with a halo that covers the offsets.
    They are sorted within tiles of `height` rows.
    """
    value_exprs = (
        f"get({offset_column_name('line', di, 0)}, k + {dj}) + 0L AS {offset_column_name('v', di, dj)}"
        for di, dj in offsets
    )
    return (
        _with_adjacent_rows(
            strips, by, max(abs(di) for di, _ in offsets), height, include_gaps
        )
        .selectExpr("*", "posexplode(vals) AS (k, element)")
        .filter("true" if include_gaps else "element IS NOT NULL")
        .selectExpr(
            *by, *EXTENT_COLUMNS, "row AS i", "first_j + k AS j", *value_exprs, "tile_j"
        )
        .filter(f"j > {width} * tile_j AND j <= least({width} * (tile_j + 1), width)")
        .drop("tile_j")
    )


def build_cell_windows(
    cells: DataFrame, by: Sequence[str], include_gaps: bool = False
) -> DataFrame:
    """Build 3x3 windows from cells, summing `v` per position. See `build_strip_windows`."""
    return build_strip_windows(
        build_cell_strips(cells, by, halo=1), by, include_gaps=include_gaps
    )
