"""Fractional cell coverage of polygons, for transferring data between polygons and grids.

Rasterizing by cell center drops polygons thinner than a cell and is inaccurate for those that span
only a few cells. Instead, each edge adds the area to its right, or subtracts it if the polygon lies
to its left. In cells that the edge crosses, this area is a trapezoid. In all later cells of the row
it is the edge's full height, an integer propagated by a running sum. Coverage is therefore exactly
1 inside and 0 outside, and the cost scales with the perimeter. Everything runs in the JVM.

The input is a ring table as described in `polygons`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import GRID_KEY
from gridloom.operators.joins import hash_salt, join_lookup, union_all
from gridloom.operators.polygons import (
    SUBDIVISIONS,
    TILE_SIDE,
    join_spans_to_cells,
    clamp_expr,
    split_spans_by_tile,
    intercept_expr,
    rings_to_edges,
)
from gridloom.operators.tiles import (
    TILE_KEYS,
    replicate_along_axis,
    repartition_by_tile,
)
from gridloom.sources.scratch import materialize

# Floating-point error can leave this fraction of a cell's area where two edges cancel out.
SHARE_EPSILON = 1e-12


def _non_horizontal_edges(
    rings: DataFrame, keys: Sequence[str], subdivisions: int
) -> DataFrame:
    """Return edges with nonzero height inside their grid, with the row range `top` to `bottom`."""
    return (
        rings_to_edges(rings, keys, subdivisions)
        .filter(f"greatest(y0, 0) < least(y1, height * {subdivisions}L)")
        .selectExpr(
            "*",
            f"{clamp_expr('y0', 0, f'height * {subdivisions}L')} div {subdivisions} + 1 AS top",
            f"({clamp_expr('y1', 0, f'height * {subdivisions}L')} + {subdivisions - 1}) div {subdivisions} AS bottom",
        )
    )


def _split_edges_by_row(
    edges: DataFrame, keys: Sequence[str], subdivisions: int, tile_side: int
) -> DataFrame:
    """Split edges into one segment per row `i` of their tile.

    Each segment has a signed height `rise` and an x range from `west` to `east`.
    """
    row_range = f"sequence(greatest(top, tile_i * {tile_side} + 1), least(bottom, (tile_i + 1) * {tile_side}))"
    upper_y = f"greatest(y0, (i - 1) * {subdivisions})"
    lower_y = f"least(y1, i * {subdivisions})"
    endpoint_exprs = (
        f"double(intercept + {y} * (x1 - x0)) / double((y1 - y0) * {subdivisions}) AS {name}"
        for name, y in (("upper_x", upper_y), ("lower_x", lower_y))
    )
    return (
        edges.selectExpr("*", f"{intercept_expr()} AS intercept")
        .selectExpr("*", f"explode({row_range}) AS i")
        .selectExpr(
            *keys,
            "i",
            f"facing * bigint({lower_y} - {upper_y}) AS rise",
            *endpoint_exprs,
        )
        .selectExpr(
            "*", "least(upper_x, lower_x) AS west", "greatest(upper_x, lower_x) AS east"
        )
        .filter("west < width")
    )


def _compute_trapezoid_areas(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the signed area of edge segments for each cell that they cross.

    `part` is the area to their right within the cell. `change` applies to all later cells in the row.
    """
    first_j = "floor(greatest(west, 0)) + 1"
    entry_x, exit_x = (clamp_expr(x, "west", "east") for x in ("j - 1", "j"))
    sloped_fraction = "(enters - west + (leaves - enters) * (j - (enters + leaves) / 2)) / (east - west)"
    right_fraction = (
        f"if(west = east, {clamp_expr('j - west', 0, 1)}, {sloped_fraction})"
    )
    return (
        segments.selectExpr(
            "*", f"greatest(ceil(least(east, width)), {first_j}) AS last"
        )
        .selectExpr("*", f"explode(sequence({first_j}, last)) AS j")
        .selectExpr("*", f"{entry_x} AS enters", f"{exit_x} AS leaves")
        .groupBy(*keys, "i", "j")
        .agg(
            F.expr(f"sum(rise * {right_fraction}) AS part"),
            F.expr("sum(if(j = last, rise, 0)) AS change"),
        )
    )


def compute_coverage_spans(
    rings: DataFrame,
    polygon_id: str = "polygon_id",
    by: Sequence[str] = GRID_KEY,
    subdivisions: int = SUBDIVISIONS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return each polygon's spans `first_j` to `last_j` in row `i` with constant coverage `share`.

    Rings may have either winding order, and a polygon may have multiple parts and islands inside
    its holes. Shares are true area fractions unless the polygon self-intersects, in which case they
    still lie between 0 and 1. Vertices are interpreted as in `compute_covered_spans`. Positions
    with a share of at most `SHARE_EPSILON` are omitted.
    """
    validate_int("subdivisions", subdivisions, 1, SUBDIVISIONS)
    polygon_keys = [*by, polygon_id]
    edges = _non_horizontal_edges(rings, polygon_keys, subdivisions)
    edges = replicate_along_axis(edges, "i", tile_side, 0, ("top", "bottom"))
    edges, keys = repartition_by_tile(
        edges.selectExpr("*", "0 AS tile_j"), [*polygon_keys, "width"]
    )
    scanline = Window.partitionBy(*keys, "i").orderBy("j")
    edge_span = "j, j, carried - change + part"
    trailing_span = "j + 1, nvl(next_j - 1, width), 0D + carried"
    return (
        _compute_trapezoid_areas(
            _split_edges_by_row(edges, keys, subdivisions, tile_side), keys
        )
        .withColumn("carried", F.sum("change").over(scanline))
        .withColumn("next_j", F.lead("j").over(scanline))
        .selectExpr(
            *polygon_keys,
            "i",
            f"stack(2, {edge_span}, {trailing_span}) AS (first_j, last_j, share)",
        )
        .withColumn("share", F.expr(f"least(share / {subdivisions}, 1D)"))
        .filter(f"first_j <= last_j AND share > {SHARE_EPSILON}")
    )


def compute_coverage_fractions(
    rings: DataFrame,
    polygon_id: str = "polygon_id",
    by: Sequence[str] = GRID_KEY,
    subdivisions: int = SUBDIVISIONS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Explode `compute_coverage_spans` into one row per polygon and position, with its `share`."""
    tile_spans = split_spans_by_tile(
        compute_coverage_spans(rings, polygon_id, by, subdivisions, tile_side),
        tile_side,
    )
    explode_j = "explode(sequence(first_j, last_j)) AS j"
    return tile_spans.selectExpr(*by, polygon_id, "i", explode_j, "share")


def weighted_zonal_statistics(
    rings: DataFrame,
    cells: DataFrame,
    polygon_id: str = "polygon_id",
    by: Sequence[str] = GRID_KEY,
    subdivisions: int = SUBDIVISIONS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Compute each polygon's `area` within its grid and coverage-weighted statistics of its cells.

    `cell_area` is the part of the area occupied by cells; `mean_v` is null if there are none. If
    polygons partition a region, their `total_v` values sum to the region's total. Empty positions
    are never expanded into rows.
    """
    spans = materialize(
        compute_coverage_spans(rings, polygon_id, by, subdivisions, tile_side), "spans"
    )
    polygon_keys = [*by, polygon_id]
    values = join_spans_to_cells(spans, cells, polygon_id, by, tile_side).select(
        *polygon_keys, "share", "v"
    )
    areas = spans.selectExpr(*polygon_keys, "share * (last_j - first_j + 1) AS area")
    return (
        union_all([rings.select(polygon_keys), areas, values.filter("v IS NOT NULL")])
        .groupBy(polygon_keys)
        .agg(
            F.expr("nvl(sum(area), 0) AS area"),
            F.expr("nvl(sum(share), 0) AS cell_area"),
            F.expr("nvl(sum(share * v), 0) AS total_v"),
            F.expr("sum(share * v) / sum(share) AS mean_v"),
        )
    )


def apportion(
    rings: DataFrame,
    polygon_id: str = "polygon_id",
    by: Sequence[str] = GRID_KEY,
    subdivisions: int = SUBDIVISIONS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Distribute each polygon's `amount` uniformly over its area in the grid and sum per position.

    Every ring carries its polygon's amount, such as a district's population. Returns `amount` and
    `n_polygons` per covered position. Polygons with no coverage or a null amount are ignored; the
    total of all others is conserved. Identical spans within a tile are aggregated before they are
    exploded, so the work per tile is bounded regardless of how many polygons overlap it.
    """
    rings = rings.withColumn("amount", F.col("amount").cast("double")).dropna(
        subset="amount"
    )
    spans = compute_coverage_spans(
        rings, polygon_id, [*by, "amount"], subdivisions, tile_side
    )
    spans = materialize(spans, "spans")
    polygon_keys = [*by, polygon_id]
    areas = spans.groupBy(polygon_keys).agg(
        F.expr("sum(share * (last_j - first_j + 1)) AS area")
    )
    spans_with_area = join_lookup(
        spans, materialize(areas, "areas"), polygon_keys, [], hash_salt("i")
    )
    span_totals = (
        split_spans_by_tile(spans_with_area, tile_side)
        .groupBy(*by, *TILE_KEYS, "i", "first_j", "last_j")
        .agg(
            F.expr("sum(amount * share / area) AS amount"),
            F.expr("count(*) AS n_polygons"),
        )
    )
    partitioned, keys = repartition_by_tile(span_totals, by)
    return (
        partitioned.selectExpr("*", "explode(sequence(first_j, last_j)) AS j")
        .groupBy(*keys, "i", "j")
        .agg(F.expr("sum(amount) AS amount"), F.expr("sum(n_polygons) AS n_polygons"))
        .select(*by, "i", "j", "amount", "n_polygons")
    )
