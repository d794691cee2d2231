"""Exact scanline rasterization of polygons using an edge table, entirely in the JVM.

Cell (i, j) is the square between the points (i - 1, j - 1) and (i, j), and is covered if its center
is. A *ring table* has one row per closed ring: the grid key and extent, the polygon ID, a `ring` ID
of any type that is unique within the polygon, `is_hole`, and `corners`, an array of `i`, `j` points.

Edges are partitioned into bands of rows, so no task needs a whole polygon. Crossings on each row
are paired into spans, which represent the interior across any number of tiles. Individual cells are
never shuffled.
"""

from collections.abc import Sequence
from math import ceil, log10

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY, tile_index
from gridloom.operators.joins import join_skewed, partition_salt, union_all
from gridloom.operators.tiles import replicate_along_axis, repartition_by_tile
from gridloom.sources.scratch import materialize

SUBDIVISIONS = 1_000_000
TILE_SIDE = 64
SCANLINE_KEY = ("i", "tile_j")
WIDE_DECIMAL_TYPE = "DECIMAL(38, 0)"
# Large enough that a point on an edge stays covered no matter how many holes contain it.
ON_EDGE_WEIGHT = 1 << 31


def polygons_to_rings(polygons: DataFrame) -> DataFrame:
    """Explode polygons into a ring table. `rings` must list the outer ring first, then the holes."""
    rings = polygons.selectExpr(
        "* EXCEPT (rings)", "posexplode(rings) AS (ring, corners)"
    )
    return rings.selectExpr("*", "ring > 0 AS is_hole")


def outlines_to_rings(outlines: DataFrame) -> DataFrame:
    """Convert the output of `trace_outlines` to a ring table."""
    return outlines.selectExpr("*", "struct(start_i, start_j) AS ring")


def clamp_expr(value: str, low: int | str, high: int | str) -> str:
    """Return a SQL expression that clamps `value` to the range [`low`, `high`]."""
    return f"least(greatest({value}, {low}), {high})"


def rings_to_edges(
    rings: DataFrame, keys: Sequence[str], unit: int, origin: int = 0
) -> DataFrame:
    """Explode rings into edges running downward from (`y0`, `x0`) to (`y1`, `x1`).

    Coordinates are fixed-point integers with `unit` steps per cell, offset by `origin` on both axes.
    `facing` is 1 if the polygon lies on the edge's higher-column side, -1 otherwise, and 0 for a
    ring with zero area.
    """
    integer_digits = min(20, 26 - 2 * ceil(log10(unit)))
    y, x = (
        f"cast(round(cast(c.{axis} AS DECIMAL({integer_digits + 9}, 9)) * {unit}) + {origin} AS {WIDE_DECIMAL_TYPE})"
        for axis in "ij"
    )
    points = f"transform(corners, c -> struct({y} AS y, {x} AS x))"
    shoelace_terms = (
        "zip_with(a, b, (p, q) -> double(q.y - p.y) * double(p.x + q.x - 2 * a[0].x))"
    )
    orientation = (
        f"int(sign(aggregate({shoelace_terms}, 0D, (total, strip) -> total + strip)))"
    )
    ring_cols = [*keys, *EXTENT_COLUMNS, "ring", "is_hole"]
    return (
        rings.filter("height >= 1 AND width >= 1")
        .selectExpr(*ring_cols, f"filter({points}, p -> p.y + p.x IS NOT NULL) AS a")
        .selectExpr("*", "concat(slice(a, 2, size(a)), slice(a, 1, 1)) AS b")
        .selectExpr("*", f"{orientation} AS turn")
        .selectExpr(*ring_cols, "turn", "inline(arrays_zip(a, b))")
        .selectExpr(
            *ring_cols,
            *(f"least(a, b).{axis} AS {axis}0" for axis in "yx"),
            *(f"greatest(a, b).{axis} AS {axis}1" for axis in "yx"),
            "if((a < b) = is_hole, turn, -turn) AS facing",
        )
    )


def _get_scanline_edges(rings: DataFrame, keys: Sequence[str], unit: int) -> DataFrame:
    """Return the edges that intersect a scanline, with their row range `top` to `bottom`.

    Scanlines pass through cell centers. The center of cell (i, j) is at (i * unit, j * unit).
    """
    clamped_y0 = clamp_expr("y0", unit, f"(height + 1L) * {unit}")
    return (
        rings_to_edges(rings, keys, unit, origin=unit // 2)
        .selectExpr(
            "*",
            f"({clamped_y0} + {unit - 1}) div {unit} AS top",
            f"{clamp_expr('y1', 0, f'height * {unit}L')} div {unit} AS bottom",
        )
        .filter("top <= bottom")
    )


def intercept_expr() -> str:
    """Return a SQL expression for x0 * y1 - x1 * y0, clamped for edges far outside any grid.

    It is computed in high and low parts because the individual products can overflow a decimal.
    """
    base, limit = f"{10**10}L", f"{10**27}BD"
    high, low = (
        f"(x0 {op} {base}) * y1 - (x1 {op} {base}) * y0" for op in ("div", "%")
    )
    return f"{clamp_expr(high, f'-{limit}', limit)} * {base} + ({low})"


def _get_scanline_crossings(edges: DataFrame, unit: int, band_height: int) -> DataFrame:
    """Return one row per edge and scanline `i` in its band.

    The cell centers in columns `first` to `last` lie on the edge. If the edge passes between two
    centers, `last` is the column to its left and `first` the column to its right.
    """
    scanlines = f"sequence(greatest(top, tile_i * {band_height} + 1), least(bottom, (tile_i + 1) * {band_height}))"

    def column_numerator_expr(horizontal_x: str) -> str:
        numerator = f"if(y0 = y1, {horizontal_x}, intercept + i * slope)"
        return clamp_expr(numerator, 0, "divisor * (width + 1L)")

    return (
        edges.selectExpr(
            "*",
            f"{intercept_expr()} AS intercept",
            f"(x1 - x0) * {unit} AS slope",
            f"greatest(y1 - y0, 1) * {unit} AS divisor",
        )
        .selectExpr("*", f"explode({scanlines}) AS i")
        .selectExpr(
            "*",
            f"({column_numerator_expr('x0')} + divisor - 1) div divisor AS first",
            f"{column_numerator_expr('x1')} div divisor AS last",
            # Exclude the bottom endpoint so each ring crosses a scanline an even number of times.
            f"i * {unit} < y1 AS crosses",
        )
    )


def compute_covered_spans(
    rings: DataFrame,
    polygon_id: str = "polygon_id",
    by: Sequence[str] = GRID_KEY,
    subdivisions: int = SUBDIVISIONS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the grid cells each polygon covers, as spans from `first_j` to `last_j` in row `i`.

    A cell is covered if its center lies on an edge or inside more outer rings than holes, which
    supports multipart polygons and islands inside holes. Rings may have either orientation, and
    self-intersecting rings follow the even-odd rule. A polygon's spans do not overlap.

    Vertices are rounded to 1 / `subdivisions` of a cell; everything else is exact. They may lie up
    to 10^14 cells outside the grid, or anywhere in the 64-bit range with at most 1,000 subdivisions.
    Null and infinite vertices are skipped.
    """
    validate_int("subdivisions", subdivisions, 2, SUBDIVISIONS)
    if subdivisions % 2:
        raise ValueError(f"subdivisions must be even, got {subdivisions}")
    polygon_keys = [*by, polygon_id]
    edges = replicate_along_axis(
        _get_scanline_edges(rings, polygon_keys, subdivisions),
        "i",
        tile_side,
        0,
        ("top", "bottom"),
    )
    edges, keys = repartition_by_tile(
        edges.selectExpr("*", "0 AS tile_j"), [*polygon_keys, "width"]
    )
    scanline_window = Window.partitionBy(*keys, "i")
    crossing_window = scanline_window.orderBy("ring", "last").rowsBetween(
        Window.unboundedPreceding, 0
    )
    depth_delta = "if(crosses, if((n_crossed % 2 = 1) = is_hole, -1, 1), 0)"
    events = f"first, on_edge, last + 1, {depth_delta} - on_edge"
    return (
        _get_scanline_crossings(edges, subdivisions, tile_side)
        .withColumn("n_crossed", F.count_if("crosses").over(crossing_window))
        .selectExpr("*", f"if(first <= last, {ON_EDGE_WEIGHT}L, 0) AS on_edge")
        .selectExpr(*keys, "i", f"stack(2, {events}) AS (j, change)")
        .filter("change != 0")
        .withColumn("depth", F.sum("change").over(scanline_window.orderBy("j")))
        .withColumn("next_j", F.lead("j").over(scanline_window.orderBy("j")))
        .filter("depth > 0 AND greatest(j, 1) < least(next_j, width + 1L)")
        .selectExpr(
            *polygon_keys,
            "i",
            "greatest(j, 1) AS first_j",
            "least(next_j - 1, width) last_j",
        )
    )


def split_spans_by_tile(spans: DataFrame, side: int) -> DataFrame:
    """Split spans at tile boundaries, returning one row per span and intersected tile."""
    tile_j_expr = f"explode(sequence({tile_index('first_j', side)}, {tile_index('last_j', side)})) AS tile_j"
    return spans.selectExpr(
        "*", f"{tile_index('i', side)} AS tile_i", tile_j_expr
    ).withColumns(
        {
            "first_j": F.expr(f"greatest(first_j, tile_j * {side} + 1)"),
            "last_j": F.expr(f"least(last_j, (tile_j + 1) * {side})"),
        }
    )


def burn_polygons(
    rings: DataFrame,
    polygon_id: str = "polygon_id",
    by: Sequence[str] = GRID_KEY,
    subdivisions: int = SUBDIVISIONS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Rasterize polygons to one row per covered cell, with the max `polygon_id` and `n_polygons`.

    Coverage follows `compute_covered_spans`. Spans are split at tile boundaries and identical spans
    are pre-aggregated, so the work per tile is bounded no matter how many polygons overlap it.
    """
    max_polygon_id = F.max(polygon_id).alias(polygon_id)
    tile_spans = (
        split_spans_by_tile(
            compute_covered_spans(rings, polygon_id, by, subdivisions, tile_side),
            tile_side,
        )
        .groupBy(*by, "tile_i", "tile_j", "i", "first_j", "last_j")
        .agg(max_polygon_id, F.count("*").alias("n_polygons"))
    )
    repartitioned, keys = repartition_by_tile(tile_spans, by)
    return (
        repartitioned.selectExpr("*", "explode(sequence(first_j, last_j)) AS j")
        .groupBy(*keys, "i", "j")
        .agg(max_polygon_id, F.sum("n_polygons").alias("n_polygons"))
        .select(*by, "i", "j", polygon_id, "n_polygons")
    )


def join_spans_to_cells(
    spans: DataFrame,
    cells: DataFrame,
    polygon_id: str,
    by: Sequence[str],
    tile_side: int,
) -> DataFrame:
    """Join each span to the cells it contains, adding their `j` and `v`. Reads `spans` twice."""
    scanlines = cells.groupBy(
        *by, "i", F.expr(f"{tile_index('j', tile_side)} AS tile_j")
    )
    scanlines = scanlines.agg(F.expr("collect_list(struct(j, v)) AS cells"))
    salt = partition_salt(spans, polygon_id)
    joined = join_skewed(
        split_spans_by_tile(spans, tile_side),
        scanlines.hint("merge"),
        by,
        SCANLINE_KEY,
        salt,
    )
    return joined.selectExpr("*", "inline(cells)").filter(
        "j BETWEEN first_j AND last_j"
    )


def polygon_statistics(
    rings: DataFrame,
    cells: DataFrame,
    polygon_id: str = "polygon_id",
    by: Sequence[str] = GRID_KEY,
    subdivisions: int = SUBDIVISIONS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Compute zonal statistics per polygon: covered `area` and the count, sum, min and max of `v`.

    Coverage follows `compute_covered_spans`. Polygons may overlap or cover nothing. Empty positions
    are never expanded into rows.
    """
    spans = materialize(
        compute_covered_spans(rings, polygon_id, by, subdivisions, tile_side), "spans"
    )
    polygon_keys = [*by, polygon_id]
    values = join_spans_to_cells(spans, cells, polygon_id, by, tile_side)
    areas = spans.selectExpr(*polygon_keys, "last_j - first_j + 1 AS area")
    combined = union_all(
        [rings.select(polygon_keys), areas, values.select(*polygon_keys, "v")]
    )
    return combined.groupBy(polygon_keys).agg(
        F.expr("nvl(sum(area), 0) AS area"),
        F.expr("count(v) AS n_cells"),
        F.expr("nvl(sum(v), 0) AS total_v"),
        F.expr("min(v) AS min_v"),
        F.expr("max(v) AS max_v"),
    )
