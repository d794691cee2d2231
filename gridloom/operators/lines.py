"""Line rasterization: where each line enters and exits each cell, computed entirely in the JVM.

Cell (i, j) is the square between the points (i - 1, j - 1) and (i, j). A *segment table* has one
row per line segment: its grid key, extent and `ENDPOINT_COLUMNS`, which may lie outside the grid.

A segment is traversed along its major axis. Each step crosses at most one cell boundary on the
minor axis, so it yields at most two pieces and the cost is linear in the segment length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY, in_extent
from gridloom.operators.joins import join_skewed, partition_salt, union_all
from gridloom.operators.polygons import clamp_expr
from gridloom.sources.scratch import materialize

ENDPOINT_COLUMNS = ("from_i", "from_j", "to_i", "to_j")
# Beyond this, a double is too imprecise to resolve positions within a cell.
MAX_COORDINATE = 1e12
# Caps the size of the step arrays, regardless of segment length.
MAX_STEPS_PER_CHUNK = 1 << 16


def lines_to_segments(lines: DataFrame) -> DataFrame:
    """Convert lines, given as ordered `points` arrays of `i` and `j`, to a segment table.

    `segment` is the zero-based index within the line. Lines with fewer than two points produce no
    segments, and a null point leaves a gap.
    """
    n_segments = "size(points) - 1"
    starts, ends = (f"slice(points, {first}, {n_segments})" for first in (1, 2))
    pairs = f"zip_with({starts}, {ends}, (p, q) -> struct(p AS start, q AS end))"
    endpoint_fields = ("pair.start.i", "pair.start.j", "pair.end.i", "pair.end.j")
    return (
        lines.filter(f"{n_segments} >= 1")
        .selectExpr("* EXCEPT (points)", f"posexplode({pairs}) AS (segment, pair)")
        .selectExpr(
            "* EXCEPT (pair)",
            *(
                f"{field} AS {name}"
                for field, name in zip(endpoint_fields, ENDPOINT_COLUMNS)
            ),
        )
    )


def _explode_steps(
    segments: DataFrame, passthrough_columns: Sequence[str], steps_at_once: int
) -> DataFrame:
    """Explode segments to one row per `step`: a grid row if `is_steep`, otherwise a grid column.

    A segment spans `a` to `a + da` on the major axis and `b` to `b + db` on the minor axis.
    """
    chunk_end = f"least(stretch + {steps_at_once - 1}, last)"
    return (
        segments.selectExpr(
            *passthrough_columns,
            *EXTENT_COLUMNS,
            *(f"double({name}) AS {name}" for name in ENDPOINT_COLUMNS),
        )
        .filter(
            " AND ".join(
                f"abs({name}) <= {MAX_COORDINATE}D" for name in ENDPOINT_COLUMNS
            )
        )
        .selectExpr("*", "abs(to_i - from_i) >= abs(to_j - from_j) AS is_steep")
        .selectExpr(
            f"* EXCEPT ({', '.join(ENDPOINT_COLUMNS)})",
            "if(is_steep, from_i, from_j) AS a",
            "if(is_steep, from_j, from_i) AS b",
            "if(is_steep, to_i - from_i, to_j - from_j) AS da",
            "if(is_steep, to_j - from_j, to_i - from_i) AS db",
        )
        .selectExpr(
            "*",
            "hypot(da, db) AS whole_length",
            "floor(least(a, a + da)) + 1 AS lowest",
        )
        .selectExpr(
            "*",
            "greatest(lowest, 1) AS first",
            "least(greatest(ceil(greatest(a, a + da)), lowest), if(is_steep, height, width)) last",
        )
        .filter("first <= last")
        .selectExpr("*", f"explode(sequence(first, last, {steps_at_once})) AS stretch")
        .selectExpr("*", f"explode(sequence(stretch, {chunk_end})) AS step")
    )


def split_segments_by_cell(
    segments: DataFrame,
    passthrough_columns: Sequence[str] = GRID_KEY,
    steps_at_once: int = MAX_STEPS_PER_CHUNK,
) -> DataFrame:
    """Split each segment into one row per cell (`i`, `j`) it crosses, keeping `passthrough_columns`.

    `enters` and `leaves` are the fractions along the segment, from 0 to 1, at which it enters and
    exits the cell, and `length` is the distance between them. Touching a corner does not count as
    a crossing. A segment on a cell boundary, including a zero-length one, is assigned to the cells
    below or to the right. Segments with an endpoint that is null, NaN or beyond `MAX_COORDINATE`
    are dropped.
    """
    validate_int("steps_at_once", steps_at_once, 1)
    t_start, t_end = (f"({boundary} - a) / da" for boundary in ("step - 1", "step"))
    crossing = clamp_expr("(border - b) / db", "begins", "ends")
    stack_args = "border + int(db < 0), begins, turn, border + int(db >= 0), turn, ends"
    return (
        _explode_steps(segments, passthrough_columns, steps_at_once)
        .selectExpr(
            "*",
            f"if(da = 0, 0D, greatest(least({t_start}, {t_end}), 0D)) AS begins",
            f"if(da = 0, 1D, least(greatest({t_start}, {t_end}), 1D)) AS ends",
        )
        .selectExpr("*", "floor(b + db * (begins + ends) / 2 + 0.5D) AS border")
        .selectExpr(
            "*", f"if(db = 0, if(b < border, ends, begins), {crossing}) AS turn"
        )
        .selectExpr("*", f"stack(2, {stack_args}) AS (across, enters, leaves)")
        .selectExpr(
            "*", "if(is_steep, step, across) AS i", "if(is_steep, across, step) AS j"
        )
        .filter(f"enters < leaves AND {in_extent()}")
        .selectExpr(
            *passthrough_columns,
            "i",
            "j",
            "enters",
            "leaves",
            "(leaves - enters) * whole_length length",
        )
    )


def line_density(
    segments: DataFrame,
    measure_columns: Sequence[str] = (),
    by: Sequence[str] = GRID_KEY,
) -> DataFrame:
    """Compute the count `n_segments` and total `length` of the segments crossing each cell.

    Each of `measure_columns`, such as travel time, is prorated by length and summed per cell.
    Partial aggregation before the single shuffle keeps high-traffic cells from becoming hot keys.
    """
    prorated_sums = (
        F.expr(f"sum({name} * (leaves - enters)) AS {name}") for name in measure_columns
    )
    return (
        split_segments_by_cell(segments, [*by, *measure_columns])
        .groupBy(*by, "i", "j")
        .agg(
            F.expr("count(*) AS n_segments"),
            F.expr("sum(length) AS length"),
            *prorated_sums,
        )
    )


def line_statistics(
    segments: DataFrame,
    cells: DataFrame,
    line_id: str = "line_id",
    by: Sequence[str] = GRID_KEY,
) -> DataFrame:
    """Compute each line's `length` within its grid and statistics of `v` over the cells it crosses.

    `cell_length` is the length within cells that have a value, and `mean_v` is length-weighted.
    The statistics of `v` are null for lines that cross no such cell. The join is salted to
    distribute the lines crossing a high-traffic cell over all shuffle partitions.
    """
    line_keys = [*by, line_id]
    pieces = split_segments_by_cell(segments, line_keys).groupBy(*line_keys, "i", "j")
    crossings = materialize(pieces.agg(F.expr("sum(length) AS length")), "visits")
    values = cells.select(*by, "i", "j", "v").filter("v IS NOT NULL").hint("merge")
    matched = join_skewed(
        crossings, values, by, ["i", "j"], partition_salt(crossings, line_id)
    )
    parts = [
        segments.select(line_keys),
        crossings,
        matched.selectExpr(*line_keys, "length AS cell_length", "v"),
    ]
    return (
        union_all(parts)
        .groupBy(line_keys)
        .agg(
            F.expr("nvl(sum(length), 0) AS length"),
            F.expr("nvl(sum(cell_length), 0) AS cell_length"),
            F.expr("try_divide(sum(cell_length * v), sum(cell_length)) AS mean_v"),
            F.expr("min(v) AS min_v"),
            F.expr("max(v) AS max_v"),
        )
    )
