"""A bounding box hierarchy over cells, which lets a search prune or accept whole areas at once.

Level 0 holds the cells. Each higher-level box aggregates 16x16 child boxes and stores the tight
bounds of its cells. The box at (`box_i`, `box_j`) is a child of the box at (`parent_i`, `parent_j`).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.sources.scratch import materialize

FANOUT_BITS = 4
PARENT_COLUMNS = ("parent_i", "parent_j")

# Maps a box column name to (aggregate function, SQL expression for a single cell's value).
Measures = Mapping[str, tuple[str, str]]
BOUNDS_MEASURES = {
    "top": ("min", "i"),
    "bottom": ("max", "i"),
    "west": ("min", "j"),
    "east": ("max", "j"),
}


def merged(measures: Measures) -> list[Column]:
    """Return the aggregate expressions that roll up the measures of multiple boxes."""
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in measures.items()
    ]


def build_box_levels(
    cells: DataFrame,
    by: Sequence[str],
    num_levels: int,
    measures: Measures | None = None,
) -> list[DataFrame]:
    """Build the lowest `num_levels` levels of boxes, each with `BOUNDS_MEASURES` and `measures`."""
    measures = {**BOUNDS_MEASURES, **(measures or {})}
    parent_exprs = [
        f"shiftright(box_{axis}, {FANOUT_BITS}) AS parent_{axis}" for axis in "ij"
    ]
    measure_exprs = [f"{value} AS {name}" for name, (_, value) in measures.items()]
    levels = [
        cells.selectExpr(
            *by, *measure_exprs, "i - 1 AS box_i", "j - 1 AS box_j", *parent_exprs
        )
    ]
    while len(levels) < num_levels:
        boxes = (
            levels[-1]
            .groupBy(*by, F.expr("parent_i AS box_i"), F.expr("parent_j AS box_j"))
            .agg(*merged(measures))
            .selectExpr("*", *parent_exprs)
        )
        levels.append(
            materialize(boxes, "boxes")
            if len(levels) == 1 and num_levels > 2
            else boxes
        )
    return levels
