"""Cells sorted in Hilbert curve order, so that bounding box queries skip data on both axes.

The index is plain sorted Parquet. A box is converted to a few key ranges, which Spark pushes down
to row group and page statistics. Row bands, in contrast, allow pruning only on the row axis.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import GRID_KEY
from gridloom.functions.hilbert import Box, Interval, key_ranges, key_steps

KEY = "hilbert_key"
ROW_GROUP_CELLS = 1 << 18
MAX_RANGES = 32
# Dropping this many low bits from a key gives the ID of a square of 16x16 positions.
SQUARE_BITS = 8
# The leading underscore makes Spark ignore this folder when scanning the cells.
DIRECTORY = "_directory/squares"


def with_hilbert_key(cells: DataFrame) -> DataFrame:
    """Add `hilbert_key`, the Hilbert index of `i`, `j`, which is independent of the grid extent."""
    for step_expr in key_steps(KEY):
        cells = cells.withColumn(KEY, F.expr(step_expr))
    return cells


def write_indexed(
    cells: DataFrame,
    folder: str,
    by: Sequence[str] = GRID_KEY,
    across_grids: bool = False,
    row_group_cells: int = ROW_GROUP_CELLS,
) -> None:
    """Write cells to a new folder, sorted by grid and then by Hilbert key.

    With `across_grids`, the Hilbert key is sorted first, which suits querying the same box across
    all grids. Files hold roughly equal numbers of cells, regardless of spatial skew.
    """
    validate_int("row_group_cells", row_group_cells, 1)
    sort_cols = [KEY, *by] if across_grids else [*by, KEY]
    writer = with_hilbert_key(cells).orderBy(*sort_cols).write
    writer.option("parquet.block.row.count.limit", row_group_cells).parquet(folder)


def write_directory(
    spark: SparkSession, folder: str, by: Sequence[str] = GRID_KEY
) -> None:
    """Write the bounding box of the cells in each occupied square of an index, for `box_lookup`."""
    cells = spark.read.parquet(folder).dropna(subset=["i", "j"])
    bounds_exprs = (
        "min(i) AS top",
        "max(i) AS bottom",
        "min(j) AS west",
        "max(j) AS east",
    )
    squares = cells.groupBy(*by, F.shiftright(KEY, SQUARE_BITS).alias("square"))
    squares.agg(*map(F.expr, bounds_exprs)).write.parquet(f"{folder}/{DIRECTORY}")


def read_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Read the per-square bounding boxes written by `write_directory`."""
    return spark.read.parquet(f"{folder}/{DIRECTORY}")


def _range_predicate(column: str, first: int, last: int) -> str:
    return f"{column} >= {first:d}L AND {column} <= {last:d}L"


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Combine the conditions into a balanced OR tree, keeping the nesting depth logarithmic."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:mid])} OR {_build_balanced_or(conditions[mid:])})"


def read_ranges(
    spark: SparkSession, folder: str, ranges: Sequence[Interval]
) -> DataFrame:
    """Read the indexed cells whose key is in any of the inclusive ranges, keeping the key."""
    return spark.read.parquet(folder).filter(
        _build_balanced_or([_range_predicate(KEY, *bounds) for bounds in ranges])
    )


def read_boxes(
    spark: SparkSession, folder: str, *boxes: Box, max_ranges: int = MAX_RANGES
) -> DataFrame:
    """Read the indexed cells in any of the boxes, each given as inclusive (rows, columns) ranges.

    An additional filter on the grid is also pushed down. `max_ranges` does not affect the result.
    """
    validate_int("max_ranges", max_ranges, 1)
    box_filter = _build_balanced_or(
        [
            f"{_range_predicate('i', *box[0])} AND {_range_predicate('j', *box[1])}"
            for box in boxes
        ]
    )
    return (
        read_ranges(spark, folder, key_ranges(boxes, max_ranges))
        .filter(box_filter)
        .drop(KEY)
    )
