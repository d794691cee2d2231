"""Multi-resolution grid pyramids. Level L downsamples each 2^L x 2^L square to one position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import inclusive_range
from gridloom.functions.coordinates import (
    EXTENT_COLUMNS,
    GRID_KEY,
    downsample_coordinate,
)

MAX_LEVEL = 62


def explode_levels(df: DataFrame, min_level: int, max_level: int) -> DataFrame:
    """Replicate each row per `level`, downsampling any coordinate and extent columns present."""
    inclusive_range("level", min_level, max_level, MAX_LEVEL)
    scaled_exprs = (
        (
            f"{downsample_coordinate(name, 'level')} AS {name}"
            if name in ("i", "j", *EXTENT_COLUMNS)
            else name
        )
        for name in df.columns
    )
    exploded = df.selectExpr(
        "*", f"explode(sequence({min_level}, {max_level})) AS level"
    )
    return exploded.selectExpr(*scaled_exprs, "level")


def build_pyramid(
    cells: DataFrame, min_level: int, max_level: int, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Aggregate cells at each level by summing `v`. Level 0 is the input and is not shuffled."""
    levels = inclusive_range("level", min_level, max_level, MAX_LEVEL)
    base_level = cells.selectExpr(*by, "0 AS level", "i", "j", "v + 0L AS v")
    if max_level == 0:
        return base_level
    downsampled = (
        explode_levels(cells, max(min_level, 1), max_level)
        .groupBy(*by, "level", "i", "j")
        .agg(F.expr("sum(v) AS v"))
    )
    return base_level.union(downsampled) if 0 in levels else downsampled


BOUNDING_BOX_AGGS = (
    "min(i) AS min_i",
    "max(i) AS max_i",
    "min(j) AS min_j",
    "max(j) AS max_j",
)


def summary(cells: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Return the cell count, total value and bounding box of each grid."""
    agg_exprs = ("count(*) AS n_cells", "sum(v) AS total_v", *BOUNDING_BOX_AGGS)
    return cells.groupBy(*by).agg(*map(F.expr, agg_exprs))
