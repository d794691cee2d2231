"""Focal (neighborhood) statistics for sparse grids.

The operators take cells with a value `v` and their extent columns. Missing cells are skipped rather
than treated as 0. Each operator is a simple projection of the windows from `operators.strips`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import (
    EXTENT_COLUMNS,
    GRID_KEY,
    NEIGHBOR_OFFSETS,
    floor_div,
    offset_column_name,
)
from gridloom.functions.values import any_non_null, count_non_null, sum_non_null
from gridloom.operators.neighbors import apply_rule
from gridloom.operators.strips import (
    build_cell_windows,
    build_smoothed_strips,
    build_strip_windows,
)
from gridloom.rules import Rule

NEIGHBOR_VALUE_COLUMNS = [
    offset_column_name("v", di, dj) for di, dj in NEIGHBOR_OFFSETS
]
WINDOW_VALUE_COLUMNS = ["v", *NEIGHBOR_VALUE_COLUMNS]


def neighbor_sum(cells: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Sum the eight neighboring values for each position adjacent to a cell."""
    return (
        build_cell_windows(cells, by, include_gaps=True)
        .filter(any_non_null(NEIGHBOR_VALUE_COLUMNS))
        .selectExpr(
            *by, "i", "j", f"{sum_non_null(NEIGHBOR_VALUE_COLUMNS)} AS neighbor_sum"
        )
    )


def with_neighbor_totals(cells: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Return each cell's `v` with the `n_neighbors` and `neighbor_sum` of its adjacent cells."""
    return build_cell_windows(cells, by).selectExpr(
        *by,
        "i",
        "j",
        "v",
        f"{count_non_null(NEIGHBOR_VALUE_COLUMNS)} AS n_neighbors",
        f"{sum_non_null(NEIGHBOR_VALUE_COLUMNS)} AS neighbor_sum",
    )


def focal_statistics(cells: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Compute count, min, max, mean and population standard deviation of each cell's 3x3 window."""
    squared_deviations = (
        f"({value} - mean_v) * ({value} - mean_v)" for value in WINDOW_VALUE_COLUMNS
    )
    return build_cell_windows(cells, by).selectExpr(
        *by,
        "i",
        "j",
        f"{count_non_null(WINDOW_VALUE_COLUMNS)} AS n",
        f"least({', '.join(WINDOW_VALUE_COLUMNS)}) AS min_v",
        f"greatest({', '.join(WINDOW_VALUE_COLUMNS)}) AS max_v",
        f"{sum_non_null(WINDOW_VALUE_COLUMNS)} / n AS mean_v",
        f"sqrt({sum_non_null(squared_deviations)} / n) AS std_v",
    )


def local_peaks(
    cells: DataFrame, places: int, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Return each grid's top strict local maxima, with their `margin` over the highest neighbor.

    Spark keeps only the top `places` rows per grid in each task before it shuffles for the ranking.
    """
    validate_int("places", places, 1)
    rank_window = Window.partitionBy(*by).orderBy(F.desc("v"), "i", "j")
    return (
        build_cell_windows(cells, by)
        .selectExpr(
            *by,
            "i",
            "j",
            "v",
            f"v - greatest({', '.join(NEIGHBOR_VALUE_COLUMNS)}) AS margin",
        )
        .filter("margin > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {places}")
        .selectExpr(*by, "place", "i", "j", "v", "margin")
    )


def smooth(
    rows: DataFrame, weights: Sequence[int], by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Convolve `v` with the separable kernel `weights` x `weights`. Positions may be duplicated."""
    if len(weights) % 2 == 0:
        raise ValueError("the kernel needs an odd number of weights")
    vertical_offsets = [(len(weights) // 2 - n, 0) for n in range(len(weights))]
    value_columns = [offset_column_name("v", *offset) for offset in vertical_offsets]
    weighted_terms = (
        f"{weight} * {value}" for weight, value in zip(weights, value_columns)
    )
    return (
        build_strip_windows(
            build_smoothed_strips(rows, by, weights),
            by,
            vertical_offsets,
            include_gaps=True,
        )
        .filter(any_non_null(value_columns))
        .selectExpr(*by, "i", "j", f"{sum_non_null(weighted_terms)} AS v")
    )


def clean_values(
    rows: DataFrame, rule: Rule, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Sum `v` per position and apply one pass of `rule`, setting `origin` to 'kept' or 'filled'.

    A filled position is imputed with the floor of its neighbors' mean.
    """
    states = build_cell_windows(rows, by, include_gaps=True).selectExpr(
        "*",
        "v IS NOT NULL AS occupied",
        f"{count_non_null(NEIGHBOR_VALUE_COLUMNS)} AS n",
    )
    return apply_rule(states, rule).selectExpr(
        *by,
        *EXTENT_COLUMNS,
        "i",
        "j",
        f"nvl(v, {floor_div(sum_non_null(NEIGHBOR_VALUE_COLUMNS), 'n')}) AS v",
        "if(occupied, 'kept', 'filled') AS origin",
    )
