"""Spatial autocorrelation statistics that compare each cell's neighborhood with its whole grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY
from gridloom.operators.focal import with_neighbor_totals
from gridloom.operators.joins import join_lookup, stripe_salt
from gridloom.sources.scratch import materialize


def _with_grid_moments(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    moments = cells.groupBy(*by, *EXTENT_COLUMNS).agg(
        F.expr("count(*) AS n_cells"),
        F.expr("avg(v) AS mean"),
        F.expr("if(min(v) = max(v), 0D, stddev_pop(v)) AS spread"),
    )
    moments_lookup = materialize(moments, "moments")
    return join_lookup(
        with_neighbor_totals(cells, by), moments_lookup, by, (), stripe_salt()
    )


def find_hotspots(
    cells: DataFrame, min_z: float, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Return the cells whose 3x3 window has a Getis-Ord Gi* score `z` with `abs(z) >= min_z`.

    The score is undefined for constant grids and for windows that cover the entire grid.
    """
    std_error = "spread * sqrt(try_divide(n * (n_cells - n), n_cells - 1))"
    z_score = f"try_divide(window_sum - n * mean, {std_error})"
    return (
        _with_grid_moments(cells, by)
        .selectExpr("*", "n_neighbors + 1 AS n", "neighbor_sum + v AS window_sum")
        .selectExpr(*by, "i", "j", "n", "window_sum", f"{z_score} AS z")
        .filter(f"abs(z) >= {min_z}D")
    )


def compute_autocorrelation(
    cells: DataFrame, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Compute Moran's I and Geary's C for each grid, over pairs of adjacent cells.

    Pairwise sums are derived from each cell's neighbor totals, so pairs are never materialized.
    """
    return (
        _with_grid_moments(cells, by)
        .selectExpr("*", "v - mean AS d")
        .groupBy(*by, "n_cells")
        .agg(
            F.expr("sum(n_neighbors) div 2 AS n_pairs"),
            F.expr("if(max(spread) = 0, 0D, sum(d * d)) AS variation"),
            F.expr("sum(d * (neighbor_sum - n_neighbors * mean)) / 2 AS products"),
            F.expr("sum(d * (n_neighbors * v - neighbor_sum)) AS squared_differences"),
        )
        .selectExpr(
            *by,
            "n_cells",
            "n_pairs",
            "try_divide(n_cells * products, n_pairs * variation) AS moran",
            "try_divide((n_cells - 1) * squared_differences, 2 * n_pairs * variation) AS geary",
        )
    )
