"""Least-squares fits for a pixel prediction kernel and for runtime as a function of board size."""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import GRID_KEY, NEIGHBOR_OFFSETS, WINDOW_OFFSETS
from gridloom.operators.rasters import build_raster_tiles
from gridloom.operators.stacks import shift
from gridloom.operators.tiles import TILE_SIDE
from gridloom.operators.windows import Columns, WindowStack, map_windows

# The intercept, the eight neighbors and the target pixel.
N_TERMS = 10
KERNEL_SCHEMA = pa.schema(
    [
        ("di", pa.int32()),
        ("dj", pa.int32()),
        ("weight", pa.float64()),
        ("n_examples", pa.int64()),
        ("rmse", pa.float64()),
    ]
)


def _sum_cross_products(windows: WindowStack) -> Columns:
    """Compute the exact Gram matrix of the `N_TERMS` terms over pixels with all eight neighbors."""
    values, has_value = windows.values()
    example_mask = windows.own & np.all(
        [shift(has_value, *offset) for offset in WINDOW_OFFSETS], axis=0
    )
    neighborhood = [
        shift(values, *offset)[example_mask] for offset in [*NEIGHBOR_OFFSETS, (0, 0)]
    ]
    terms = np.stack([np.ones_like(neighborhood[0]), *neighborhood])
    # Split the terms into 16-bit halves so that a stack's sums of products are exact in float64.
    halves = np.vstack([terms >> 16, terms & 0xFFFF]).astype(np.float64)
    gram = (halves @ halves.T).astype(np.int64).astype(object)
    for _ in range(2):
        gram = ((gram[:N_TERMS] << 16) + gram[N_TERMS:]).T
    totals = pa.array(map(Decimal, gram.ravel()), pa.decimal128(38))
    return np.zeros(gram.size, np.int64), np.arange(gram.size), totals


def _solve_least_squares(
    gram: list[list[Fraction]],
) -> tuple[list[Fraction], Fraction] | None:
    """Regress the last term on the others and return the weights and residual sum of squares.

    Returns None if the solution is not unique, which in exact arithmetic is equivalent to a zero
    pivot.
    """
    rows = list(gram)
    for k in range(len(rows) - 1):
        if not rows[k][k]:
            return None
        pivot_row = [value / rows[k][k] for value in rows[k]]
        rows = [
            [value - row[k] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in rows
        ]
        rows[k] = pivot_row
    *weights, rss = (row[-1] for row in rows)
    return weights, rss


def fit_focal_weights(rasters: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Fit the 3x3 kernel that best predicts each raster pixel from its eight neighbors.

    The weight at (0, 0) is the intercept. The result is empty if the solution is not unique. Spark
    aggregates the raster rows into the 100 sums of the normal equations.
    """
    tiles = build_raster_tiles(rasters, by, TILE_SIDE, halo=1)
    result_schema = "k BIGINT, total DECIMAL(38, 0)"
    partial_sums = map_windows(
        tiles, (), _sum_cross_products, result_schema, TILE_SIDE, halo=1
    )
    totals = dict(partial_sums.groupBy("k").sum("total").collect())
    gram = [
        [Fraction(totals.get(N_TERMS * a + b, 0)) for b in range(N_TERMS)]
        for a in range(N_TERMS)
    ]
    kernel = []
    if solution := _solve_least_squares(gram):
        weights, rss = solution
        metrics = {"n_examples": int(gram[0][0]), "rmse": sqrt(rss / gram[0][0])}
        for (di, dj), weight in zip([(0, 0), *NEIGHBOR_OFFSETS], weights):
            kernel.append({"di": di, "dj": dj, "weight": float(weight), **metrics})
    return rasters.sparkSession.createDataFrame(
        pa.Table.from_pylist(kernel, KERNEL_SCHEMA)
    )


def fit_runtime_model(timings: DataFrame, next_side: int) -> DataFrame:
    """Fit the power law ln(seconds) = intercept + exponent * ln(side) to compute time per engine.

    The `seconds_at_<next_side>` column holds the extrapolated time. Engines with fewer than two
    distinct `side` values are dropped.
    """
    regr_args = "ln(comp_ms / 1000), ln(side)"
    return (
        timings.filter("side > 0 AND comp_ms > 0")
        .groupBy("engine")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr(f"regr_intercept({regr_args}) AS intercept"),
            F.expr(f"regr_slope({regr_args}) AS exponent"),
            F.expr("min(side) < max(side) AS has_slope"),
        )
        .filter("has_slope")
        .selectExpr(
            "* EXCEPT (has_slope)",
            f"exp(intercept + exponent * ln({next_side})) AS seconds_at_{next_side}",
        )
    )
