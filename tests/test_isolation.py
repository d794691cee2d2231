"""Test topographic isolation (distance to the nearest higher pixel) against a brute-force search."""

import random
from math import sqrt

import pytest

from gridloom.operators.isolation import with_isolation
from gridloom.plans.sql_parts import PIXELS_CTE
from gridloom.plans.terrain import raster_peak_isolation, raster_peak_prominence
from tests.helpers import (
    make_cells_df,
    sort_rows,
    random_cells,
    make_raster_rows_df,
    rows,
    query_grids,
)


def find_nearest_higher_cell(values, i, j):
    higher_cells = [(y, x) for (y, x), v in values.items() if v > values.get((i, j), v)]
    if not higher_cells:
        return None, None, None
    squared_distance, *position = min(
        ((y - i) ** 2 + (x - j) ** 2, y, x) for y, x in higher_cells
    )
    return *position, sqrt(squared_distance)


def make_terraced_surface(height, width, density, seed):
    """Generate a surface with a few negative elevations, higher ones rarer, so that many distances tie."""
    rng = random.Random(seed)
    cells = sorted(random_cells(height, width, density, seed))
    return height, width, {cell: int(rng.expovariate(1.2)) - 9 for cell in cells}


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("tile_side, reach", [(8, 2), (512, 32)])
def test_isolation_matches_brute_force_at_every_position(spark, tile_side, reach):
    surfaces = {
        "rough": make_terraced_surface(30, 41, 0.8, 1),
        None: make_terraced_surface(3, 400, 0.1, 2),
        "flat": (2, 20, {(1, 1): 5, (2, 20): 5}),
        "empty": (1, 9, {}),
    }
    dense_grids = {
        name: (h, w, random_cells(h, w, 1, 0)) for name, (h, w, _) in surfaces.items()
    }
    positions_df = make_cells_df(spark, dense_grids).drop("v")
    result_df = with_isolation(
        positions_df,
        make_raster_rows_df(spark, surfaces),
        tile_side=tile_side,
        reach=reach,
    )
    assert rows(result_df.drop("height", "width")) == sort_rows(
        (name, *position, *find_nearest_higher_cell(surfaces[name][2], *position))
        for name, (*_, positions) in dense_grids.items()
        for position in positions
    )


def test_peak_isolation_matches_brute_force(spark, data_dir):
    grids = query_grids(
        data_dir, f"WITH {PIXELS_CTE} SELECT grid_id, 0, 0, i, j, v FROM pixels"
    )
    peaks = raster_peak_prominence(spark, data_dir).collect()
    expected = [
        (*peak, *find_nearest_higher_cell(grids[peak.grid_id][2], peak.i, peak.j))
        for peak in peaks
    ]
    assert rows(raster_peak_isolation(spark, data_dir)) == sort_rows(expected)
