"""Tests for raster operators, using small tiles and ragged rows with missing pixels."""

import random

import pytest

from gridloom.functions.coordinates import WINDOW_OFFSETS, square
from gridloom.learning.regression import fit_focal_weights
from gridloom.operators import merge_trees, rasters, routes
from gridloom.operators.drainage import delineate_basins
from tests import brute_force
from tests.helpers import (
    make_cells_df,
    sort_rows,
    random_cells,
    make_raster_rows_df,
    rows,
)


def get_winding_valley_elevation(i, j):
    """Odd rows slope down alternately to the right and left; even rows are walls with one gap."""
    if i % 2 == 0:
        return -30 * i - 15 if j == (26 if i % 4 == 2 else 1) else 2**31 - 1
    return -30 * i - (j if i % 4 == 1 else 27 - j)


RNG = random.Random(1)
SURFACES = {
    "rough": (
        30,
        27,
        {c: RNG.randrange(-9, 9) for c in sorted(random_cells(14, 20, 0.85, 1))},
    ),
    None: (
        21,
        26,
        {
            cell: get_winding_valley_elevation(*cell)
            for cell in random_cells(21, 26, 1, 2)
        },
    ),
    "dot": (1, 1, {(1, 1): 0}),
}


def compute_expected_per_surface(reference_fn):
    return sort_rows(
        (name, *row) for name, grid in SURFACES.items() for row in reference_fn(*grid)
    )


def test_pixel_windows(spark):
    def compute_windows(height, width, values):
        return [
            (*c, *map(values.get, brute_force.get_neighbors(c, WINDOW_OFFSETS)))
            for c in values
        ]

    result_df = rasters.build_pixel_windows(
        make_raster_rows_df(spark, SURFACES), tile_side=5
    )
    assert rows(result_df.drop("height", "width")) == compute_expected_per_surface(
        compute_windows
    )


@pytest.mark.parametrize("radius", [0, 2, 9])
def test_focal_sum(spark, radius):
    def compute_sums(height, width, values):
        for cell, v in values.items():
            window_values = [
                values[n]
                for n in brute_force.get_neighbors(cell, square(radius))
                if n in values
            ]
            yield *cell, v, len(window_values), sum(window_values)

    result_df = rasters.focal_sum(
        make_raster_rows_df(spark, SURFACES), radius, tile_side=7
    )
    assert rows(result_df) == compute_expected_per_surface(compute_sums)


def test_fill_gaps_extends_into_empty_tiles(spark):
    filled_df = rasters.fill_gaps(make_raster_rows_df(spark, SURFACES), 5, tile_side=4)
    assert rows(filled_df) == compute_expected_per_surface(
        lambda *grid: brute_force.fill_gaps(*grid, 5)
    )


@pytest.mark.parametrize("tile_side", [3, 8])
def test_basins_follow_flow_paths_across_many_tiles(spark, tile_side):
    expected = compute_expected_per_surface(
        lambda h, w, values: brute_force.compute_basins(values)
    )
    assert max(n_steps for *_, n_steps, _ in expected) > 200
    assert (
        rows(
            delineate_basins(make_raster_rows_df(spark, SURFACES), tile_side=tile_side)
        )
        == expected
    )


def test_planar_surface_has_no_unique_kernel(spark):
    plane = {(i, j): 3 * i - 7 * j for i, j in random_cells(12, 12, 1, 3)}
    assert (
        rows(fit_focal_weights(make_raster_rows_df(spark, {"a": (12, 12, plane)})))
        == []
    )


def test_depressions_spill_across_tiles(spark):
    # A depression with one outlet in its rim and an interior no-data area. The "early" surface
    # uses the same pixels in a larger extent, so its data ends before the grid boundary.
    bowl = {(i, j): RNG.randrange(50) for i, j in sorted(random_cells(40, 40, 1, 1))}
    bowl |= {(i, j): 99 for i, j in bowl if {i, j} & {1, 40}} | {(40, 3): 30}
    bowl = {(i, j): v for (i, j), v in bowl.items() if not (7 < i < 19 and 7 < j < 19)}
    surfaces = {"bowl": (40, 40, bowl), "early": (70, 70, bowl), **SURFACES}
    assert rows(
        routes.fill_depressions(make_raster_rows_df(spark, surfaces), tile_side=8)
    ) == sort_rows(
        (name, *row)
        for name, grid in surfaces.items()
        for row in brute_force.filled_levels(*grid)
    )


def test_64_tile_corridor_converges_in_few_iterations(spark, monkeypatch):
    scratch_tables = []
    original_store = routes.store
    settled_calls = []
    original_settled = merge_trees._settled
    monkeypatch.setattr(
        routes,
        "store",
        lambda *args: scratch_tables.append(original_store(*args))
        or scratch_tables[-1],
    )
    monkeypatch.setattr(
        merge_trees,
        "_settled",
        lambda *args: settled_calls.append(args) or original_settled(*args),
    )
    channel = {
        (i, j): 9 if i != 2 or j == 1 else j % 7 for i, j in random_cells(3, 2048, 1, 1)
    }
    corridor_df = make_raster_rows_df(spark, {"a": (3, 2048, channel)})
    filled_df = routes.fill_depressions(corridor_df, tile_side=32)
    assert rows(filled_df.drop("grid_id")) == sort_rows(
        brute_force.filled_levels(3, 2048, channel)
    )
    source_df = make_cells_df(spark, {"a": (3, 2048, {(2, 1)})})
    costs_df = routes.cost_distance(corridor_df, source_df, tile_side=32)
    routes_by_cell = {(i, j): route for _, i, j, *route in rows(costs_df)}
    brute_force.assert_least_cost_paths(channel, {(2, 1)}, routes_by_cell)
    assert (
        len(settled_calls) == 4
        and len(scratch_tables) <= 8
        and max(table.n_rows for table in scratch_tables) <= 6
    )


def test_least_cost_paths_cross_tile_boundaries(spark):
    sources = {"rough": (30, 27, {(3, 3), (8, 9), (30, 1)}), None: (21, 26, {(11, 1)})}
    input_dfs = make_raster_rows_df(spark, SURFACES), make_cells_df(spark, sources)
    result = rows(routes.cost_distance(*input_dfs, tile_side=16))
    for name, (*_, values) in SURFACES.items():
        routes_by_cell = {
            (i, j): route for grid_id, i, j, *route in result if grid_id == name
        }
        brute_force.assert_least_cost_paths(
            values, sources.get(name, [()])[-1], routes_by_cell
        )
