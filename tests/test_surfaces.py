"""Test surface interpolation from scattered cells against dense and closed-form solutions."""

import random

import numpy as np
import pytest

from gridloom.jobs.maps import publish_surfaces
from gridloom.operators import large_surfaces, multigrid
from gridloom.operators.patches import Tiling
from gridloom.operators.surfaces import interpolate_surface
from gridloom.plans.inputs import tables
from gridloom.plans.sql_parts import STORED_CTE
from gridloom.sources.versioned import VersionedTable
from tests import brute_force
from tests.helpers import make_cells_df, random_cells, rows, query_grids


def make_random_surface(height, width, density, seed):
    rng = random.Random(seed)
    cells = sorted(random_cells(height, width, density, seed))
    return height, width, {cell: rng.randrange(-100, 1000) for cell in cells}


def collect_by_grid(surfaces_df):
    surfaces_by_grid = {}
    for grid_id, i, j, *rest in rows(
        surfaces_df, "grid_id", "i", "j", "is_known", "value"
    ):
        assert surfaces_by_grid.setdefault(grid_id, {}).setdefault((i, j), rest) is rest
    return surfaces_by_grid


def assert_matches_dense_solutions(surfaces_by_grid, grids):
    assert surfaces_by_grid.keys() == grids.keys()
    for grid_id, (*_, values) in grids.items():
        expected, surface = (
            brute_force.solve_dense_surface(values),
            surfaces_by_grid[grid_id],
        )
        tolerance = 1e-3 + 1e-6 * (max(values.values()) - min(values.values()))
        assert surface.keys() == expected.keys()
        assert {
            cell: value for cell, (is_known, value) in surface.items() if is_known
        } == values
        assert (
            max(abs(surface[cell][1] - expected[cell]) for cell in expected)
            < tolerance / 10
        )


def test_publishes_surfaces_and_residual_report(spark, data_dir, tmp_path):
    grids = query_grids(data_dir, f"WITH {STORED_CTE} SELECT * FROM stored")
    source_dfs = tables(spark, data_dir, "stored_cells", "grids")
    surfaces_by_grid = collect_by_grid(publish_surfaces(*source_dfs, str(tmp_path)))
    assert_matches_dense_solutions(surfaces_by_grid, grids)
    report = rows(VersionedTable(spark, f"{tmp_path}/report").read())
    assert len(report) == len(grids)
    for grid_id, n_known, n_filled, max_residual in report:
        surface, residuals = surfaces_by_grid[grid_id], []
        for cell in surface.keys() - grids[grid_id][2]:
            neighbor_values = [
                surface[n][1] for n in brute_force.get_neighbors(cell) if n in surface
            ]
            residuals.append(
                abs(
                    sum(value - surface[cell][1] for value in neighbor_values)
                    / len(neighbor_values)
                )
            )
        assert (n_known, n_filled) == (len(surface) - len(residuals), len(residuals))
        assert max_residual == pytest.approx(
            max(residuals, default=0), rel=1e-3, abs=1e-9
        )


def test_multi_tile_surfaces_match_dense_solutions(spark, monkeypatch, scratch_dir):
    grids = {
        "three far cells": (70, 90, {(5, 9): 0, (40, 14): 1000, (20, 88): -300}),
        None: make_random_surface(30, 21, 0.3, 1),
        "one column": (900, 1, {(3, 1): 2**31 - 1, (700, 1): 2**31 - 9}),
        "level": (40, 40, {(1, 1): 5, (40, 40): 5}),
        "small": make_random_surface(6, 7, 0.2, 2),
    }
    iterations = []
    original_discard = large_surfaces.discard
    monkeypatch.setattr(
        large_surfaces,
        "discard",
        lambda state: iterations.append(original_discard(state)),
    )
    surfaces_df = interpolate_surface(
        make_cells_df(spark, grids), tiling=Tiling(16, 8, 8)
    )
    assert_matches_dense_solutions(collect_by_grid(surfaces_df), grids)
    assert 5 < len(iterations) < 40
    assert not list(scratch_dir.glob("*/surface-state-*"))


@pytest.mark.parametrize("shape", [(2, 40_000), (300, 500)])
def test_multigrid_cycle_count_does_not_grow_with_gap_size(monkeypatch, shape):
    domain_mask = np.ones((1, *shape), bool)
    free_mask = domain_mask.copy()
    values = np.zeros(domain_mask.shape)
    free_mask[..., [0, -1]], values[..., -1] = False, 1000
    solver = multigrid.Multigrid(multigrid.laplacian_stencil(domain_mask, free_mask))
    cycles = []
    monkeypatch.setattr(
        solver,
        "approximate",
        lambda residual: cycles.append(1) or solver._cycle(residual),
    )
    values += solver.solve(
        free_mask * multigrid.sum_neighbor_differences(values, domain_mask),
        np.array([1e-8 / shape[1]]),
    )
    assert np.abs(values - np.linspace(0, 1000, shape[1])).max() < 1e-4
    assert len(cycles) < 30
