"""Tests for prominence, viewsheds and contours, using tiles and sectors much smaller than the rasters."""

import random
from fractions import Fraction
from itertools import pairwise
from math import dist, hypot

import numpy as np
import pytest

from gridloom import cli
from gridloom.operators import viewsheds
from gridloom.operators.contours import trace_contours
from gridloom.operators.prominence import peak_prominence
from gridloom.operators.routes import fill_depressions
from gridloom.plans.sql_parts import PIXELS_CTE
from gridloom.plans.terrain import raster_contours
from gridloom.sources.tables import JOB_SCHEMAS
from gridloom.sources.versioned import VersionedTable
from tests import brute_force, made_up
from tests.helpers import (
    sort_rows,
    random_cells,
    make_raster_rows_df,
    rows,
    query_grids,
)

RNG = random.Random(1)


def make_surface(height, width, density, value_fn):
    cells = sorted(random_cells(height, width, density, height))
    return height, width, {cell: value_fn(*cell) for cell in cells}


SURFACES = {
    "rough": make_surface(37, 41, 0.9, lambda i, j: RNG.randrange(-9, 60)),
    "ties": make_surface(
        50, 23, 0.97, lambda i, j: RNG.choices(range(4), [60, 25, 14, 0.3])[0]
    ),
    "islands": make_surface(30, 55, 0.45, lambda i, j: RNG.choice([0, 1, 1, 7, 7])),
    None: make_surface(
        33, 36, 1, lambda i, j: int(abs(hypot(i - 16, j - 19) % 10 - 5))
    ),
    "spikes": make_surface(
        9, 60, 0.9, lambda i, j: RNG.choice([2**31 - 1, -(2**31), *range(9)])
    ),
    "flat": make_surface(20, 20, 1, lambda i, j: 4),
    "column": make_surface(70, 1, 1, lambda i, j: i % 2 * (i % 11)),
    "dot": (1, 1, {(1, 1): 0}),
}


@pytest.mark.parametrize("tile_side", [1, 5, 16])
def test_peak_prominence_matches_brute_force(spark, tile_side):
    summits_df = peak_prominence(
        make_raster_rows_df(spark, SURFACES), tile_side=tile_side
    )
    assert rows(summits_df) == sort_rows(
        (grid_id, *row)
        for grid_id, grid in SURFACES.items()
        for row in brute_force.summits(grid[2])
    )


def test_fill_depressions_matches_brute_force(spark):
    assert rows(
        fill_depressions(make_raster_rows_df(spark, SURFACES), tile_side=3)
    ) == sort_rows(
        (grid_id, *row)
        for grid_id, grid in SURFACES.items()
        for row in brute_force.filled_levels(*grid)
    )


@pytest.mark.parametrize("sector_pixels, ring_steps", [(200, 100), (40, 7), (1, 1)])
def test_viewsheds_match_brute_force(spark, sector_pixels, ring_steps, monkeypatch):
    rng = random.Random(ring_steps)
    max_group_sizes = []
    original_per_tile = viewsheds.per_tile

    def per_tile_spy(*args):
        grouped_df = original_per_tile(*args)
        max_group_sizes.append(grouped_df.selectExpr("max(n)").first()[0])
        return grouped_df

    monkeypatch.setattr(viewsheds, "per_tile", per_tile_spy)
    valid_observers = [
        (grid_id, cell, rng.choice([0.0, 1.75, 20.0]))
        for grid_id, (*_, values) in SURFACES.items()
        for cell in sorted({min(values), rng.choice(sorted(values))})
    ]
    invalid_observers = [
        ("dot", (1, 1), -1.0),
        ("dot", (1, 2**40), 1.0),
        ("dot", (2, 1), 1.0),
    ]
    observers_df = spark.createDataFrame(
        [
            (grid_id, *cell, eye_height)
            for grid_id, cell, eye_height in valid_observers + invalid_observers
        ],
        "grid_id STRING, i BIGINT, j BIGINT, eye_height DOUBLE",
    )
    sector_config = viewsheds.SectorConfig(sector_pixels, ring_steps)
    viewshed_df = viewsheds.compute_viewshed(
        make_raster_rows_df(spark, SURFACES), observers_df, sectors=sector_config
    )
    assert rows(viewshed_df) == sort_rows(
        (grid_id, *cell, *row)
        for grid_id, cell, eye_height in valid_observers
        for row in brute_force.compute_visibility(
            SURFACES[grid_id][2], cell, Fraction(eye_height)
        )
    )
    base_size = max_group_sizes[0]
    size_with_horizons = max_group_sizes[-1]
    max_ray_length = 70
    assert (
        base_size <= 2 * sector_pixels
        and size_with_horizons <= base_size + 2 * max_ray_length
    )


@pytest.mark.parametrize(
    "tile_side, levels, offset", [(4, [1, 3, 30], 0.5), (16, [2.0, 0.25], 0)]
)
def test_trace_contours_matches_brute_force(spark, tile_side, levels, offset):
    expected = {
        (grid_id, level, *edge): points
        for grid_id, (*_, values) in SURFACES.items()
        for level in levels
        for edge, points in brute_force.contours(values, level + offset).items()
    }
    contours_df = trace_contours(
        make_raster_rows_df(spark, SURFACES), levels, offset, tile_side=tile_side
    )
    for *key, n_segments, is_closed, length, points in rows(contours_df):
        expected_line, actual_line = expected.pop(tuple(key)), [
            (point["i"], point["j"]) for point in points
        ]
        assert n_segments == len(expected_line) - 1 and (
            not is_closed or actual_line[0] == actual_line[-1]
        )
        assert np.allclose(actual_line, expected_line) or np.allclose(
            actual_line, expected_line[::-1]
        )
        assert length == pytest.approx(
            sum(dist(*segment) for segment in pairwise(expected_line))
        )
    assert not expected


def test_raster_contours_query_matches_brute_force(spark, data_dir):
    grids = query_grids(data_dir, f"WITH {PIXELS_CTE} SELECT * FROM pixels")
    expected = {}
    for grid_id, (*_, values) in grids.items():
        for level in range(200, 2001, 200):
            for edge, line in brute_force.contours(values, level + 0.5).items():
                length = pytest.approx(
                    sum(dist(*segment) for segment in pairwise(line))
                )
                expected[grid_id, level, *edge] = (
                    len(line) - 1,
                    line[0] == line[-1],
                    length,
                )
    contour_rows = rows(raster_contours(spark, data_dir))
    assert (
        len(contour_rows) == len(expected)
        and {row[:5]: row[5:] for row in contour_rows} == expected
    )


def test_cli_writes_contours_summits_viewsheds_and_regridded_rasters(spark, tmp_path):
    raster_rows = [(3, 1, [0, 0, 0, 0]), (3, 2, [0, 9, 0, 2]), (3, 3, [0, 0, 0, 0])]
    made_up.write_tables(tmp_path, {"grids": made_up.GRIDS, "raster_rows": raster_rows})
    observers_df = spark.createDataFrame(
        [(3, 2, 1, 1.0), (3, 2, 4, 1.0)], JOB_SCHEMAS["observers"]
    )
    observers_df.write.parquet(f"{tmp_path}/observers.parquet")

    def run_cli_and_read(command, table_name):
        cli.main(
            [*command.split(), "--input", str(tmp_path), "--output", f"{tmp_path}/out"]
        )
        return VersionedTable(spark, f"{tmp_path}/out/{table_name}").read()

    (clockwise_contour,) = run_cli_and_read(
        "contours --levels 4,70", "contours"
    ).collect()
    assert list(map(tuple, clockwise_contour.points)) == [
        (1.5, 2),
        (2, 2.5),
        (2.5, 2),
        (2, 1.5),
        (1.5, 2),
    ]
    assert rows(run_cli_and_read("summits --min-prominence 3", "summits")) == [
        (3, 2, 2, 9, 1, None, 9)
    ]
    coverage_df = run_cli_and_read("viewsheds", "coverage").filter("i = 2")
    assert rows(coverage_df, "j", "n_observers") == [(1, 1), (2, 2), (3, 1), (4, 1)]
    regridded_df = run_cli_and_read("regrid --mapping 1/3,0,0,0,1/2,0", "regridded")
    assert rows(regridded_df.selectExpr("i", "j", "round(total_v, 9)")) == [
        (1, 1, 9),
        (1, 2, 2),
    ]
