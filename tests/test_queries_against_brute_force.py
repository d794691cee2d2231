"""Compare exact queries that have no SQL equivalent against brute-force Python implementations."""

import numpy as np
import pytest

from gridloom import DENOISE
from gridloom.plans import cleaning, feeds, learning, rasters, regions, shapes, terrain
from gridloom.plans.sql_parts import PIXELS_CTE, READINGS_CTE, SEEN_CTE, STORED_CTE
from tests import brute_force
from tests.helpers import sort_rows, rows, query_grids, query_rows

SEEN_CELLS_SQL = f"WITH {SEEN_CTE} SELECT *, 1 FROM seen"
STORED_CELLS_SQL = f"WITH {STORED_CTE} SELECT * FROM stored"
PIXEL_VALUES_SQL = f"WITH {PIXELS_CTE} SELECT * FROM pixels"
TIMED_READINGS_SQL = f"""
WITH {READINGS_CTE}
SELECT reading_id, grid_id, i, j, coalesce(v, 0), observed_at
FROM readings WHERE observed_at IS NOT NULL
"""


def stable_cells(height, width, cells):
    converged_cells, n_passes = brute_force.run_until_stable(
        height, width, cells, DENOISE
    )
    return [(*cell, n_passes) for cell in converged_cells]


def outline_texts(height, width, cells):
    for *ring_fields, vertices in brute_force.outlines(cells):
        yield *ring_fields, ",".join(f"{i} {j}" for i, j in vertices)


@pytest.mark.parametrize(
    ("query", "source", "expected"),
    [
        (cleaning.grid_filter_until_stable, SEEN_CELLS_SQL, stable_cells),
        (
            shapes.grid_thin_centerlines,
            SEEN_CELLS_SQL,
            lambda h, w, cells: brute_force.thin(cells),
        ),
        (
            regions.grid_sieve,
            SEEN_CELLS_SQL,
            lambda *grid: brute_force.sieve(*grid, 12),
        ),
        (rasters.raster_fill_depressions, PIXEL_VALUES_SQL, brute_force.filled_levels),
        (
            terrain.raster_peak_prominence,
            PIXEL_VALUES_SQL,
            lambda h, w, v: brute_force.summits(v),
        ),
        (regions.region_outlines, SEEN_CELLS_SQL, outline_texts),
        (
            regions.region_profiles,
            STORED_CELLS_SQL,
            lambda h, w, cells: brute_force.compute_region_profiles(cells),
        ),
        (
            regions.region_labels,
            SEEN_CELLS_SQL,
            lambda h, w, cells: brute_force.labels(brute_force.find_regions(cells)),
        ),
        (
            regions.grid_fill_holes,
            SEEN_CELLS_SQL,
            lambda *grid: brute_force.labels(brute_force.holes(*grid)),
        ),
        (
            regions.region_grow_from_strong,
            STORED_CELLS_SQL,
            lambda h, w, cells: brute_force.grow_from_strong(cells, 300, 800),
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_brute_force_per_grid(spark, data_dir, query, source, expected):
    grids = query_grids(data_dir, source)
    assert rows(query(spark, data_dir)) == sort_rows(
        (grid_id, *row) for grid_id, grid in grids.items() for row in expected(*grid)
    )


def test_region_tracking(spark, data_dir):
    old_grids = query_grids(data_dir, STORED_CELLS_SQL)
    new_grids = query_grids(data_dir, SEEN_CELLS_SQL)
    empty_grid = (0, 0, {})
    assert rows(regions.region_tracking(spark, data_dir)) == sort_rows(
        (grid_id, *row)
        for grid_id in old_grids | new_grids
        for row in brute_force.track_regions(
            old_grids.get(grid_id, empty_grid)[2], new_grids.get(grid_id, empty_grid)[2]
        )
    )


def test_focal_weights_match_dense_least_squares(spark, data_dir):
    examples = [
        [1, *(values[n] for n in brute_force.get_neighbors(cell)), v]
        for _, _, values in query_grids(data_dir, PIXEL_VALUES_SQL).values()
        for cell, v in values.items()
        if all(n in values for n in brute_force.get_neighbors(cell))
    ]
    kernel_df = learning.learn_focal_weights(spark, data_dir)
    fit_by_offset = {(di, dj): rest for di, dj, *rest in rows(kernel_df)}
    assert len(fit_by_offset) == (9 if examples else 0)
    if examples:
        matrix = np.array(examples, float)
        weights = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1], rcond=1e-15)[0]
        rmse = np.sqrt(np.mean((matrix[:, :-1] @ weights - matrix[:, -1]) ** 2))
        for offset, weight in zip([(0, 0), *brute_force.OFFSETS_8], weights):
            assert fit_by_offset[offset] == pytest.approx(
                [weight, len(examples), rmse], rel=1e-6
            )


def test_cost_distance(spark, data_dir):
    routes_by_grid = {}
    source_grids = query_grids(data_dir, f"{STORED_CELLS_SQL} WHERE v >= 800")
    for grid_id, i, j, *route in rows(rasters.raster_cost_distance(spark, data_dir)):
        routes_by_grid.setdefault(grid_id, {})[i, j] = route
    for grid_id, (*_, values) in query_grids(data_dir, PIXEL_VALUES_SQL).items():
        sources = source_grids[grid_id][2] if grid_id in source_grids else ()
        brute_force.assert_least_cost_paths(
            values, sources, routes_by_grid.pop(grid_id)
        )
    assert not routes_by_grid


def test_shape_catalog(spark, data_dir):
    regions_by_shape = {}
    for grid_id, (*_, cells) in query_grids(data_dir, SEEN_CELLS_SQL).items():
        for label, region in brute_force.find_regions(cells).items():
            regions_by_shape.setdefault(
                brute_force.canonicalize_shape(region), []
            ).append((grid_id, *label))
    expected = []
    for shape, region_keys in regions_by_shape.items():
        bbox_sides = sorted(max(axis) + 1 for axis in zip(*shape))
        expected.append(
            (
                *min(region_keys),
                len(shape),
                *bbox_sides,
                len(region_keys),
                len({key[0] for key in region_keys}),
            )
        )
    assert rows(regions.region_shape_catalog(spark, data_dir)) == sort_rows(expected)


def test_episodes(spark, data_dir):
    expected = []
    for episode in brute_force.episodes(query_rows(data_dir, TIMED_READINGS_SQL)):
        ids, grid_ids, i, j, values, timestamps = zip(*episode)
        totals = (len(ids), len(set(zip(i, j))), sum(values))
        bbox = (min(i), max(i), min(j), max(j))
        expected.append(
            (min(ids), grid_ids[0], min(timestamps), max(timestamps), *totals, *bbox)
        )
    assert rows(feeds.reading_episodes(spark, data_dir)) == sort_rows(expected)
