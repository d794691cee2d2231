"""Test polygon queries against the spatial index."""

import pytest

from gridloom.functions.hilbert import hilbert_key
from gridloom.jobs.indexing import index_cells
from gridloom.operators.box_lookup import query_cells_in_polygons
from gridloom.sources import spatial_index
from tests.helpers import make_cells_df, sort_rows, make_polygons_df, random_cells, rows

GRID_SIZE = 256
CELLS = {(i, j): i - 3 * j for i, j in random_cells(GRID_SIZE, GRID_SIZE, 0.1, seed=1)}
# These cells have the same Hilbert keys and block offsets as positions covered by a polygon.
OUT_OF_BOUNDS_CELLS = {(-7, 1): 0, (2, -6): 0}


def make_diamond_ring(radius):
    return [
        (100 - radius, 90.0),
        (100.0, 90 + radius),
        (100 + radius, 90.0),
        (100.0, 90 - radius),
    ]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_path = f"{tmp_path_factory.mktemp('cells')}/index"
    cells_df = make_cells_df(
        spark,
        dict.fromkeys(
            [None, "other"], (GRID_SIZE, GRID_SIZE, CELLS | OUT_OF_BOUNDS_CELLS)
        ),
    )
    index_cells(cells_df.drop("height", "width"), index_path)
    return index_path


@pytest.mark.usefixtures("no_broadcast")
def test_query_handles_overlapping_polygons_and_holes(spark, index):
    polygons = [
        (None, 1, [make_diamond_ring(95.0), make_diamond_ring(40.0)]),
        (None, 2, [make_diamond_ring(50.0)]),
    ]
    polygons += [
        ("no cells", 3, [make_diamond_ring(9.0)]),
        (None, 4, None),
        (None, 5, [make_diamond_ring(0.25)]),
    ]
    expected = [
        (polygon_id, None, i, j, v)
        for polygon_id, inner_radius, outer_radius in [(1, 40, 95), (2, 0, 50)]
        for (i, j), v in CELLS.items()
        if inner_radius <= abs(i - 100.5) + abs(j - 90.5) <= outer_radius
    ]
    polygons_df = make_polygons_df(spark, polygons, GRID_SIZE, GRID_SIZE, "DOUBLE")
    assert rows(query_cells_in_polygons(polygons_df, index, max_ranges=2)) == sort_rows(
        expected
    )


def test_diagonal_strip_scans_small_fraction_of_bounding_box(spark, index, monkeypatch):
    requested_ranges = []
    original_read_ranges = spatial_index.read_ranges
    monkeypatch.setattr(
        spatial_index,
        "read_ranges",
        lambda *args: requested_ranges.extend(args[2]) or original_read_ranges(*args),
    )
    strip = [
        (-1.0, 1.0),
        (GRID_SIZE - 1.0, GRID_SIZE + 1.0),
        (GRID_SIZE + 1.0, GRID_SIZE - 1.0),
        (1.0, -1.0),
    ]
    polygons_df = make_polygons_df(
        spark, [("other", 1, [strip])], GRID_SIZE, GRID_SIZE, "DOUBLE"
    )
    actual = rows(query_cells_in_polygons(polygons_df, index), "i", "j")
    assert actual == sort_rows((i, j) for i, j in CELLS if abs(i - j) <= 2)
    keys = [hilbert_key(*cell) for cell in CELLS]
    assert (
        sum(
            min_key <= key <= max_key
            for key in keys
            for min_key, max_key in requested_ranges
        )
        < len(keys) / 4
    )
