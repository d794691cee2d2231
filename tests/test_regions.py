"""Tests for regions, holes and outlines, using small tiles so most shapes span several tiles."""

import random

import pytest

from gridloom.operators import regions
from gridloom.operators.blocks import unpack_blocks
from gridloom.operators.graphs import connected_components
from gridloom.operators.holes import find_holes
from gridloom.operators.outlines import trace_outlines
from tests import brute_force
from tests.helpers import (
    make_blocks_df,
    make_cells_df,
    parse_ascii_grid,
    sort_rows,
    get_physical_plan,
    random_cells,
    rows,
)

LABEL_COLUMNS = ("grid_id", "i", "j", "region_i", "region_j", "region_size")


def make_rectangle_outline(top, left, bottom, right):
    box = {(i, j) for i in range(top, bottom + 1) for j in range(left, right + 1)}
    return {(i, j) for i, j in box if i in (top, bottom) or j in (left, right)}


def snake(height, width):
    lines = {(i, j) for i in range(1, height + 1, 2) for j in range(1, width + 1)}
    return lines | {(i, 1 if i % 4 else width) for i in range(2, height, 2)}


def make_random_rooms_grid(seed):
    """Return a grid of overlapping or nested rectangle outlines, some with a one-cell gap."""
    rng, cells = random.Random(seed), set()
    height = rng.randint(40, 130)
    width = rng.randint(40, 130)
    for _ in range(rng.randint(1, 5)):
        top, bottom = sorted(rng.sample(range(1, height + 1), 2))
        left, right = sorted(rng.sample(range(1, width + 1), 2))
        outline = sorted(make_rectangle_outline(top, left, bottom, right))
        cells.update(rng.sample(outline, len(outline) - rng.randint(0, 1)))
    return height, width, cells


def make_random_noise_grid(seed):
    rng = random.Random(seed)
    height = rng.randint(1, 34)
    width = rng.randint(1, 34)
    return height, width, random_cells(height, width, rng.uniform(0.2, 0.8), seed)


GRIDS = {
    **{f"noise {seed}": make_random_noise_grid(seed) for seed in range(60)},
    "critical": (41, 50, random_cells(41, 50, 0.42, 1)),
    None: (32, 33, random_cells(32, 33, 0.6, 2)),
    "snake": (39, 40, snake(39, 40)),
    "checkered": (
        17,
        17,
        {(i, j) for i in range(1, 18) for j in range(1, 18) if (i + j) % 2},
    ),
    "full": (24, 24, random_cells(24, 24, 1, 3)),
    "lone": (1, 1, {(1, 1)}),
}
# Sparse grids with large empty areas, where entire tiles have no cells nearby.
ROOM_GRIDS = {
    **{f"rooms {seed}": make_random_rooms_grid(seed) for seed in range(100)},
    "nested": (
        130,
        190,
        make_rectangle_outline(2, 30, 129, 160)
        | make_rectangle_outline(40, 70, 90, 120)
        | {(65, 95)},
    ),
    "open below": (
        100,
        100,
        make_rectangle_outline(3, 3, 70, 97) - {(70, j) for j in range(4, 97)},
    ),
    "open right": (
        100,
        120,
        make_rectangle_outline(3, 3, 97, 80) - {(i, 80) for i in range(4, 97)},
    ),
    "on the border": (70, 70, make_rectangle_outline(1, 1, 70, 70)),
    "walls": (70, 100, {(i, j) for i in range(1, 71) for j in (1, 100)}),
}
parametrize_tile_side = pytest.mark.parametrize("tile_side", [8, 16])


def compute_expected_per_grid(grids, reference_fn):
    return sort_rows(
        (name, *row) for name, grid in grids.items() for row in reference_fn(*grid)
    )


def with_random_values(grids):
    rng = random.Random(5)
    return {
        name: (height, width, {cell: rng.randrange(100) for cell in sorted(cells)})
        for name, (height, width, cells) in grids.items()
    }


@parametrize_tile_side
@pytest.mark.parametrize("corners", [True, False])
def test_label_regions(spark, tile_side, corners):
    offsets = brute_force.OFFSETS_8 if corners else brute_force.OFFSETS_4
    labeled_df = regions.label_regions(make_blocks_df(spark, GRIDS), corners, tile_side)
    assert rows(unpack_blocks(labeled_df), *LABEL_COLUMNS) == compute_expected_per_grid(
        GRIDS,
        lambda h, w, cells: brute_force.labels(
            brute_force.find_regions(cells, offsets)
        ),
    )


@parametrize_tile_side
def test_find_holes(spark, tile_side):
    grids = GRIDS | ROOM_GRIDS
    holes_df = find_holes(make_blocks_df(spark, grids), tile_side)
    assert rows(unpack_blocks(holes_df), *LABEL_COLUMNS) == compute_expected_per_grid(
        grids, lambda *grid: brute_force.labels(brute_force.holes(*grid))
    )


def test_find_holes_skips_empty_space_in_huge_extent(spark):
    side, center = 2**31 - 1, 2**30
    cells = make_rectangle_outline(center - 1, center - 1, center + 2, center + 1) | {
        (center, 5),
        (9, 9),
        (side, side),
    }
    holes_df = find_holes(make_blocks_df(spark, {"a": (side, side, cells)}))
    assert rows(unpack_blocks(holes_df), *LABEL_COLUMNS) == [
        ("a", i, center, center, center, 2) for i in (center, center + 1)
    ]


@parametrize_tile_side
def test_trace_outlines(spark, tile_side):
    rings_df = trace_outlines(make_blocks_df(spark, GRIDS), tile_side).drop(
        "height", "width"
    )
    actual = [
        (*ring_fields, [tuple(vertex) for vertex in vertices])
        for *ring_fields, vertices in rings_df.collect()
    ]
    assert sort_rows(actual) == compute_expected_per_grid(
        GRIDS, lambda h, w, cells: brute_force.outlines(cells)
    )


def test_ring_spanning_1000_tiles_is_assembled_without_scalar_python_udfs(spark):
    zigzag = {(1 + j // 5 % 2, j) for j in range(1, 8_100)}
    rings_df = trace_outlines(
        make_blocks_df(spark, {"a": (2, 8_100, zigzag)}), tile_side=8
    )
    ((*ring_fields, vertices),) = rings_df.drop("grid_id", "height", "width").collect()
    assert [(*ring_fields, list(map(tuple, vertices)))] == list(
        brute_force.outlines(zigzag)
    )
    assert "EvalPython" not in get_physical_plan(rings_df)


def test_diagonally_adjacent_cells_share_one_outline(spark):
    (ring,) = trace_outlines(
        make_blocks_df(spark, {"a": (2, 2, parse_ascii_grid("#.", ".#"))})
    ).collect()
    expected = [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (2, 1), (1, 1), (1, 0)]
    assert (ring.is_hole, ring.n_sides, ring.corners) == (False, 8, expected)


def test_summarize_regions(spark):
    grids = with_random_values(GRIDS)
    summary_df = regions.summarize_regions(make_cells_df(spark, grids), tile_side=8)
    assert rows(summary_df) == compute_expected_per_grid(
        grids, lambda h, w, values: brute_force.compute_region_profiles(values)
    )


def test_hysteresis_threshold(spark):
    grids = with_random_values(GRIDS)
    thresholded_df = regions.hysteresis_threshold(
        make_cells_df(spark, grids), weak=3, strong=99, tile_side=8
    )
    assert rows(thresholded_df.drop("height", "width")) == compute_expected_per_grid(
        grids, lambda h, w, values: brute_force.grow_from_strong(values, 3, 99)
    )


def test_track_regions(spark):
    new_grids = {
        name: (h, w, random_cells(h, w, 0.35, 9)) for name, (h, w, _) in GRIDS.items()
    }
    tracked_df = regions.track_regions(
        make_blocks_df(spark, GRIDS), make_blocks_df(spark, new_grids), 16
    )
    expected = sort_rows(
        (name, *row)
        for name in GRIDS
        for row in brute_force.track_regions(GRIDS[name][2], new_grids[name][2])
    )
    assert len({row[-1] for row in expected}) == 6
    assert rows(tracked_df.drop("height", "width")) == expected


def test_connected_components_when_edges_exceed_task_limit(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    edges = [
        (name, *cell, *neighbor)
        for name, (_, _, cells) in GRIDS.items()
        for cell in cells
        for neighbor in [cell, *brute_force.get_neighbors(cell)[:4]]
        if neighbor in cells
    ]
    edges = spark.createDataFrame(
        edges, "grid_id STRING, i INT, j INT, root_i INT, root_j INT"
    )
    components_df = connected_components(
        edges, ["grid_id"], max_links=100, square_bits=2
    )
    assert rows(components_df) == compute_expected_per_grid(
        GRIDS,
        lambda h, w, cells: (
            r[:4] for r in brute_force.labels(brute_force.find_regions(cells))
        ),
    )
