"""Test thinning, buffers, runs, nearest cells and zones across tiles and over long distances."""

import pytest

from gridloom.operators.blocks import unpack_blocks
from gridloom.operators.comparison import estimate_shift
from gridloom.operators.layout import find_row_runs
from gridloom.operators.morphology import buffer_distance, thin
from gridloom.operators.nearest import snap_nearest
from gridloom.operators.patterns import find_pattern_matches
from gridloom.operators.zones import zonal_statistics
from tests import brute_force
from tests.helpers import (
    make_blocks_df,
    make_cells_df,
    parse_ascii_grid,
    sort_rows,
    random_cells,
    rows,
)

INT_MAX = 2**31 - 1


@pytest.mark.parametrize(("tile_side", "leg_passes"), [(8, 4), (16, 3)])
def test_thinning_thick_shapes_over_multiple_rounds(spark, tile_side, leg_passes):
    grids = {
        "solid": (25, 45, random_cells(25, 45, 1, 1)),
        None: (40, 30, random_cells(40, 30, 0.85, 2)),
    }
    thinned_df = unpack_blocks(
        thin(make_blocks_df(spark, grids), tile_side, leg_passes)
    )
    assert rows(thinned_df, "grid_id", "i", "j") == sort_rows(
        (name, *cell)
        for name, (_, _, cells) in grids.items()
        for cell in brute_force.thin(cells)
    )


@pytest.mark.parametrize("radius", [0, 8, 11])
def test_buffer_extends_into_empty_tiles(spark, radius):
    grid = (45, 60, random_cells(45, 60, 0.004, 3))
    buffered_df = buffer_distance(
        make_blocks_df(spark, {"a": grid}), radius, tile_side=8
    )
    expected = sort_rows(brute_force.buffer(*grid, radius))
    assert rows(buffered_df, "i", "j", "distance", "near_i", "near_j") == expected


def test_row_runs_merge_across_segment_boundaries(spark):
    cells = parse_ascii_grid(
        "#.#########################.#", "###.####.##...##########.#.##"
    )
    runs_df = find_row_runs(make_blocks_df(spark, {"a": (2, 29, cells)}), stretch=4)
    first_row = [(1, 1), (3, 27), (29, 29)]
    second_row = [(1, 3), (5, 8), (10, 11), (15, 24), (26, 26), (28, 29)]
    assert rows(runs_df, "i", "first_j", "last_j") == sort_rows(
        (i, *run)
        for i, row_runs in enumerate([first_row, second_row], 1)
        for run in row_runs
    )


@pytest.mark.parametrize(
    ("height", "width", "old", "new"),
    [
        (60, 300, random_cells(60, 300, 0.002, 4), random_cells(60, 300, 0.05, 5)),
        (
            41,
            41,
            {(1, 21), (21, 1), (21, 41), (41, 21), (9, 5)},
            {(21, 21), (31, 11), (31, 31)},
        ),
        (
            INT_MAX,
            INT_MAX,
            random_cells(20, 20, 0.3, 6),
            {(INT_MAX, INT_MAX), (7, 10**9), (3, 3)},
        ),
    ],
    ids=["sparse", "ties", "huge"],
)
def test_snap_nearest_matches_at_any_distance(spark, height, width, old, new):
    old_df = make_blocks_df(spark, {None: (height, width, old)})
    new_df = make_blocks_df(
        spark, {None: (height, width, new), "unmatched": (50, 50, {(2, 2)})}
    )
    matches_df = snap_nearest(old_df, new_df, tile_side=16, reach=8).drop(
        "height", "width"
    )
    expected = [(None, *match) for match in brute_force.find_nearest_cells(old, new)]
    assert rows(matches_df) == sort_rows(
        [*expected, ("unmatched", 2, 2, None, None, None)]
    )


def test_snap_nearest_returns_nulls_for_large_grid_without_old_cells(spark):
    new_df = make_blocks_df(spark, {"a": (999, 999, {(2, 2)})})
    matches_df = snap_nearest(make_blocks_df(spark, {}), new_df).drop("height", "width")
    assert rows(matches_df) == [("a", 2, 2, None, None, None)]


def test_zonal_statistics_handles_any_zone_size_in_huge_grid(spark):
    cells = {(i, j): i - j for i, j in random_cells(40, 40, 0.5, 7)}
    cells |= {(10**k + 3, INT_MAX - 7**k): k for k in range(10)}
    bboxes = [(1, INT_MAX, 1, INT_MAX), (5, 10**6, 17, INT_MAX - 50)]
    bboxes += [(3, 35, 18, 33), (50, 60, 1, 9)]
    zones_df = spark.createDataFrame(
        [(zone_id, "a", *bbox) for zone_id, bbox in enumerate(bboxes)],
        "zone_id LONG, grid_id STRING, min_i LONG, max_i LONG, min_j LONG, max_j LONG",
    )
    cells_df = make_cells_df(spark, {"a": (INT_MAX, INT_MAX, cells)})
    expected = []
    for zone_id, (top, bottom, left, right) in enumerate(bboxes):
        values = [
            v
            for (i, j), v in cells.items()
            if top <= i <= bottom and left <= j <= right
        ]
        area = (bottom - top + 1) * (right - left + 1)
        min_max = min(values, default=None), max(values, default=None)
        expected.append((zone_id, area, len(values), sum(values), *min_max))
    grids_df = cells_df.select("grid_id", "height", "width").distinct()
    assert rows(zonal_statistics(zones_df, cells_df, grids_df)) == expected


def test_estimate_shift_recovers_known_offset(spark):
    old = {(i + 5, j + 5) for i, j in random_cells(20, 20, 0.3, 8)}
    new = {(i - 3, j + 2) for i, j in old}
    input_dfs = (make_blocks_df(spark, {"a": (30, 30, cells)}) for cells in (old, new))
    assert rows(estimate_shift(*input_dfs, 3), "di", "dj", "best_overlap") == [
        (-3, 2, len(old))
    ]


def test_symmetric_template_matches_are_deduplicated(spark):
    cells = parse_ascii_grid("###....#.", ".......#.", ".......#.", "........#")
    matches_df = find_pattern_matches(
        make_blocks_df(spark, {"a": (4, 9, cells)}), parse_ascii_grid("...", "###")
    )
    expected = [(1, 2, 0, True), (2, 8, 1, False)]
    assert rows(matches_df, "i", "j", "orientation", "is_isolated") == expected
