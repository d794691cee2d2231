"""Test rule passes against known results and across tile sizes and checkpoint intervals."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridloom import DENOISE, LIFE, Rule
from gridloom.operators import neighbors
from gridloom.operators.bands import map_bands
from gridloom.operators.blocks import pack_blocks, unpack_blocks
from gridloom.operators.catalog import with_fixed_extent
from gridloom.operators.passes import filter_passes, filter_until_stable
from gridloom.plans.cleaning import life_kernel
from tests import brute_force
from tests.helpers import (
    make_blocks_df,
    make_cells_df,
    parse_ascii_grid,
    sort_rows,
    random_cells,
    rows,
)

GLIDER = parse_ascii_grid(".#.", "..#", "###")
GRIDS = {
    "dense": (37, 50, random_cells(37, 50, 0.45, 1)),
    None: (33, 17, random_cells(33, 17, 0.3, 2)),
    "small": (7, 9, random_cells(7, 9, 0.4, 3)),
    "flat": (1, 70, random_cells(1, 70, 0.9, 4)),
}


def collect_cells(blocks_df):
    return rows(unpack_blocks(blocks_df), "grid_id", "i", "j")


def compute_expected_cells(grids, rule, passes):
    return sort_rows(
        (grid_id, *cell)
        for grid_id, grid in grids.items()
        for cell in brute_force.run_passes(*grid, rule, passes)
    )


@pytest.mark.parametrize(
    ("side", "passes", "expected"),
    [
        (8, 0, GLIDER),
        (8, 1, [(2, 1), (2, 3), (3, 2), (3, 3), (4, 2)]),
        (8, 2, [(2, 3), (3, 1), (3, 3), (4, 2), (4, 3)]),
        (8, 10, [(4, 5), (5, 3), (5, 5), (6, 4), (6, 5)]),
        (8, 23, [(7, 7), (7, 8), (8, 7), (8, 8)]),
        (16, 26, [(8, 9), (9, 7), (9, 9), (10, 8), (10, 9)]),
        (512, 1018, [(256, 257), (257, 255), (257, 257), (258, 256), (258, 257)]),
        (1024, 2042, [(512, 513), (513, 511), (513, 513), (514, 512), (514, 513)]),
    ],
)
def test_glider_moves_and_stabilizes_in_corner(spark, side, passes, expected):
    result_df = filter_passes(
        make_blocks_df(spark, {"a": (side, side, GLIDER)}), LIFE, passes
    )
    assert rows(unpack_blocks(result_df), "i", "j") == sort_rows(expected)


def test_glider_neighbor_counts(spark):
    counts_df = neighbors.get_neighbor_counts(
        make_blocks_df(spark, {"a": (8, 8, GLIDER)})
    )
    expected = [[1, 1, 2, 1], [3, 5, 3, 2], [1, 3, 2, 2], [2, 3, 2, 1]]
    assert rows(counts_df, "i", "j", "n") == [
        (i + 1, j + 1, expected[i][j]) for i, j in product(range(4), repeat=2)
    ]


def test_cells_outside_extent_do_not_affect_later_passes(spark):
    edge_blocks_df = make_blocks_df(spark, {"a": (5, 5, parse_ascii_grid(".###."))})
    assert collect_cells(filter_passes(edge_blocks_df, LIFE, 1)) == [
        ("a", 1, 3),
        ("a", 2, 3),
    ]
    assert collect_cells(filter_passes(edge_blocks_df, LIFE, 2)) == []


def test_filter_passes_without_catalog_or_grid_id(spark):
    raw_cells = [(3, 2), (3, 3), (3, 3), (3, 4), (0, 3), (6, 1), (None, 2)]
    blocks_df = pack_blocks(
        with_fixed_extent(spark.createDataFrame(raw_cells, "i INT, j INT"), 5, 5), by=()
    )
    for passes in (1, 3):
        result_df = unpack_blocks(filter_passes(blocks_df, LIFE, passes))
        assert rows(result_df, "i", "j") == [(2, 3), (3, 3), (4, 3)]


@pytest.mark.parametrize(
    "rule", [LIFE, DENOISE, Rule((), {0}), Rule({1, 8}, {0, 4, 8})], ids=repr
)
def test_single_pass_implementations_match_brute_force(spark, rule):
    blocks_df = make_blocks_df(spark, GRIDS)
    expected = compute_expected_cells(GRIDS, rule, 1)
    union_df = neighbors.find_supported_cells(blocks_df, rule.keep).union(
        neighbors.find_gap_cells(blocks_df, rule.fill)
    )
    stepwise_df = neighbors.apply_rule(neighbors.get_position_states(blocks_df), rule)
    assert collect_cells(neighbors.filter_once(blocks_df, rule)) == expected
    assert rows(union_df, "grid_id", "i", "j") == expected
    assert rows(stepwise_df, "grid_id", "i", "j") == expected


@pytest.mark.parametrize("rule", [LIFE, Rule({1, 8}, {0, 4, 8})], ids=repr)
@pytest.mark.parametrize(
    ("tile_side", "leg_passes"), [(8, 3), (16, 8), (16, 64), (256, 4)]
)
def test_result_is_independent_of_tile_size_and_checkpoint_interval(
    spark, rule, tile_side, leg_passes
):
    result_df = filter_passes(
        make_blocks_df(spark, GRIDS), rule, 11, tile_side, leg_passes
    )
    assert collect_cells(result_df) == compute_expected_cells(GRIDS, rule, 11)


@pytest.mark.parametrize(("tile_side", "leg_passes"), [(16, 5), (16, 8), (256, 2)])
def test_filter_until_stable_counts_passes_across_checkpoints(
    spark, tile_side, leg_passes
):
    # The line erodes from both ends, and the final change leaves its tile empty.
    slow_converging_cells = parse_ascii_grid("##", "##") | {
        (5, j) for j in range(20, 80)
    }
    grids = {
        **GRIDS,
        "slow": (6, 90, slow_converging_cells),
        "still": (40, 40, parse_ascii_grid("##", "##")),
    }
    result_df = filter_until_stable(
        make_blocks_df(spark, grids), DENOISE, tile_side, leg_passes
    )
    expected = {
        grid_id: brute_force.run_until_stable(*grid, DENOISE)
        for grid_id, grid in grids.items()
    }
    assert (expected["slow"][1], expected["still"][1]) == (30, 0)
    assert rows(unpack_blocks(result_df), "grid_id", "i", "j", "n_passes") == sort_rows(
        (grid_id, *cell, passes)
        for grid_id, (cells, passes) in expected.items()
        for cell in cells
    )


def count_blocks_per_checkpoint(base_dir):
    """Return the number of blocks in each checkpoint, in write order."""
    checkpoints = sorted(
        base_dir.glob("gridloom/leg-*"), key=lambda path: path.stat().st_mtime_ns
    )
    return [pq.read_table(path).num_rows for path in checkpoints]


def test_later_checkpoints_write_only_tiles_near_changes(spark, scratch_dir):
    stable_cells = {
        (i, j) for i, j in product(range(20, 320), repeat=2) if i % 8 > 5 and j % 8 > 5
    }
    grids = {"a": (320, 320, stable_cells | {(5, j) for j in range(20, 70)})}
    result_df = unpack_blocks(
        filter_until_stable(make_blocks_df(spark, grids), DENOISE, 16, leg_passes=8)
    )
    assert rows(result_df, "i", "j", "n_passes") == sort_rows(
        (*cell, 25) for cell in stable_cells
    )
    first_count, *later_counts = count_blocks_per_checkpoint(scratch_dir)
    assert first_count > 1400 and len(later_counts) == 3 and max(later_counts) < 40


def test_converged_grid_skips_remaining_passes(spark, scratch_dir):
    still_life = parse_ascii_grid("##", "##")
    result_df = filter_passes(
        make_blocks_df(spark, {"a": (5000, 5000, still_life)}), LIFE, 2560
    )
    assert rows(unpack_blocks(result_df), "i", "j") == sort_rows(still_life)
    assert count_blocks_per_checkpoint(scratch_dir) == [1]


def test_filter_passes_handles_sparse_grid_at_max_extent(spark):
    side = 2**31 - 1
    grids = {
        "a": (side, side, GLIDER | {(side - 5 + i, side - 5 + j) for i, j in GLIDER})
    }
    for passes in (1, 12):
        result_df = filter_passes(make_blocks_df(spark, grids), LIFE, passes)
        assert collect_cells(result_df) == compute_expected_cells(grids, LIFE, passes)


@pytest.mark.parametrize(
    ("bands", "tile_side"), [(1, 256), (4, 256), (3, 16), (100, 32)]
)
def test_kernel_result_is_independent_of_band_count(spark, bands, tile_side):
    result_df = map_bands(
        make_cells_df(spark, GRIDS), bands, life_kernel, tile_side=tile_side
    )
    assert rows(result_df, "grid_id", "i", "j") == compute_expected_cells(
        GRIDS, LIFE, 1
    )


@pytest.mark.parametrize("value_type", ["int", "double", "decimal(5, 2)"])
def test_kernel_can_return_doubles(spark, value_type):
    cells_df = make_cells_df(spark, {"a": (10, 3, {(1, 1): 1, (6, 2): 3, (8, 3): 0})})
    cells_df = cells_df.withColumn("v", cells_df.v.cast(value_type))
    result_df = map_bands(cells_df, 4, lambda padded: padded[1:-1, 1:-1] / 2)
    assert rows(result_df, "i", "j", "v") == [(1, 1, 0.5), (6, 2, 1.5)]


def test_tiled_asymmetric_kernel_matches_untiled_bands(spark):
    def asymmetric_kernel(padded):
        return (
            3 * padded[:-2, 1:-1]
            - padded[1:-1, 2:]
            + padded[2:, :-2] * padded[1:-1, 1:-1]
        )

    values = {(i, j): (7 * i + j) % 11 - 5 for i, j in random_cells(600, 600, 0.05, 1)}
    dense = np.zeros((602, 602), int)
    dense[tuple(zip(*values))] = list(values.values())
    untiled = np.vstack(
        [asymmetric_kernel(dense[top : top + 152]) for top in range(0, 600, 150)]
    )
    expected = [
        (i + 1, j + 1, int(untiled[i, j])) for i, j in np.argwhere(untiled).tolist()
    ]
    result_df = map_bands(
        make_cells_df(spark, {"a": (600, 600, values)}), 4, asymmetric_kernel
    )
    assert rows(result_df, "i", "j", "v") == sort_rows(expected)


@pytest.mark.parametrize("side", [3, 600])
@pytest.mark.parametrize(
    "kernel",
    [
        lambda padded: padded[1:-1, 1:-1] / (len(padded) - 2),
        lambda padded: padded[1:-1, 1:-1].cumsum(axis=1),
        lambda padded: padded[1:-1, 1:-1] * padded.max(),
        lambda padded: np.roll(padded, 2, axis=0)[1:-1, 1:-1],
    ],
)
def test_rejects_kernel_that_reads_outside_its_window(spark, kernel, side):
    with pytest.raises(ValueError, match="3x3 window alone"):
        map_bands(make_cells_df(spark, {"a": (side, side, GLIDER)}), 4, kernel)


@pytest.mark.parametrize("kernel", [np.negative, lambda padded: padded[1:-1, 1:-1] + 1])
def test_rejects_kernel_with_wrong_shape_or_nonzero_background(spark, kernel):
    with pytest.raises(ValueError, match="interior"):
        map_bands(make_cells_df(spark, {"a": (3, 3, GLIDER)}), 1, kernel)
