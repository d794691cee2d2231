"""Test layout and focal operators with parameters that the built-in queries do not use."""

from collections import Counter

import pytest

from gridloom.operators import bands, focal, layout
from gridloom.operators.pyramid import build_pyramid, summary
from tests.helpers import make_cells_df, sort_rows, random_cells, rows

INT_MAX = 2**31 - 1
VALUES = {(i, j): 100 * i - 7 * j for i, j in random_cells(11, 37, 0.4, 1)}
GRIDS = {None: (11, 37, VALUES)}


def create_single_column_grid_df(spark, height):
    return make_cells_df(spark, {"a": (height, 1, random_cells(height, 1, 1, 0))})


@pytest.mark.parametrize(
    ("height", "count", "expected"),
    [
        (8, 4, "00112233"),
        (10, 4, "0011223333"),
        (2, 4, "33"),
        (3, 3, "012"),
        (3, 1, "000"),
    ],
)
def test_band_assignment_and_halo_rows(spark, height, count, expected):
    band_by_row = dict(enumerate(map(int, expected), 1))
    cells_df = create_single_column_grid_df(spark, height)
    assert rows(bands.assign_bands(cells_df, count), "i", "band") == sort_rows(
        band_by_row.items()
    )
    expected_with_halo = {
        (i, band_by_row[k], band_by_row[k] != band_by_row[i])
        for i in band_by_row
        for k in band_by_row
        if abs(i - k) <= 1
    }
    assert rows(bands.with_halo(cells_df, count), "i", "band", "is_halo") == sort_rows(
        expected_with_halo
    )


def test_write_and_read_bands_round_trip(spark, tmp_path):
    cells_df = make_cells_df(spark, GRIDS)
    bands.write_bands(cells_df, str(tmp_path), 3)
    columns = ("grid_id", "i", "j", "v")
    assert rows(bands.read_bands(spark, str(tmp_path)), *columns) == rows(
        cells_df, *columns
    )
    assert {i for (i,) in rows(bands.read_bands(spark, str(tmp_path), 1), "i")} == {
        4,
        5,
        6,
    }


def test_balanced_bands_allow_empty_band_for_skewed_row(spark):
    cells_df = make_cells_df(
        spark, {"a": (9, 9, {(2, j) for j in range(1, 10)} | {(7, 1)})}
    )
    balanced_bands = rows(
        bands.compute_balanced_bands(cells_df, 3),
        "band",
        "first_i",
        "last_i",
        "n_cells",
    )
    assert balanced_bands == [(0, 1, 2, 9), (1, 3, 2, 0), (2, 3, 9, 1)]


def test_pack_and_unpack_rows_round_trip(spark):
    packed_df = layout.pack_rows(make_cells_df(spark, GRIDS))
    assert packed_df.schema["vals"].dataType.simpleString() == "array<bigint>"
    unpacked_df = layout.unpack_rows(packed_df.selectExpr("*", "size(vals) AS width"))
    expected = sort_rows((37, *cell, v) for cell, v in VALUES.items())
    assert rows(unpacked_df, "width", "i", "j", "v") == expected


def test_cell_index_does_not_overflow_32_bits(spark):
    corner_df = make_cells_df(spark, {"a": (INT_MAX, INT_MAX, {(INT_MAX, INT_MAX)})})
    ((cell_id,),) = rows(layout.with_cell_index(corner_df), "cell_id")
    assert divmod(cell_id, INT_MAX + 2) == (INT_MAX, INT_MAX)


def test_densify_handles_null_grid_id(spark):
    cells_df = make_cells_df(spark, GRIDS)
    dense_df = layout.densify(
        cells_df, cells_df.select("grid_id", "height", "width").distinct()
    )
    expected = sort_rows(
        (None, *cell, VALUES.get(cell, 0)) for cell in random_cells(11, 37, 1, 0)
    )
    assert rows(dense_df) == expected


def test_padded_tiles_with_odd_tile_size(spark):
    tiles = rows(layout.build_padded_tiles(make_cells_df(spark, GRIDS), side=5))
    assert sum(n_cells for *_, n_cells, _ in tiles) == len(VALUES)
    for _, tile_i, tile_j, _, vals in tiles:
        positions = [
            (5 * tile_i + di, 5 * tile_j + dj) for di in range(7) for dj in range(7)
        ]
        assert vals == [VALUES.get(position, 0) for position in positions]


@pytest.mark.parametrize(("first", "last"), [(0, 0), (2, 7)])
def test_pyramid_levels_preserve_total(spark, first, last):
    levels_df = summary(
        build_pyramid(make_cells_df(spark, GRIDS), first, last), by=["level"]
    )
    total = sum(VALUES.values())
    assert rows(levels_df, "level", "total_v") == [
        (level, total) for level in range(first, last + 1)
    ]


@pytest.mark.parametrize(
    "weights", [[5], [1, 10, 100], [1, 0, 2, 3, -4, 5, 6]], ids=str
)
def test_smoothing_with_asymmetric_weights_across_tile_boundary(spark, weights):
    values = {(i + 250, j): v for (i, j), v in VALUES.items()}
    radius = len(weights) // 2
    expected = Counter()
    for (i, j), v in values.items():
        for di, row_weight in enumerate(weights, -radius):
            for dj, column_weight in enumerate(weights, -radius):
                if i + di <= 262 and 1 <= j + dj <= 37:
                    expected[i + di, j + dj] += v * row_weight * column_weight
    smoothed_df = focal.smooth(make_cells_df(spark, {"a": (262, 37, values)}), weights)
    assert rows(smoothed_df, "i", "j", "v") == sort_rows(
        (*cell, v) for cell, v in expected.items()
    )


def test_neighbor_sum_of_doubles_at_max_extent_corner(spark):
    corner_df = make_cells_df(spark, {"a": (INT_MAX, INT_MAX, {(INT_MAX, INT_MAX)})})
    sums_df = focal.neighbor_sum(corner_df.withColumn("v", corner_df.v / 4))
    neighbors = [
        (INT_MAX - 1, INT_MAX - 1),
        (INT_MAX - 1, INT_MAX),
        (INT_MAX, INT_MAX - 1),
    ]
    assert rows(sums_df, "i", "j", "neighbor_sum") == [
        (*position, 0.25) for position in neighbors
    ]
