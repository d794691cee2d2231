"""Test large-kernel convolution against direct sums and affine regridding against exact clipping."""

import math
import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from gridloom.affine import AffineMap
from gridloom.operators.convolution import convolve_cells, convolve_raster
from gridloom.operators.matching import match_template
from gridloom.operators.regridding import regrid
from gridloom.operators.resampling import resample
from tests.helpers import (
    make_cells_df,
    sort_rows,
    get_physical_plan,
    random_cells,
    make_raster_rows_df,
    rows,
)


def make_random_surface(height, width, density, seed, extremes=()):
    rng = random.Random(seed)
    cells = sorted(random_cells(height, width, density, seed))
    return (
        height,
        width,
        {cell: rng.choice([*extremes, *range(-50, 200)]) for cell in cells},
    )


def compute_reference_weighted_sums(height, width, values, weights):
    """Compute the weighted sum at each position by adding one shifted copy of the grid per weight."""
    grid = np.zeros((height, width), np.int64)
    for (i, j), v in values.items():
        grid[i - 1, j - 1] = v
    padded = np.pad(grid, [(side // 2,) for side in weights.shape])
    shifted = (
        w * padded[i : i + height, j : j + width]
        for (i, j), w in np.ndenumerate(weights)
    )
    return {
        (i + 1, j + 1): total.item() for (i, j), total in np.ndenumerate(sum(shifted))
    }


INT32_EXTREMES = [2**31 - 1, -(2**31)]
SURFACES = {
    "large": make_random_surface(70, 110, 0.8, 1, INT32_EXTREMES),
    None: make_random_surface(3, 40, 0.3, 2),
    "dot": (1, 1, {(1, 1): 0}),
}


@pytest.mark.parametrize(
    "shape, tile_side", [((63, 63), 32), ((5, 41), 48), ((63, 1), None)]
)
def test_convolution_matches_direct_sums_across_tile_boundaries(
    spark, shape, tile_side
):
    weights = np.random.default_rng(1).integers(-(2**19), 2**19, shape)
    expected = []
    for name, (*extent, values) in SURFACES.items():
        sums, total_weights = (
            compute_reference_weighted_sums(*extent, v, weights)
            for v in (values, dict.fromkeys(values, 1))
        )
        expected += [
            (name, *cell, v, sums[cell], total_weights[cell])
            for cell, v in values.items()
        ]
    result = convolve_raster(
        make_raster_rows_df(spark, SURFACES), weights, tile_side=tile_side
    )
    assert rows(result) == sort_rows(expected)


@pytest.mark.parametrize("scale", [1, 0.1])
def test_sparse_convolution_outputs_only_positions_within_kernel_support(spark, scale):
    weights = np.random.default_rng(2).integers(0, 3, (35, 9)) * scale
    *extent, values = grid = make_random_surface(150, 90, 0.001, 3)
    sums, total_weights = (
        compute_reference_weighted_sums(*extent, v, weights)
        for v in (values, dict.fromkeys(values, 1))
    )
    result = convolve_cells(make_cells_df(spark, {"a": grid}), weights, tile_side=16)
    actual = {(i, j): total for _, i, j, total in rows(result)}
    assert actual == pytest.approx(
        {cell: sums[cell] for cell in sums if total_weights[cell]}, abs=1e-9
    )


def test_non_finite_values_are_treated_as_missing(spark):
    schema = "grid_id INT, height INT, width INT, i BIGINT, vals ARRAY<DOUBLE>"
    raster = spark.createDataFrame(
        [(1, 1, 4, 1, [0.5, 2.0, math.nan, math.inf])], schema
    )
    actual = rows(
        convolve_raster(raster, [[1, 1, 3]]), "j", "weighted_sum", "total_weight"
    )
    np.testing.assert_allclose(actual, [(1, 6.5, 4), (2, 2.5, 2)])


@pytest.mark.parametrize(
    "weights", [[1, 2, 1], [[1, 1]], [[math.nan]], np.ones((1, 2051))]
)
def test_rejects_invalid_kernels(spark, weights):
    with pytest.raises(ValueError):
        convolve_raster(make_raster_rows_df(spark, {}), weights)


def compute_exact_correlation(pairs):
    n, (xs, ys) = len(pairs), zip(*pairs)
    xy, xx, yy = (
        n * sum(p * q for p, q in zip(a, b)) - sum(a) * sum(b)
        for a, b in [(xs, ys), (xs, xs), (ys, ys)]
    )
    return xy / math.sqrt(xx * yy) if xx and yy else None


@pytest.mark.parametrize("tile_side", [16, None])
def test_template_correlations_are_exact_near_outliers_and_in_constant_regions(
    spark, tile_side
):
    rng = np.random.default_rng(3)
    template = rng.integers(-(2**20), 2**20, (9, 15))
    footprint = rng.random((9, 15)) < 0.7
    footprint[4, 7] = True
    near_constant = dict.fromkeys(product(range(1, 21), range(1, 41)), 2**31 - 1) | {
        (3, 3): 2**31 - 2
    }
    grids = SURFACES | {
        "large": make_random_surface(30, 50, 0.8, 1, INT32_EXTREMES),
        "high": (20, 40, near_constant),
    }
    offsets = [
        (di - 4, dj - 7, int(template[di, dj])) for di, dj in np.argwhere(footprint)
    ]
    expected = {}
    for name, (*_, values) in grids.items():
        for i, j in values:
            window_pairs = [(values.get((i + di, j + dj)), t) for di, dj, t in offsets]
            pairs = [pair for pair in window_pairs if pair[0] is not None]
            expected[name, i, j, len(pairs)] = compute_exact_correlation(pairs)
    result = rows(
        match_template(
            make_raster_rows_df(spark, grids), template, footprint, tile_side=tile_side
        )
    )
    assert len(result) == len(expected)
    assert {row[:-1]: row[-1] for row in result} == pytest.approx(expected, abs=1e-12)


def test_float_template_is_matched_at_any_offset_and_contrast(spark):
    rng = np.random.default_rng(4)
    template = rng.normal(size=(21, 21))
    raster = rng.normal(size=(60, 90))
    raster[5:26, 20:41], raster[30:51, 60:81] = 7 + template / 50, -3 * template
    raster[10, 25] = math.nan
    schema = "grid_id INT, height INT, width INT, i BIGINT, vals ARRAY<DOUBLE>"
    raster_rows = [
        (1, 60, 90, i, row_values) for i, row_values in enumerate(raster.tolist(), 1)
    ]
    matches = match_template(
        spark.createDataFrame(raster_rows, schema), template, tile_side=32
    )
    actual = rows(matches.filter("abs(correlation) > 0.5").drop("grid_id"))
    np.testing.assert_allclose(actual, [(16, 31, 440, 1), (41, 71, 441, -1)])
    with pytest.raises(ValueError, match="footprint"):
        match_template(make_raster_rows_df(spark, {}), template, footprint=[[True]])


def compute_area_in_cell(vertices, i, j):
    """Compute the area of a convex polygon inside cell (i, j) by clipping it to the four cell edges."""
    for axis, sign, limit in [(0, 1, i), (0, -1, i - 1), (1, 1, j), (1, -1, j - 1)]:
        edges, vertices = zip(vertices, vertices[1:] + vertices[:1]), []
        for p, q in edges:
            a, b = (sign * (limit - point[axis]) for point in (p, q))
            vertices += [p] if a >= 0 else []
            if a * b < 0:
                vertices.append(tuple(x + (y - x) * a / (a - b) for x, y in zip(p, q)))
    edges = zip(vertices, vertices[1:] + vertices[:1])
    return abs(sum(Fraction(p[0] * q[1] - p[1] * q[0]) for p, q in edges)) / 2


def regrid_by_exact_clipping(values, m):
    overlaps_by_target = defaultdict(list)
    for (i, j), v in values.items():
        square = [(i - 1, j - 1), (i - 1, j), (i, j), (i, j - 1)]
        vertices = [
            (m.yy * y + m.yx * x + m.y0, m.xy * y + m.xx * x + m.x0) for y, x in square
        ]
        bbox_ranges = (
            range(math.floor(min(coords)) + 1, math.ceil(max(coords)) + 1)
            for coords in zip(*vertices)
        )
        for target in product(*bbox_ranges):
            if area := compute_area_in_cell(vertices, *target):
                overlaps_by_target[target].append((area, v))
    for target, overlaps in overlaps_by_target.items():
        covered_area = sum(area for area, _ in overlaps)
        total = sum(area * v for area, v in overlaps)
        yield target, len(overlaps), (
            total / abs(m.determinant),
            total / covered_area,
            covered_area,
        )


ROTATION_ANGLE = math.radians(33)
AFFINE_MAPS = {
    "same": AffineMap(1, 0, 0, 0, 1, 0),
    "mirrored far away": AffineMap(0, -1, -(10**12), -1, 0, "7/2"),
    "touching at corners": AffineMap(1, 1, 0, -1, 1, 0),
    "turned": AffineMap(
        math.cos(ROTATION_ANGLE),
        -math.sin(ROTATION_ANGLE),
        0.1,
        math.sin(ROTATION_ANGLE),
        math.cos(ROTATION_ANGLE),
        -3.3,
    ),
    "enlarged": AffineMap.parse("4.5,1/3,0,-2,3,1"),
    "shrunk": AffineMap(0.001, 0.0004, -0.01, 0, 0.02, 0.9),
    "sheared to slivers": AffineMap(1, 0, "1e-9", 5, "1/7", 0),
}


@pytest.mark.parametrize("mapping", AFFINE_MAPS.values(), ids=AFFINE_MAPS)
def test_regridding_matches_exact_clipping_and_conserves_totals(spark, mapping):
    grids = {
        "a": make_random_surface(11, 17, 0.8, 4),
        None: make_random_surface(2, 3, 1, 5),
    }
    result = rows(
        regrid(make_raster_rows_df(spark, grids), mapping, pairs_per_tile=150)
    )
    actual = {
        (name, (i, j), n_pixels): aggregates
        for name, i, j, n_pixels, *aggregates in result
    }
    expected = {
        (name, target, n_pixels): pytest.approx(
            list(map(float, aggregates)), rel=1e-6, abs=1e-9
        )
        for name, (*_, values) in grids.items()
        for target, n_pixels, aggregates in regrid_by_exact_clipping(values, mapping)
    }
    assert len(result) == len(actual) and actual == expected
    for name, (*_, values) in grids.items():
        total = sum(
            aggregates[0] for key, aggregates in actual.items() if key[0] == name
        )
        assert total == pytest.approx(sum(values.values()), rel=1e-11)
    assert mapping.inverse().inverse() == mapping


def regrid_by_inverse_mapping(values, m):
    inverse, candidates = m.inverse(), set()
    for i, j in values:
        y, x = round(m.yy * i + m.yx * j + m.y0), round(m.xy * i + m.xx * j + m.x0)
        candidates |= set(product(range(y - 7, y + 8), range(x - 7, x + 8)))
    for target in candidates:
        a, b = (coord - Fraction(1, 2) for coord in target)
        y, x = (
            inverse.yy * a + inverse.yx * b + inverse.y0,
            inverse.xy * a + inverse.xx * b + inverse.x0,
        )
        if (source_cell := (math.floor(y) + 1, math.floor(x) + 1)) in values:
            neighbors = product(
                *((n := math.floor(coord + 0.5), n + 1) for coord in (y, x))
            )
            valid_neighbors = [(i, j) for i, j in neighbors if (i, j) in values]
            weights = [
                (1 - abs(i - 0.5 - y)) * (1 - abs(j - 0.5 - x))
                for i, j in valid_neighbors
            ]
            yield *target, values[source_cell], np.average(
                [values[cell] for cell in valid_neighbors], weights=weights
            )


@pytest.mark.parametrize("mapping", AFFINE_MAPS.values(), ids=AFFINE_MAPS)
def test_resampling_matches_inverse_mapping_of_cell_centers(spark, mapping):
    grids = {
        "a": make_random_surface(11, 17, 0.8, 4),
        None: make_random_surface(2, 3, 1, 5),
    }
    expected = {
        (name, *row[:-1]): row[-1]
        for name, (*_, values) in grids.items()
        for row in regrid_by_inverse_mapping(values, mapping)
    }
    resampled = resample(make_raster_rows_df(spark, grids), mapping, tile_side=8)
    result = rows(resampled)
    assert len(result) == len(expected)
    assert {row[:-1]: row[-1] for row in result} == pytest.approx(expected, abs=1e-9)
    assert not re.search("Python|Arrow|Join", get_physical_plan(resampled))


@pytest.mark.parametrize(
    "text",
    ["1,2,0,2,4,0", "0.1,0.3,5,0.2,0.6,5", "0,0,0,0,0,0", "nan,0,0,0,1,0", "1,0,0,1"],
)
def test_rejects_singular_or_malformed_affine_maps(text):
    with pytest.raises(ValueError):
        AffineMap.parse(text)
