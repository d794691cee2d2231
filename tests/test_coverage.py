"""Test polygon coverage fractions against a reference that clips each polygon to each cell."""

import random
import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import product
from math import cos, pi, sin

import pytest

from gridloom import cli
from gridloom.operators.coverage import (
    apportion,
    compute_coverage_fractions,
    compute_coverage_spans,
    weighted_zonal_statistics,
)
from gridloom.sources.tables import JOB_SCHEMAS
from gridloom.sources.versioned import VersionedTable
from tests import made_up
from tests.helpers import (
    make_cells_df,
    get_physical_plan,
    make_polygons_df,
    random_cells,
    rows,
)


def compute_area_in_cell(ring, i, j):
    vertices = [(Fraction(y), Fraction(x)) for y, x in ring]
    for axis, boundary, sign in [(0, i - 1, 1), (0, i, -1), (1, j - 1, 1), (1, j, -1)]:
        clipped = []
        for p, q in zip(vertices, vertices[1:] + vertices[:1]):
            a, b = (sign * (point[axis] - boundary) for point in (p, q))
            if a >= 0:
                clipped.append(p)
            if a * b < 0:
                clipped.append(tuple(u + (w - u) * a / (a - b) for u, w in zip(p, q)))
        vertices = clipped
    edges = zip(vertices, vertices[1:] + vertices[:1])
    return Fraction(abs(sum(p[0] * q[1] - p[1] * q[0] for p, q in edges)), 2)


def compute_coverage_by_clipping(polygons, height, width):
    fractions = {}
    for grid_id, polygon_id, (exterior, *holes) in polygons:
        for cell in product(range(1, height + 1), range(1, width + 1)):
            if fraction := compute_area_in_cell(exterior, *cell) - sum(
                compute_area_in_cell(h, *cell) for h in holes
            ):
                fractions[grid_id, polygon_id, *cell] = float(fraction)
    return fractions


def collect_last_column_by_key(df):
    records = rows(df)
    assert len({row[:-1] for row in records}) == len(records)
    return {row[:-1]: row[-1] for row in records}


def stars(seed, count):
    """Generate star-shaped polygons with a hole and random winding that overhang an 11 x 13 grid."""
    rng = random.Random(seed)

    def make_ring(y, x, radius_range, subdivisions):
        polar_coords = [(2 * pi * k / 8, rng.uniform(*radius_range)) for k in range(8)]
        points = [(y + r * sin(angle), x + r * cos(angle)) for angle, r in polar_coords]
        snapped = [
            tuple(
                Decimal(round(coord * subdivisions)) / subdivisions for coord in point
            )
            for point in points
        ]
        return snapped[:: rng.choice([1, -1])]

    centers = [(rng.randint(-1, 13), rng.randint(-1, 14)) for _ in range(count)]
    # Coarse snapping places vertices and entire edges on cell boundaries.
    return [
        (
            rng.choice([None, "a"]),
            n,
            [make_ring(*center, (3, 7), 5 ** (n % 4)), make_ring(*center, (1, 1.4), 8)],
        )
        for n, center in enumerate(centers)
    ]


@pytest.mark.parametrize("tile_side", [3, 64])
def test_coverage_fractions_match_clipping_without_python_udfs_or_joins(
    spark, tile_side
):
    polygons = stars(tile_side, 24)
    fractions_df = compute_coverage_fractions(
        make_polygons_df(spark, polygons, 11, 13), tile_side=tile_side
    )
    assert collect_last_column_by_key(fractions_df) == pytest.approx(
        compute_coverage_by_clipping(polygons, 11, 13), abs=1e-13
    )
    assert not re.search("Python|Arrow|Join", get_physical_plan(fractions_df))
    assert get_physical_plan(fractions_df).count("Exchange") == 1


def test_coverage_fractions_handle_slivers_and_extreme_int64_vertices(spark):
    int64_max = 2**63 - 1
    triangles = [
        [(-int64_max, -int64_max), (int64_max, int64_max), (int64_max, -int64_max)],
        [
            (-int64_max, 3 - int64_max),
            (int64_max - 2, int64_max),
            (-int64_max, int64_max),
        ],
        [(int64_max, int64_max), (int64_max - 5, 7), (9, int64_max)],
        [(2, 0), (2, 10**7), (3, 10**7)],
    ]
    polygons = [("a", n, [triangle]) for n, triangle in enumerate(triangles)]
    fractions_df = compute_coverage_fractions(
        make_polygons_df(spark, polygons, 6, 7, "BIGINT"), subdivisions=1
    )
    assert collect_last_column_by_key(fractions_df) == pytest.approx(
        compute_coverage_by_clipping(polygons, 6, 7), rel=1e-12, abs=0
    )


def test_spans_scale_with_perimeter_and_tolerate_degenerate_rings(spark):
    wide_ring = [
        (0.5, 0.5),
        (None, 4.0),
        (0.5, 3e9),
        None,
        (2.0, 3e9),
        (float("nan"), 0.0),
        (2.0, 0.5),
    ]
    collinear_ring = [(0.0, 0.0), (3.0, 7.0), (1.5, 3.5)]
    polygons = [
        ("a", 1, [wide_ring, None, []]),
        ("a", 2, None),
        ("a", 3, []),
        ("a", 4, [collinear_ring]),
    ]
    spans_df = compute_coverage_spans(
        make_polygons_df(spark, polygons, 5, 2**31 - 1, "DOUBLE")
    )
    expected = [
        (1, 1, 1, 0.25),
        (1, 2, 2**31 - 1, 0.5),
        (2, 1, 1, 0.5),
        (2, 2, 2**31 - 1, 1.0),
    ]
    assert rows(spans_df) == [("a", 1, *span) for span in expected]


@pytest.mark.usefixtures("no_broadcast")
def test_zonal_sums_of_polygons_tiling_a_grid_add_up_to_grid_total(spark):
    values = {(i, j): i * j - 20 for i, j in random_cells(11, 13, 0.6, seed=1)}
    corners = [(0.0, 0.0), (0.0, 13.0), (11.0, 13.0), (11.0, 0.0)]
    triangle_fan = [
        (None, n, [[corners[n - 1], corners[n], (4.25, 6.625)]]) for n in range(4)
    ]
    outside_polygon = (None, 4, [[(-9.0, 0.0), (-9.0, 4.0), (-1.0, 0.0)]])
    polygons_df = make_polygons_df(
        spark, [*triangle_fan, outside_polygon], 11, 13, "DOUBLE"
    )
    cells_df = make_cells_df(spark, {None: (11, 13, values | {(12, 1): None})})
    *inside_stats, outside_stats = rows(
        weighted_zonal_statistics(polygons_df, cells_df, tile_side=4)
    )
    assert outside_stats == (None, 4, 0, 0, 0, None)
    assert sum(row[4] for row in inside_stats) == pytest.approx(sum(values.values()))
    for polygon, row in zip(triangle_fan, inside_stats, strict=True):
        fractions = {
            key[2:]: fraction
            for key, fraction in compute_coverage_by_clipping([polygon], 11, 13).items()
        }
        occupied_area = sum(fractions.get(cell, 0) for cell in values)
        weighted_sum = sum(fractions.get(cell, 0) * v for cell, v in values.items())
        assert row[2:] == pytest.approx(
            (
                sum(fractions.values()),
                occupied_area,
                weighted_sum,
                weighted_sum / occupied_area,
            )
        )


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_apportion_weights_by_area_and_preserves_total(spark, settings, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    polygons = stars(seed=5, count=12)
    fractions = compute_coverage_by_clipping(polygons[1:], 11, 13)
    areas = Counter()
    amounts = Counter()
    counts = Counter()
    for (_, polygon_id, _, _), fraction in fractions.items():
        areas[polygon_id] += fraction
    for (grid_id, polygon_id, i, j), fraction in fractions.items():
        amounts[grid_id, i, j] += polygon_id * fraction / areas[polygon_id]
        counts[grid_id, i, j] += 1
    polygons_df = make_polygons_df(spark, polygons, 11, 13).selectExpr(
        "*", "nullif(polygon_id, 0) amount"
    )
    apportioned_df = apportion(polygons_df, tile_side=4).select(
        "grid_id", "i", "j", "n_polygons", "amount"
    )
    actual = collect_last_column_by_key(apportioned_df)
    assert actual == pytest.approx(
        {(*cell, counts[cell]): amounts[cell] for cell in counts}
    )
    assert sum(actual.values()) == pytest.approx(sum(areas))


def test_cli_publishes_apportioned_amounts(spark, tmp_path):
    made_up.write_tables(tmp_path, {"grids": made_up.GRIDS})
    triangle = [(0.0, 0.0), (0.0, 2.0), (2.0, 0.0)]
    districts = [(7, 3, [triangle], 100.0), (8, 77, [triangle], 5.0)]
    districts_df = spark.createDataFrame(districts, JOB_SCHEMAS["districts"])
    districts_df.write.parquet(f"{tmp_path}/districts.parquet")
    cli.main(["apportion", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])
    published_df = VersionedTable(spark, f"{tmp_path}/out/amounts").read()
    assert rows(published_df) == [
        (3, 1, 1, 50.0, 1),
        (3, 1, 2, 25.0, 1),
        (3, 2, 1, 25.0, 1),
    ]
