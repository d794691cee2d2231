"""Tests for polygon rasterization."""

import random
import re
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest

from gridloom import cli
from gridloom.operators.blocks import unpack_blocks
from gridloom.operators.outlines import trace_outlines
from gridloom.operators.polygons import (
    burn_polygons,
    compute_covered_spans,
    outlines_to_rings,
    polygon_statistics,
)
from gridloom.plans.inputs import load_observed_blocks
from gridloom.plans.regions import region_enclosed_cells
from gridloom.plans.sql_parts import SEEN_CTE, STORED_CTE
from gridloom.sources.tables import JOB_SCHEMAS
from gridloom.sources.versioned import VersionedTable
from tests import brute_force, made_up
from tests.helpers import (
    make_cells_df,
    sort_rows,
    get_physical_plan,
    make_polygons_df,
    rows,
    query_grids,
)


def polygon_covers_cell(rings, i, j):
    y = i - Fraction(1, 2)
    x = j - Fraction(1, 2)
    inside_ring = []
    for ring in rings:
        vertices = [(Fraction(a) - y, Fraction(b) - x) for a, b in ring]
        crossings = 0
        for (y0, x0), (y1, x1) in zip(vertices, vertices[1:] + vertices[:1]):
            if x0 * y1 == x1 * y0 and y0 * y1 <= 0 and x0 * x1 <= 0:
                return True
            crossings += (y0 > 0) != (y1 > 0) and (x0 * y1 - x1 * y0) / (y1 - y0) > 0
        inside_ring.append(crossings % 2)
    return inside_ring[0] and not any(inside_ring[1:])


def rasterize_by_cell_center(polygons, height, width):
    polygon_ids_by_cell = defaultdict(list)
    for grid_id, polygon_id, rings in polygons:
        for i in range(1, height + 1):
            for j in range(1, width + 1):
                if polygon_covers_cell(rings, i, j):
                    polygon_ids_by_cell[grid_id, i, j].append(polygon_id)
    return sort_rows(
        (*cell, max(ids), len(ids)) for cell, ids in polygon_ids_by_cell.items()
    )


@pytest.mark.parametrize("tile_side", [3, 64])
def test_self_intersecting_and_overlapping_polygons_match_brute_force(spark, tile_side):
    rng = random.Random(tile_side)

    def make_random_ring():
        # Place many vertices on cell centers so that edges pass exactly through the centers.
        scale = rng.choice([2, 2, 2, 8, 125])
        coordinates = (
            Decimal(rng.randrange(-3 * scale, 16 * scale)) / scale for _ in range(18)
        )
        return list(zip(coordinates, coordinates))[: rng.randint(1, 9)]

    polygons = [
        (
            rng.choice([None, *"abcdefg"]),
            n,
            [make_random_ring() for _ in range(1 + n % 3)],
        )
        for n in range(60)
    ]
    polygons.append((polygons[5][0], 99, polygons[5][2]))
    rasterized_df = burn_polygons(
        make_polygons_df(spark, polygons, 11, 13), tile_side=tile_side
    )
    assert rows(rasterized_df) == rasterize_by_cell_center(polygons, 11, 13)
    assert not re.search("Python|Arrow|Join", get_physical_plan(rasterized_df))


def test_supports_vertices_across_full_int64_range(spark):
    max_long = 2**63 - 1
    triangles = [
        [(-max_long, -max_long), (max_long, max_long), (max_long, -max_long)],
        [(-max_long, 3 - max_long), (max_long - 2, max_long), (-max_long, max_long)],
        [(2, -max_long), (5, max_long), (max_long, 0)],
        [(max_long, max_long), (max_long - 5, 7), (9, max_long)],
    ]
    polygons = [(str(n), n, [triangle]) for n, triangle in enumerate(triangles)]
    rasterized_df = burn_polygons(
        make_polygons_df(spark, polygons, 6, 7, "BIGINT"), subdivisions=1000
    )
    assert rows(rasterized_df) == rasterize_by_cell_center(polygons, 6, 7)


def test_outline_rasterization_round_trips_with_holes_and_islands(spark, data_dir):
    blocks_df = load_observed_blocks(spark, data_dir)
    rings_df = outlines_to_rings(trace_outlines(blocks_df)).selectExpr(
        "*", "0 AS polygon_id"
    )
    key_cols = ["grid_id", "i", "j"]
    assert rows(burn_polygons(rings_df, subdivisions=2), *key_cols) == rows(
        unpack_blocks(blocks_df), *key_cols
    )


def test_enclosed_cell_statistics_match_brute_force(spark, data_dir):
    stored_grids = query_grids(data_dir, f"WITH {STORED_CTE} SELECT * FROM stored")
    expected = []
    for grid_id, (*_, observed_cells) in query_grids(
        data_dir, f"WITH {SEEN_CTE} SELECT *, 1 FROM seen"
    ).items():
        values = stored_grids[grid_id][2] if grid_id in stored_grids else {}
        for *start, is_hole, _, vertices in brute_force.outlines(observed_cells):
            enclosed_cells, max_j = set(), max(j for _, j in vertices)
            for (start_i, edge_j), (end_i, _) in zip(
                vertices, [*vertices[1:], vertices[0]]
            ):
                right_of_edge = range(
                    min(start_i, end_i) + 1, max(start_i, end_i) + 1
                ), range(edge_j + 1, max_j + 1)
                enclosed_cells ^= set(product(*right_of_edge))
            enclosed_values = [
                values[cell] for cell in enclosed_cells if cell in values
            ]
            stats = (
                len(enclosed_values),
                sum(enclosed_values),
                min(enclosed_values, default=None),
                max(enclosed_values, default=None),
            )
            expected += (
                [] if is_hole else [(grid_id, *start, len(enclosed_cells), *stats)]
            )
    assert rows(region_enclosed_cells(spark, data_dir)) == sort_rows(expected)


@pytest.mark.usefixtures("no_broadcast")
def test_statistics_for_overlapping_and_out_of_bounds_polygons(spark):
    triangle = [(0, 0), (0, 4), (4, 0)]
    out_of_bounds = [(-9, 0), (-9, 4), (-1, 0)]
    polygons = [
        (None, 1, [triangle]),
        (None, 2, [triangle]),
        (None, 3, [out_of_bounds]),
    ]
    cells_df = make_cells_df(spark, {None: (4, 4, {(1, 4): 5, (2, 1): -2, (4, 4): 9})})
    stats_df = polygon_statistics(
        make_polygons_df(spark, polygons, 4, 4, "INT"), cells_df, tile_side=3
    )
    expected_overlapping = [(None, n, 10, 2, 3, -2, 5) for n in (1, 2)]
    assert rows(stats_df) == [*expected_overlapping, (None, 3, 0, 0, 0, None, None)]


def test_spans_scale_with_perimeter_and_tolerate_malformed_rings(spark):
    wide_ring = [
        (0.0, 0.0),
        (None, 4.0),
        (0.0, 2e9),
        None,
        (2.0, 2e9),
        (float("nan"), 0.0),
        (2.0, 0.0),
    ]
    polygons = [("a", 1, [wide_ring, None, []]), ("a", 2, None), ("a", 3, [])]
    spans_df = compute_covered_spans(
        make_polygons_df(spark, polygons, 5, 2**31 - 1, "DOUBLE")
    )
    assert rows(spans_df) == [("a", 1, i, 1, 2 * 10**9) for i in (1, 2)]


def test_cli_publishes_rasterized_map(spark, tmp_path):
    made_up.write_tables(tmp_path, {"grids": made_up.GRIDS})
    exterior, hole = (
        [(a, a), (a, b), (b, b), (b, a)] for a, b in [(0.0, 3.0), (1.1, 1.9)]
    )
    polygons = [(7, 3, [exterior, hole]), (8, 77, [exterior])]
    polygons_df = spark.createDataFrame(polygons, JOB_SCHEMAS["polygons"])
    polygons_df.write.parquet(f"{tmp_path}/polygons.parquet")
    cli.main(["burn-polygons", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert rows(VersionedTable(spark, f"{tmp_path}/out/map").read()) == [
        (3, i, j, 7, 1) for i in (1, 2, 3) for j in (1, 2, 3) if (i, j) != (2, 2)
    ]
