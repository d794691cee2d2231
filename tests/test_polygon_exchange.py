"""Test polygonization of classified rasters, and GeoJSON import and export."""

import json
import random
from collections import defaultdict
from itertools import pairwise, product

import pytest

from gridloom import cli
from gridloom.affine import AffineMap
from gridloom.jobs.vectors import export_class_polygons, import_polygons
from gridloom.operators.polygonizing import classify, polygonize
from gridloom.plans import inputs, vectors
from gridloom.plans.sql_parts import STORED_CTE
from gridloom.sources.geojson import IDENTITY_TRANSFORM, read_features, write_features
from gridloom.sources.versioned import VersionedTable
from tests import brute_force, made_up
from tests.helpers import (
    make_cells_df,
    parse_ascii_grid,
    sort_rows,
    get_physical_plan,
    rows,
    query_grids,
    query_rows,
)

RINGED_ISLAND = parse_ascii_grid(
    "#######", "#.....#", "#.###.#", "#.#.#.#", "#.###.#", "#.....#", "#######"
)


def polygonize_by_flood_fill(classes, tile_side):
    """Yield one polygon per connected component of each class within each tile."""
    cell_groups = defaultdict(set)
    for (i, j), class_id in classes.items():
        cell_groups[class_id, (i - 1) // tile_side, (j - 1) // tile_side].add((i, j))
    for (class_id, *_), cells in cell_groups.items():
        for component in brute_force.find_regions(cells).values():
            rings = sorted(
                list(ring[-1]) for ring in brute_force.outlines(set(component))
            )
            yield class_id, *min(component), len(component), rings


def rings_to_tuples(rings):
    return [[(vertex["i"], vertex["j"]) for vertex in ring] for ring in rings]


def box(top, left, bottom, right):
    return [[left, top], [right, top], [right, bottom], [left, bottom], [left, top]]


def feature(coordinates, kind="Polygon", **properties):
    geometry = {"type": kind, "coordinates": coordinates}
    properties = {"grid_id": 3, "polygon_id": 1} | properties
    return json.dumps(
        {"type": "Feature", "geometry": geometry, "properties": properties}
    )


@pytest.mark.parametrize("part_side", [5, 16, 300])
def test_polygonize_matches_flood_fill(spark, part_side):
    choices = random.Random(part_side).choices
    random_classes = {
        cell: choices([1, 2, 3], [7, 2, 1])[0]
        for cell in product(range(1, 24), repeat=2)
    }
    grids = {
        None: (23, 23, random_classes),
        "island": (7, 7, dict.fromkeys(RINGED_ISLAND, 1)),
    }
    polygons_df = polygonize(make_cells_df(spark, grids), ["grid_id", "v"], part_side)
    expected = [
        (grid_id, *row)
        for grid_id in grids
        for row in polygonize_by_flood_fill(grids[grid_id][2], part_side)
    ]
    assert sort_rows(
        (*row[:-1], rings_to_tuples(row[-1])) for row in rows(polygons_df)
    ) == sort_rows(expected)


def test_classify_bins_values_by_breaks(spark):
    cells_df = spark.createDataFrame([(-1,), (0,), (4,), (5,), (None,)], "v INT")
    assert rows(classify(cells_df, [5, 0, 5])) == [
        (-1, 0),
        (0, 1),
        (4, 1),
        (5, 2),
        (None, None),
    ]
    with pytest.raises(ValueError, match="one break"):
        classify(cells_df, [])


def test_grid_class_polygons_matches_flood_fill(spark, data_dir):
    grids = query_grids(data_dir, f"WITH {STORED_CTE} SELECT * FROM stored")
    expected = []
    for grid_id, (_, _, values) in grids.items():
        classes = {
            cell: sum(v >= lower_bound for lower_bound in vectors.CLASS_BREAKS)
            for cell, v in values.items()
        }
        for *attributes, rings in polygonize_by_flood_fill(classes, 256):
            wkt_rings = (
                ",".join(f"{j} {i}" for i, j in ring + ring[:1]) for ring in rings
            )
            expected.append(
                (
                    grid_id,
                    *attributes,
                    len(rings) - 1,
                    f"POLYGON(({'),('.join(wkt_rings)}))",
                )
            )
    assert rows(vectors.grid_class_polygons(spark, data_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    "placement",
    [IDENTITY_TRANSFORM, vectors.GRID_TO_DEGREES, AffineMap(3, 4, 9, 4, -3, 1)],
)
def test_written_features_are_valid_geojson_and_round_trip(spark, tmp_path, placement):
    polygons_df = polygonize(
        make_cells_df(spark, {None: (7, 7, RINGED_ISLAND)}), ["grid_id"]
    )
    write_features(polygons_df, str(output_dir := tmp_path / "features"), placement)
    lines = [
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert len(lines) == 2
    for record in map(json.loads, lines):
        exterior_area, hole_area = (
            sum(p[0] * q[1] - p[1] * q[0] for p, q in pairwise(ring)) / 2
            for ring in record["geometry"]["coordinates"]
        )
        area = float(record["properties"]["area"] * abs(placement.determinant))
        assert (
            exterior_area > 0 > hole_area
            and exterior_area + hole_area == pytest.approx(area)
        )
        assert record["properties"]["grid_id"] is None

    features_df = read_features(spark, str(output_dir), "area BIGINT", placement)
    assert "Python" not in get_physical_plan(
        features_df
    ) and "Exchange" not in get_physical_plan(features_df)
    actual = {
        area: [
            [(round(i, 7), round(j, 7)) for i, j in ring]
            for ring in rings_to_tuples(rings)
        ]
        for area, (rings,) in rows(features_df, "properties.area", "parts")
    }
    assert actual == {
        area: rings_to_tuples(rings)
        for area, rings in rows(polygons_df, "area", "rings")
    }


def test_import_rasterizes_valid_features_and_quarantines_invalid(spark, tmp_path):
    square = box(0, 0, 1, 1)
    valid_lines = [
        *[feature([box(0, 0, 3, 3), box(1, 1, 2, 2)])] * 2,
        "\x1e" + feature([[square], [box(3, 3, 4, 4)]], "MultiPolygon", polygon_id=5),
        feature([[[*point, 99.0] for point in box(4, 0, 5, 1)]], polygon_id=2) + " \r",
        "  ",
    ]
    # These synthetic records are intentionally invalid.
    invalid_lines_by_fault = {
        "not_a_feature": [
            "{",
            "[]",
            "null",
            feature([square])[:-9],
            '{"type": "Polygon"}',
        ],
        "not_a_polygon": [
            feature([1, 2], "Point"),
            '{"type": "Feature", "geometry": null}',
        ],
        "bad_coordinates": [
            *map(feature, [None, [], square, [None], "x"]),
            *(
                feature([[square[0], vertex, *square[1:]]])
                for vertex in ([1], None, [1, "x"], [1e99, 0])
            ),
        ],
        "open_ring": [
            feature([square[:-1]]),
            feature([square, square[::2]]),
            feature([[]]),
        ],
        "no_value": [
            feature([square], polygon_id=None),
            feature([square], polygon_id="seven"),
        ],
        "unknown_grid": [
            feature([square], grid_id=77),
            feature([square], grid_id=None),
        ],
    }
    made_up.write_tables(tmp_path, {"grids": made_up.GRIDS})
    (features_path := tmp_path / "features.geojsonl").write_text(
        "\n".join(sum(invalid_lines_by_fault.values(), valid_lines))
    )
    path_args = ["--input", str(tmp_path), "--output", f"{tmp_path}/out"]
    cli.main(["import-polygons", *path_args, "--features", str(features_path)])

    expected_cells = dict.fromkeys(parse_ascii_grid("###", "#.#", "###"), 1) | {
        (1, 1): 5,
        (4, 4): 5,
        (5, 1): 2,
    }
    tables = (
        VersionedTable(spark, f"{tmp_path}/out/{name}")
        for name in ("map", "quarantine")
    )
    cells_df, quarantine_df = (table.read() for table in tables)
    assert rows(cells_df) == sort_rows(
        (3, *cell, v) for cell, v in expected_cells.items()
    )
    expected_counts = {
        fault: len(lines) for fault, lines in invalid_lines_by_fault.items()
    }
    assert dict(rows(quarantine_df.groupBy("fault").count())) == expected_counts
    assert quarantine_df.filter("line IS NULL AND parts IS NULL").isEmpty()


@pytest.mark.usefixtures("no_broadcast")
def test_export_reports_areas_and_round_trips(spark, awkward_dir, tmp_path):
    stored_df, grids_df = inputs.tables(spark, awkward_dir, "stored_cells", "grids")
    features_path = f"{tmp_path}/features"
    classes_sql = vectors.GRID_POLYGON_EXCHANGE_SQL
    report_df = export_class_polygons(
        stored_df, grids_df, features_path, vectors.CLASS_BREAKS
    )
    expected_areas = query_rows(
        awkward_dir,
        f"SELECT grid_id, class, count(*) FROM ({classes_sql}) GROUP BY ALL",
    )
    assert rows(report_df, "grid_id", "class", "area") == sort_rows(expected_areas)
    imported_df = import_polygons(grids_df, features_path, f"{tmp_path}/out", "class")
    assert rows(imported_df) == sort_rows(query_rows(awkward_dir, classes_sql))
    with pytest.raises(ValueError, match="plain name"):
        import_polygons(grids_df, features_path, f"{tmp_path}/out", "a`b")
