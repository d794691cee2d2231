"""Test storage layouts: data skipping with the Hilbert index and shuffle-free joins of bucketed layers."""

import random
import re
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridloom import cli
from gridloom.functions.hilbert import MAX_COORDINATE, hilbert_key, key_ranges
from gridloom.operators import box_lookup
from gridloom.operators.layout import clip
from gridloom.sources import spatial_index
from gridloom.sources.layers import (
    aggregate_layers,
    join_layers,
    read_layer,
    write_layer,
)
from gridloom.sources.spatial_index import read_boxes, with_hilbert_key, write_indexed
from gridloom.sources.tables import read_table
from gridloom.sources.versioned import VersionedTable
from tests.helpers import (
    make_cells_df,
    sort_rows,
    get_physical_plan,
    random_cells,
    rows,
)

GRID_SIZE = 512
BBOX_SCHEMA = "zone_id INT, grid_id BIGINT, min_i BIGINT, max_i BIGINT, min_j BIGINT, max_j BIGINT"


def in_box(box):
    return product(*(range(first, last + 1) for first, last in box))


def count_scanned_rows(df):
    """Run the query and return the number of rows output by its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def full_grids(spark):
    coordinate_exprs = [
        f"id div {GRID_SIZE} % {GRID_SIZE} + 1 AS i",
        f"id % {GRID_SIZE} + 1 AS j",
    ]
    return spark.range(2 * GRID_SIZE**2).selectExpr(
        f"id div {GRID_SIZE**2} AS grid_id", *coordinate_exprs, "id AS v"
    )


@pytest.fixture(scope="module")
def index(full_grids, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index") / "cells")
    write_indexed(full_grids, index_dir, row_group_cells=1024)
    spatial_index.write_directory(full_grids.sparkSession, index_dir)
    return index_dir


def test_hilbert_curve_fills_square_in_unit_steps():
    curve = sorted((hilbert_key(i, j), i, j) for i, j in in_box([(1, 64)] * 2))
    assert [key for key, _, _ in curve] == list(range(64 * 64))
    assert {abs(a[1] - b[1]) + abs(a[2] - b[2]) for a, b in pairwise(curve)} == {1}


def test_spark_hilbert_keys_match_python(spark):
    rng = random.Random(1)
    coordinates = [
        -(2**63),
        0,
        1,
        MAX_COORDINATE,
        2**63 - 1,
        *(rng.getrandbits(n) for n in range(32)),
    ]
    cells_df = spark.createDataFrame(
        list(product(coordinates, repeat=2)), "i BIGINT, j BIGINT"
    )
    assert all(
        key == hilbert_key(i, j) >= 0 for i, j, key in rows(with_hilbert_key(cells_df))
    )


@pytest.mark.parametrize("max_ranges", [1, 3, 1000])
def test_key_ranges_cover_boxes_and_are_exact_given_enough_ranges(max_ranges):
    rng = random.Random(max_ranges)
    for n_boxes in [1] * 20 + [3] * 5:
        boxes = [
            [sorted(rng.choices(range(-2, 40), k=2)) for _ in "ij"]
            for _ in range(n_boxes)
        ]
        ranges = key_ranges(boxes, max_ranges)
        covered_keys = {key for first, last in ranges for key in range(first, last + 1)}
        expected_keys = {hilbert_key(i, j) for box in boxes for i, j in in_box(box)}
        assert len(ranges) <= max_ranges and expected_keys <= covered_keys
        assert max_ranges < 1000 or expected_keys == covered_keys


@pytest.mark.parametrize(
    "box", [((1, GRID_SIZE), (70, 77)), ((70, 77), (1, GRID_SIZE)), ((240, 280),) * 2]
)
def test_read_boxes_matches_clip_and_skips_row_groups_on_both_axes(
    spark, full_grids, index, box
):
    result_df = read_boxes(spark, index, box)
    assert rows(result_df) == rows(clip(full_grids, *box))
    assert count_scanned_rows(result_df) < 2 * GRID_SIZE**2 / 6
    assert count_scanned_rows(result_df.filter("grid_id = 1")) < GRID_SIZE**2 / 6


def test_read_boxes_handles_multiple_boxes_and_cells_outside_hilbert_range(
    spark, tmp_path
):
    positions = [(-5, 3), (0, 0), (1, 1), (2, 2), (2**40, 2), (2**41, 2), (None, 1)]
    cells_df = spark.createDataFrame(positions, "i BIGINT, j BIGINT")
    write_indexed(cells_df, index_dir := str(tmp_path / "cells"), by=())
    boxes = [
        ((-9, 0), (1, 9)),
        ((2, 2**40), (2, 2)),
        ((2, 3), (1, 5)),
        ((9, 1), (1, 9)),
    ]
    assert rows(read_boxes(spark, index_dir, *boxes)) == sort_rows(
        [(-5, 3), (2, 2), (2**40, 2)]
    )
    assert rows(read_boxes(spark, index_dir)) == []


def test_cli_builds_index_and_extracts_zones(spark, awkward_dir, tmp_path):
    cli.main(
        ["index", "--input", awkward_dir, "--output", index_dir := f"{tmp_path}/cells"]
    )
    cells_df = read_table(spark, awkward_dir, "stored_cells")
    box = ((-9, 4), (2, 300))
    assert rows(read_boxes(spark, index_dir, box)) == rows(clip(cells_df, *box))

    cli.main(
        [
            "extract-zones",
            "--input",
            awkward_dir,
            "--index",
            index_dir,
            "--output",
            f"{index_dir}2",
        ]
    )
    joined_df = read_table(spark, awkward_dir, "grid_zones").join(cells_df, "grid_id")
    expected_df = joined_df.filter(
        "i BETWEEN min_i AND max_i AND j BETWEEN min_j AND max_j"
    )
    extracts_df = VersionedTable(spark, f"{index_dir}2/extracts").read()
    assert rows(extracts_df) == rows(expected_df, "zone_id", *cells_df.columns)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("max_listed", [2, 4096])
def test_box_lookup_matches_brute_force(spark, tmp_path, monkeypatch, max_listed):
    monkeypatch.setattr(box_lookup, "MAX_LISTED_SQUARES", max_listed)
    rng = random.Random(max_listed)
    coordinates = [
        None,
        -(2**63),
        0,
        5000,
        MAX_COORDINATE,
        2**40,
        2**63 - 1,
        *range(1, 300, 7),
    ]
    cells = [
        (rng.choice([None, 1, 2]), *rng.choices(coordinates, k=2)) for _ in range(900)
    ]
    boxes = [
        (n, rng.choice([None, 2, 3]), *rng.choices(coordinates, k=4)) for n in range(99)
    ]
    index_dir = str(tmp_path / "cells")
    write_indexed(
        spark.createDataFrame(cells, "grid_id BIGINT, i BIGINT, j BIGINT"), index_dir
    )
    spatial_index.write_directory(spark, index_dir)
    result_df = box_lookup.query_cells_in_boxes(
        spark.createDataFrame(boxes, BBOX_SCHEMA), index_dir, max_ranges=3
    )
    assert rows(result_df) == sort_rows(
        (zone_id, grid_id, i, j)
        for (zone_id, box_grid_id, *bounds), (grid_id, i, j) in product(boxes, cells)
        if box_grid_id == grid_id and None not in (*bounds, i, j)
        if bounds[0] <= i <= bounds[1] and bounds[2] <= j <= bounds[3]
    )


def test_box_lookup_reads_only_nearby_row_groups(spark, index, monkeypatch):
    scans = []
    original_read_ranges = spatial_index.read_ranges

    def read_ranges_spy(*args):
        scans.append(original_read_ranges(*args))
        return scans[-1]

    monkeypatch.setattr(spatial_index, "read_ranges", read_ranges_spy)
    boxes_df = spark.createDataFrame(
        [(1, 1, 70, 77, 1, 2**40), (2, 1, 400, 409, 30, 39)], BBOX_SCHEMA
    )
    assert (
        box_lookup.query_cells_in_boxes(boxes_df, index).count() == 8 * GRID_SIZE + 100
    )
    assert count_scanned_rows(*scans) < 2 * GRID_SIZE**2 / 6


def test_layers_join_without_shuffle_after_catalog_tables_are_dropped(spark, tmp_path):
    cells_by_layer = {}
    for seed, name in enumerate("abc"):
        grids = {
            "busy": random_cells(40, 40, 0.6, seed),
            None: random_cells(5, 5, 0.6, seed),
        }
        cells_by_layer[name] = {
            (grid, *cell) for grid, grid_cells in grids.items() for cell in grid_cells
        }
        layer_df = make_cells_df(
            spark, {grid: (40, 40, grid_cells) for grid, grid_cells in grids.items()}
        )
        write_layer(
            layer_df.selectExpr("grid_id", "i", "j", f"v AS {name}"),
            f"{tmp_path}/{name}",
            5,
        )
    for table in spark.catalog.listTables(pattern="gridloom_layer_*"):
        spark.sql(f"DROP TABLE {table.name}")
    bucket_sizes = [
        pq.read_metadata(path).num_rows for path in (tmp_path / "a").glob("*.parquet")
    ]
    assert len(bucket_sizes) == 5 and max(bucket_sizes) < 1.5 * min(bucket_sizes)

    a, b, c = cells_by_layer.values()
    join_cases = [
        ("left", "abc", a),
        ("inner", "abc", a & b & c),
        ("full", "ab", a | b),
    ]
    for how, names, expected_cells in join_cases:
        joined_df = join_layers(
            *(read_layer(spark, f"{tmp_path}/{name}") for name in names), how=how
        )
        expected = (
            (*cell, *(1 if cell in cells_by_layer[n] else None for n in names))
            for cell in expected_cells
        )
        assert rows(joined_df) == sort_rows(expected)
        assert not re.search("Exchange|Broadcast", get_physical_plan(joined_df))


@pytest.mark.parametrize("n_buckets", [(5, 5, 5), (5, 3, 5)])
def test_aggregate_layers_shuffles_only_when_bucket_counts_differ(
    spark, tmp_path, n_buckets
):
    layers, expected = {}, {}
    for seed, (name, n) in enumerate(zip("abc", n_buckets)):
        grids = {
            grid: (20, 20, random_cells(20, 20, 0.5, seed)) for grid in ("busy", None)
        }
        cells_df = make_cells_df(spark, grids).drop("height", "width")
        write_layer(cells_df, f"{tmp_path}/{name}", n)
        layers[name] = read_layer(spark, f"{tmp_path}/{name}")
        for cell in rows(cells_df.drop("v")):
            expected.setdefault(cell, []).append(name)
    result_df = aggregate_layers(
        layers, F.sort_array(F.collect_list("layer")).alias("names")
    )
    assert rows(result_df) == sort_rows(
        (*cell, names) for cell, names in expected.items()
    )
    assert ("Exchange" in get_physical_plan(result_df)) == (len(set(n_buckets)) > 1)
