"""Test the physical plan properties that the library's scalability depends on."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from gridloom.operators.catalog import validate_positions, filter_within_extent
from gridloom.operators.joins import fits_broadcast
from gridloom.operators.layout import rasterize
from gridloom.operators.pieces import find_pieces
from gridloom.operators.service_logs import (
    assign_response_periods,
    classify_request_outcomes,
)
from gridloom.operators.support import count_space_time_neighbors
from gridloom.plans import (
    cleaning,
    comparison,
    feeds,
    focal,
    layout,
    neighbors,
    rasters,
    shapes,
    storage,
)
from gridloom.sources.scratch import materialize
from tests.helpers import get_physical_plan


def count_shuffles(plan):
    return len(
        re.findall(
            r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan
        )
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (layout.grid_with_halo, 0),
        (neighbors.grid_expand_neighbors, 0),
        (storage.grid_hilbert_keys, 0),
        (layout.grid_occupancy, 1),
        (layout.grid_pyramid, 1),
        (cleaning.grid_filter, 2),
        (neighbors.grid_attach_state, 2),
        (shapes.grid_pattern_search, 2),
        (focal.focal_statistics, 2),
        (rasters.raster_despike, 2),
        (focal.reading_heatmap, 3),
        (shapes.grid_open_close, 3),
        (feeds.readings_space_time_support, 4),
        (comparison.grid_shift_estimate, 5),
    ],
)
def test_jvm_only_queries_stay_within_shuffle_limit(spark, sample_dir, query, expected):
    plan = get_physical_plan(query(spark, sample_dir))
    assert count_shuffles(plan) <= expected
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_multiple_passes_do_not_add_shuffles(spark, sample_dir):
    assert (
        count_shuffles(
            get_physical_plan(cleaning.grid_filter_passes(spark, sample_dir))
        )
        == 2
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bitwise_expressions_are_not_inlined_into_filters(
    spark, sample_dir, settings, ansi
):
    settings(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.debug.maxToStringFields": "1000"}
    )
    for query in (
        cleaning.grid_filter,
        neighbors.grid_apply_rule,
        neighbors.grid_gap_cells,
    ):
        assert len(get_physical_plan(query(spark, sample_dir))) < 30_000


def test_scans_use_predicate_pushdown_and_pruning(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "LessThanOrEqual(j,21)" in get_physical_plan(
        layout.grid_clip(spark, sample_dir)
    )
    filter_plan = get_physical_plan(cleaning.grid_filter(spark, sample_dir))
    assert "ReadSchema: struct<grid_id:bigint,i:bigint,j:bigint>" in filter_plan
    single_band_plan = get_physical_plan(layout.grid_write(spark, sample_dir))
    assert re.search(r"PartitionFilters: \[.*band#\d+ = 1", single_band_plan)


def test_local_peaks_applies_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(focal.local_peaks(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*10, Partial", plan)


def test_small_file_with_many_rows_is_not_broadcast(spark):
    positions_df = spark.range(3_000_000).selectExpr(
        "id div 1000 AS i", "id % 1000 AS j"
    )
    materialized_df = materialize(positions_df, "positions")
    assert fits_broadcast(materialized_df, max_rows=3_000_000)
    assert not fits_broadcast(materialized_df)


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_grid_stays_balanced_without_catalog_broadcast(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    cells_df = spark.range(100_000).selectExpr(
        "1L grid_id", "id div 10 + 1 i", "id % 10 + 1 j", "1 v"
    )
    grids_df = spark.range(1, 3).selectExpr(
        "id AS grid_id", "10000 AS height", "10 AS width"
    )
    for result_df in (
        filter_within_extent(cells_df, grids_df),
        rasterize(filter_within_extent(cells_df, grids_df)),
    ):
        assert "Broadcast" not in get_physical_plan(result_df)
        sizes = [
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == 100_000
        assert max(sizes) < 20_000


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.usefixtures("no_broadcast")
def test_validation_spreads_skewed_grid_across_partitions(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    i_expr = "array(7L, -1, NULL)[int(id % 3)] AS i"
    readings_df = spark.range(90_000).selectExpr(
        "id", "1L AS grid_id", i_expr, "1 AS j"
    )
    grids_df = spark.range(1, 3).selectExpr(
        "id AS grid_id", "32000 AS height", "1024 AS width"
    )
    validated_df = validate_positions(readings_df, grids_df, "id")
    fault_counts = dict(validated_df.groupBy("fault").count().collect())
    assert fault_counts == {
        None: 30_000,
        "outside_extent": 30_000,
        "null_position": 30_000,
    }
    assert max(get_partition_sizes(validated_df.where("height > 0"))) < 3_000


@pytest.mark.usefixtures("no_broadcast")
def test_request_matching_spreads_skewed_connection_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    logs_df = spark.range(40_000).selectExpr(
        "string(id) AS log_uuid",
        "1L AS conn_id",
        "if(id % 1000 = 999, 'reply', 'request') AS event_name",
        "TIMESTAMP_NTZ '2025-03-01 12:00:00' + id * INTERVAL 1 MILLISECOND AS logged_at",
    )
    outcomes_df = classify_request_outcomes(assign_response_periods(logs_df, 120), 120)
    assert (
        outcomes_df.where("latency_ms = 999 - int(log_uuid) % 1000").count() == 39_960
    )
    assert max(get_partition_sizes(outcomes_df)) < 6_000
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        get_physical_plan(outcomes_df),
    )
    assert len(window_specs) == 2 and all("slot" in spec for spec in window_specs)


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_cell_uses_adaptive_skew_join(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    readings_df = spark.range(100_000).selectExpr(
        "id AS reading_id",
        "1 AS grid_id",
        "9 AS height",
        "9 AS width",
        "5L AS i",
        "if(id = 0, 6L, 5L) AS j",
        "TIMESTAMP_NTZ '2025-03-01 12:30:00' + id * INTERVAL 1 MILLISECOND AS observed_at",
    )
    counts_df = (
        count_space_time_neighbors(readings_df, 300).groupBy("n_support").count()
    )
    assert counts_df.collect() == [(1, 100_000)]
    assert "skew=true" in get_physical_plan(counts_df)


def test_kernels_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'gridloom' not in sys.modules"
    pickled_kernel = cloudpickle.dumps(find_pieces)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_kernel, cwd=tmp_path, check=True
    )
