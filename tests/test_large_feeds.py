"""Test that partition sizes stay bounded for large or skewed feeds of readings."""

import pytest
from pyspark.sql import functions as F

from gridloom.operators.catalog import deduplicate_valid_readings


def create_readings_df(spark, n_rows, i_expr, j_expr):
    """Create readings for grid 1, with positions given as SQL expressions over `id`."""
    position_exprs = f"bigint({i_expr}) AS i", f"bigint({j_expr}) AS j"
    return spark.range(n_rows).selectExpr(
        "id AS reading_id", "1L AS grid_id", *position_exprs, "1 AS v"
    )


def create_single_grid_df(spark, height, width):
    return spark.range(1, 2).selectExpr(
        "id AS grid_id", f"{height} AS height", f"{width} AS width"
    )


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_large_feed_scales_beyond_configured_shuffle_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    readings_df = create_readings_df(
        spark, 8_000_000, "id div 1000 + 1", "id % 1000 + 1"
    )
    sizes = get_partition_sizes(
        deduplicate_valid_readings(
            readings_df, create_single_grid_df(spark, 8000, 1000)
        )
    )
    assert sum(sizes) == 8_000_000
    assert max(sizes) < 800_000


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_readings_in_same_strip_share_a_partition(spark, settings, broadcast_threshold):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    readings_df = create_readings_df(
        spark, 20_000, "pmod(hash(id, 1), 200) + 1", "pmod(hash(id, 2), 200) + 1"
    )
    valid_df = deduplicate_valid_readings(
        readings_df.union(readings_df), create_single_grid_df(spark, 200, 200), "v"
    )
    assert valid_df.columns == [
        "grid_id",
        "reading_id",
        "i",
        "j",
        "v",
        "height",
        "width",
    ]
    strips_df = valid_df.selectExpr(
        "i", "(j - 1) div 16 AS strip", "spark_partition_id() AS task"
    )
    counts = (
        strips_df.groupBy("i", "strip")
        .agg(F.count("*"), F.count_distinct("task"))
        .collect()
    )
    assert sum(n_readings for *_, n_readings, _ in counts) == 20_000
    assert {n_partitions for *_, n_partitions in counts} == {1}


def test_skewed_cell_is_split_across_partitions_and_deduplicated(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    readings_df = create_readings_df(
        spark, 1_500_000, "if(id % 100 = 0, id div 100 + 1, 5)", "5"
    )
    duplicates_df = readings_df.filter("reading_id % 7 = 0")
    sizes = get_partition_sizes(
        deduplicate_valid_readings(
            readings_df.union(duplicates_df), create_single_grid_df(spark, 15_000, 9)
        )
    )
    assert sum(sizes) == 1_500_000
    assert max(sizes) < 1_000_000
