"""Loaders for the validated inputs shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.coordinates import CELL_KEY
from gridloom.operators.blocks import build_occupancy_blocks
from gridloom.operators.catalog import filter_valid_positions, filter_within_extent
from gridloom.sources.tables import read_table

NUM_BANDS = 4


def tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Load the named input tables without filtering."""
    return [read_table(spark, data_dir, name) for name in table_names]


def readings(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Load the readings at valid positions, including redelivered duplicates."""
    return filter_valid_positions(
        *tables(spark, data_dir, "cell_readings", "grids"), "reading_id", carry
    )


def load_observed_blocks(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Load the valid positions that have at least one sensor reading as a block table."""
    return build_occupancy_blocks(
        *tables(spark, data_dir, "cell_readings", "grids"), carry
    )


def load_stored_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored cells as a block table."""
    return build_occupancy_blocks(*tables(spark, data_dir, "stored_cells", "grids"))


def stored_cells(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Load the stored cells within their grid's extent, casting values to BIGINT."""
    cells, grids = tables(spark, data_dir, "stored_cells", "grids")
    return filter_within_extent(
        cells.selectExpr(*CELL_KEY, "bigint(v) AS v"), grids, carry
    )


def raster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raster rows within their grid's extent, including duplicates."""
    return filter_within_extent(*tables(spark, data_dir, "raster_rows", "grids"), j="1")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ground-truth inspection labels at valid positions, with their grid's `layer`."""
    return filter_valid_positions(
        *tables(spark, data_dir, "cell_labels", "grids"), "label_id", ["layer"]
    )
