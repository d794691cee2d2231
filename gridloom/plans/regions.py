"""Queries on connected regions of cells (connected components) of any size or shape."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.coordinates import CELL_KEY, EXTENT_COLUMNS
from gridloom.operators import regions
from gridloom.operators.blocks import unpack_blocks
from gridloom.operators.holes import find_holes, sieve
from gridloom.operators.outlines import trace_outlines
from gridloom.operators.pieces import REGION_KEY
from gridloom.operators.polygons import outlines_to_rings, polygon_statistics
from gridloom.operators.shape_catalog import build_shape_catalog
from gridloom.plans import inputs


def region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each occupied cell with its region's key and size, for filtering out small regions."""
    labeled_df = unpack_blocks(
        regions.label_regions(inputs.load_observed_blocks(spark, data_dir))
    )
    return labeled_df.selectExpr(*CELL_KEY, *REGION_KEY, "region_size")


def region_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored region: size, total value, perimeter, bounding box and center."""
    return regions.summarize_regions(inputs.stored_cells(spark, data_dir))


def region_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored regions continued, split, merged or vanished, and which are new."""
    stored_df = inputs.load_stored_blocks(spark, data_dir)
    observed_df = inputs.load_observed_blocks(spark, data_dir)
    return regions.track_regions(stored_df, observed_df).drop(*EXTENT_COLUMNS)


def region_grow_from_strong(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored cells with a value >= 300 that are connected to a cell with a value >= 800."""
    cells_df = inputs.stored_cells(spark, data_dir)
    return regions.hysteresis_threshold(cells_df, weak=300, strong=800).drop(
        *EXTENT_COLUMNS
    )


def region_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlines of occupied regions and their holes as text for polygon export."""
    rings_df = trace_outlines(inputs.load_observed_blocks(spark, data_dir)).drop(
        *EXTENT_COLUMNS
    )
    corners_expr = (
        "array_join(transform(corners, corner -> concat(corner.i, ' ', corner.j)), ',')"
    )
    return rings_df.selectExpr("* EXCEPT (corners)", f"{corners_expr} AS corners")


def region_enclosed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored cells inside each observed region's exterior ring, including holes."""
    outlines_df = trace_outlines(inputs.load_observed_blocks(spark, data_dir)).filter(
        "NOT is_hole"
    )
    cells_df = inputs.stored_cells(spark, data_dir)
    stats_df = polygon_statistics(
        outlines_to_rings(outlines_df), cells_df, "ring", subdivisions=2
    )
    return stats_df.selectExpr("grid_id", "ring.*", "* EXCEPT (grid_id, ring)")


def region_shape_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occupied regions of each shape, up to rotation and reflection."""
    return build_shape_catalog(
        regions.label_regions(inputs.load_observed_blocks(spark, data_dir))
    )


def grid_fill_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions in all holes, including holes too large for a 3x3 pass to close."""
    holes_df = unpack_blocks(find_holes(inputs.load_observed_blocks(spark, data_dir)))
    return holes_df.selectExpr(
        *CELL_KEY,
        "region_i AS hole_i",
        "region_j AS hole_j",
        "region_size AS hole_size",
    )


def grid_sieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sieve the occupied cells to a minimum mapping unit of 12 positions per region or hole."""
    return unpack_blocks(
        sieve(inputs.load_observed_blocks(spark, data_dir), min_size=12)
    ).drop(*EXTENT_COLUMNS)
