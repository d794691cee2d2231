"""Spatial joins of box or polygon tables against indexed cells, with scan pruning.

A Hilbert key prefix identifies an aligned square, so the index directory forms a tree with up to
256 children per square. All boxes traverse it together, with one equi-join per level, and descend
only into squares whose cell bounds they intersect. Empty space within a box therefore costs
nothing. The matched leaf squares become the key ranges used to prune the cell scan.

Polygons are rasterized into bitmasks of 8x8 positions, which are also aligned squares. A slanted or
hollow polygon therefore requests only the squares it covers rather than its whole bounding box.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions import bits
from gridloom.functions.coordinates import GRID_KEY
from gridloom.functions.hilbert import Interval, merge_ranges
from gridloom.operators.blocks import BLOCK_COLUMNS, with_block_coordinates
from gridloom.operators.boxes import BOUNDS_MEASURES, merged
from gridloom.operators.joins import join_skewed, partition_salt
from gridloom.operators.polygons import (
    SUBDIVISIONS,
    compute_covered_spans,
    split_spans_by_tile,
)
from gridloom.operators.zones import INTERSECTS_CONDITION
from gridloom.sources import spatial_index
from gridloom.sources.scratch import materialize
from gridloom.sources.spatial_index import KEY, MAX_RANGES, SQUARE_BITS

SIDES = ("min_i", "max_i", "min_j", "max_j")
# Maximum number of squares used to plan key ranges. Above this limit, coarser squares are used.
MAX_LISTED_SQUARES = 4096


def _match_directory_squares(
    boxes: DataFrame, directory: DataFrame, by: Sequence[str], salt: str
) -> DataFrame:
    """Return one row per box and intersecting directory square, with the square as `parent`."""
    n_bits = directory.selectExpr("nvl(max(square), 0) | 1").first()[0].bit_length()
    probes = boxes.selectExpr("*", "0L AS parent")
    for shift in reversed(range(0, n_bits, SQUARE_BITS)):
        squares = (
            directory.groupBy(*by, F.shiftright("square", shift).alias("square"))
            .agg(*merged(BOUNDS_MEASURES))
            .withColumn("parent", F.shiftright("square", SQUARE_BITS))
        )
        intersecting = join_skewed(probes, squares, by, ["parent"], salt).filter(
            INTERSECTS_CONDITION
        )
        probes = materialize(
            intersecting.selectExpr(*boxes.columns, "square AS parent"), "probes"
        )
    return probes


def _compute_key_ranges(probes: DataFrame, max_ranges: int) -> list[Interval]:
    """Return key ranges that cover every square referenced by the probes."""
    for shift in count(0, SQUARE_BITS // 2):
        squares = probes.select(F.shiftright("parent", shift)).distinct()
        if len(collected := squares.take(MAX_LISTED_SQUARES + 1)) <= MAX_LISTED_SQUARES:
            size = 1 << SQUARE_BITS + shift
            return merge_ranges(
                ((n * size, (n + 1) * size - 1) for (n,) in collected), max_ranges
            )


def _grid_pushdown_filter(probes: DataFrame, by: Sequence[str]) -> Column:
    """Build a min/max predicate that can be pushed down and matches every probed grid."""
    condition = F.lit(True)
    for name in by:
        min_value, max_value = probes.select(F.min(name), F.max(name)).first()
        condition &= F.col(name).between(min_value, max_value) | F.col(name).isNull()
    return condition


def _read_candidate_cells(
    probes: DataFrame, index_path: str, by: Sequence[str], max_ranges: int
) -> DataFrame:
    """Read each `cell` in the probed squares with its `parent` square. May include extra cells."""
    cells = spatial_index.read_ranges(
        probes.sparkSession, index_path, _compute_key_ranges(probes, max_ranges)
    )
    return cells.filter(_grid_pushdown_filter(probes, by)).select(
        *by,
        F.shiftright(KEY, SQUARE_BITS).alias("parent"),
        F.struct(*cells.drop(*by, KEY).columns).alias("cell"),
    )


def query_cells_in_boxes(
    boxes: DataFrame,
    index_path: str,
    box_id: str = "zone_id",
    by: Sequence[str] = GRID_KEY,
    max_ranges: int = MAX_RANGES,
) -> DataFrame:
    """Return one row per indexed cell and box that contains it, with the box id.

    The index must have a directory. Each box has a grid key and the inclusive bounds `SIDES`. Boxes
    may overlap and be of any size; those with null or reversed bounds match nothing. Joins are
    salted across all shuffle partitions to handle skew from boxes concentrated in one area.
    `max_ranges` has no effect on the result.
    """
    validate_int("max_ranges", max_ranges, 1)
    spark = boxes.sparkSession
    salt = partition_salt(boxes, box_id)
    boxes = boxes.select(box_id, *by, *SIDES).filter(
        "min_i <= max_i AND min_j <= max_j"
    )
    probes = _match_directory_squares(
        boxes, spatial_index.read_directory(spark, index_path), by, salt
    )
    return (
        join_skewed(
            probes,
            _read_candidate_cells(probes, index_path, by, max_ranges),
            by,
            ["parent"],
            salt,
        )
        .filter("cell.i BETWEEN min_i AND max_i AND cell.j BETWEEN min_j AND max_j")
        .select(box_id, *by, "cell.*")
    )


def _build_polygon_masks(spans: DataFrame, polygon_key: Sequence[str]) -> DataFrame:
    """Build the coverage mask `bits` for each polygon and block, with the block's `parent` square."""
    block_spans = with_block_coordinates(
        split_spans_by_tile(spans, bits.BLOCK_SIDE).withColumnRenamed("first_j", "j")
    )
    span_mask = "shiftleft(shiftleft(1L, int(last_j - j + 1)) - 1, bit)"
    agg_exprs = f"bit_or({span_mask}) AS bits", "min(i) AS i", "min(j) AS j"
    blocks = block_spans.groupBy(*polygon_key, *BLOCK_COLUMNS).agg(
        *map(F.expr, agg_exprs)
    )
    parent = F.shiftright(KEY, SQUARE_BITS).alias("parent")
    return spatial_index.with_hilbert_key(blocks).select(
        *polygon_key, parent, *BLOCK_COLUMNS, "bits"
    )


def query_cells_in_polygons(
    rings: DataFrame,
    index_path: str,
    polygon_id: str = "polygon_id",
    by: Sequence[str] = GRID_KEY,
    subdivisions: int = SUBDIVISIONS,
    max_ranges: int = MAX_RANGES,
) -> DataFrame:
    """Return one row per indexed cell and polygon that covers it, with the polygon id.

    The index must have a directory. `rings` is a ring table, and coverage is defined by
    `compute_covered_spans`. Joins are salted across all shuffle partitions to handle skew from
    polygons concentrated in one area. `max_ranges` has no effect on the result.
    """
    validate_int("max_ranges", max_ranges, 1)
    spans = compute_covered_spans(rings, polygon_id, by, subdivisions)
    masks = materialize(_build_polygon_masks(spans, [*by, polygon_id]), "masks")
    directory = spatial_index.read_directory(rings.sparkSession, index_path)
    occupied_squares = directory.selectExpr(*by, "square AS parent")
    salt = partition_salt(masks, polygon_id)
    probes = materialize(
        join_skewed(masks, occupied_squares, by, ["parent"], salt), "probes"
    )
    # The block can't be derived from the key: a cell off the curve gets the nearest on-curve key.
    cells = with_block_coordinates(
        _read_candidate_cells(probes, index_path, by, max_ranges).select(
            "*", "cell.i", "cell.j"
        )
    )
    return (
        join_skewed(probes, cells, by, ["parent", *BLOCK_COLUMNS], salt)
        .filter(bits.is_set("bits"))
        .select(polygon_id, *by, "cell.*")
    )
