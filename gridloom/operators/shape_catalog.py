"""Group regions that have the same shape up to translation, rotation and reflection."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import GRID_KEY
from gridloom.operators.blocks import unpack_blocks
from gridloom.operators.joins import Salt, join_lookup
from gridloom.operators.pieces import REGION_KEY
from gridloom.operators.pyramid import BOUNDING_BOX_AGGS
from gridloom.sources.scratch import materialize

CELLS_PER_SALT = 1 << 16
# A cell's coordinates in its region's bounding box, under all eight rotations and reflections.
CORNER_RELATIVE_COORDS = list(
    product(("i - min_i", "max_i - i"), ("j - min_j", "max_j - j"))
)
ORIENTATIONS = CORNER_RELATIVE_COORDS + [
    (col, row) for row, col in CORNER_RELATIVE_COORDS
]


def build_shape_catalog(regions: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Return each distinct shape's first region, size, and region and grid counts.

    `regions` is the output of `label_regions`. Each orientation of a region gets a 128-bit digest,
    the XOR of its cell hashes, and the smallest of the eight identifies the shape. XOR is
    order-independent, so a region's cells never have to be collected in one task.
    """
    region_cols = [*REGION_KEY, "region_size"]
    boxes = (
        unpack_blocks(regions)
        .groupBy(*by, *region_cols)
        .agg(*map(F.expr, BOUNDING_BOX_AGGS))
    )
    max_salt = f"region_size div {CELLS_PER_SALT}"
    salt = Salt(f"pmod(xxhash64(block_i, block_j), {max_salt} + 1)", max_salt)
    cells = unpack_blocks(
        join_lookup(regions, materialize(boxes, "boxes"), by, region_cols, salt)
    )
    digests = (
        f"array(bit_xor(xxhash64(1, {a}, {b})), bit_xor(xxhash64(2, {a}, {b})))"
        for a, b in ORIENTATIONS
    )
    shapes = cells.groupBy(*by, *region_cols).agg(
        F.expr(f"least({', '.join(digests)}) AS digest"),
        F.expr("min(least(max_i - min_i, max_j - min_j)) + 1 AS short_side"),
        F.expr("min(greatest(max_i - min_i, max_j - min_j)) + 1 AS long_side"),
    )
    size_cols = ["n_cells", "short_side", "long_side"]
    return (
        shapes.withColumnRenamed("region_size", "n_cells")
        .groupBy("digest", *size_cols, *by)
        .agg(F.min(F.struct(*by, *REGION_KEY)).alias("first"), F.expr("count(*) AS n"))
        .groupBy("digest", *size_cols)
        .agg(
            *map(
                F.expr,
                ["min(first) AS first", "sum(n) AS n_regions", "count(*) AS n_grids"],
            )
        )
        .select("first.*", *size_cols, "n_regions", "n_grids")
    )
