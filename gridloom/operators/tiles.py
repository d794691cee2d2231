"""Partition large grids into overlapping tiles, the unit of work distributed across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import tile_index

TILE_KEYS = ("tile_i", "tile_j")
TILE_SIDE = 256
SIZE_COLUMN_BY_AXIS = {"i": "height", "j": "width"}

# The first and last coordinate, along one axis, of a row that covers several positions.
Span = tuple[str, str]
# The tile side length: an integer or a SQL expression over the extent columns.
Side = int | str


def repartition_by_tile(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Repartition rows by grid and tile, and return grouping keys that avoid a second shuffle.

    Tiles are compute-heavy for their size, so an explicit partition count stops AQE from coalescing
    partitions. The first key is a hash of the others: Spark's sort stores only the first key as a
    prefix next to each row pointer, and has to fetch the full rows whenever prefixes tie.
    """
    get_conf = rows.sparkSession.conf.get
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))
    keys = [*by, *TILE_KEYS]
    hashed = rows.selectExpr("*", f"xxhash64({', '.join(keys)}) AS tile_hash")
    return hashed.repartition(n_partitions, "tile_hash"), ["tile_hash", *keys]


def per_tile(rows: DataFrame, by: Sequence[str], *aggregates: str) -> DataFrame:
    """Aggregate rows by grid and tile."""
    repartitioned, keys = repartition_by_tile(rows, by)
    return repartitioned.groupBy(*keys).agg(*map(F.expr, aggregates)).drop("tile_hash")


def replicate_along_axis(
    rows: DataFrame, axis: str, side: Side, reach: int, span: Span | None = None
) -> DataFrame:
    """Replicate each row to every `tile_<axis>` in the extent within `reach` positions of it."""
    if not isinstance(side, str):
        validate_int("the tile side", side, 1)
    validate_int("reach", reach)
    first, last = span or (axis, axis)
    first_tile = tile_index(f"greatest({first} - {reach}L, 1)", side)
    last_tile = tile_index(
        f"least({last} + {reach}L, {SIZE_COLUMN_BY_AXIS[axis]})", side
    )
    return rows.selectExpr(
        "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
    )


def replicate_to_tiles(
    rows: DataFrame,
    side: Side,
    reach: int,
    span_i: Span | None = None,
    span_j: Span | None = None,
) -> DataFrame:
    """Replicate each row to its own square tile and all others within `reach` positions of it."""
    return replicate_along_axis(
        replicate_along_axis(rows, "i", side, reach, span_i), "j", side, reach, span_j
    )
