"""Enriching positions with their grid's extent from the catalog, and filtering invalid positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import (
    CELL_KEY,
    EXTENT_COLUMNS,
    GRID_KEY,
    in_extent,
    tile_index,
)
from gridloom.operators.joins import (
    NUM_HASH_SALTS,
    MAX_STRIPES,
    fits_broadcast,
    hash_salt,
    join_lookup,
    stripe_salt,
)
from gridloom.operators.parts import repartition_into_parts

MAX_REPARTITION_GRIDS = 10_000
READING_TILE_HEIGHT, READING_TILE_WIDTH = 16, 64


def filter_within_extent(
    rows: DataFrame,
    grids: DataFrame,
    carry: Sequence[str] = (),
    i: str = "i",
    j: str = "j",
) -> DataFrame:
    """Filter to rows within their grid's extent, adding `height`, `width` and the `carry` columns."""
    extents = grids.selectExpr(*GRID_KEY, *EXTENT_COLUMNS, *carry)
    return join_lookup(rows, extents, (), GRID_KEY, stripe_salt(i, j)).filter(
        in_extent(i, j)
    )


def with_catalog_extent(rows: DataFrame, grids: DataFrame, row_id: str) -> DataFrame:
    """Left join the catalog to add `height` and `width`, keeping rows outside the extent.

    If the catalog is too large to broadcast, rows are salted by `row_id`, a high-cardinality
    column. The largest grids get one extra salt per stripe, and only their list is broadcast.
    """
    extents = grids.selectExpr(*GRID_KEY, *EXTENT_COLUMNS)
    if fits_broadcast(extents):
        return rows.join(F.broadcast(extents), list(GRID_KEY), "left")
    stripe_counts = extents.selectExpr(*GRID_KEY, f"{stripe_salt().last} AS n_stripes")
    largest_grids = F.broadcast(
        stripe_counts.orderBy(F.desc("n_stripes"), *GRID_KEY).limit(
            MAX_REPARTITION_GRIDS
        )
    )
    n_salts = (
        f"if(grid_id IS NULL, {MAX_STRIPES}, nvl(n_stripes, 0) + {NUM_HASH_SALTS})"
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(largest_grids, list(GRID_KEY), "left")
        return joined.selectExpr("* EXCEPT (n_stripes)", f"{salt_expr} AS salt")

    salted_rows = with_salt(rows, f"pmod(xxhash64({row_id}), {n_salts})")
    replicated_extents = with_salt(extents, f"explode(sequence(0L, {n_salts} - 1))")
    return salted_rows.join(
        replicated_extents.hint("shuffle_hash"), [*GRID_KEY, "salt"], "left"
    ).drop("salt")


def validate_positions(rows: DataFrame, grids: DataFrame, row_id: str) -> DataFrame:
    """Add the grid's extent and a `fault` error code to every row. `fault` is null if valid.

    `row_id` names a high-cardinality column used to salt the rows of hot positions.
    """
    return with_catalog_extent(rows, grids, row_id).selectExpr(
        "*",
        f"""CASE WHEN grid_id IS NULL OR i IS NULL OR j IS NULL THEN 'null_position'
                 WHEN height IS NULL THEN 'unknown_grid'
                 WHEN NOT {in_extent()} THEN 'outside_extent' END AS fault""",
    )


def filter_valid_positions(
    rows: DataFrame, grids: DataFrame, row_id: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Like `filter_within_extent`, but also salted by `row_id` for raw feeds skewed by position."""
    extents = grids.selectExpr(*GRID_KEY, *EXTENT_COLUMNS, *carry)
    salt = stripe_salt().plus(hash_salt(row_id))
    return join_lookup(rows, extents, (), GRID_KEY, salt).filter(in_extent())


def deduplicate_valid_readings(
    readings: DataFrame, grids: DataFrame, *columns: str
) -> DataFrame:
    """Return distinct readings at valid positions, with their id, position, extent and `columns`.

    Duplicates are dropped per tile, in tasks of bounded size. This preserves spatial locality, so a
    downstream aggregation by location holds a few tiles per task instead of a slice of every tile.
    """
    valid = filter_valid_positions(
        readings.selectExpr("reading_id", *CELL_KEY, *columns), grids, "reading_id"
    )
    tile_key = [
        *GRID_KEY,
        tile_index("i", READING_TILE_HEIGHT),
        tile_index("j", READING_TILE_WIDTH),
    ]
    return (
        repartition_into_parts(valid, tile_key, "reading_id")
        .drop("is_split")
        .distinct()
        .drop("part_id")
    )


def with_fixed_extent(rows: DataFrame, height: int, width: int) -> DataFrame:
    """Add a constant extent to a table that has no catalog, and drop the rows outside it."""
    validate_int("height", height, 1)
    validate_int("width", width, 1)
    return rows.selectExpr("*", f"{height} AS height", f"{width} AS width").filter(
        in_extent()
    )
