"""Counting and matching 3x3 cell patterns in block tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions import bits
from gridloom.functions.coordinates import WINDOW_OFFSETS, Offset, square
from gridloom.operators.blocks import (
    explode_positions,
    grid_columns,
    with_neighbor_planes,
)

# Column names of the shifted occupancy planes, one for each offset in `WINDOW_OFFSETS`.
WINDOW_PLANES = [f"place_{k}" for k in range(len(WINDOW_OFFSETS))]
OUTER_RING_OFFSETS = [offset for offset in square(2) if offset not in WINDOW_OFFSETS]


def _with_window_planes(blocks_with_neighbors: DataFrame) -> DataFrame:
    plane_exprs = (
        f"{bits.shift_plane(*offset)} AS {name}"
        for offset, name in zip(WINDOW_OFFSETS, WINDOW_PLANES)
    )
    return blocks_with_neighbors.selectExpr("*", *plane_exprs)


def count_patterns(blocks: DataFrame, per: Sequence[str]) -> DataFrame:
    """Count the positions and grids in which each non-empty pattern occurs, grouped by `per`.

    Bit k of a pattern's `code` is set if window position k, in row-major order, is occupied.
    """
    code_expr = " + ".join(
        f"{1 << k} * {bits.value_at(plane)}" for k, plane in enumerate(WINDOW_PLANES)
    )
    return (
        explode_positions(
            _with_window_planes(with_neighbor_planes(blocks)),
            f"{bits.union(WINDOW_PLANES)} & {bits.inside()}",
        )
        .groupBy(*grid_columns(blocks), F.expr(f"int({code_expr}) AS code"))
        .agg(F.expr("count(*) AS n"))
        .groupBy(*per, "code")
        .agg(F.expr("sum(n) AS n_positions"), F.expr("count(*) AS n_grids"))
    )


def get_orientations(template: Collection[tuple[int, int]]) -> list[frozenset[Offset]]:
    """Return a template's four clockwise rotations, followed by those of its left-right mirror image.

    The template lists its occupied (row, column) positions, both from 1 to 3. Each orientation is a
    set of offsets from the center.
    """
    offsets = frozenset((row - 2, column - 2) for row, column in template)
    if not offsets or not offsets <= set(WINDOW_OFFSETS):
        raise ValueError(
            "a template needs at least one place, in rows and columns 1 to 3"
        )
    orientations = []
    for rotated in (offsets, frozenset((di, -dj) for di, dj in offsets)):
        for _ in range(4):
            orientations.append(rotated)
            rotated = frozenset((dj, -di) for di, dj in rotated)
    return orientations


def find_pattern_matches(
    blocks: DataFrame, template: Collection[tuple[int, int]]
) -> DataFrame:
    """Return the center of every exact match of `template`, with the first matching `orientation`.

    `is_isolated` is true if the 16 positions around the match are empty.
    """
    match_exprs = {
        f"match_{k}": bits.intersection(
            plane if offset in orientation else f"~{plane}"
            for offset, plane in zip(WINDOW_OFFSETS, WINDOW_PLANES)
        )
        for k, orientation in enumerate(get_orientations(template))
    }
    match_planes = _with_window_planes(
        with_neighbor_planes(blocks, reach=2)
    ).selectExpr(
        "*",
        f"~{bits.union(bits.shift_plane(*offset) for offset in OUTER_RING_OFFSETS)} AS isolated",
        *(f"{plane} AS {name}" for name, plane in match_exprs.items()),
    )
    when_clauses = " ".join(
        f"WHEN {bits.is_set(name)} THEN {k}" for k, name in enumerate(match_exprs)
    )
    return explode_positions(
        match_planes, f"{bits.union(match_exprs)} & {bits.inside()}"
    ).selectExpr(
        *grid_columns(blocks),
        "i",
        "j",
        f"CASE {when_clauses} END AS orientation",
        f"{bits.is_set('isolated')} AS is_isolated",
    )
