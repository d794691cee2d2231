"""Neighbor counts and single rule passes over block tables, entirely in generated JVM code."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from gridloom.functions import bits
from gridloom.functions.coordinates import GRID_KEY, NEIGHBOR_OFFSETS, explode_offsets
from gridloom.operators.blocks import (
    BLOCK_COLUMNS,
    explode_positions,
    grid_columns,
    with_block_coordinates,
    with_neighbor_planes,
)
from gridloom.operators.joins import null_safe_join
from gridloom.rules import Rule

HAS_NEIGHBOR_EXPR = bits.union(bits.COUNT_BIT_PLANES)


def expand_neighbors(cells: DataFrame) -> DataFrame:
    """Explode each row into eight, with one neighbor's unclipped coordinates in `ni` and `nj`."""
    return cells.selectExpr("*", explode_offsets(NEIGHBOR_OFFSETS)).selectExpr(
        "* EXCEPT (di, dj)", "i + di AS ni", "j + dj AS nj"
    )


def count_neighbors(blocks_with_neighbors: DataFrame) -> DataFrame:
    """Add the `bits.COUNT_BIT_PLANES` columns to the output of `with_neighbor_planes`.

    A tree of binary adders sums the eight neighbor planes, 64 positions at a time.
    """

    def full_adder_exprs(
        sum_name: str, carry_name: str, a: str, b: str, c: str = "0L"
    ) -> list[str]:
        return [
            f"{a} ^ {b} ^ {c} AS {sum_name}",
            f"{a} & {b} | ({a} ^ {b}) & {c} AS {carry_name}",
        ]

    # Lateral column aliases let each expression reference the ones defined before it.
    return blocks_with_neighbors.selectExpr(
        "*",
        *(
            f"{bits.shift_plane(*offset)} AS x{k}"
            for k, offset in enumerate(NEIGHBOR_OFFSETS)
        ),
        *full_adder_exprs("one_a", "two_a", "x0", "x1", "x2"),
        *full_adder_exprs("one_b", "two_b", "x3", "x4", "x5"),
        *full_adder_exprs("one_c", "two_c", "x6", "x7"),
        *full_adder_exprs("ones", "two_d", "one_a", "one_b", "one_c"),
        *full_adder_exprs("two_e", "four_a", "two_a", "two_b", "two_c"),
        *full_adder_exprs("twos", "four_b", "two_d", "two_e"),
        *full_adder_exprs("fours", "eights", "four_a", "four_b"),
    ).selectExpr(*blocks_with_neighbors.columns, *bits.COUNT_BIT_PLANES)


def next_plane_expr(rule: Rule) -> str:
    """Build the SQL expression for the occupancy plane after one pass, over `count_neighbors` output."""
    keep_mask = bits.neighbor_count_mask(rule.keep)
    fill_mask = bits.neighbor_count_mask(rule.fill)
    return f"(bits & {keep_mask} | ~bits & {fill_mask} & {bits.inside()})"


def _explode_states(blocks: DataFrame, plane: str) -> DataFrame:
    return explode_positions(
        count_neighbors(with_neighbor_planes(blocks)), plane
    ).selectExpr(
        *grid_columns(blocks),
        "i",
        "j",
        f"{bits.neighbor_count_at()} AS n",
        f"{bits.is_set('bits')} AS occupied",
    )


def get_position_states(blocks: DataFrame) -> DataFrame:
    """Return `occupied` and the neighbor count `n` for each position that is occupied or next to a cell."""
    return _explode_states(blocks, f"bits | {HAS_NEIGHBOR_EXPR} & {bits.inside()}")


def get_neighbor_counts(blocks: DataFrame) -> DataFrame:
    """Return the neighbor count `n` for each in-bounds position that has occupied neighbors."""
    return _explode_states(blocks, f"{HAS_NEIGHBOR_EXPR} & {bits.inside()}").drop(
        "occupied"
    )


def find_supported_cells(blocks: DataFrame, keep: Collection[int]) -> DataFrame:
    """Return the occupied cells whose neighbor count `n` is in `keep`."""
    return _explode_states(blocks, next_plane_expr(Rule(fill=(), keep=keep))).drop(
        "occupied"
    )


def find_gap_cells(blocks: DataFrame, fill: Collection[int]) -> DataFrame:
    """Return the empty positions whose neighbor count `n` is in `fill`."""
    return _explode_states(blocks, next_plane_expr(Rule(fill=fill, keep=()))).drop(
        "occupied"
    )


def lookup_states(
    positions: DataFrame, blocks: DataFrame, keys: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Look up `occupied` and `n` for any valid positions, including those with no cells nearby."""
    block_counts = count_neighbors(with_neighbor_planes(blocks)).selectExpr(
        *keys, *BLOCK_COLUMNS, "bits", *bits.COUNT_BIT_PLANES
    )
    return null_safe_join(
        with_block_coordinates(positions), block_counts, keys, BLOCK_COLUMNS, "left"
    ).selectExpr(
        *positions.columns,
        f"coalesce({bits.is_set('bits')}, false) AS occupied",
        f"coalesce({bits.neighbor_count_at()}, 0L) AS n",
    )


def ends_occupied(rule_mask: int | str) -> str:
    """Build a SQL predicate on `occupied` and `n` that holds if the position is occupied after one pass."""
    return bits.is_set(str(rule_mask), "int(n + if(occupied, 9, 0))")


def apply_rule(states: DataFrame, rule: Rule) -> DataFrame:
    """Filter rows with `occupied` and `n` to the positions that are occupied after one pass of `rule`."""
    return states.filter(ends_occupied(rule.mask))


def filter_once(blocks: DataFrame, rule: Rule) -> DataFrame:
    """Return the block table after one pass of `rule`."""
    return count_neighbors(with_neighbor_planes(blocks)).selectExpr(
        *grid_columns(blocks), *BLOCK_COLUMNS, f"{next_plane_expr(rule)} AS bits"
    )
