"""Validate, apply and compare rules stored as rows of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions import bits
from gridloom.functions.coordinates import GRID_KEY
from gridloom.operators.blocks import with_neighbor_planes
from gridloom.operators.joins import hash_salt, join_lookup
from gridloom.operators.neighbors import count_neighbors, ends_occupied, lookup_states
from gridloom.rules import NEIGHBOR_COUNTS

# A position's *case* is the pair (is occupied, number of occupied neighbors).
RULE_CASES = [(occupied, n) for occupied in (False, True) for n in NEIGHBOR_COUNTS]
EXPLODE_CASES_EXPR = f"inline(array({', '.join(f'struct({o}, {n}L)' for o, n in RULE_CASES)})) AS (occupied, n)"


def with_rule_masks(rules: DataFrame) -> DataFrame:
    """Add `rule_mask` in the `Rule.mask` bit layout, or null if a list or count is invalid."""

    def mask_expr(counts_col: str, min_count: int) -> str:
        bit_expr = f"if(n BETWEEN {min_count} AND 8, shiftleft(1, n), NULL)"
        return f"aggregate({counts_col}, 0, (mask, n) -> mask | {bit_expr})"

    fill_mask = mask_expr("fill_counts", 1)
    keep_mask = mask_expr("keep_counts", 0)
    return rules.selectExpr(
        "*", f"{fill_mask} | shiftleft({keep_mask}, 9) AS rule_mask"
    )


def assign_rules(grids: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each grid's `rule_mask` and `passes` to the grid catalog.

    A grid with a missing or invalid rule gets zero passes, with the reason in `fault`.
    """
    rule_lookup = with_rule_masks(rules).selectExpr(
        "rule_id", "struct(rule_mask AS mask, passes) AS rule"
    )
    return join_lookup(
        grids, rule_lookup, (), ["rule_id"], hash_salt("grid_id"), "left"
    ).selectExpr(
        *grids.columns,
        """CASE WHEN rule_id IS NULL THEN 'no_rule' WHEN rule IS NULL THEN 'unknown_rule'
                WHEN rule.mask IS NULL THEN 'invalid_counts'
                WHEN rule.passes IS NULL OR rule.passes < 0 THEN 'invalid_passes' END AS fault""",
        "nvl(rule.mask, 0) AS rule_mask",
        "if(fault IS NULL, rule.passes, 0) AS passes",
    )


def _evaluate_rule_cases(rules: DataFrame) -> DataFrame:
    """Return one row per valid rule and case, with `yields` true if the result is occupied."""
    return (
        with_rule_masks(rules)
        .filter("rule_mask IS NOT NULL")
        .selectExpr("rule_id", "rule_mask", EXPLODE_CASES_EXPR)
        .selectExpr(
            "rule_id", "occupied", "n", f"{ends_occupied('rule_mask')} AS yields"
        )
    )


def count_labels_by_case(
    labels: DataFrame, blocks: DataFrame, per: Sequence[str]
) -> DataFrame:
    """Count `n_labels` and `n_real` by `per` and case, ignoring labels with a null `is_real`."""
    position_counts = (
        labels.filter("is_real IS NOT NULL")
        .groupBy(*per, *GRID_KEY, "i", "j")
        .agg(F.expr("count(*) AS n_labels"), F.expr("count_if(is_real) AS n_real"))
    )
    return (
        lookup_states(position_counts, blocks)
        .groupBy(*per, "occupied", "n")
        .agg(F.expr("sum(n_labels) AS n_labels"), F.expr("sum(n_real) AS n_real"))
    )


def score_rules(
    rules: DataFrame, case_counts: DataFrame, per: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix for one pass of each valid rule, from `count_labels_by_case`.

    A rule's result depends only on a position's case, so the grids are read once for all rules.
    """
    confusion_exprs = {
        "tp": "if(yields, n_real, 0)",
        "fp": "if(yields, n_labels - n_real, 0)",
        "fn": "if(yields, 0, n_real)",
        "tn": "if(yields, 0, n_labels - n_real)",
    }
    return (
        case_counts.join(_evaluate_rule_cases(rules), ["occupied", "n"])
        .groupBy("rule_id", *per)
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in confusion_exprs.items()
            )
        )
    )


def preview_rules(rules: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count the cells that one pass of each valid rule would remove and add, with total `n_cells`.

    Case sizes come from population counts over the packed blocks, so no cells are unpacked.
    """
    empty_expr = f"~bits & {bits.inside()} AS empty"
    case_sizes = ", ".join(
        f"struct({occupied}, {n}L,"
        f" nvl(sum(bit_count({'bits' if occupied else 'empty'} & {bits.neighbor_count_mask([n])})), 0))"
        for occupied, n in RULE_CASES
    )
    return (
        count_neighbors(with_neighbor_planes(blocks))
        .selectExpr("*", empty_expr)
        .selectExpr(f"inline(array({case_sizes})) AS (occupied, n, size)")
        .join(_evaluate_rule_cases(rules), ["occupied", "n"])
        .groupBy("rule_id")
        .agg(
            F.expr("sum(if(occupied, size, 0)) AS n_cells"),
            F.expr("sum(if(occupied AND NOT yields, size, 0)) AS n_removed"),
            F.expr("sum(if(yields AND NOT occupied, size, 0)) AS n_filled"),
        )
    )
