"""Exact ranks within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.operators.joins import null_safe_join


def compute_value_ranks(
    df: DataFrame, by: Sequence[str], value_col: str, chunk_bits: int = 20
) -> DataFrame:
    """Return cumulative row counts for each group and distinct integer value of `value_col`.

    `below` counts the group's rows with a smaller value, `up_to` those with a smaller or equal
    value, and `total` all of them. Equal values are aggregated first. Each running sum then covers
    either one chunk of 2^chunk_bits consecutive values or the chunk totals, so no task has to sort
    a whole group.
    """
    value_counts = (
        df.groupBy(*by, value_col)
        .agg(F.expr("count(*) AS n"))
        .selectExpr("*", f"shiftright({value_col}, {chunk_bits}) AS chunk")
    )
    group_window = Window.partitionBy(*by)
    chunk_offsets = (
        value_counts.groupBy(*by, "chunk")
        .agg(F.expr("sum(n) AS n"))
        .withColumns(
            {
                "through": F.sum("n").over(group_window.orderBy("chunk")),
                "total": F.sum("n").over(group_window),
            }
        )
        .selectExpr(*by, "chunk", "through - n AS before", "total")
    )
    return (
        null_safe_join(value_counts, chunk_offsets, by, ["chunk"])
        .withColumn(
            "running",
            F.sum("n").over(Window.partitionBy(*by, "chunk").orderBy(value_col)),
        )
        .selectExpr(
            *by,
            value_col,
            "before + running - n AS below",
            "before + running AS up_to",
            "total",
        )
    )


def contains_quantile_expr(numerator: int | str, denominator: int) -> str:
    """Return a SQL predicate matching the `compute_value_ranks` row that contains a quantile.

    The quantile is the value at rank ceil(total * numerator / denominator).
    """
    scaled_rank = f"total * {numerator}"
    return f"(below * {denominator} < {scaled_rank} AND up_to * {denominator} >= {scaled_rank})"
