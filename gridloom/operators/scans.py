"""Running aggregates over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# SQL templates that combine the aggregate within a slot with that of all preceding slots.
COMBINE_TEMPLATES = {
    "sum": "nvl({}, 0) + nvl({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def with_prefix_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    slot_bits: int | None,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add columns with the "sum", "min" or "max" of an expression over a group's preceding rows.

    `order` is an integer expression that is unique within a group. Rows are bucketed into slots of
    2^`slot_bits` order values. The scan runs within each slot and then over the slot totals, so no
    task processes a whole group. This takes four shuffles. For groups known to be small, pass
    `slot_bits=None` to scan each in a single window; consecutive scans then share one shuffle.

    With no preceding rows, a sum is 0 and the other aggregates are null. Rows with a null in `by`
    or `order` are dropped.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    agg_exprs = {
        name: F.expr(f"{function}({value})")
        for name, (function, value) in aggregates.items()
    }
    if slot_bits is None:
        window = preceding.partitionBy(*by).orderBy(F.expr(order))
        scanned = df.withColumns(
            {name: agg.over(window) for name, agg in agg_exprs.items()}
        )
        sum_cols = [
            name for name, (function, _) in aggregates.items() if function == "sum"
        ]
        keys_not_null = " AND ".join(f"({key}) IS NOT NULL" for key in (*by, order))
        return scanned.fillna(0, sum_cols).filter(keys_not_null)
    slot_window = preceding.partitionBy(*by, "slot").orderBy(F.expr(order))
    group_window = preceding.partitionBy(*by).orderBy("slot")
    slotted = df.selectExpr("*", f"shiftright({order}, {slot_bits}) AS slot")
    slot_prefixes = slotted.groupBy(*by, "slot").agg(
        *(
            F.call_function(function, agg_exprs[name])
            .over(group_window)
            .alias(f"carried_{name}")
            for name, (function, _) in aggregates.items()
        )
    )
    local_prefixes = slotted.withColumns(
        {name: agg.over(slot_window) for name, agg in agg_exprs.items()}
    )
    combined = {
        name: F.expr(COMBINE_TEMPLATES[function].format(name, f"carried_{name}"))
        for name, (function, _) in aggregates.items()
    }
    return (
        local_prefixes.join(slot_prefixes, [*by, "slot"])
        .withColumns(combined)
        .select(*df.columns, *aggregates)
    )
