"""Learn a fill-and-keep cleaning rule per layer from inspectors' labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.rulebook import EXPLODE_CASES_EXPR, count_labels_by_case
from gridloom.sources.versioned import VersionedTable


def learn_rules(labels: DataFrame, blocks: DataFrame, output: str) -> DataFrame:
    """Learn rules by majority vote per (occupancy, neighbor count), minimizing training error.

    Without a majority a position is unchanged, and one with no neighbors is never filled. Writes
    and returns the `cases` table. Also writes `rules`, with each layer's fill and keep counts.
    """
    spark = labels.sparkSession
    matches_case = "occupied = seen_occupied AND n = seen_n"
    majority_vote = (
        "if(occupied, 2 * n_real >= n_labels, 2 * n_real > n_labels AND n > 0)"
    )
    cases = VersionedTable(spark, f"{output}/cases")
    cases.replace(
        count_labels_by_case(labels, blocks, ["layer"])
        .withColumnsRenamed({"occupied": "seen_occupied", "n": "seen_n"})
        .selectExpr("*", EXPLODE_CASES_EXPR)
        .groupBy("layer", "occupied", "n")
        .agg(
            *(
                F.expr(f"sum(if({matches_case}, {name}, 0)) AS {name}")
                for name in ("n_labels", "n_real")
            )
        )
        .selectExpr("*", f"{majority_vote} AS ends_occupied")
    )
    counts_template = "sort_array(collect_list(if(ends_occupied AND {}, int(n), NULL)))"
    VersionedTable(spark, f"{output}/rules").replace(
        cases.read()
        .groupBy("layer")
        .agg(
            F.expr(f"{counts_template.format('NOT occupied')} AS fill_counts"),
            F.expr(f"{counts_template.format('occupied')} AS keep_counts"),
        )
    )
    return cases.read()
