"""Spatial repartitioning that keeps task size independent of input volume and data skew.

Nearby rows form a group. Each group is one *part*, or is salted into several if it is skewed. Sizes
are estimated by sampling one in `DRAW_ONE_IN` ids, which affects only the task a row is sent to.
"""

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1 << 19
ROWS_PER_PART = 1 << 17
DRAW_ONE_IN = 1 << 10


def repartition_into_parts(
    rows: DataFrame, group_exprs: Sequence[str], row_id: str
) -> DataFrame:
    """Repartition `rows` by `group_exprs`, scaling the partition count with the estimated row count.

    Adds `part_id`, a hash identifying the row's part, and `is_split`, which is true if its group was
    salted into several parts. Rows with equal `group_exprs` and `row_id` values share a part.
    Estimating the sizes eagerly triggers a Spark job.
    """
    spark = rows.sparkSession
    keyed = rows.selectExpr("*", f"xxhash64({', '.join(group_exprs)}) AS part_id")
    split_expr = f"struct(part_id, ceil(n / {ROWS_PER_PART}) AS n_parts)"
    estimated_rows, skewed_groups = (
        keyed.filter(f"pmod(xxhash64({row_id}), {DRAW_ONE_IN}) = 0")
        .groupBy("part_id")
        .agg(F.expr(f"count(*) * {DRAW_ONE_IN} AS n"))
        .selectExpr(
            "nvl(sum(n), 0)",
            f"collect_list({split_expr}) FILTER (WHERE n > {ROWS_PER_PART})",
        )
        .first()
    )
    if skewed_groups:
        split_counts = spark.createDataFrame(
            pa.Table.from_pylist([row.asDict() for row in skewed_groups])
        )
        parts = keyed.join(F.broadcast(split_counts), "part_id", "left").selectExpr(
            "* EXCEPT (part_id, n_parts)",
            f"xxhash64(part_id, pmod(hash({row_id}), n_parts)) AS part_id",
            "n_parts IS NOT NULL AS is_split",
        )
    else:
        parts = keyed.selectExpr("*", "false AS is_split")
    n_partitions = max(
        ceil(estimated_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return parts.repartition(n_partitions, "part_id")
