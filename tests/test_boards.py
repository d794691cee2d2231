from pyspark.sql import functions as F

from gridloom.jobs.boards import _run_timed_sweeps
from gridloom.rules import LIFE


def test_single_partition_input_is_processed_by_multiple_tasks(spark):
    block_expr = "transform(sequence(0, 99), k -> int(k IN (11, 12, 21, 22))) AS cells"
    boards = spark.range(40, numPartitions=1).selectExpr(
        "id AS board_id", "8 AS side", block_expr
    )
    result_df, _ = _run_timed_sweeps(boards, [8], LIFE)
    actual = result_df.select(
        "board_id", "n_end", F.input_file_name().alias("file")
    ).collect()
    assert sorted(row[:2] for row in actual) == [(n, 4) for n in range(40)]
    # Each task writes its boards to a separate file.
    assert len({row.file for row in actual}) > 1
