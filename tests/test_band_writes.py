"""Tests that writes partitioned by row band do not buffer a task's cells in memory."""

import time

import numpy as np
import pyarrow as pa

from gridloom.operators.bands import read_bands, write_bands
from tests.helpers import rows

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_opens_all_band_files_before_input_is_exhausted(spark, tmp_path):
    def generate_batches(_):
        """Yield cells in column-major order, then one holding the number of files opened so far."""
        i = np.arange(1, 40_001)
        for j in range(1, 4):
            yield pa.record_batch({"i": i, "j": np.full_like(i, j), "v": i})
        deadline = time.monotonic() + 30
        while (
            n_files := len([*tmp_path.rglob("*.parquet")])
        ) < 4 and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch({"i": [1], "j": [4], "v": [n_files]})

    cells = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "i BIGINT, j BIGINT, v BIGINT"
    )
    write_bands(
        cells.selectExpr("*", "40000 AS height", "4 AS width"), str(tmp_path), 4
    )
    written_df = read_bands(spark, str(tmp_path))
    assert written_df.count() == 120_001
    assert rows(written_df.filter("j = 4"), "v") == [(4,)]


def test_writes_many_bands_completely_and_preserves_session_config(
    spark, settings, tmp_path
):
    settings({MAX_CONCURRENT_WRITERS_KEY: "3"})
    cells = spark.range(600, numPartitions=1).selectExpr(
        "id % 100 + 1 AS i", "id div 100 + 1 AS j", "100 AS height", "6 AS width"
    )
    write_bands(cells, str(tmp_path), 50)
    expected = cells.selectExpr("i", "j", "(i - 1) div 2 AS band")
    assert rows(read_bands(spark, str(tmp_path))) == rows(expected)
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "3"
