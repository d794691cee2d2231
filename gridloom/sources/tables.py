"""Schemas and readers for the input tables."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

FILES_PER_BATCH = 1000
POLYGON_SCHEMA = "polygon_id BIGINT, grid_id BIGINT, rings ARRAY<ARRAY<STRUCT<i: DOUBLE, j: DOUBLE>>>"
SCHEMAS = {
    "grids": (
        "grid_id BIGINT, grid_name STRING, layer STRING, height INT, width INT, rule_id BIGINT"
    ),
    "grid_rules": (
        "rule_id BIGINT, rule_name STRING, fill_counts ARRAY<INT>, keep_counts ARRAY<INT>, "
        "passes INT"
    ),
    "cell_readings": (
        "reading_id BIGINT, grid_id BIGINT, i BIGINT, j BIGINT, v INT, sensor_id BIGINT, "
        "observed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "stored_cells": "grid_id BIGINT, i BIGINT, j BIGINT, v INT",
    "cell_changes": (
        "change_id BIGINT, grid_id BIGINT, i BIGINT, j BIGINT, op STRING, v INT, "
        "changed_at TIMESTAMP_NTZ"
    ),
    "raster_rows": "grid_id BIGINT, i BIGINT, vals ARRAY<INT>",
    "dense_boards": "board_id BIGINT, side INT, cells ARRAY<INT>",
    "grid_zones": (
        "zone_id BIGINT, grid_id BIGINT, min_i BIGINT, max_i BIGINT, min_j BIGINT, max_j BIGINT"
    ),
    "cell_labels": "label_id BIGINT, grid_id BIGINT, i BIGINT, j BIGINT, is_real BOOLEAN",
    "gateway_logs": (
        "log_uuid STRING, event_name STRING, payload STRING, host STRING, conn_id BIGINT, "
        "logged_at TIMESTAMP_NTZ"
    ),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
        "props STRING"
    ),
}
# Tables used by individual jobs but not by any built-in query.
JOB_SCHEMAS = {
    "polygons": POLYGON_SCHEMA,
    "districts": f"{POLYGON_SCHEMA}, amount DOUBLE",
    "lines": "line_id BIGINT, grid_id BIGINT, points ARRAY<STRUCT<i: DOUBLE, j: DOUBLE>>",
    "observers": "grid_id BIGINT, i BIGINT, j BIGINT, eye_height DOUBLE",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema((SCHEMAS | JOB_SCHEMAS)[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream. A backlog is processed in bounded micro-batches."""
    # The file source requires a folder or a glob, and the braces turn a single file into a glob.
    # A glob may match nothing, though, so the batch read is what raises for a missing table.
    schema = read_table(spark, data_dir, name).schema
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default the source skips files much older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(glob_pattern)


def _read_file_columns(uri: str) -> set[str]:
    """Return the lowercase column names from a file's Parquet footer and partition path."""
    filesystem, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    names = pq.read_schema(path, filesystem=filesystem).names + re.findall(
        r"/(\w+)=", path
    )
    return {name.lower() for name in names}


def validate_file_columns(df: DataFrame) -> None:
    """Raise `ValueError` if any input file of `df` is missing one of its columns.

    Spark would silently read such a column as nulls. Only the footers are read, on the executors.
    """
    expected_cols = {name.lower() for name in df.columns}

    def find_missing_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                if missing_cols := sorted(expected_cols - _read_file_columns(uri)):
                    yield pa.record_batch(
                        {"problem": [f"{uri} lacks {', '.join(missing_cols)}"]}
                    )

    uris = pa.table({"uri": pa.array(df.inputFiles(), pa.string())})
    errors_df = df.sparkSession.createDataFrame(uris).mapInArrow(
        find_missing_columns, "problem STRING"
    )
    n_errors, sample_error = errors_df.selectExpr("count(*)", "min(problem)").first()
    if n_errors:
        raise ValueError(
            f"{n_errors} input file(s) lack declared columns: {sample_error}"
        )
