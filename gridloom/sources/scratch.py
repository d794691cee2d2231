"""Intermediate tables materialized to shared storage, where they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridloom.sources.files import HadoopFileSystem

SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that the innermost active `ScratchScope` will delete on exit.
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
# Maps (session, config key) to (reference count, original value) for each active override.
_active_write_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_write_overrides_lock = threading.Lock()


@dataclass(frozen=True)
class Stored:
    """A scratch table and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    measures: dict[str, Any]
    folder: str

    def view(self, rows: DataFrame) -> "Stored":
        """Return a copy with `rows`, which must derive from this table and not exceed its count."""
        return replace(self, rows=rows)


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="gridloom-")


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Where none is named, a single-machine session gets a temporary one. A cluster is refused,
    because its executors would not see the same files.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SETTING} to a folder that all executors can read and write"
        )
    return _get_local_scratch_dir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder and register it with the active scope, if any."""
    folder = f"{shared_folder(spark)}/gridloom/{purpose}-{uuid.uuid4().hex}"
    if (scoped_folders := _scoped_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def writing_with(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a Spark setting during a write. The last thread to exit restores the original."""
    key = spark, setting
    with _write_overrides_lock:
        ref_count, original_value = _active_write_overrides.get(key) or (
            0,
            spark.conf.get(setting),
        )
        spark.conf.set(setting, value)
        _active_write_overrides[key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _write_overrides_lock:
            if remaining_refs := _active_write_overrides.pop(key)[0] - 1:
                _active_write_overrides[key] = remaining_refs, original_value
            else:
                spark.conf.set(setting, original_value)


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    return writing_with(spark, SHUFFLE_CLEANUP, "true")


def _write(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to Parquet and read them back, removing the shuffle files no longer needed."""
    spark = rows.sparkSession
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute `rows` once and truncate their lineage by writing them to the shared folder.

    Downstream queries benefit from column pruning and are planned with the table's actual size.
    """
    return _write(rows, new_scratch_path(rows.sparkSession, purpose))


def store(rows: DataFrame, purpose: str, **measures: Column) -> Stored:
    """Materialize `rows`, collecting the row count and other metrics without an extra job."""
    observation = Observation()
    folder = new_scratch_path(rows.sparkSession, purpose)
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    materialized_df = _write(
        rows.observe(observation, F.count("*").alias("n_rows"), *metric_cols), folder
    )
    metrics = dict(observation.get)
    return Stored(materialized_df, metrics.pop("n_rows"), metrics, folder)


def discard(table: Stored) -> None:
    """Delete a table created by `store`. Call this only once nothing will read it again."""
    HadoopFileSystem(table.rows.sparkSession, table.folder).delete(table.folder)


def materialize_and_check(
    rows: DataFrame, purpose: str, condition: str
) -> tuple[DataFrame, bool]:
    """Materialize `rows` and report whether any row matches `condition`, without an extra job."""
    table = store(rows, purpose, matches=F.count_if(F.expr(condition)))
    return table.rows, table.measures["matches"] > 0


class ScratchScope:
    """Context manager that deletes, on exit, the scratch folders created inside its block.

    DataFrames built in the block cannot be read afterwards, so write results out before it exits,
    or call `keep` on their tables. Scopes can be nested.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        self._outer = _scoped_folders.get()
        _scoped_folders.set(self._folders)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _scoped_folders.set(self._outer)
        for folder in self._folders:
            HadoopFileSystem(self._spark, folder).delete(folder)

    def keep(self, table: Stored) -> Stored:
        """Transfer a table to the enclosing scope, or retain it permanently if there is none."""
        self._folders.remove(table.folder)
        if self._outer is not None:
            self._outer.append(table.folder)
        return table
