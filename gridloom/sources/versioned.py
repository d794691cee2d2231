"""Versioned output tables with atomic commits.

Every write is a plain Parquet write to a new `version=N` folder, followed by a commit marker.
Readers use only committed versions, so an interrupted job leaves the previous data readable.
Nothing is overwritten, and only `expire` deletes files. Concurrent writers are not supported.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.operators.joins import hint_broadcast_or_merge
from gridloom.sources.files import HadoopFileSystem

# Commit markers: a version is either a full snapshot or a delta on top of earlier versions.
SNAPSHOT, CHANGES = "_SNAPSHOT", "_CHANGES"
COMPACTION_INTERVAL = 16
MAX_FOLDERS = 64 * COMPACTION_INTERVAL
BUCKET_BYTES, MAX_BUCKETS = 1 << 26, 1 << 14


class VersionedTable:
    """A merge-on-read table in `folder`. Row-level updates require non-null `key` columns.

    Rows that are read together can be co-located so that `read(near=...)` prunes the rest, either
    by `partition_by` columns or by `cluster`, an integer expression over the key. Clusters are
    assigned to bucket folders, whose number grows with the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        cluster: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.cluster = cluster
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._files = HadoopFileSystem(spark, folder)
        self._live: list[int] = []
        self._written: list[int] = []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        self._catch_up()
        return bool(self._live)

    def current_folders(self) -> list[str]:
        """Return the folders of the latest snapshot and its deltas. Older ones can be expired."""
        if not self.exists():
            raise FileNotFoundError(f"{self.folder} holds no completely written table")
        return [self._folder_of(version) for version in self._live]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame.

        If `near` is given, read only the partitions and buckets that its rows map to.
        """
        snapshot_folder, *delta_folders = self.current_folders()
        layout = self._layout()
        key = layout["key"]
        schema = StructType.fromJson(layout["schema"])
        columns = schema.fieldNames()
        partition_filter = F.lit(True)
        partition_cols = self._folder_columns(layout)
        if "bucket" in partition_cols:
            schema = schema.add("bucket", "long")
        if near is not None:
            for name, expr in partition_cols.items():
                partition_filter &= F.col(name).isin(
                    near.select(F.collect_set(expr)).first()[0]
                )
        snapshot_df = (
            self.spark.read.schema(schema)
            .parquet(snapshot_folder)
            .filter(partition_filter)
            .select(columns)
        )
        if not delta_folders:
            return snapshot_df
        schema = schema.add("deleted", "boolean").add("version", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        changes_df = reader.parquet(*delta_folders).filter(partition_filter)
        newest_first = Window.partitionBy(key).orderBy(F.desc("version"))
        ranked_df = changes_df.withColumn("age", F.row_number().over(newest_first))
        changed_keys = hint_broadcast_or_merge(changes_df.select(key))
        unchanged_df = snapshot_df.join(changed_keys, key, "left_anti").select(columns)
        return unchanged_df.union(
            ranked_df.filter("age = 1 AND deleted IS NOT TRUE").select(columns)
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents with `rows` by writing a new snapshot."""
        n_buckets = self._layout()["n_buckets"] if self.cluster and self.exists() else 1
        layout = {"cluster": self.cluster, "n_buckets": n_buckets}
        folder = self._write(rows, SNAPSHOT, layout)
        if self.cluster:
            target_buckets = min(
                math.ceil(self._files.size(folder) / BUCKET_BYTES), MAX_BUCKETS
            )
            if target_buckets > 2 * n_buckets:
                self._write(
                    self.read(), SNAPSHOT, layout | {"n_buckets": target_buckets}
                )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows by key. Rows whose optional `deleted` column is true are tombstones.

        Only `rows` are written, so the amortized cost does not depend on the table size.
        """
        if not self.key:
            raise ValueError("changing single rows needs a key")
        if not self.exists():
            active_df = (
                rows.filter("NOT deleted") if "deleted" in rows.columns else rows
            )
            self.replace(active_df.drop("deleted"))
            return
        self._write(rows, CHANGES, self._layout())
        if self._needs_snapshot():
            self.replace(self.read())

    def insert_new(self, rows: DataFrame) -> None:
        """Insert the rows whose key does not exist yet, pruning partitions where possible."""
        if self.exists():
            is_partitioned_by_key = set(self.partition_by) <= set(self.key)
            existing_keys = self.read(
                near=rows if is_partitioned_by_key else None
            ).select(self.key)
            rows = rows.join(
                hint_broadcast_or_merge(existing_keys), self.key, "left_anti"
            )
        self.upsert(rows)

    def expire(self) -> None:
        """Delete the versions written by this instance that a snapshot has superseded.

        DataFrames read from those versions become invalid.
        """
        while self._written and self.exists() and self._written[0] < self._live[0]:
            self._files.delete(self._folder_of(self._written.pop(0)))

    def _folder_of(self, version: int | str) -> str:
        return f"{self.folder}/version={version}"

    def _layout(self) -> dict:
        metadata = self._files.read_json(f"{self._folder_of(self._live[0])}/{SNAPSHOT}")
        return {"n_buckets": 1} | metadata

    def _folder_columns(self, layout: dict) -> dict[str, Column]:
        partition_cols = {name: F.col(name) for name in self.partition_by}
        if layout["n_buckets"] > 1:
            partition_cols["bucket"] = F.pmod(
                F.expr(layout["cluster"]), layout["n_buckets"]
            )
        return partition_cols

    def _catch_up(self) -> int:
        """Refresh the list of live versions and return the next unused version number.

        The folder is listed once. Later calls probe only the versions after the last known one.
        """
        if not self._live:
            markers = self._files.matching(f"{self._folder_of('*')}/{SNAPSHOT}")
            snapshot_versions = (
                path.removesuffix(f"/{SNAPSHOT}").rpartition("=")[2] for path in markers
            )
            self._live = sorted(map(int, snapshot_versions))[-1:]
        version = max(self._live, default=0) + 1
        while self._files.exists(folder := self._folder_of(version)):
            if self._files.exists(f"{folder}/{SNAPSHOT}"):
                self._live = [version]
            elif self._files.exists(f"{folder}/{CHANGES}"):
                self._live.append(version)
            version += 1
        if self._live and not self._files.exists(self._folder_of(self._live[0])):
            self._live = []
            return self._catch_up()
        return version

    def _needs_snapshot(self) -> bool:
        """Return whether the deltas are larger than the snapshot or too many to list quickly.

        Deferring compaction until then keeps the total rewrite cost proportional to the changes.
        """
        folders = self.current_folders()
        if len(folders) % COMPACTION_INTERVAL:
            return False
        sizes = [self._files.size(folder) for folder in folders]
        return sum(sizes[1:]) > sizes[0] or len(folders) >= MAX_FOLDERS

    def _write(self, rows: DataFrame, marker: str, layout: dict) -> str:
        version = self._catch_up()
        partition_cols = self._folder_columns(layout)
        folder = self._folder_of(version)
        rows.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
            folder
        )
        self._written.append(version)
        metadata = layout | {"key": self.key, "schema": rows.schema.jsonValue()}
        self._files.write_json(f"{folder}/{marker}", metadata)
        return folder
