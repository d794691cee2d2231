"""Grids stored as bucketed Spark tables, which can be joined on position without a shuffle.

Such a table is called a *layer*. Rows are bucketed by a hash of their position, so a large grid
does not cause skew. The grid key columns are stored as one `grid` struct, making joins null-safe.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import GRID_KEY
from gridloom.sources.files import HadoopFileSystem

POSITION_KEYS = ["i", "j", "grid"]
# Written last as a commit marker. It holds the schema and bucket count for later sessions.
METADATA_FILE = "_LAYER"


def _table_name(folder: str, metadata: dict) -> str:
    return (
        f"gridloom_layer_{sha256(repr((folder, metadata)).encode()).hexdigest()[:32]}"
    )


def write_layer(
    cells: DataFrame, folder: str, n_buckets: int, by: Sequence[str] = GRID_KEY
) -> None:
    """Write cells to a new folder, one sorted file per bucket. This is their only shuffle."""
    validate_int("n_buckets", n_buckets, 1)
    grid = F.struct(*by) if by else F.struct(F.lit(0).alias("grid_id"))
    key_cols = [
        F.col("i").cast("bigint"),
        F.col("j").cast("bigint"),
        grid.alias("grid"),
    ]
    keyed_df = cells.select(*key_cols, *cells.drop(*by, "i", "j").columns)
    metadata = {"n_buckets": n_buckets, "columns": keyed_df.schema.toNullable().toDDL()}
    writer = (
        keyed_df.repartition(n_buckets, *POSITION_KEYS)
        .write.format("parquet")
        .option("path", folder)
    )
    table_name = _table_name(folder, metadata)
    writer.bucketBy(n_buckets, POSITION_KEYS).sortBy(POSITION_KEYS).saveAsTable(
        table_name
    )
    HadoopFileSystem(cells.sparkSession, folder).write_json(
        f"{folder}/{METADATA_FILE}", metadata
    )


def read_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Read a layer, registering it in the session catalog if necessary."""
    metadata = HadoopFileSystem(spark, folder).read_json(f"{folder}/{METADATA_FILE}")
    table_name = _table_name(folder, metadata)
    bucket_cols = ", ".join(POSITION_KEYS)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({metadata["columns"]}) USING parquet
        CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {metadata["n_buckets"]:d} BUCKETS
        LOCATION '{location}'"""
    )
    return spark.table(table_name)


def join_layers(base: DataFrame, *others: DataFrame, how: str = "left") -> DataFrame:
    """Join layers on position and expand the `grid` struct back into columns.

    Layers with the same bucket count need no shuffle, except after a full outer join, where Spark
    loses the output partitioning. Value column names must be unique across layers.
    """
    for other in others:
        base = base.join(other.hint("merge"), POSITION_KEYS, how)
    return base.select("grid.*", *base.drop("grid").columns)


def aggregate_layers(layers: Mapping[str, DataFrame], *aggregates: Column) -> DataFrame:
    """Union the layers and aggregate their rows by position.

    The layers must have the same value columns. The `layer` column holds each row's layer name.
    Any number of layers can be aggregated without a shuffle if they have the same bucket count.
    """
    # A union preserves bucketing only if its keys are no longer qualified by their table names.
    key_cols = {key: F.col(key) for key in POSITION_KEYS}
    tagged_dfs = (
        df.withColumns(key_cols | {"layer": F.lit(name)}) for name, df in layers.items()
    )
    aggregated_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(POSITION_KEYS)
        .agg(*aggregates)
    )
    return aggregated_df.select("grid.*", *aggregated_df.drop("grid").columns)
