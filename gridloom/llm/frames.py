"""DataFrame utilities shared by the operators: deduplication, skew-safe joins and Arrow maps."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.llm.ragged import slice_batches
from gridloom.sources.scratch import Stored, materialize, store

# Tens of megabytes for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 1_000
MAX_SALTED_KEYS = 10_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

Value = TypeVar("Value")


def share(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object of bounded size along with its class, and return a loader for tasks."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES` unless the session already sets a limit.

    Each task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def add_columns(
    rows: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Add the columns of `schema` to `rows`, replacing existing columns of the same name.

    `compute` receives size-bounded slices of `source`. It is broadcast with everything it
    references, such as a model. As a side effect, calls `limit_arrow_batches` on the session.
    """
    limit_arrow_batches(rows.sparkSession)
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = rows.drop(*added_schema.names).columns
    aliases = [f"column_{i}" for i in range(len(passthrough_cols))]
    input_df = rows.select(*map(quoted, passthrough_cols), source).toDF(
        *aliases, "source"
    )
    load_compute = share(rows.sparkSession, compute)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute_fn = load_compute()
        for batch in slice_batches(batches, "source"):
            yield pa.record_batch(
                batch.columns[:-1] + compute_fn(batch["source"]),
                aliases + added_schema.names,
            )

    result = input_df.mapInArrow(
        map_batches, StructType(input_df.schema.fields[:-1] + added_schema.fields)
    )
    return result.toDF(*passthrough_cols, *added_schema.names)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_broadcastable(table: Stored, n_elements: int | None) -> bool:
    return table.n_rows + (n_elements or 0) <= MAX_BROADCAST_ROWS


def with_join_hint(table: Stored, n_elements: int | None = None) -> DataFrame:
    """Add a join hint to a narrow table: broadcast if it is small, otherwise shuffle hash.

    If the rows contain arrays, each of the `n_elements` array elements counts as a row.
    """
    return table.rows.hint(
        "broadcast" if _is_broadcastable(table, n_elements) else "shuffle_hash"
    )


def left_join_on_doc_id(
    docs: DataFrame, table: Stored, n_elements: int | None = None
) -> DataFrame:
    """Left join on `doc_id` using `with_join_hint`. Shuffles at most once, however often it is read."""
    joined = docs.join(with_join_hint(table, n_elements), "doc_id", "left")
    return (
        joined
        if _is_broadcastable(table, n_elements)
        else materialize(joined, "joined")
    )


def join_salted(
    rows: DataFrame, table: DataFrame, key: str, salt_column: str, how: str = "inner"
) -> DataFrame:
    """Run a salted shuffle join that tolerates arbitrary key skew in `rows`.

    The join keys of `rows` are counted first. Rows with a hot key are salted by hashing
    `salt_column`, and only hot keys are replicated in `table`. An unsalted key has at most
    `ROWS_PER_SALT` rows, or at most 1 / `MAX_SALTED_KEYS` of all rows.
    """
    n_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(shuffle_partitions(rows))
    )
    hot_keys = (
        rows.groupBy(key)
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(MAX_SALTED_KEYS)
        .select(key, n_salts.alias("n_salts"))
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(F.broadcast(hot_keys), key, "left")
        return with_salt_counts.withColumn("salt", F.expr(salt_expr)).drop("n_salts")

    # Null keys never match, so their rows can go to any partition.
    hash_expr = f"xxhash64({salt_column})"
    salted_rows = add_salt(
        rows, f"nvl2({key}, pmod({hash_expr}, nvl(n_salts, 1)), {hash_expr})"
    )
    replicated_table = add_salt(table, "explode(sequence(0L, nvl(n_salts, 1) - 1))")
    return salted_rows.join(replicated_table.hint("merge"), [key, "salt"], how).drop(
        "salt"
    )


def join_skewed(
    rows: DataFrame, table: Stored, key: str, salt_column: str, how: str = "inner"
) -> DataFrame:
    """Join with a narrow table: broadcast it if it is small, otherwise use `join_salted`."""
    if table.n_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table.rows), key, how)
    return join_salted(rows, table.rows, key, salt_column, how)


def deduplicate_by_id(rows: DataFrame, id_column: str, content: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content` for each id.

    Full rows are shuffled only for duplicate ids; otherwise only the ids are shuffled.
    """
    rows = rows.filter(F.col(id_column).isNotNull())
    id_counts = rows.groupBy(id_column).agg(F.count("*").alias("n_rows"))
    duplicate_ids = id_counts.filter("n_rows > 1").select(id_column)
    if duplicate_ids.count() == 0:
        return rows
    duplicate_ids = with_join_hint(store(duplicate_ids, "repeated-ids"))
    columns = [quoted(name) for name in rows.columns]
    sort_key = F.struct(content, F.xxhash64(F.to_json(F.struct(*columns))))
    deduplicated = (
        rows.join(duplicate_ids, id_column, "left_semi")
        .groupBy(id_column)
        .agg(F.max_by(F.struct(*columns), sort_key).alias("row"))
    )
    return (
        rows.join(duplicate_ids, id_column, "left_anti")
        .select(columns)
        .union(deduplicated.select("row.*"))
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` and apply `deduplicate_by_id`. Null text becomes an empty string."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text")
    return deduplicate_by_id(texts, "doc_id", "text")


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `excluded`, preserving column order."""
    excluded_ids = with_join_hint(store(excluded.select("doc_id"), "unwanted-ids"))
    return docs.join(excluded_ids, "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    while name in map(str.lower, rows.columns):
        name += "_"
    return name
