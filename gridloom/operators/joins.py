"""Join helpers that handle data skew, where one grid or one key holds much of the data."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import EXTENT_COLUMNS
from gridloom.sources.scratch import materialize

# A stripe is 2^5 positions wide.
STRIPE_SHIFT = 5
MAX_STRIPES = 4096
NUM_HASH_SALTS = 16
MAX_BROADCAST_ROWS = 1 << 21
# Tables up to this size skip the row count, which would cost an extra Spark job.
SMALL_TABLE_BYTES = 1 << 17


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null.

    Aggregating the result acts as a multi-way outer join with map-side combine and one shuffle.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left equi-join on `by` and `on`. `by` is null-safe, as null is a valid grid key."""
    if not by:
        return left.join(right, list(on), how)
    aliases = {key: f"other_{key}" for key in (*on, *by)}
    conditions = [
        f"{key} {'<=>' if key in by else '='} {alias}" for key, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def fits_broadcast(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether a table is within both the session's broadcast threshold and `max_rows`.

    The threshold alone is not enough: it applies to file sizes, and sequential ids or positions
    compress extremely well.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= threshold and (
        size_bytes <= SMALL_TABLE_BYTES or table.count() <= max_rows
    )


def hint_broadcast_or_merge(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the table fits, else a sort-merge join so neither side is broadcast."""
    return table.hint("broadcast" if fits_broadcast(table) else "merge")


class Salt(NamedTuple):
    """SQL expressions for a row's salt (`of_row`) and the maximum salt for its key (`last`)."""

    of_row: str
    last: str

    def plus(self, other: "Salt") -> "Salt":
        """Add two salts, so that the result distributes rows that either one would."""
        return Salt(f"{self.of_row} + {other.of_row}", f"{self.last} + {other.last}")


def stripe_salt(i: str = "i", j: str = "j") -> Salt:
    """Salt a grid by diagonal stripes, so only lookup rows of large grids are heavily replicated.

    Positions outside the extent may not match.
    """

    def stripe_index(*coords: str) -> str:
        return " + ".join(
            f"shiftright(greatest({coord}, 1L) - 1, {STRIPE_SHIFT})" for coord in coords
        )

    return Salt(
        f"({stripe_index(i, j)}) % {MAX_STRIPES}",
        f"least({stripe_index(*EXTENT_COLUMNS)}, {MAX_STRIPES - 1})",
    )


def hash_salt(row_id: str) -> Salt:
    """Salt rows by hashing a high-cardinality column, regardless of their spatial distribution."""
    return Salt(f"pmod(xxhash64({row_id}), {NUM_HASH_SALTS})", f"{NUM_HASH_SALTS - 1}L")


def partition_salt(df: DataFrame, row_id: str) -> str:
    """Return a salt for `join_skewed` that distributes a key's rows over all shuffle partitions."""
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return f"pmod(xxhash64({row_id}), {n_salts})"


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    by: Sequence[str],
    on: Sequence[str],
    salt: Salt,
    how: str = "inner",
) -> DataFrame:
    """`null_safe_join` to a lookup table with unique keys: broadcast if it fits, otherwise salted.

    Shuffling on the key alone would put a skewed grid in a single task, for the join and every
    downstream aggregation. Salting distributes it, and still lets adaptive query execution split
    any partition that remains too large.
    """
    if fits_broadcast(lookup):
        return null_safe_join(df, F.broadcast(lookup), by, on, how)
    replicated = lookup.selectExpr("*", f"explode(sequence(0L, {salt.last})) AS salt")
    salted = df.selectExpr("*", f"{salt.of_row} AS salt")
    return null_safe_join(
        salted, replicated.hint("shuffle_hash"), by, [*on, "salt"], how
    ).drop("salt")


def join_skewed(
    probes: DataFrame, table: DataFrame, by: Sequence[str], on: Sequence[str], salt: str
) -> DataFrame:
    """Run a salted inner `null_safe_join` that tolerates hot keys in `probes`.

    A key's rows in `table` are replicated once per distinct `salt` value among that key's probes.
    `probes` is read twice.
    """
    salted = probes.selectExpr("*", f"{salt} AS salt")
    salted_keys = salted.selectExpr(*by, *on, "salt").distinct()
    replicated = materialize(null_safe_join(salted_keys, table, by, on), "copies")
    return null_safe_join(
        salted, hint_broadcast_or_merge(replicated), by, [*on, "salt"]
    ).drop("salt")
