"""Synthetic test data: text built from random syllables, and deliberate edge-case rows."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go ku la me ni po ru sa té vö za".split()


def words(count, seed):
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_prose(count, seed):
    return " ".join(words(count, seed))


def make_df(spark, data, schema):
    """Build a DataFrame from tuples, with at most three partitions."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in data]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(3)


def documents(spark, texts):
    """Build a (`doc_id`, `text`) DataFrame from a list of texts, a dict, or (id, text) pairs."""
    if isinstance(texts, dict):
        texts = list(texts.items())
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    return make_df(spark, pairs, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df, *names):
    """Add a map column with a dotted name, and a literal 'own' column for each of `names`."""
    return df.selectExpr(
        "*", "map(1, 2) AS `a.b`", *(f"'own' AS `{name}`" for name in names)
    )
