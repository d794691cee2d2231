"""Helpers for building small DataFrames and comparing results."""

import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa

from gridloom.operators.blocks import pack_blocks
from gridloom.operators.polygons import polygons_to_rings
from gridloom.sources.tables import SCHEMAS


def rows(df, *columns):
    """Collect the rows as a sorted list of tuples, preserving duplicates."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(tuples):
    return sorted(tuples, key=repr)


def random_cells(height, width, density, seed):
    rand = random.Random(seed).random
    return {
        (i, j)
        for i in range(1, height + 1)
        for j in range(1, width + 1)
        if rand() < density
    }


def parse_ascii_grid(*lines):
    """Return the cells marked '#' in an ASCII grid."""
    return {
        (i, j)
        for i, line in enumerate(lines, 1)
        for j, x in enumerate(line, 1)
        if x == "#"
    }


def make_cells_df(spark, grids):
    """Build a DataFrame from {grid_id: (height, width, cells)}; cells is a set or a dict of values."""
    data = [
        (grid_id, height, width, i, j, cells[i, j] if isinstance(cells, dict) else 1)
        for grid_id, (height, width, cells) in grids.items()
        for i, j in cells
    ]
    schema = "grid_id STRING, height INT, width INT, i BIGINT, j BIGINT, v BIGINT"
    return spark.createDataFrame(data, schema)


def make_blocks_df(spark, grids):
    return pack_blocks(make_cells_df(spark, grids))


def make_raster_rows_df(spark, grids):
    """Build a DataFrame of the non-empty raster rows, each duplicated and without trailing nulls."""
    data = [
        (
            grid_id,
            height,
            width,
            i,
            [values.get((i, j)) for j in range(1, max(columns) + 1)],
        )
        for grid_id, (height, width, values) in grids.items()
        for i in range(1, height + 1)
        if (columns := [j for row, j in values if row == i])
    ]
    schema = "grid_id STRING, height INT, width INT, i BIGINT, vals ARRAY<INT>"
    return spark.createDataFrame(data * 2, schema)


def make_polygons_df(spark, polygons, height, width, coord_type="DECIMAL(24, 3)"):
    """Build a DataFrame of rings from (grid_id, polygon_id, rings) tuples."""
    rings_type = f"ARRAY<ARRAY<STRUCT<i: {coord_type}, j: {coord_type}>>>"
    df = spark.createDataFrame(
        polygons, f"grid_id STRING, polygon_id BIGINT, rings {rings_type}"
    )
    return polygons_to_rings(
        df.selectExpr("*", f"{height} AS height", f"{width} AS width")
    )


def sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def query_rows(data_dir, query):
    return list(zip(*(column.to_pylist() for column in sql(data_dir, query).columns)))


def query_grids(data_dir, query):
    """Return {grid_id: (height, width, {(i, j): v})} from a query that selects those columns."""
    extents, cells = {}, defaultdict(dict)
    for grid_id, height, width, i, j, v in query_rows(data_dir, query):
        extents[grid_id], cells[grid_id][i, j] = (height, width), v
    return {grid_id: (*extent, cells[grid_id]) for grid_id, extent in extents.items()}


def assert_same_table(df, expected):
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name in exact_columns:
            assert actual[name].equals(expected[name]), name
        else:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11
            )


def get_physical_plan(df):
    """Return the physical plan as text; it is the final AQE plan once `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_columns(df):
    """Return the input column names of each shuffle in the physical plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    exchange_ids = re.findall(
        r"\bExchange \((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    inputs = dict(re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: (.*)", plan))
    return [re.findall(r"(\w+)#", inputs[exchange_id]) for exchange_id in exchange_ids]
