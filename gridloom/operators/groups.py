"""Run NumPy kernels over batches of many small groups, for groups that are not grid windows."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.operators.stacks import integers
from gridloom.operators.windows import Columns

MAX_WORK_PER_SLICE = 1 << 17


def members(
    groups: pa.RecordBatch, column_name: str
) -> tuple[np.ndarray, list[pa.Array]]:
    """Flatten an array-of-structs column into each struct's parent row index and the field arrays."""
    lists = groups.column(column_name)
    return integers(lists.value_parent_indices()), lists.flatten().flatten()


def explode_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each element's parent list index and 0-based position in that list."""
    parent_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - (np.cumsum(sizes) - sizes)[parent_idx],
    )


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct rows as integer codes in sort order. Also return one row index per code."""
    order = np.lexsort(columns[::-1])
    is_new = np.ones(len(columns[0]), bool)
    is_new[1:] = np.logical_or.reduce(
        [np.diff(column[order]) != 0 for column in columns]
    )
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_new) - 1
    return codes, order[is_new]


def map_groups(
    groups: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    result_schema: str,
    work: str,
) -> DataFrame:
    """Run `kernel` on row slices whose cost expression `work` sums to about `MAX_WORK_PER_SLICE`.

    The kernel returns the index of each result's source row within the slice, followed by the
    columns in `result_schema`. The output has the `keys` followed by those columns.
    """
    schema = StructType(
        [*(groups.schema[key] for key in keys), *StructType.fromDDL(result_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_id = np.cumsum(integers(batch.column("work"))) // MAX_WORK_PER_SLICE
            for start, end in pairwise(
                [*np.unique(slice_id, return_index=True)[1], len(batch)]
            ):
                row_idx, *columns = kernel(
                    batch_slice := batch.slice(start, end - start)
                )
                key_columns = [batch_slice.column(key).take(row_idx) for key in keys]
                yield pa.record_batch([*key_columns, *columns], schema=arrow_schema)

    return groups.selectExpr("*", f"bigint({work}) AS work").mapInArrow(
        apply_kernel, schema
    )
