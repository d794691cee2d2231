"""Graph algorithms over positions, used to combine per-tile results into grid-wide results."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.operators.joins import null_safe_join
from gridloom.sources.scratch import materialize_and_check

NODE, ROOT = ("i", "j"), ("root_i", "root_j")
MAX_LINKS = 1 << 20
# Links are first contracted within squares of side 2^14, then in squares 2^4 times as wide.
FIRST_SQUARE_BITS, SQUARE_GROWTH_BITS = 14, 4


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the minimum node of its connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def find_path_ends(successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the terminal node and length of each in-memory path. Terminals point to themselves."""
    end = successor.copy()
    steps = (successor != np.arange(len(successor))).astype(np.int64)
    unresolved = np.flatnonzero(end != end[end])
    while len(unresolved):
        steps[unresolved] += steps[end[unresolved]]
        end[unresolved] = next_end = end[end[unresolved]]
        unresolved = unresolved[next_end != end[next_end]]
    return end, steps


def _contract_links(links: pa.Table, by: Sequence[str]) -> pa.Table:
    """Replace the links with one link per node, pointing to the minimum node of its component."""
    node_columns = [*by, *NODE]
    endpoints = pa.concat_tables(
        [
            links.select(node_columns),
            links.select([*by, *ROOT]).rename_columns(node_columns),
        ]
    )
    # Assign dense node ids in lexicographic column order, regardless of the column types.
    node_id = np.zeros(len(endpoints), np.int64)
    for column in endpoints.columns:
        rank = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        composite_key = node_id * (len(endpoints) + 1) + rank
        _, first_idx, node_id = np.unique(
            composite_key, return_index=True, return_inverse=True
        )
    nodes = endpoints.take(first_idx)
    roots = nodes.take(label_components(len(nodes), *node_id.reshape(2, -1)))
    return pa.table(
        [*nodes.columns, *roots.select(NODE).columns], [*node_columns, *ROOT]
    )


def connected_components(
    links: DataFrame,
    by: Sequence[str],
    max_links: int = MAX_LINKS,
    square_bits: int = FIRST_SQUARE_BITS,
) -> DataFrame:
    """Map each position in `links` to the minimum position of its connected component.

    Input and output rows both have the columns `by`, `i`, `j`, `root_i` and `root_j`. Tasks
    contract nearby links in chunks of about `max_links`. If a node is assigned different roots in
    different chunks, those roots are linked, and this much smaller graph is solved recursively. The
    number of iterations thus depends on the logarithm of the extent, not on the length of any path.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= max_links:
                yield from _contract_links(
                    pa.Table.from_batches(buffered), by
                ).to_batches()
                buffered = []
        if buffered:
            yield from _contract_links(pa.Table.from_batches(buffered), by).to_batches()

    links = links.selectExpr(
        *by, *(f"bigint({name}) AS {name}" for name in (*NODE, *ROOT))
    )
    partition_keys = [
        *by,
        *(F.expr(f"shiftright({axis}, {min(square_bits, 63)})") for axis in NODE),
    ]
    node_window = Window.partitionBy(*by, *NODE).orderBy(*ROOT)
    # The sort order is total, so a retried task splits its links into the same chunks.
    contracted = (
        links.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, *NODE, *ROOT)
        .mapInArrow(contract_batches, links.schema.toNullable())
        .withColumn("place", F.row_number().over(node_window))
        .withColumn("best", F.first(F.struct(*ROOT)).over(node_window))
    )
    is_conflict = "best != struct(root_i, root_j)"
    contracted, has_conflicts = materialize_and_check(
        contracted, "components", is_conflict
    )
    roots = contracted.filter("place = 1").selectExpr(*by, *NODE, *ROOT)
    if not has_conflicts:
        return roots
    conflict_links = contracted.filter(is_conflict).selectExpr(
        *by, "root_i AS i", "root_j AS j", "best.*"
    )
    next_square_bits = square_bits + SQUARE_GROWTH_BITS
    merged_roots = connected_components(
        conflict_links.distinct(), by, max_links, next_square_bits
    )
    root_mapping = merged_roots.toDF(*by, *ROOT, "final_i", "final_j")
    return null_safe_join(roots, root_mapping, by, ROOT, "left").selectExpr(
        *by, *NODE, "nvl(final_i, root_i) AS root_i", "nvl(final_j, root_j) AS root_j"
    )
