"""Distributed merge trees of rasters: the level at which each node first connects to a higher one.

As a threshold decreases, connected components of the pixels above it appear and merge. The level
of a merge is the saddle of the lower component's summit. Each tile runs this sweep locally. A
component that merges before touching a seam is *settled*, meaning final. The others stay *open*,
as a tree that connects the same pixels at the same levels as the full tile, and the trees of
successively larger squares are merged in the same way. The number of rounds is therefore
logarithmic in the extent, and a task holds only a square's seams rather than its full area.

Tiles overlap by one pixel: the seams are the first row and column of every tile except the first.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import NEIGHBOR_OFFSETS
from gridloom.operators.graphs import find_path_ends, label_components
from gridloom.operators.groups import map_groups, members, factorize_rows
from gridloom.operators.joins import null_safe_join
from gridloom.operators.stacks import integers, shift
from gridloom.operators.tiles import TILE_KEYS, per_tile
from gridloom.operators.windows import Columns, WindowStack, map_windows
from gridloom.sources.scratch import materialize, materialize_and_check

SQUARE_GROWTH = 4
SETTLED = ("i", "j", "v", "n_pixels", "lowest", "saddle_v")
# An open node has an edge at level `saddle_v` to node (`to_i`, `to_j`). A settled node has one only
# if the target is open and of equal height, in which case it depends on the target's saddle.
NODE = (*SETTLED, "to_i", "to_j")
TREE = ", ".join([*(f"{name} BIGINT" for name in NODE), "is_open BOOLEAN"])


class Nodes(NamedTuple):
    """Pixels that each represent a plateau of `n_pixels` and its slopes down to `lowest`."""

    square: np.ndarray
    i: np.ndarray
    j: np.ndarray
    v: np.ndarray
    n_pixels: np.ndarray
    lowest: np.ndarray


class Graph(NamedTuple):
    """Nodes and edges from `a` to `b`, with `levels` no higher than either endpoint.

    Ties between nodes are broken by lowest index.
    """

    nodes: Nodes
    a: np.ndarray
    b: np.ndarray
    levels: np.ndarray


def _is_on_seam(i: np.ndarray, j: np.ndarray, side: int) -> np.ndarray:
    return (i > 1) & ((i - 1) % side == 0) | (j > 1) & ((j - 1) % side == 0)


def build_summit_graph(
    windows: WindowStack, values: np.ndarray, known: np.ndarray
) -> tuple[Graph, np.ndarray]:
    """Return the graph of each tile's summits and seam pixels, and a summit label per position.

    The label is the node index of a summit reachable without descending, or -1 if there is none.
    """
    top = windows.first_i
    left = windows.first_j
    side = windows.side
    known = known & windows.box(top, top + side, left, left + side)
    labels = np.where(known, known.cumsum().reshape(known.shape) - 1, -1)
    v = values[known]
    neighbors = np.array(
        [shift(labels, *offset, -1)[known] for offset in NEIGHBOR_OFFSETS[:4]]
    )
    a = np.nonzero(neighbors >= 0)[1]
    b = neighbors[neighbors >= 0]
    low, high = np.where(v[a] < v[b], [a, b], [b, a])
    is_flat = v[low] == v[high]
    plateau = label_components(len(v), low[is_flat], high[is_flat])
    uphill = np.arange(len(v))
    uphill[plateau[low[~is_flat]]] = plateau[high[~is_flat]]
    summit = find_path_ends(uphill)[0][plateau]
    lowest = v.copy()
    np.minimum.at(lowest, summit, v)
    n_pixels = np.bincount(
        summit[(summit == plateau) & windows.own[known]], minlength=len(v)
    )

    pixels = Nodes(*windows.position(np.flatnonzero(known)), v, n_pixels, lowest)
    is_node = _is_on_seam(pixels.i, pixels.j, side)
    seam = np.flatnonzero(is_node)
    is_boundary = summit[low] != summit[high]
    is_node[summit] = True
    node_ids = np.cumsum(is_node) - 1
    lower = np.concatenate([low[is_boundary], seam])
    endpoints = (
        node_ids[summit[lower]],
        node_ids[np.concatenate([summit[high[is_boundary]], seam])],
    )
    labels[known] = node_ids[summit]
    return (
        Graph(Nodes(*(column[is_node] for column in pixels)), *endpoints, v[lower]),
        labels,
    )


def _build_merge_tree(graph: Graph, side: int) -> Columns:
    """Build the merge tree, as `TREE` columns, for a graph of squares of size `side`."""
    nodes, a, b, levels = graph
    edge_order = np.argsort(-levels, kind="stable")
    edge_keys = (np.minimum(a, b) * len(nodes.v) + np.maximum(a, b))[edge_order]
    edge_order = edge_order[np.sort(np.unique(edge_keys, return_index=True)[1])]
    node_ids = np.arange(len(nodes.v))
    is_open = _is_on_seam(nodes.i, nodes.j, side)
    initial_state = (
        node_ids,
        node_ids,
        nodes.v,
        nodes.v,
        nodes.n_pixels,
        nodes.lowest,
        is_open,
    )
    component, parent, v, saddle, n_pixels, lowest, is_open = (
        column.tolist() for column in initial_state
    )

    def find_root(node: int) -> int:
        while component[node] != node:
            component[node] = component[component[node]]
            node = component[node]
        return node

    for *endpoints, level in zip(
        *(column[edge_order].tolist() for column in (a, b, levels))
    ):
        root, other = map(find_root, endpoints)
        if root != other:
            if (v[root], other) < (v[other], root):
                root, other = other, root
            component[other], parent[other], saddle[other] = root, root, level
            lowest[root] = min(lowest[root], lowest[other])
            is_open[root] |= is_open[other]
            if level == v[root]:
                n_pixels[root], n_pixels[other] = n_pixels[root] + n_pixels[other], 0

    parent, saddle, n_pixels, lowest = np.array(
        [parent, saddle, n_pixels, lowest], np.int64
    )
    is_open = np.array(is_open, bool)
    is_root = parent == node_ids
    is_tied = (nodes.v[parent] == nodes.v) & ~is_root
    # Merging components of equal height does not determine a saddle: both share the next merge.
    chain_end = find_path_ends(np.where(is_tied & ~is_open[parent], parent, node_ids))[
        0
    ]
    has_edge = np.where(is_open, ~is_root, is_tied[chain_end])
    target_coords = (
        pa.array(axis[parent[chain_end]], mask=~has_edge) for axis in (nodes.i, nodes.j)
    )
    saddle = pa.array(saddle[chain_end], mask=is_root[chain_end])
    return *nodes[:4], n_pixels, lowest[chain_end], saddle, *target_coords, is_open


def _join_open_trees(squares: pa.RecordBatch) -> Graph:
    """Combine each square's open trees into one graph, deduplicating their shared seam pixels."""
    square, fields = members(squares, "nodes")
    i, j, v, n_pixels, lowest, levels, to_i, to_j = (
        integers(f.drop_null()) for f in fields
    )
    sources = np.flatnonzero(fields[-1].is_valid())
    node_ids, first = factorize_rows(
        *map(np.concatenate, [(square, square[sources]), (i, to_i), (j, to_j)])
    )
    node_ids, target_ids = node_ids[: len(i)], node_ids[len(i) :]
    merged = Nodes(
        square[first], i[first], j[first], v[first], np.zeros_like(first), lowest[first]
    )
    np.add.at(merged.n_pixels, node_ids, n_pixels)
    np.minimum.at(merged.lowest, node_ids, lowest)
    return Graph(merged, node_ids[sources], target_ids, levels)


def _settled(trees: DataFrame, by: Sequence[str], side: int) -> DataFrame:
    trees, any_open = materialize_and_check(trees, "merge-trees", "is_open")
    settled = trees.filter("NOT is_open AND to_i IS NULL").select(*by, *SETTLED)
    if not any_open:
        return settled
    parent_keys = {name: F.expr(f"{name} div {SQUARE_GROWTH}") for name in TILE_KEYS}
    collect_expr, side = (
        f"collect_list(struct({', '.join(NODE)})) AS nodes",
        side * SQUARE_GROWTH,
    )
    squares = per_tile(
        trees.filter("is_open").withColumns(parent_keys), by, collect_expr
    )
    keys = [*by, *TILE_KEYS]
    merged = map_groups(
        squares,
        keys,
        lambda batch: _build_merge_tree(_join_open_trees(batch), side),
        TREE,
        "size(nodes)",
    )
    resolved = materialize(_settled(merged, by, side), "settled")
    targets = resolved.selectExpr(
        *by, "i AS to_i", "j AS to_j", "struct(lowest, saddle_v) AS shared"
    )
    tied = null_safe_join(
        trees.filter("NOT is_open"), targets.hint("merge"), by, ["to_i", "to_j"]
    )
    saddle_expr = "nvl2(shared.saddle_v, least(saddle_v, shared.saddle_v), NULL)"
    return settled.union(resolved).union(
        tied.selectExpr(*by, *SETTLED[:4], "shared.lowest", saddle_expr)
    )


def find_saddles(
    tiles: DataFrame,
    build_graph: Callable[[WindowStack], Graph],
    by: Sequence[str],
    side: int,
) -> DataFrame:
    """Compute `saddle_v` for every node in the graphs of `tiles`, which must have a halo of 1.

    `saddle_v` is the highest level at which the node connects to a higher node. If there is none,
    it is null and `lowest` is the minimum reachable value. A plateau's pixels are all counted on
    its first node.
    """

    def kernel(windows: WindowStack) -> Columns:
        return _build_merge_tree(build_graph(windows), side)

    return _settled(
        map_windows(tiles, [*by, *TILE_KEYS], kernel, TREE, side, halo=1), by, side
    )
