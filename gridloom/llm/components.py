"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither
step increases the edge count, and a node's neighbors are only aggregated with min, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import join_skewed
from gridloom.sources.scratch import ScratchScope, Stored, store


def _min_neighbors(edges: Stored, key_alias: str) -> Stored:
    nodes = edges.rows.groupBy(F.col("high").alias(key_alias))
    return edges.view(nodes.agg(F.min("low").alias("lowest")))


def _large_star(edges: Stored) -> Stored:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = join_skewed(
        edges.rows, _min_neighbors(edges, "low"), "low", "high", "left"
    )
    return edges.view(
        joined.selectExpr(
            "high", "nvl(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
    )


def _small_star(edges: Stored) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    joined = join_skewed(edges.rows, _min_neighbors(edges, "high"), "high", "low")
    relinked = joined.selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def connected_components(edges_df: DataFrame) -> Stored:
    """Return a table that maps each `node` to its `component`, the smallest node connected to it.

    `edges_df` has columns `a` and `b` of the same orderable, fixed-width type. The smallest node of
    a component has no output row. Self-loops, duplicate edges and edges with a null are ignored.
    Each iteration is checkpointed to shared storage, so losing an executor costs at most one.
    """
    canonical_edges = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    with ScratchScope(edges_df.sparkSession) as scope:
        edges = store(canonical_edges, "edges")
        n_changed = edges.n_rows
        while n_changed:
            edges = store(
                _small_star(_large_star(edges)), "stars", moved=F.count_if("moved")
            )
            n_changed = edges.measures["moved"]
        return scope.keep(edges).view(
            edges.rows.selectExpr("high AS node", "low AS component")
        )
