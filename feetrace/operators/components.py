"""Connected components for graphs with long paths and high-degree nodes.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, the iteration count is
logarithmic in component size, and a node's adjacency list is never collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feetrace.operators.skew import join_lookup
from feetrace.storage.scratch import materialize


def find_connected_components(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Set each `node`'s `parent` to the root (minimum node) of its component.

    `edges` must have `node` and `parent` columns, with `parent` < `node`, plus the `within`
    columns, which partition the edges into independent graphs. Root nodes have no output row.
    """
    edges = materialize(edges)
    while not _has_converged(edges, within):
        edges = materialize(_small_star(_large_star(edges, within), within))
    return edges


def _large_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Replace each edge's parent with that parent's minimum neighbour, if it is smaller."""
    min_parents = edges.groupBy(*within, F.col("node").alias("hub")).agg(
        F.min("parent").alias("lowest")
    )
    joined = join_lookup(
        edges.withColumnRenamed("parent", "hub"), min_parents, [*within, "hub"]
    )
    return joined.select(*within, "node", F.coalesce("lowest", "hub").alias("parent"))


def _small_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    min_parents = edges.groupBy(*within, "node").agg(F.min("parent").alias("lowest"))
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        join_lookup(edges, min_parents, [*within, "node"])
        .select(*within, child.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _has_converged(edges: DataFrame, within: Sequence[str]) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        *within, F.posexplode(F.array("node", "parent")).alias("end", "vertex")
    )
    is_unresolved = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy(*within, "vertex")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
