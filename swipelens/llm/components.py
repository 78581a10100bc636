"""Distributed connected components, computed without collecting the graph to the driver."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from swipelens.llm.storage import Lookup, stored, store_with_metrics
from swipelens.scratch import temporary_tables


def connected_components(edges: DataFrame) -> Lookup:
    """Map each node to its ``root``, the smallest node in its connected component.

    Each edge connects ``node`` and ``other``. Roots themselves are omitted from the result. In each
    iteration a node keeps only the edge to its smallest neighbour, moves its other edges to that
    neighbour, and shortcuts to that neighbour's own smallest neighbour (after Liu and Tarjan,
    2019). Path lengths halve per iteration, and a node's edges are never gathered in one task.
    """
    node = col("node")
    other = col("other")
    parent = col("parent")
    src = when(other == parent, node).otherwise(parent)
    dst = coalesce("grandparent", other)
    with temporary_tables(edges.sparkSession) as keep:
        edges = stored(
            edges.filter(node != other).select(*_orient_edge(node, other)).distinct()
        )
        while True:
            parents = Lookup.store(
                edges.groupBy(node).agg(F.min(other).alias("parent")), "node"
            )
            grandparents = parents.renamed(node="other", parent="grandparent")
            edges, metrics = store_with_metrics(
                grandparents.onto(parents.onto(edges), source=edges)
                .filter(src != dst)
                .groupBy(*_orient_edge(src, dst))
                .agg(bool_or((src != node) | (dst != other)).alias("moved")),
                moved=count_if("moved"),
            )
            if not metrics["moved"]:
                keep(parents.table)
                return parents.renamed(parent="root")


def local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute component roots in memory for the nodes of a single tile, numbered from 0."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return greatest(src, dst).alias("node"), least(src, dst).alias("other")
