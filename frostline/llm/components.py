"""Distributed connected components for graphs that may not fit on one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from frostline.llm.scratch import ScratchTable, store


def connected_components(edges: DataFrame) -> ScratchTable:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    The first two columns define undirected edges. Large-star and small-star steps alternate until
    every component is a star (Kiveris et al., "Connected components in MapReduce and beyond",
    2014). Neither step increases the edge count. Each is an aggregation and a join of materialized
    tables, so a high-degree node's edges are combined map-side and its skewed join partition can be
    split.
    """
    edge_table = _store_links(edges)
    while True:
        with edge_table as edges:
            root_table = store(_min_neighbours(edges), "roots")
            if _is_star_forest(root_table.rows):
                return ScratchTable(
                    root_table.rows.select("node", "root"), root_table.folder
                )
            with root_table as roots:
                large_star = edges.join(
                    roots.select(col("node").alias("to"), "root"), "to", "left"
                )
                edge_table = _store_links(
                    large_star.select("node", coalesce("root", "to"))
                )
        with edge_table as edges, store(_min_neighbours(edges), "roots") as roots:
            small_star = edges.join(roots.filter("degree > 1"), "node").select(
                "to", "root"
            )
            edge_table = _store_links(small_star.union(roots.select("node", "root")))


def _store_links(edges: DataFrame) -> ScratchTable:
    """Materialize distinct edges as ``(node, to)`` with ``node > to``, dropping self-loops."""
    endpoints = greatest("one", "other").alias("node"), least("one", "other").alias(
        "to"
    )
    return store(
        edges.toDF("one", "other").filter("one != other").select(*endpoints).distinct(),
        "links",
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("to").alias("root"), count("*").alias("degree")
    )


def _is_star_forest(roots: DataFrame) -> bool:
    chained = roots.join(
        roots.select(col("root").alias("node")).distinct(), "node", "semi"
    )
    return roots.filter("degree > 1").isEmpty() and chained.isEmpty()


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to at most one per node within a task, preserving connected components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]
