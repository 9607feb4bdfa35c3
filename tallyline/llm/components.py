"""Connected components of a document graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.tables import with_group_aggregates
from tallyline.sources.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its component's root, given edges from ids to a smaller ``parent``.

    In the result, ``parent`` is the smallest id in the component and has no row of its own.
    Large-star and small-star steps alternate, so even a long chain needs only a logarithmic
    number of iterations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = materialize(edges.select("doc_id", "parent").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component for an in-memory graph."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "doc_id")).toDF("node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    grouped_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = grouped_by_node.agg(
        F.count("*").alias("links"), F.min("other").alias("least")
    )
    return degrees.filter("links > 1 AND least < node").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", least=F.min("other")
    )
    larger_neighbours = neighbours.filter("other > node")
    return larger_neighbours.selectExpr(
        "other AS doc_id", "least(node, least) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(edges, "doc_id", "parent", least=F.min("parent"))
    return neighbours.selectExpr(
        "if(parent = least, doc_id, parent) AS doc_id", "least AS parent"
    ).distinct()
