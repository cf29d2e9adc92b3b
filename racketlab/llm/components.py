"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racketlab.llm.batches import map_small_groups
from racketlab.llm.staging import Stage

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Edges point from a ``node`` to a smaller ``parent``. Each iteration contracts a task's edges into star graphs, then
    applies pointer jumping to redirect every edge to its parent's smallest parent. Edges are grouped only by their
    larger endpoint, so the edges into a giant component's hub are never collected in one task. The hub is just a
    skewed join key, which Spark splits.
    """
    while True:
        edges = stage(map_small_groups(edges, ["node"], _contract_edges, EDGE_SCHEMA))
        roots = stage(
            edges.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("rival")
            )
        )
        edges_with_roots = edges.join(
            roots.select(F.col("node").alias("parent"), "root"), "parent", "left"
        )
        if (
            roots.where("root != rival").isEmpty()
            and edges_with_roots.where("root IS NOT NULL").isEmpty()
        ):
            return roots.drop("rival")
        edges = edges_with_roots.select(
            "node", F.coalesce("root", "parent").alias("parent")
        )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_edges(edges: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield to_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())
