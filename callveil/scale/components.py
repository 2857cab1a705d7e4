"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations is
logarithmic in the longest path, and the number of edges never grows. No step collects the neighbours of a
node, so a hub with a third of all edges costs no more than any other node.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.scale.joins import salted_lookup_join
from callveil.session import materialize_as_table

EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node bigint, parent bigint"
_BATCHES_PER_CONTRACTION = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, as `(node, parent)`. The minimum node itself has no row.

    `edges` holds the undirected edges in its two bigint columns.
    """
    # Truncate the lineage by writing tables. A checkpoint would keep the size estimates, which each join inflates.
    links = materialize_as_table(edges.toDF("node", "parent"), "components")
    while True:
        # Larger partitions let each task contract more paths locally.
        coalesced = links.coalesce(max(1, math.ceil(links.count() / EDGES_PER_TASK)))
        links = materialize_as_table(
            coalesced.mapInArrow(_contract_locally, _EDGE_SCHEMA), "components"
        )
        if _is_star_forest(links):
            return links
        links = materialize_as_table(
            _small_star(materialize_as_table(_large_star(links), "components")),
            "components",
        )


def spanning_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce an in-memory 2 x N edge array to one edge from each non-root node to its component's minimum node."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    left, right = node_indices.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    has_parent = nodes != nodes[root]
    return np.stack([nodes[has_parent], nodes[root][has_parent]])


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("parent", "node")).toDF("node", "neighbour")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    degrees = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    symmetric_edges = _symmetrize_edges(links)
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.least(F.min("neighbour"), F.col("node")).alias("parent")
    )
    larger_neighbours = symmetric_edges.filter(F.col("neighbour") > F.col("node"))
    reparented = salted_lookup_join(
        larger_neighbours, min_neighbours, "node", ["neighbour"], "inner"
    )
    return reparented.select(F.col("neighbour").alias("node"), "parent").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("least"))
    other_parents = salted_lookup_join(
        links, min_parents, "node", ["parent"], "inner"
    ).filter(F.col("parent") != F.col("least"))
    return (
        other_parents.select("parent", "least")
        .union(min_parents)
        .toDF("node", "parent")
        .distinct()
    )


def _contract_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the paths within a partition, one bounded chunk at a time, to save whole iterations."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        nodes, parents = spanning_stars(
            np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
        )
        yield pa.record_batch({"node": nodes, "parent": parents})
