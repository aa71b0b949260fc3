"""Connected components of linked documents, each labelled with its minimum id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.graphs import connected_components
from ledgerloom.plans.joins import skew_join

# Spark contracts the graph to at most this many edges (about 4 MB), then finishes in a single task.
FINAL_LINKS = 250_000


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Return ``(node, smallest)``, where ``smallest`` is the minimum id in the node's component.

    Includes every node connected to another by a ``(source, target)`` edge.
    """
    components = connected_components(links, _label_components_locally, FINAL_LINKS)
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return skew_join(components, min_ids, ["component"]).select("node", "smallest")


def find_roots(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the minimum node in the component of each node from 0 to ``size - 1``.

    ``first`` and ``second`` hold the edge endpoints. Linking each node to its root preserves
    connectivity with at most one edge per node.
    """
    root = np.arange(size)
    while (roots_differ := root[first] != root[second]).any():
        first = root[first[roots_differ]]
        second = root[second[roots_differ]]
        np.minimum.at(root, np.maximum(first, second), np.minimum(first, second))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root


def _label_components_locally(links: DataFrame) -> DataFrame:
    def label_components(table: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [table["source"].to_numpy(), table["target"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        root = find_roots(len(nodes), *node_indices.reshape(2, -1))
        return pa.table({"node": nodes, "component": nodes[root]})

    return links.groupBy().applyInArrow(label_components, "node long, component long")
