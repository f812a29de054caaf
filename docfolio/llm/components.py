"""Connected components, using union-find within a task and large-star/small-star rounds across tasks.

The rounds follow Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). They use only min aggregations
and joins on single nodes, so neither a component nor a node's adjacency list is ever collected in one place.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count

from docfolio.session import checkpoint

EDGE_SCHEMA = "node long, root long"


class LocalComponents:
    """Union-find over the nodes in a single task. Stores one label per node and no edges."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._labels = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into ``nodes``."""
        left = self._labels[self._numbers[left]]
        right = self._labels[self._numbers[right]]
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._labels, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                compressed_labels := self._labels[self._labels], self._labels
            ):
                self._labels = compressed_labels
            left = self._labels[left]
            right = self._labels[right]

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its component."""
        roots = self._nodes[self._labels]
        return pa.record_batch({"node": self._nodes, "root": roots}).filter(
            self._nodes != roots
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    Each input edge must have a ``root`` smaller than its ``node``.
    """
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        # Sort so that a retried task sees the same batches and contracts them identically.
        rewired = _small_star(_large_star(edges)).sortWithinPartitions("root", "node")
        edges = checkpoint(
            rewired.mapInArrow(_contract_local_components, EDGE_SCHEMA).distinct()
        )
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _with_min_neighbour(edges: DataFrame, of: str) -> DataFrame:
    """Add the ``smallest`` neighbour of endpoint ``of``.

    The derived join key forces a shuffle on both sides, which lets Spark split skewed partitions.
    """
    min_neighbours = _min_neighbours(edges).select(
        bitwise_not("node").alias("key"), "smallest"
    )
    return edges.join(min_neighbours, bitwise_not(of) == col("key"), "left")


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, of="root").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined = _with_min_neighbour(edges, of="node")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        components = LocalComponents(np.concatenate(batch.columns))
        components.link(*np.arange(2 * len(batch)).reshape(2, -1))
        yield components.stars()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_leaf)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("links")
    )
    return node_stats.filter("is_leaf = 1 AND links > 1").isEmpty()
