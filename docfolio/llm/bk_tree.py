"""BK-trees of 64-bit fingerprints (Burkhard and Keller, "Some Approaches to Best-Match File Searching", 1973).

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a probe at distance d from a
node can have matches within r only under the edges from d - r to d + r.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from docfolio.llm.texts import concat_ranges

# Edge key = parent index * EDGE_SLOTS + distance. The stride keeps d + r within one parent's key range.
EDGE_SLOTS = 256

# Maximum number of probes advanced by one edge in each search step.
PROBES_PER_STEP = 50_000


class BkForest(NamedTuple):
    """A forest of BK-trees stored as flat arrays. The edge with key ``edges[i]`` leads to node ``children[i]``."""

    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, roots: np.ndarray) -> "BkForest":
        """Build all trees together, level by level. ``roots[i]`` is the index of the root for fingerprint ``i``."""
        pending = np.flatnonzero(roots != np.arange(len(roots)))
        parents = roots[pending]
        edges = [pending[:0]]
        children = [pending[:0]]
        while len(pending):
            keys = parents * EDGE_SLOTS + hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            new_edges, first_indices, edge_indices = np.unique(
                keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_indices])
            parents = pending[first_indices][edge_indices]
            pending, parents = pending[parents != pending], parents[parents != pending]
        order = np.argsort(np.concatenate(edges))
        return cls(
            fingerprints, np.concatenate(edges)[order], np.concatenate(children)[order]
        )

    def search(
        self, probes: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each probe's tree, yielding (probe indices, node indices) within ``radius`` in bounded batches."""
        pending = [(np.arange(len(probes)), roots)]
        while pending:
            probe_ids, nodes = pending.pop()
            if len(probe_ids) > PROBES_PER_STEP:
                pending.append((probe_ids[PROBES_PER_STEP:], nodes[PROBES_PER_STEP:]))
                probe_ids = probe_ids[:PROBES_PER_STEP]
                nodes = nodes[:PROBES_PER_STEP]
            distances = hamming_distance(probes[probe_ids], self.fingerprints[nodes])
            yield probe_ids[distances <= radius], nodes[distances <= radius]
            starts = np.searchsorted(
                self.edges, nodes * EDGE_SLOTS + distances - radius
            )
            edge_counts = (
                np.searchsorted(
                    self.edges, nodes * EDGE_SLOTS + distances + radius, side="right"
                )
                - starts
            )
            if edge_counts.any():
                pending.append(
                    (
                        np.repeat(probe_ids, edge_counts),
                        self.children[concat_ranges(starts, edge_counts)],
                    )
                )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
