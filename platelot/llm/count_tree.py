"""An R-tree over count vectors for finding candidate pairs of similar sets.

Each set's tokens are hashed into groups, and the per-group counts form its vector. The overlap of
two sets is at most the sum of the element-wise minimum of their vectors. This bound also holds for
the upper corners of two bounding boxes, so entire subtrees can be pruned (Zhang, Li, Wang, Zhang,
Xing and Yuan, 2017).
"""

from collections.abc import Iterator

import numpy as np

from platelot.llm.words import Ragged

NUM_TOKEN_GROUPS = 256
FANOUT = 16


def meets_jaccard_threshold(overlap, size_a, size_b, percent: int):
    """Check whether two sets with this overlap have a Jaccard similarity of at least ``percent``.

    The comparison is exact and accepts scalars, arrays or Spark columns.
    """
    return (100 + percent) * overlap >= percent * (size_a + size_b)


class CountTree:
    """A bulk-loaded R-tree of sets, built from their full ``sizes`` and shareable ``tokens``.

    Level 0 holds the points. Node ``n`` of a level covers the ``FANOUT`` entries starting at
    ``n * FANOUT`` in the level below, and stores their upper corner and minimum set size.
    """

    def __init__(self, tokens: Ragged, sizes: np.ndarray):
        flat_indexes = (
            tokens.owners * NUM_TOKEN_GROUPS + tokens.values % NUM_TOKEN_GROUPS
        )
        points = np.bincount(
            flat_indexes, minlength=len(sizes) * NUM_TOKEN_GROUPS
        ).reshape(-1, NUM_TOKEN_GROUPS)
        self.order = _order_for_bulk_load(
            np.column_stack([sizes, tokens.sizes, points]), np.arange(len(sizes))
        )
        self.corners, self.smallest = [points[self.order].astype(np.int32)], [
            sizes[self.order]
        ]
        while len(self.corners[-1]) > FANOUT:
            node_starts = np.arange(0, len(self.corners[-1]), FANOUT)
            self.corners.append(np.maximum.reduceat(self.corners[-1], node_starts))
            self.smallest.append(np.minimum.reduceat(self.smallest[-1], node_starts))

    def candidates(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair that passes the overlap bound once, in one batch per pair of leaves."""
        stack = [(len(self.corners) - 1, 0, 0)]
        while stack:
            level, *parents = stack.pop()
            corners = self.corners[level]
            min_sizes = self.smallest[level]
            left, right = (
                slice(node * FANOUT, (node + 1) * FANOUT) for node in parents
            )
            max_overlap = np.minimum(corners[left, None], corners[None, right]).sum(
                axis=2
            )
            a, b = meets_jaccard_threshold(
                max_overlap, min_sizes[left, None], min_sizes[None, right], percent
            ).nonzero()
            a, b = a + left.start, b + right.start
            if level:
                stack += [
                    (level - 1, x, y) for x, y in zip(a.tolist(), b.tolist()) if x <= y
                ]
            else:
                yield self.order[a[a < b]], self.order[b[a < b]]


def _order_for_bulk_load(points: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Order points into compact nodes by recursively splitting along the widest dimension."""
    if len(indexes) <= FANOUT:
        return indexes
    subset = points[indexes]
    indexes = indexes[subset[:, np.ptp(subset, axis=0).argmax()].argsort(kind="stable")]
    split = 1 << (len(indexes) - 1).bit_length() - 1
    return np.concatenate(
        [
            _order_for_bulk_load(points, indexes[:split]),
            _order_for_bulk_load(points, indexes[split:]),
        ]
    )
