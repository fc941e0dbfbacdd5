"""A k-d tree for partitioning the feature space across tasks and searching within each task."""

import math
from collections.abc import Iterator

import numpy as np

LEAF_POINTS = 256
_QUERY_BATCH_SIZE = 8_192
_MATRIX_CELLS = 1 << 15
# Floating-point tolerance: distances and their bounds sum the same terms in different orders.
_ROUNDING_MARGIN = 1 + 1e-9


class KdTree:
    """An array-backed k-d tree of `depth` levels. The root is 1; node n has children 2n and 2n + 1.

    Points above a node's split threshold go to the right child. A node that cannot give both
    children at least `min_leaf` sample points has an infinite threshold, and so only a left child.
    `low` and `high` must bound all points that the tree will be used to search.
    """

    def __init__(
        self,
        sample: np.ndarray,
        depth: int,
        min_leaf: int,
        low: np.ndarray,
        high: np.ndarray,
    ):
        self.depth, self.low, self.high = depth, low, high
        self.axes = np.zeros(1 << depth, dtype=np.int64)
        self.cuts = np.full(1 << depth, np.inf)
        self._extents = np.zeros((1 << depth, 2))
        stack = [(1, sample, low, high)] if depth else []
        while stack:
            node, points, node_low, node_high = stack.pop()
            axis, threshold = _find_median_split(points, min_leaf)
            self.axes[node], self.cuts[node] = axis, threshold
            self._extents[node] = node_low[axis], node_high[axis]
            if threshold < np.inf and 2 * node < len(self.cuts):
                above = points[:, axis] > threshold
                axis_mask = np.arange(len(low)) == axis
                stack += [
                    (
                        2 * node,
                        points[~above],
                        node_low,
                        np.where(axis_mask, threshold, node_high),
                    ),
                    (
                        2 * node + 1,
                        points[above],
                        np.where(axis_mask, threshold, node_low),
                        node_high,
                    ),
                ]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf that contains each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes

    def other_leaves_within(
        self, points: np.ndarray, radii: np.ndarray, reach: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point indices, leaf IDs) for leaves within each point's radius, except its own.

        For a point outside the bounding box, its distance to the box is first subtracted from the
        radius. `reach` is the fraction of the remaining radius to search.
        """
        clipped = points.clip(self.low, self.high)
        search_radii = reach * (
            radii * _ROUNDING_MARGIN - np.abs(points - clipped).sum(axis=1)
        )
        count = len(points)
        rows = np.arange(count)
        nodes = np.ones(count, dtype=np.int64)
        min_distances = np.zeros(count)
        for _ in range(self.depth):
            value = clipped[rows, self.axes[nodes]]
            threshold = self.cuts[nodes]
            near_nodes = 2 * nodes + (value > threshold)
            far_distances = min_distances + np.abs(
                value.clip(*self._extents[nodes].T) - threshold
            )
            crosses_split = (threshold < np.inf) & (far_distances <= search_radii[rows])
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_nodes, near_nodes[crosses_split] ^ 1])
            min_distances = np.concatenate(
                [min_distances, far_distances[crosses_split]]
            )
        return rows[count:], nodes[count:]


def depth_for(num_points: int, leaf_size: float) -> int:
    """Return the tree depth needed to split `num_points` into leaves of about `leaf_size`."""
    return max(0, math.ceil(math.log2(max(num_points, 1) / leaf_size)))


def _find_median_split(points: np.ndarray, min_leaf: int) -> tuple[int, float]:
    """Return the splittable axis with the largest spread and the threshold nearest its median."""
    if len(points) >= 2 * min_leaf:
        for axis in np.argsort(-np.abs(points - np.median(points, axis=0)).sum(axis=0)):
            values = np.sort(points[:, axis])
            candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
            candidates = candidates[
                np.minimum(candidates, len(values) - candidates) >= min_leaf
            ]
            if len(candidates):
                split_index = candidates[np.abs(candidates - len(values) / 2).argmin()]
                midpoint = (values[split_index - 1] + values[split_index]) / 2
                return axis, (
                    midpoint
                    if midpoint < values[split_index]
                    else values[split_index - 1]
                )
    return 0, np.inf


def find_nearest(
    points: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    k: int,
    reach: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Manhattan distances and indices of each query's `k` nearest points within its radius.

    Ties are broken by lowest index. Results with fewer than `k` matches are padded with index -1.
    """
    low, high = points.min(axis=0), points.max(axis=0)
    tree = KdTree(points, depth_for(len(points), LEAF_POINTS), k, low, high)
    indices_by_leaf = dict(
        _group_by_leaf(np.arange(len(points)), tree.leaves_of(points))
    )
    # NumPy sorts complex numbers by real part, then imaginary part: here distance, then index.
    best = np.repeat(radii[:, None], k, axis=1) + 1j * len(points)

    def search_leaves(query_indices: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, query_rows in _group_by_leaf(query_indices, leaves):
            point_indices = indices_by_leaf[leaf]
            leaf_points = points[point_indices]
            leaf_queries = queries[query_rows]
            min_distances = np.abs(
                leaf_queries
                - leaf_queries.clip(leaf_points.min(axis=0), leaf_points.max(axis=0))
            ).sum(axis=1)
            active_rows = query_rows[
                min_distances <= best[query_rows, k - 1].real * _ROUNDING_MARGIN
            ]
            for rows in _iter_chunks(
                active_rows, max(1, _MATRIX_CELLS // len(point_indices))
            ):
                distances = _manhattan_distances(queries[rows], leaf_points)
                can_improve = distances.min(axis=1) <= best[rows, k - 1].real
                candidates = np.hstack(
                    [
                        best[rows[can_improve]],
                        distances[can_improve] + 1j * point_indices,
                    ]
                )
                best[rows[can_improve]] = np.partition(candidates, k - 1, axis=1)[:, :k]

    home_leaves = tree.leaves_of(queries)
    search_leaves(np.arange(len(queries)), home_leaves)
    for batch in _iter_chunks(np.argsort(home_leaves), _QUERY_BATCH_SIZE):
        rows, leaves = tree.other_leaves_within(
            queries[batch], best[batch, k - 1].real, reach
        )
        search_leaves(batch[rows], leaves)
    best.sort(axis=1)
    indices = best.imag.astype(np.int64)
    return best.real, np.where(indices < len(points), indices, -1)


def _manhattan_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    distances, buffer = np.zeros((2, len(queries), len(points)))
    for query_coords, point_coords in zip(queries.T, np.ascontiguousarray(points.T)):
        distances += np.abs(
            np.subtract(query_coords[:, None], point_coords, out=buffer), out=buffer
        )
    return distances


def _group_by_leaf(
    items: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaves, kind="stable")
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return zip(unique_leaves.tolist(), np.split(items[order], starts[1:]))


def _iter_chunks(items: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (items[start : start + size] for start in range(0, len(items), size))
